"""Streaming jobs that maintain aggregates per key and window."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tidemark import reporting
from tidemark.frames import row_index_in_partition
from tidemark.operators import envelopes, windows
from tidemark.sources.keyed import UpsertTable
from tidemark.streaming.job import StreamJob, append_job

REPORT_ROWS = 30
ALLOWED_LATENESS = "10 minutes"

# Spark's watermark starts at the Unix epoch and drops older rows. Shifting event times forward by this offset moves
# year 1 past the epoch while preserving window alignment.
_WATERMARK_SHIFT = datetime.timedelta(days=720_000)


class TotalsView:
    """Exposes a totals table as the temp view ``name``, latest window first, and caches its top rows for reporting."""

    def __init__(self, table: UpsertTable, name: str):
        self._table = table
        self._name = name
        self._report = []
        self._table.read().orderBy(windows.newest_first()).createOrReplaceTempView(name)

    def upsert(self, updates_df: DataFrame, batch_name: str | None = None) -> None:
        """Upsert the changed windows into the table and refresh the report."""
        self._table.upsert(updates_df, batch_name)
        had_rows = bool(self._report)
        is_full = len(self._report) == REPORT_ROWS
        # Windows are never deleted, so once the report is full, days before its oldest window can be skipped.
        recent_df = self._table.read(
            first_day=self._report[-1].window_start.split()[0] if is_full else ""
        )
        self._report = reporting.take_as_strings(
            recent_df.orderBy(windows.newest_first()), REPORT_ROWS
        )
        if self._report and not had_rows:
            # The SQL view lists files at query time, so it does not need to be refreshed after each batch.
            query = f"{self._table.as_sql()} ORDER BY window_start DESC, msg_key"
            self._table.spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW `{self._name}` AS {query}"
            )

    def show(self) -> None:
        """Log the latest windows."""
        reporting.log_table(
            f"Newest windows of {self._name}", self._table.schema.names, self._report
        )


def running_totals_job(totals_df: DataFrame, name: str, folder: str) -> StreamJob:
    """Maintain a streaming aggregate per key and window in the table ``<folder>/totals``. Late rows are never dropped.

    After each batch only the changed windows are upserted. The full result is queryable as the view
    ``name``, and the latest windows are logged after each non-empty batch.
    """
    spark = totals_df.sparkSession
    table = UpsertTable(
        spark, f"{folder}/totals", totals_df.schema, windows.WINDOW_KEY, "window_start"
    )
    view = TotalsView(table, name)
    writer = totals_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _batch_id: view.upsert(batch_df)
    )
    return StreamJob(spark, name, folder, writer, table.read, on_input=view.show)


def get_latest_windows(totals_df: DataFrame, limit: int = REPORT_ROWS) -> DataFrame:
    """Return the latest windows as shown in a job's report, with row numbers in ``list_position``."""
    # orderBy followed by limit produces a single sorted partition.
    latest_df = totals_df.orderBy(windows.newest_first()).limit(limit)
    return latest_df.select(
        (row_index_in_partition() + 1).cast("int").alias("list_position"), "*"
    )


def closed_windows_job(
    records: DataFrame,
    folder: str,
    lateness: str = ALLOWED_LATENESS,
    name: str = "closed_windows",
) -> StreamJob:
    """Append the final count per key and window once event time passes the window end by ``lateness``.

    The window's state is then evicted, so state stays bounded; rows that arrive after that are dropped.
    """
    events_df = envelopes.with_event_time(records).filter(col("event_time").isNotNull())
    shifted_df = events_df.withColumn(
        "event_time", col("event_time") + _WATERMARK_SHIFT
    )
    counts_df = windows.aggregate_by_window(
        shifted_df.withWatermark("event_time", lateness),
        ["msg_key"],
        count("*").alias("n"),
    )
    window_bounds = {
        bound: col(bound) - _WATERMARK_SHIFT for bound in ("window_start", "window_end")
    }
    return append_job(counts_df.withColumns(window_bounds), name, folder)
