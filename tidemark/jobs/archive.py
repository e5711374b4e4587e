"""Batch jobs that build tables from the log."""

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from tidemark.operators import envelopes, retention, windows
from tidemark.schemas import CLASSES, LOG, LOG_ENTRY, WINDOW_COUNTS
from tidemark.sources import versions
from tidemark.sources.partitions import read_partitions, replace_partitions
from tidemark.sources.tables import read_folder, write_new_table


def decode(log_df: DataFrame, output_path: str) -> DataFrame:
    """Decode every log record, write the result to a new table and read it back."""
    decoded_df = envelopes.with_event_time(log_df).select(
        *LOG_ENTRY,
        "log_time",
        "msg_key",
        "msg_value",
        "is_object",
        "event_time",
        "lag_ms"
    )
    return write_new_table(decoded_df, output_path)


def apply_retention(
    log_df: DataFrame,
    output_path: str,
    topic_policies: Mapping[str, retention.RetentionPolicy],
    default_policy: retention.RetentionPolicy,
    cutoff: datetime.datetime,
) -> DataFrame:
    """Apply per-topic retention policies, write the retained log to ``<output_path>/<version>`` and read it back."""
    spark = log_df.sparkSession
    retained_df = retention.surviving_entries(
        log_df, topic_policies, default_policy, cutoff
    )
    _, version_path = versions.resolve_version(
        spark, output_path, versions.save(spark, output_path, retained_df.write.parquet)
    )
    return read_folder(spark, version_path, LOG)


def backfill_windows(
    log_df: DataFrame,
    output_path: str,
    days: Sequence[datetime.date] = (),
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Rebuild the daily window count partitions for the given days, or for all days in the log by default.

    Other partitions are left unchanged. Returns the full table, read back after the write.
    """
    counts_df = windows.count_traffic(log_df, classes).withColumn(
        "window_day", to_date("window_start")
    )
    if days:
        counts_df = counts_df.filter(col("window_day").isin(*days))
    # Rebalance so a low-volume day gets one file and a high-volume day is split across many tasks.
    replace_partitions(
        counts_df.hint("rebalance", "window_day"),
        output_path,
        "window_day",
        rebuilt=days,
    )
    return read_window_counts(log_df.sparkSession, output_path)


def read_window_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of each daily partition written by :func:`backfill_windows`."""
    return read_partitions(spark, path, WINDOW_COUNTS)
