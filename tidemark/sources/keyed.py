"""Streaming sink tables with one row per key.

Batch writes are idempotent. Both tables are partitioned by time, and a write touches only the partitions that its
rows belong to, so its cost does not grow with the table's history.
"""

import datetime
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    date_trunc,
    explode,
    expr,
    min_by,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

from tidemark.functions.literals import all_of
from tidemark.sources import files
from tidemark.sources.segments import Segment, list_segments
from tidemark.sources.tables import read_folders

COMPACT_AFTER = 30

_CHANGES, _SNAPSHOT = "changes", "snapshot"

# Extract a row's revision and segment kind from the name of its file's parent folder.
_SEGMENT_NAME = r"regexp_extract(_metadata.file_path, r'/(\d+)-(\w+)-[^/]*/[^/]*$', {})"
_REVISION = f"bigint({_SEGMENT_NAME.format(1)})"
_KIND = _SEGMENT_NAME.format(2)


class UpsertTable:
    """A table in which a new row overwrites the values for its key, or is merged with them by an SQL aggregate.

    The table is partitioned by the day of ``time_column``, which is part of the key. An upsert appends only the changed
    rows to their partitions, and they are merged on read. After ``compact_after`` upserts, a partition is compacted
    into a snapshot, from which later reads start.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: Sequence[str],
        time_column: str,
        merges: Mapping[str, str] | None = None,
        compact_after: int = COMPACT_AFTER,
    ):
        self.spark, self.schema = spark, schema
        self._folder = folder
        self._key = list(key)
        self._time_column = time_column
        self._compact_after = compact_after
        self._merged = {
            name: f"max_by({name}, revision)"
            for name in schema.names
            if name not in key
        }
        self._merged |= {
            name: f"{agg_func}({name})" for name, agg_func in (merges or {}).items()
        }

    def read(self, first_day: str = "") -> DataFrame:
        """Read the current rows from ``first_day`` (e.g. ``2025-03-27``) onward. Key column filters are pushed down."""
        days = [
            day for day in files.names(self.spark, self._folder) if day >= first_day
        ]
        return self._merge(
            [
                segment
                for day in days
                for segment in _segments_from_latest_snapshot(self._segments(day))
            ]
        )

    def as_sql(self) -> str:
        """Return a query for the current rows of a non-empty table. Files are listed only when the query runs."""
        key = ", ".join(self._key)
        # Only superseded files are ever deleted, so it is safe to ignore files that go missing mid-query.
        segments_sql = (
            f"parquet.`{self._folder}/[^_.]*/[0-9]*` WITH (ignoreMissingFiles = true)"
        )
        revisions_sql = (
            f"SELECT *, {_REVISION} AS revision, {_KIND} AS kind FROM {segments_sql}"
        )
        base_revision = (
            f"max(if(kind = '{_SNAPSHOT}', revision, 0)) OVER (PARTITION BY {key})"
        )
        with_base_sql = f"SELECT *, {base_revision} AS base FROM ({revisions_sql})"
        columns = ", ".join(
            f"{self._merged.get(name, name)} AS {name}" for name in self.schema.names
        )
        return f"SELECT {columns} FROM ({with_base_sql}) WHERE revision >= base GROUP BY {key}"

    def upsert(self, changes_df: DataFrame, name: str | None = None) -> None:
        """Write one row per changed key. Retrying the last upsert with the same name skips days already committed."""
        label = f"{_CHANGES}-{name or uuid.uuid4().hex}"
        with _stage_partitions(
            changes_df, self._folder, date_format(self._time_column, "yyyy-MM-dd")
        ) as staged_paths:
            for day, staging_path in staged_paths.items():
                segments = self._segments(day)
                if not any(
                    segment.name.startswith(f"{label}-") for segment in segments
                ):
                    self._compact(
                        day,
                        [*segments, self._attach(day, segments, staging_path, label)],
                    )

    def _compact(self, day: str, segments: list[Segment]) -> None:
        active_segments = _segments_from_latest_snapshot(segments)
        if (
            sum(segment.name.startswith(_CHANGES) for segment in active_segments)
            < self._compact_after
        ):
            return
        with files.draft(self.spark, self._folder) as staging_path:
            self._merge(active_segments).write.parquet(staging_path)
            self._attach(day, segments, staging_path, _SNAPSHOT)
        # Keep the segments that were just compacted, since in-flight queries may still be reading them.
        for segment in segments[: -len(active_segments)]:
            files.remove_if_owned(self.spark, segment.path)

    def _attach(
        self, day: str, segments: list[Segment], staging_path: str, label: str
    ) -> Segment:
        revision = segments[-1].number + 1 if segments else 1
        segment = Segment.under(
            f"{self._folder}/{day}", revision, files.process_unique_name(label)
        )
        files.move(self.spark, staging_path, segment.path)
        return segment

    def _segments(self, day: str) -> list[Segment]:
        return list_segments(self.spark, f"{self._folder}/{day}")

    def _merge(self, segments: list[Segment]) -> DataFrame:
        stored_df = read_folders(
            self.spark, [segment.path for segment in segments], self.schema
        )
        if not segments:
            return stored_df
        aggregations = [
            expr(agg_sql).alias(name) for name, agg_sql in self._merged.items()
        ]
        revisions_df = stored_df.withColumn("revision", expr(_REVISION))
        return (
            revisions_df.groupBy(self._key).agg(*aggregations).select(self.schema.names)
        )


class InsertOnceTable:
    """An insert-only table that keeps the first row written for each key, partitioned by the hour of a time column.

    Rows are deduplicated against the table itself, so a stream needs no state and never drops data for being late. A
    row is a duplicate if the table has the same key with a timestamp at most ``within`` from its own; by default the
    timestamps must be equal. An insert scans only the hourly partitions that could contain a match.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: Sequence[str],
        time_column: str,
        within: datetime.timedelta = datetime.timedelta(),
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._key = list(key)
        self._time_column = time_column
        self._within = within

    def read(self) -> DataFrame:
        """Read the current rows."""
        paths = [self._folder] if files.exists(self._spark, self._folder) else []
        return read_folders(self._spark, paths, self._schema)

    def insert(self, rows: DataFrame) -> None:
        """Insert the earliest row for each key, unless it duplicates an existing row.

        ``rows`` is evaluated twice, so cache it if it is expensive. Duplicates are combined before the shuffle.
        """
        timestamp = col(self._time_column)
        candidate_hours = sequence(
            date_trunc("hour", timestamp - self._within),
            timestamp + self._within,
            expr("INTERVAL 1 HOUR"),
        )
        hours = (
            rows.select(explode(candidate_hours).alias("hour"))
            .distinct()
            .select(_hour_partition("hour"))
            .collect()
        )
        if not hours:
            return
        existing_paths = {
            folder
            for (hour,) in hours
            if files.exists(self._spark, folder := f"{self._folder}/{hour}")
        }
        existing_df = read_folders(self._spark, sorted(existing_paths), self._schema)
        earliest_df = (
            rows.groupBy(self._key)
            .agg(min_by(struct(rows.columns), timestamp).alias("row"))
            .select("row.*")
        )
        within_tolerance = (
            F.abs(earliest_df[self._time_column] - existing_df[self._time_column])
            <= self._within
        )
        keys_match = all_of(
            earliest_df[name] == existing_df[name] for name in self._key
        )
        new_df = earliest_df.join(
            existing_df, keys_match & within_tolerance, "left_anti"
        )
        # Range partitioning by time gives each task few hours to write and spreads a skewed hour over many tasks.
        new_df = new_df.repartitionByRange(
            self._spark.sparkContext.defaultParallelism, timestamp, *self._key
        )
        # If this fails between partitions, a retry skips the committed rows and inserts the rest.
        with _stage_partitions(
            new_df, self._folder, _hour_partition(self._time_column)
        ) as staged_paths:
            for hour, staging_path in staged_paths.items():
                # For a new hour, the staging folder becomes the partition folder, which saves a mkdir.
                folder = f"{self._folder}/{hour}"
                files.move(
                    self._spark,
                    staging_path,
                    (
                        f"{folder}/{uuid.uuid4().hex}"
                        if folder in existing_paths
                        else folder
                    ),
                )


def _hour_partition(time_column: str) -> Column:
    return date_format(time_column, "yyyy-MM-dd'T'HH")


def _segments_from_latest_snapshot(segments: list[Segment]) -> list[Segment]:
    snapshot_indices = (
        index
        for index, segment in enumerate(segments)
        if segment.name.startswith(_SNAPSHOT)
    )
    return segments[max(snapshot_indices, default=0) :]


@contextmanager
def _stage_partitions(
    rows: DataFrame, folder: str, part: Column
) -> Iterator[dict[str, str]]:
    """Stage the rows in one partitioned write and yield each partition value's hidden path. Clean up on exit."""
    with files.draft(rows.sparkSession, folder) as staging_path:
        rows.withColumn("part", part).write.partitionBy("part").parquet(staging_path)
        partition_names = files.names(rows.sparkSession, staging_path)
        yield {
            name.removeprefix("part="): f"{staging_path}/{name}"
            for name in partition_names
        }
