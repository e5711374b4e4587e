"""Append-only Parquet tables with streaming reads and idempotent writes."""

import functools
import uuid
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from tidemark.session import configure
from tidemark.sources import files
from tidemark.sources.tables import read_folders


class Segment(NamedTuple):
    """The folder of files written by a single append."""

    number: int
    name: str
    path: str

    @classmethod
    def under(cls, folder: str, number: int, name: str) -> Self:
        """Build the segment with the given number and name under a table folder."""
        return cls(number, name, f"{folder}/{number:010d}-{name}")


def list_segments(spark: SparkSession, folder: str) -> list[Segment]:
    """List the segments in a folder, oldest first."""
    entries = (entry.partition("-") for entry in files.names(spark, folder))
    return [
        Segment.under(folder, int(number), name)
        for number, _, name in entries
        if number.isdigit()
    ]


class AppendTable:
    """An append-only table of numbered segments such as ``0000000003-<name>``, each written in parallel.

    Segments are immutable and committed with a single rename, so appends are atomic for readers.
    Retrying a named append is a no-op if its segment already exists. Concurrent writers are not supported.
    A marker tracks the latest segment, so a writer only needs to list the segments once.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.spark = configure(spark)
        self.folder = folder
        self.schema = schema
        files.make_folder(spark, folder)

    def position(self) -> int:
        """Return the latest segment number, or 0 if the table is empty."""
        latest_segment = files.read_marker(self.spark, f"{self.folder}/_newest")
        if latest_segment and files.exists(
            self.spark, f"{self.folder}/{latest_segment}"
        ):
            return int(latest_segment.partition("-")[0])
        return max(
            (segment.number for segment in list_segments(self.spark, self.folder)),
            default=0,
        )

    def read(self, after: int = 0) -> DataFrame:
        """Read a snapshot of the rows appended after segment ``after`` (all rows by default)."""
        paths = [
            segment.path
            for segment in list_segments(self.spark, self.folder)
            if segment.number > after
        ]
        return read_folders(self.spark, paths, self.schema)

    def follow(self, after: int = 0, **options: str) -> DataFrame:
        """Stream the rows appended after segment ``after``. Options are passed to Spark's file source."""
        reader = self.spark.readStream.schema(self.schema).options(
            recursiveFileLookup="true", **options
        )
        stream_df = reader.parquet(self.folder)
        if not after:
            return stream_df
        # Filtering on the file path alone lets Spark prune older files without opening them.
        segment_number = regexp_extract(
            "_metadata.file_path", r"/(\d+)-[^/]*/[^/]*\z", 1
        ).try_cast("bigint")
        return stream_df.filter(segment_number > after).select(self.schema.names)

    def append(self, df: DataFrame, name: str | None = None) -> None:
        """Append the rows as a new segment, unless ``name`` already exists. Missing columns are read as null."""
        if name and name in self._names:
            return
        with files.draft(self.spark, self.folder) as staging_path:
            df.write.parquet(staging_path)
            self.attach(staging_path, name or uuid.uuid4().hex)
        if name:
            self._names.add(name)

    def append_missing(self, df: DataFrame, id_column: str) -> None:
        """Append only the rows whose ID is not already in the table."""
        self.append(df.join(self.read().select(id_column), id_column, "left_anti"))

    def attach(self, source_path: str, name: str) -> None:
        """Commit a folder of Parquet files as the next segment. It must be on the same file system."""
        segment_path = Segment.under(self.folder, self.position() + 1, name).path
        # Update the marker first. If the move then fails, position() detects the missing segment.
        files.write_marker(
            self.spark, f"{self.folder}/_newest", segment_path.rpartition("/")[2]
        )
        files.move(self.spark, source_path, segment_path)

    @functools.cached_property
    def _names(self) -> set[str]:
        return {segment.name for segment in list_segments(self.spark, self.folder)}
