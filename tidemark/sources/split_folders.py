"""Training, validation and test splits, stored as partitions ``<version>/splits/key=1``, ``key=2`` and ``key=3``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemark.functions.vectors import with_vector_types
from tidemark.session import overridden
from tidemark.sources import versions
from tidemark.sources.tables import read_folder

# Must exceed the number of splits, or each task falls back to sorting its records (including vectors) by split.
_MAX_OPEN_FILES = 4


def write_splits(
    records: DataFrame, folder: str, write_beside: Callable[[str], None] | None = None
) -> DataFrame:
    """Write records partitioned by ``split_key`` in one pass, superseding older splits, and read them back.

    Any files that ``write_beside`` adds to the version folder are committed atomically with the splits.
    """
    spark = records.sparkSession
    keyed_df = records.withColumnRenamed("split_key", "key")

    def write_version(path: str) -> None:
        with overridden(
            spark, "spark.sql.maxConcurrentOutputFileWriters", str(_MAX_OPEN_FILES)
        ):
            keyed_df.write.partitionBy("key").parquet(f"{path}/splits")
        if write_beside:
            write_beside(path)

    root = _root(spark, folder, versions.save(spark, folder, write_version))
    return read_folder(
        spark, root, with_vector_types(keyed_df.schema)
    ).withColumnRenamed("key", "split_key")


def read_splits(
    spark: SparkSession, folder: str, version: int | None = None
) -> DataFrame:
    """Read all splits with their ``split_key`` column. Defaults to the latest version."""
    root = _root(spark, folder, version)
    schema = with_vector_types(spark.read.parquet(root).schema)
    return read_folder(spark, root, schema).withColumnRenamed("key", "split_key")


def filter_split(splits_df: DataFrame, split_key: int) -> DataFrame:
    """Return the records of one split. Partition pruning skips the other splits."""
    return splits_df.filter(col("split_key") == split_key)


def _root(spark: SparkSession, folder: str, version: int | None) -> str:
    _, path = versions.resolve_version(spark, folder, version)
    return f"{path}/splits"
