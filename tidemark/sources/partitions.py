"""Versioned tables whose partitions can be overwritten individually during concurrent reads.

Each write creates a version containing only the partitions it rebuilt, such as ``000002/day=2025-03-28``. Readers use
the latest version of each partition, so a rebuild is atomic across partitions and a failed one changes nothing.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.frames import create_empty_df
from tidemark.sources import files, versions


def replace_partitions(
    df: DataFrame, folder: str, partition_column: str, rebuilt: Collection = ()
) -> None:
    """Overwrite the partitions present in ``df``, leaving the others unchanged.

    Partition values in ``rebuilt`` are overwritten even if they have no rows, so that no stale data remains visible.
    """
    spark = df.sparkSession

    def write_version(path: str) -> None:
        df.write.partitionBy(partition_column).parquet(path)
        for value in rebuilt:
            files.make_folder(spark, f"{path}/{partition_column}={value}")

    versions.save(spark, folder, write_version)


def read_partitions(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the latest version of each partition in a single scan that supports partition pruning."""
    latest_paths = {
        partition: f"{version_path}/{partition}"
        for version_path in versions.list_version_paths(spark, folder)
        for partition in files.names(spark, version_path)
    }
    if not latest_paths:
        return create_empty_df(spark, schema)
    # Without ignoreInvalidPartitionPaths, Spark rejects partitions under different parent folders.
    reader = spark.read.schema(schema).options(
        basePath=folder, ignoreInvalidPartitionPaths="true"
    )
    return reader.parquet(*latest_paths.values())
