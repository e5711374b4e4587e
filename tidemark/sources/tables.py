"""Helpers for reading and creating plain Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark import schemas
from tidemark.frames import create_empty_df
from tidemark.session import configure
from tidemark.sources import files


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single Parquet file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session for this library and read one of :data:`schemas.TABLES` from ``data_dir``."""
    return (
        configure(spark)
        .read.schema(schemas.TABLES[name])
        .parquet(table_path(data_dir, name))
    )


def read_folder(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a table with the given schema, or return an empty DataFrame if the folder does not exist."""
    return (
        spark.read.schema(schema).parquet(folder)
        if files.exists(spark, folder)
        else create_empty_df(spark, schema)
    )


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Recursively read all files in the folders, or return an empty DataFrame if no folders are given."""
    if not folders:
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(*folders)
    )


def write_new_table(df: DataFrame, folder: str) -> DataFrame:
    """Write a new table and read it back. The folder must not already exist."""
    df.write.parquet(folder)
    return read_folder(df.sparkSession, folder, df.schema)
