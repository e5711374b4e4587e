"""Working space in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import is_local
from tidemark.sources import files
from tidemark.sources.tables import write_new_table


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured unless the session is local."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(
            files.temporary_folder(spark, tempfile.gettempdir(), "tidemark")
        )
        return sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared folder. It is deleted when the application exits."""
    return files.temporary_folder(spark, shared_folder(spark), "tidemark")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the run folder."""
    return f"{run_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to the run folder and read it back.

    The result is a stable snapshot that has a known size and survives executor loss.
    """
    return write_new_table(df, new_folder(df.sparkSession, prefix))
