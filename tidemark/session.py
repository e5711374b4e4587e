"""Spark session configuration that the library depends on."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

_STREAMING = "org.apache.spark.sql.execution.streaming"

# Required for correct results: dates are in UTC, and duplicate JSON keys resolve to the last value.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Applied unless already set on the session.
DEFAULT_SETTINGS = {
    # The JVM does not JIT-compile methods above this size, so Spark must not generate any.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Timestamps need this type to get the Parquet statistics used for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A Python worker holds several copies of a batch, so batches of long strings need a size limit in bytes.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # RocksDB allows streaming state to exceed the heap size.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Additional defaults for local mode. On a local disk the default checkpoint file manager spawns several
# processes per file, and Hadoop already writes its own checksums.
LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    # Listing this many folders on a local disk is faster than launching a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}

# These must be set before the session starts. DataFrame call-site tracing doubles the time to build a plan.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's required and default settings to an existing session and return it."""
    defaults = dict(DEFAULT_SETTINGS)
    if is_local(spark):
        # Streams keep one state store per shuffle partition; the default of 200 overloads a single machine.
        defaults |= LOCAL_SETTINGS | {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        # Python workers must be able to import the library even if it is not installed.
        spark.sparkContext.environment.setdefault(
            "PYTHONPATH", str(Path(__file__).resolve().parents[1])
        )
    unset_defaults = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in (unset_defaults | REQUIRED_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def build_session(
    name: str = "tidemark", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. Master and resources come from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(name).config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    return configure(builder.getOrCreate())
