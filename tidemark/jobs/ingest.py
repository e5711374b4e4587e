"""Ingest job: validate posts, publish their envelopes to the log, and only then write their bodies to the store."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tidemark import schemas
from tidemark.frames import cached
from tidemark.operators import posts, store
from tidemark.operators.numbering import new_id, find_unused_id_prefix
from tidemark.sources.log import Log, open_log
from tidemark.sources.segments import AppendTable

QUARANTINE_SCHEMA = StructType(
    [*schemas.POSTS, StructField("errors", ArrayType(StringType()))]
)


@dataclass(frozen=True)
class IngestSinks:
    """Output sinks for the ingest job."""

    log: Log
    store: AppendTable
    quarantine: AppendTable

    @classmethod
    def under(
        cls, spark: SparkSession, base_dir: str, log_location: str | None = None
    ) -> Self:
        """Open the ``log``, ``store`` and ``quarantine`` subfolders. ``log_location`` overrides the log's location."""
        return cls(
            open_log(spark, log_location or f"{base_dir}/log"),
            open_store(spark, f"{base_dir}/store"),
            AppendTable(spark, f"{base_dir}/quarantine", QUARANTINE_SCHEMA),
        )


def open_store(spark: SparkSession, path: str) -> AppendTable:
    """Open the message store at ``path``."""
    return AppendTable(spark, path, schemas.STORE)


def ingest(posts_df: DataFrame, sinks: IngestSinks) -> None:
    """Ingest a table of posts.

    The job is idempotent: each sink only receives the posts it is missing, so a rerun creates no duplicates,
    regardless of where the previous run stopped or whether the input has grown since.
    """
    stored_df = sinks.store.read()
    with cached(posts.validate_and_clean(posts_df)) as validated_df:
        new_posts_df = posts.filter_accepted(validated_df).join(
            stored_df.select("post_id"), "post_id", "left_anti"
        )
        sinks.quarantine.append_missing(posts.filter_rejected(validated_df), "post_id")
        sinks.log.publish_missing(posts.as_log_records(new_posts_df))
        sinks.store.append(
            posts.as_stored_messages(
                new_posts_df, find_unused_id_prefix(stored_df, "message_id")
            )
        )


def repair_store(log_df: DataFrame, message_store: AppendTable) -> DataFrame:
    """Atomically backfill log messages missing from the store, and return the inserted rows."""
    position = message_store.position()
    stored_df = message_store.read()
    message_id = new_id(
        find_unused_id_prefix(stored_df, "message_id"), monotonically_increasing_id()
    )
    message_store.append(
        store.find_missing_from_store(log_df, stored_df).withColumn(
            "message_id", message_id
        )
    )
    return message_store.read(after=position)
