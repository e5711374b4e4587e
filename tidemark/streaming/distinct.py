"""Streaming jobs that write log records to a table, with or without deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tidemark.frames import cached
from tidemark.functions.text import digest_columns
from tidemark.operators import envelopes
from tidemark.schemas import LOG_ENTRY
from tidemark.sources.keyed import InsertOnceTable
from tidemark.streaming.job import StreamJob, append_job

DEDUP_WATERMARK_DELAY = "10 minutes"


def tail_job(
    records: DataFrame, folder: str, partition_no: int = 0, name: str = "tail"
) -> StreamJob:
    """Decode every record from one partition of the subscribed topics and append it to a table."""
    decoded_df = envelopes.decode(records.filter(col("partition_no") == partition_no))
    return append_job(
        decoded_df.select(*LOG_ENTRY, "msg_key", "msg_value"), name, folder
    )


def distinct_records_job(
    records: DataFrame, folder: str, name: str = "distinct_records"
) -> StreamJob:
    """Deduplicate records by key, value, offset and log time, and append them to ``<folder>/rows``.

    Each batch is checked against the output table, so duplicates are dropped no matter how far apart they arrive.
    """
    columns = [
        "msg_key",
        "time_text",
        "msg_value",
        "log_offset",
        "log_time",
        "parsed_time",
    ]
    content_hash = digest_columns("msg_key", "msg_value").alias("content")
    hashed_df = envelopes.with_raw_time(records).select(*columns, content_hash)
    dedup_key = ["log_time", "log_offset", "content"]
    table = InsertOnceTable(
        records.sparkSession, f"{folder}/rows", hashed_df.schema, dedup_key, "log_time"
    )
    return _insert_once_job(hashed_df, table, columns, name, folder)


def distinct_messages_job(
    records: DataFrame,
    folder: str,
    memory: str = DEDUP_WATERMARK_DELAY,
    name: str = "distinct_messages",
) -> StreamJob:
    """Append messages, dropping duplicates at any offset within the log-time interval ``memory``.

    Each batch is checked against only that time range of the job's output, so old or late messages are still handled.
    ``content`` is a hash of the raw bytes, which distinguishes messages that decode to the same text.
    """
    spark = records.sparkSession
    columns = [*LOG_ENTRY, "log_time", "msg_key", "msg_value", "content"]
    hashed_df = envelopes.decode(
        records.withColumn("content", digest_columns("topic", "msg_key", "msg_value"))
    ).select(columns)
    dedup_interval = spark.range(1).select(expr(f"INTERVAL {memory}")).first()[0]
    table = InsertOnceTable(
        spark,
        f"{folder}/rows",
        hashed_df.schema,
        ["content"],
        "log_time",
        dedup_interval,
    )
    return _insert_once_job(hashed_df, table, columns, name, folder)


def _insert_once_job(
    df: DataFrame, table: InsertOnceTable, columns: list[str], name: str, folder: str
) -> StreamJob:
    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            table.insert(batch_df)

    writer = df.writeStream.foreachBatch(write_batch)
    return StreamJob(
        df.sparkSession, name, folder, writer, lambda: table.read().select(columns)
    )
