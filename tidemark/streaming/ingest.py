"""Streaming ingestion."""

from pyspark.sql import DataFrame

from tidemark.frames import cached
from tidemark.jobs.ingest import IngestSinks
from tidemark.operators import posts
from tidemark.operators.numbering import find_unused_id_prefix
from tidemark.streaming.job import StreamJob, make_batch_namer


def ingest_job(
    posts_df: DataFrame, sinks: IngestSinks, folder: str, name: str = "ingest"
) -> StreamJob:
    """Write each batch of posts to the quarantine, log and store sinks, in that order.

    A batch uses the same segment name in every sink, which makes retries idempotent: if the job stops between
    writes, Spark reruns the batch and only the missing writes are applied. No batch reads earlier batches' output.
    """
    spark = posts_df.sparkSession
    get_batch_name = make_batch_namer(spark, folder)
    id_prefix = find_unused_id_prefix(sinks.store.read(), "message_id")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        segment_name = get_batch_name(batch_id)
        with cached(posts.validate_and_clean(batch_df)) as validated_df:
            accepted_df = posts.filter_accepted(validated_df)
            sinks.quarantine.append(posts.filter_rejected(validated_df), segment_name)
            sinks.log.append(posts.as_log_records(accepted_df), segment_name)
            sinks.store.append(
                posts.as_stored_messages(accepted_df, id_prefix), segment_name
            )

    return StreamJob(
        spark,
        name,
        folder,
        posts_df.writeStream.foreachBatch(write_batch),
        sinks.store.read,
    )
