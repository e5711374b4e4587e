"""Queries on posts, the message store and the topics table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tidemark import schemas
from tidemark.frames import repartition_if_small
from tidemark.functions.times import envelope_time_text
from tidemark.jobs import ingest
from tidemark.jobs import topics as topic_jobs
from tidemark.operators import envelopes, posts, store, topics
from tidemark.plans.drills import simulate_store_outage
from tidemark.plans.inputs import TEST_TOPIC, log_records
from tidemark.sources.segments import AppendTable
from tidemark.sources.tables import read_table, write_new_table
from tidemark.sources.workspace import new_folder
from tidemark.streaming.ingest import ingest_job
from tidemark.streaming.replay import Replay


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "message_posts"))


def _copy_topics_table(spark: SparkSession, data_dir: str) -> AppendTable:
    table = topic_jobs.open_topics(spark, new_folder(spark, "topics"))
    table.append(read_table(spark, data_dir, "topics"))
    return table


def message_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest posts into an empty log and store, and return each accepted post's stored body and logged envelope."""
    sinks = ingest.IngestSinks.under(spark, new_folder(spark, "ingest"))
    ingest.ingest(_read_posts(spark, data_dir), sinks)
    log_df = envelopes.decode(sinks.log.read()).select(
        col("log_offset").alias("post_id"),
        envelope_time_text("log_time").alias("time_text"),
        col("msg_value").alias("log_value"),
    )
    store_df = sinks.store.read().withColumnRenamed("message", "stored_message")
    joined_df = store_df.join(log_df, "post_id")
    return joined_df.select(
        "post_id", "topic", "msg_key", "time_text", "stored_message", "log_value"
    )


def message_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream posts with one failure between the log and store writes, then summarize both sinks per topic and key."""
    work_dir = new_folder(spark, "ingest-stream")
    inbox = AppendTable(spark, f"{work_dir}/inbox", schemas.POSTS)
    sinks = ingest.IngestSinks.under(spark, work_dir)
    replay = Replay.dealt(read_table(spark, data_dir, "message_posts"), inbox)
    replay.release()
    simulate_store_outage(inbox.follow(), sinks, f"{work_dir}/job")
    replay.feed(ingest_job(inbox.follow(), sinks, f"{work_dir}/job"))

    log_df = envelopes.with_event_time(sinks.log.read()).select(
        "topic", "msg_key", "log_offset", "event_time"
    )
    combined_df = log_df.unionByName(
        sinks.store.read().select("topic", "msg_key", "message_id"),
        allowMissingColumns=True,
    )
    return combined_df.groupBy("topic", "msg_key").agg(
        count("log_offset").alias("published"),
        count("message_id").alias("stored"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected posts with all their validation errors to a quarantine table and read them back."""
    quarantined_df = write_new_table(
        posts.filter_rejected(
            posts.with_validation_errors(_read_posts(spark, data_dir))
        ),
        new_folder(spark, "quarantine"),
    )
    return quarantined_df.drop("received_at")


def ingest_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted posts and rejections by reason, per day and topic."""
    return posts.count_daily_outcomes(
        _read_posts(spark, data_dir), read_table(spark, data_dir, "topics")
    )


def message_append_and_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest posts into a copy of the store and list all messages for the topics that received new ones."""
    sinks = ingest.IngestSinks.under(spark, new_folder(spark, "append"))
    sinks.store.append(read_table(spark, data_dir, "stored_messages"))
    start_position = sinks.store.position()
    ingest.ingest(_read_posts(spark, data_dir), sinks)
    messages_df = store.filter_to_shared_topics(
        sinks.store.read(), sinks.store.read(after=start_position)
    )
    return messages_df.select("message_id", "post_id", "topic", "msg_key", "message")


def messages_ordered_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored messages with a row number ordered by topic, then message ID."""
    return store.with_list_position(read_table(spark, data_dir, "stored_messages"))


def messages_of_topic(
    spark: SparkSession, data_dir: str, topic: str | None = TEST_TOPIC
) -> DataFrame:
    """Return the stored messages for one topic, or all messages if ``topic`` is None."""
    return store.filter_by_topic(read_table(spark, data_dir, "stored_messages"), topic)


def message_topic_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored message with its topic name."""
    messages_df = read_table(spark, data_dir, "stored_messages").select(
        "message_id", "topic", "msg_key"
    )
    return topics.with_topic_name(messages_df, read_table(spark, data_dir, "topics"))


def message_field_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON field names in each topic with their camelCase equivalents."""
    return store.extract_field_names(
        repartition_if_small(read_table(spark, data_dir, "stored_messages"))
    )


def topic_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stored messages per topic, including topics with no messages."""
    return store.summarize_topic_activity(
        read_table(spark, data_dir, "stored_messages"),
        read_table(spark, data_dir, "topics"),
    )


def topic_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all requested names into a copy of the topics table without validation, and return the new topics."""
    loaded_df = topic_jobs.load(
        read_table(spark, data_dir, "topic_requests"),
        _copy_topics_table(spark, data_dir).folder,
    )
    return loaded_df.select("request_id", "topic_id", "topic_name")


def topic_insert_if_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert requested names into a copy of the topics table if absent, and return the full merged table."""
    table = _copy_topics_table(spark, data_dir)
    topic_jobs.merge(
        read_table(spark, data_dir, "topic_requests"),
        table.folder,
        new_folder(spark, "blank-requests"),
    )
    is_inserted = col("request_id").isNotNull().alias("inserted")
    return table.read().select("topic_id", "topic_name", is_inserted, "request_id")


def log_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages found in both the log and the store, or in only one of them, per topic and key."""
    return store.reconcile(
        log_records(spark, data_dir), read_table(spark, data_dir, "stored_messages")
    )


def store_repair_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the store from the log and return the inserted messages."""
    store_table = ingest.open_store(spark, new_folder(spark, "store"))
    store_table.append(read_table(spark, data_dir, "stored_messages"))
    inserted_df = ingest.repair_store(log_records(spark, data_dir), store_table)
    return inserted_df.select(
        "topic", "msg_key", "message", col("sent_at").alias("first_time")
    )
