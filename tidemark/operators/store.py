"""Message store listings, summaries and reconciliation against the log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    first,
    least,
    lit,
    when,
)

from tidemark.frames import broadcast_if_small, with_columns_evaluated_once
from tidemark.functions import strict_json
from tidemark.functions.text import camel_case, digest, digest_columns
from tidemark.operators.envelopes import extract_bodies, deduplicate_entries
from tidemark.operators.numbering import with_row_numbers
from tidemark.sources.workspace import materialize


def filter_by_topic(messages_df: DataFrame, topic: str | None = None) -> DataFrame:
    """Return the messages for a topic, or all messages if no topic is given."""
    return messages_df if topic is None else messages_df.filter(col("topic") == topic)


def with_list_position(messages_df: DataFrame) -> DataFrame:
    """Add ``list_position``, a row number ordered by topic (nulls last), then message id."""
    return with_row_numbers(
        messages_df, "list_position", asc_nulls_last("topic"), asc("message_id")
    )


def filter_to_shared_topics(messages_df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the messages whose topic also appears in ``other_df``."""
    # Materialize the topics first: Spark only splits skewed partitions if no aggregate is directly below the join.
    topics_df = broadcast_if_small(
        materialize(other_df.select("topic").distinct(), "topics")
    )
    return messages_df.join(topics_df, "topic", "left_semi").select(messages_df.columns)


def summarize_topic_activity(messages_df: DataFrame, topics_df: DataFrame) -> DataFrame:
    """Return the message counts, distinct key count and latest message id for each topic in ``topics_df``."""
    per_key_df = messages_df.groupBy(col("topic").alias("topic_id"), "msg_key").agg(
        count("*").alias("n"), F.max("message_id").alias("newest")
    )
    per_topic_df = per_key_df.groupBy("topic_id").agg(
        F.sum("n").alias("messages"),
        F.sum(when(col("msg_key").isNull(), col("n"))).alias("plain_messages"),
        count("msg_key").alias("distinct_keys"),
        F.max("newest").alias("newest_message_id"),
    )
    activity_df = topics_df.select("topic_id", "topic_name").join(
        per_topic_df, "topic_id", "left"
    )
    return activity_df.fillna(0, ["messages", "plain_messages", "distinct_keys"])


def extract_field_names(messages_df: DataFrame) -> DataFrame:
    """Return the top-level JSON field names per topic, with their camelCase form and message and null counts."""
    parsed_df = with_columns_evaluated_once(
        messages_df.select("topic", "message"),
        {"message": strict_json.member_nulls("message")},
    )
    fields_df = parsed_df.select(
        "topic", explode("message").alias("field_name", "is_null")
    )
    counts_df = fields_df.groupBy("topic", "field_name").agg(
        count("*").alias("messages"), count_if("is_null").alias("null_values")
    )
    return counts_df.select(
        "topic",
        "field_name",
        camel_case("field_name").alias("camel_name"),
        "messages",
        "null_values",
    )


def reconcile(log_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Count the message bodies in the log, in the store, in both and in only one, per topic and key.

    The inputs are unioned and counted by digest to avoid a many-to-many join on duplicate bodies.
    """
    logged_df = deduplicate_entries(
        extract_bodies(log_df), "msg_key", digest("body").alias("body")
    )
    combined_df = logged_df.select(
        "topic", "msg_key", "body", lit(False).alias("in_store")
    ).union(messages_df.select("topic", "msg_key", digest("message"), lit(True)))
    per_body_df = combined_df.groupBy("topic", "msg_key", "body").agg(
        count_if(~col("in_store")).alias("on_log"),
        count_if("in_store").alias("in_store"),
    )
    per_key_df = per_body_df.groupBy("topic", "msg_key").agg(
        F.sum("on_log").alias("logged"),
        F.sum("in_store").alias("stored"),
        F.sum(least("on_log", "in_store")).alias("paired"),
    )
    match_count = col("paired")
    return per_key_df.withColumns(
        {
            "only_in_log": col("logged") - match_count,
            "only_in_store": col("stored") - match_count,
        }
    )


def find_missing_from_store(log_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Return each distinct topic, key and body found in the log but not the store, with its earliest send time.

    The store side shuffles only digests, and both sides are partially aggregated before the shuffle.
    """
    content_cols = ["topic", "msg_key", "message"]
    content_hash = digest_columns(*content_cols).alias("content")
    grouped = (
        extract_bodies(log_df)
        .withColumnRenamed("body", "message")
        .groupBy(content_hash)
    )
    distinct_df = grouped.agg(
        *(first(name).alias(name) for name in content_cols),
        F.min("event_time").alias("sent_at")
    )
    return distinct_df.join(
        messages_df.select(content_hash).distinct(), "content", "left_anti"
    ).drop("content")
