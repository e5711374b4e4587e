"""Topic name lookup and topic creation. Bulk loads can make the topics table large."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tidemark.frames import broadcast_if_small
from tidemark.functions.text import is_blank, sanitized
from tidemark.operators.numbering import new_id, find_unused_id_prefix

NAME_REQUIRED_ERROR = "Topic name required"


def with_topic_name(df: DataFrame, topics_df: DataFrame) -> DataFrame:
    """Add ``topic_name`` and a ``listed`` flag that distinguishes unknown topics from unnamed ones."""
    lookup_df = broadcast_if_small(topics_df.select("topic_id", "topic_name"))
    joined_df = df.join(lookup_df, col("topic") == col("topic_id"), "left")
    return joined_df.withColumn("listed", col("topic_id").isNotNull()).drop("topic_id")


def get_blank_requests(requests_df: DataFrame) -> DataFrame:
    """Return the requests with a blank topic name, adding an ``error`` column."""
    return requests_df.filter(is_blank("topic_name")).withColumn(
        "error", lit(NAME_REQUIRED_ERROR)
    )


def get_new_topic_requests(requests_df: DataFrame, topics_df: DataFrame) -> DataFrame:
    """Return the first request for each sanitized name that is not already in ``topics_df``."""
    grouped = requests_df.filter(~is_blank("topic_name")).groupBy(
        sanitized("topic_name").alias("topic_name")
    )
    first_requests_df = grouped.agg(F.min("request_id").alias("request_id"))
    return first_requests_df.join(
        topics_df.select("topic_name").distinct(), "topic_name", "left_anti"
    )


def as_new_topics(requests_df: DataFrame, topics_df: DataFrame) -> DataFrame:
    """Build one topic row per request, with an id that no existing topic uses."""
    topic_id = new_id(find_unused_id_prefix(topics_df, "topic_id"), col("request_id"))
    return requests_df.select(topic_id.alias("topic_id"), "topic_name", "request_id")
