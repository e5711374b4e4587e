"""Jobs that append to the topic table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemark import schemas
from tidemark.operators import topics
from tidemark.sources.segments import AppendTable


def open_topics(spark: SparkSession, location: str) -> AppendTable:
    """Open the topic table. There is no default location."""
    if not location or not location.strip():
        raise ValueError("The location of the topic table is required")
    return AppendTable(spark, location, schemas.TOPICS)


def load(requests_df: DataFrame, location: str) -> DataFrame:
    """Append a topic for each request with a non-null name, without cleaning it, and return the inserted rows."""
    table = open_topics(requests_df.sparkSession, location)
    position = table.position()
    table.append(
        topics.as_new_topics(
            requests_df.filter(col("topic_name").isNotNull()), table.read()
        )
    )
    return table.read(after=position)


def merge(requests_df: DataFrame, location: str, quarantine_dir: str) -> DataFrame:
    """Insert a topic for each cleaned name not already in the table, and return the inserted rows.

    Blank requests are written to ``quarantine_dir``. Both writes are idempotent.
    """
    table = open_topics(requests_df.sparkSession, location)
    position = table.position()
    blank_df = topics.get_blank_requests(requests_df)
    AppendTable(
        requests_df.sparkSession, quarantine_dir, blank_df.schema
    ).append_missing(blank_df, "request_id")
    table.append(
        topics.as_new_topics(
            topics.get_new_topic_requests(requests_df, table.read()), table.read()
        )
    )
    return table.read(after=position)
