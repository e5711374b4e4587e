"""Validate, clean and timestamp posted messages, and convert census records to posts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    date_trunc,
    get,
    lit,
    pmod,
    size,
    split,
    struct,
    to_date,
    to_json,
    when,
)

from tidemark.frames import with_columns_evaluated_once
from tidemark.functions import strict_json
from tidemark.functions.text import is_blank, sanitized, trim_to_null
from tidemark.functions.times import envelope_time_text
from tidemark.operators.envelopes import wrap_in_envelope
from tidemark.operators.numbering import new_id
from tidemark.operators.topics import with_topic_name
from tidemark.schemas import FIELDS, wire_name

# Error message returned to the sender for each blank field, in reporting order.
REQUIRED_FIELD_ERRORS = {
    "topic": "Topic required",
    "msg_key": "Message key required",
    "message": "Message name required",
}
INVALID_JSON = "Invalid JSON"

LOG_PARTITIONS = 8
TIMESTAMP_TYPE_CREATE_TIME = 0


def with_validation_errors(posts_df: DataFrame) -> DataFrame:
    """Add an ``errors`` array, which is empty for valid posts.

    Each blank required field gets an error. Invalid JSON is reported only if no field is blank.
    """
    blank_errors = [
        when(is_blank(name), error) for name, error in REQUIRED_FIELD_ERRORS.items()
    ]
    validation_cols = {
        "_blank": concat_ws("\n", *blank_errors),
        "_is_json": strict_json.is_valid("message"),
    }
    errors = (
        when(col("_blank") != "", split("_blank", "\n"))
        .when(~col("_is_json"), array(lit(INVALID_JSON)))
        .otherwise(array())
    )
    return with_columns_evaluated_once(posts_df, validation_cols).select(
        *posts_df.columns, errors.alias("errors")
    )


def validate_and_clean(posts_df: DataFrame) -> DataFrame:
    """Add ``errors`` and, for valid posts, HTML-sanitize the topic and key and compact the JSON message."""
    cleaned_cols = {
        "topic": sanitized("topic"),
        "msg_key": sanitized("msg_key"),
        "message": strict_json.compacted(col("message")),
    }
    return with_validation_errors(posts_df).withColumns(
        {
            name: when(size("errors") == 0, expr).otherwise(col(name))
            for name, expr in cleaned_cols.items()
        }
    )


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the posts that failed validation, with their original values."""
    return validated_df.filter(size("errors") > 0)


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the posts that passed validation, without the ``errors`` column."""
    return validated_df.filter(size("errors") == 0).drop("errors")


def as_log_records(
    accepted_df: DataFrame, num_partitions: int = LOG_PARTITIONS
) -> DataFrame:
    """Convert posts to log records, wrapping each message in an envelope timestamped with ``received_at``.

    Records are hash partitioned by key and use the post id as their offset.
    """
    return accepted_df.select(
        col("msg_key").cast("binary"),
        wrap_in_envelope(col("message"), envelope_time_text("received_at"))
        .cast("binary")
        .alias("msg_value"),
        "topic",
        pmod(F.hash("msg_key"), lit(num_partitions)).alias("partition_no"),
        col("post_id").alias("log_offset"),
        col("received_at").alias("log_time"),
        lit(TIMESTAMP_TYPE_CREATE_TIME).alias("time_type"),
    )


def as_stored_messages(accepted_df: DataFrame, id_prefix: str) -> DataFrame:
    """Convert posts to message store rows without envelopes, generating ids with the given prefix."""
    return accepted_df.select(
        new_id(id_prefix, col("post_id")).alias("message_id"),
        "topic",
        "msg_key",
        "message",
        "post_id",
        date_trunc("millisecond", "received_at").alias("sent_at"),
    )


def from_records(
    records_df: DataFrame, topic: str, key: str, *passthrough_cols: Column | str
) -> DataFrame:
    """Serialize census records as keyed JSON messages with all 15 fields, including nulls."""
    body = struct(*(col(name).alias(wire_name(name)) for name in FIELDS))
    message = to_json(body, {"ignoreNullFields": "false"})
    return records_df.select(
        *passthrough_cols,
        lit(topic).alias("topic"),
        lit(key).alias("msg_key"),
        message.alias("message")
    )


def count_daily_outcomes(posts_df: DataFrame, topics_df: DataFrame) -> DataFrame:
    """Count accepted, missing-field and invalid-JSON posts per day and trimmed topic."""
    first_error = get("errors", 0)
    outcomes_df = (
        with_validation_errors(posts_df)
        .groupBy(
            to_date("received_at").alias("post_day"),
            trim_to_null("topic").alias("topic"),
        )
        .agg(
            count("*").alias("posts"),
            count_if(first_error.isNull()).alias("accepted"),
            count_if(first_error != INVALID_JSON).alias("missing_field"),
            count_if(first_error == INVALID_JSON).alias("invalid_json"),
        )
    )
    return with_topic_name(outcomes_df, topics_df).select(
        "post_day", "topic", "topic_name", *outcomes_df.columns[2:]
    )
