"""Build and parse the ``{"action": BODY, "time": "..."}`` envelope that wraps log messages.

All operations work row by row on both batch and streaming DataFrames, and never fail on malformed values.
"""

import functools
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    element_at,
    get,
    is_variant_null,
    length,
    lit,
    regexp_replace,
    split,
    substring,
    when,
)

from tidemark.frames import with_columns_evaluated_once
from tidemark.functions import strict_json
from tidemark.functions.text import decoded, trim_to_null
from tidemark.functions.times import envelope_time, iso_time, lag_ms
from tidemark.operators.records import is_complete
from tidemark.schemas import (
    CLASSES,
    FIELDS,
    LOG_ENTRY,
    MODEL_FIELDS,
    NUMERIC_FIELDS,
    wire_name,
)

# The envelope format written by ingest: a prefix before the body, and a suffix that contains the timestamp.
OPENING = '{"action":'
BEFORE_TIME = ',"time":"'
CLOSING = '"}'
TIME_LENGTH = len("2025-03-27T08:15:00.250Z")
TAIL_LENGTH = len(BEFORE_TIME) + TIME_LENGTH + len(CLOSING)
ENVELOPE_OVERHEAD_LENGTH = len(OPENING) + TAIL_LENGTH

_WORKING_COLUMNS = ("_groups", "_matched", "_other", "_json")


def wrap_in_envelope(body: Column, time_text: Column) -> Column:
    """Wrap a JSON body string in the envelope."""
    return concat(lit(OPENING), body, lit(BEFORE_TIME), time_text, lit(CLOSING))


def decode(log_df: DataFrame) -> DataFrame:
    """Decode the key and value of each log row to strings."""
    return log_df.withColumns(
        {name: decoded(col(name)) for name in ("msg_key", "msg_value")}
    )


def with_event_time(log_df: DataFrame) -> DataFrame:
    """Decode log rows and add ``is_object``, ``event_time`` and ``lag_ms``, the delay from event time to log time."""
    parsed_df = _with_parsed_fields(_parse_envelopes(log_df), fields={})
    return parsed_df.withColumn("lag_ms", lag_ms("log_time", "event_time"))


def with_record(log_df: DataFrame, fields: Sequence[str] = MODEL_FIELDS) -> DataFrame:
    """Decode log rows and add ``is_object``, ``event_time``, ``has_record`` and the given census fields.

    Each field is parsed independently and is null if missing, empty or of the wrong JSON type. Numbers are doubles
    and strings are trimmed.
    """
    captured_fields = [name for name in FIELDS if name in fields]
    df = _parse_envelopes(log_df, captured_fields)
    df = with_columns_evaluated_once(
        df, {"_record": census_members(strict_json.member("_json", "action"))}
    )

    def extract_field(group_idx: int, name: str) -> Column:
        captured_value = get("_groups", group_idx).cast(
            "double" if name in NUMERIC_FIELDS else "string"
        )
        return when(col("_matched"), captured_value).otherwise(
            census_field(col("_record"), name)
        )

    df = df.withColumn("has_record", col("_matched") | col("_record").isNotNull())
    return _with_parsed_fields(
        df,
        {
            name: extract_field(group_idx, name)
            for group_idx, name in enumerate(captured_fields)
        },
    ).drop("_record")


def with_raw_time(log_df: DataFrame) -> DataFrame:
    """Decode log rows and add ``time_text``, the value's ``time`` of any JSON type, and its ``parsed_time``."""
    df = _parse_envelopes(log_df)
    time = strict_json.member("_json", "time")
    time_json = when(
        time.isNotNull() & ~is_variant_null(time),
        strict_json.extract_member_json(col("_other"), "time"),
    )
    df = with_columns_evaluated_once(
        df, {"time_text": coalesce(_extract_time_text(), time_json)}
    )
    return df.withColumn("parsed_time", iso_time(col("time_text"))).drop(
        *_WORKING_COLUMNS
    )


def deduplicate_entries(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate redelivered messages, returning the given columns once per log entry.

    Redeliveries are identical in every column, so only the selected columns are shuffled, after map-side deduplication.
    """
    return df.select(*LOG_ENTRY, *columns).distinct()


def get_complete_entries(
    log_df: DataFrame, *columns: Column | str, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Return the given columns once per log entry that has an event time and a complete record."""
    return deduplicate_entries(
        with_record(log_df).filter(
            col("event_time").isNotNull() & is_complete(classes)
        ),
        *columns,
    )


def flatten(log_df: DataFrame) -> DataFrame:
    """Return the event time and typed census columns of each log entry whose action is a JSON object."""
    age = col("age").try_cast("int")
    records_df = (
        with_record(log_df, FIELDS)
        .filter("has_record")
        .withColumn("age", when(age == col("age"), age))
    )
    return deduplicate_entries(records_df, "event_time", *FIELDS)


def extract_bodies(log_df: DataFrame) -> DataFrame:
    """Return the decoded rows that exactly match the ingest format, with the raw ``body`` and ``event_time``."""
    value = col("msg_value")
    df = with_columns_evaluated_once(decode(log_df), {"msg_value": value}).filter(
        value.startswith(OPENING) & value.endswith(CLOSING)
    )
    # The prefix and suffix are ASCII, so slicing bytes is safe and avoids counting characters.
    value_bytes = value.cast("binary")
    tail = substring(value_bytes, -TAIL_LENGTH, TAIL_LENGTH).cast("string")
    time_text = when(
        tail.startswith(BEFORE_TIME), substring(tail, len(BEFORE_TIME) + 1, TIME_LENGTH)
    )
    body = substring(
        value_bytes, len(OPENING) + 1, length(value_bytes) - ENVELOPE_OVERHEAD_LENGTH
    ).cast("string")
    df = with_columns_evaluated_once(df, {"body": body, "event_time": time_text})
    validation_columns = {
        "event_time": envelope_time(col("event_time")),
        "_is_json": strict_json.is_valid(col("body")),
    }
    return (
        with_columns_evaluated_once(df, validation_columns)
        .filter(col("event_time").isNotNull() & col("_is_json"))
        .drop("_is_json")
    )


def census_members(body: Column) -> Column:
    """Extract the members of a variant whose names match census fields; null if it is not a JSON object."""
    return strict_json.extract_members(body, map(wire_name, FIELDS))


def census_field(members: Column, name: str) -> Column:
    """Extract one field from :func:`census_members`; null if it is blank or of the wrong JSON type."""
    value = members[wire_name(name)]
    return (
        strict_json.as_number(value)
        if name in NUMERIC_FIELDS
        else trim_to_null(strict_json.as_text(value))
    )


def _parse_envelopes(
    log_df: DataFrame, captured_fields: Sequence[str] = ()
) -> DataFrame:
    """Decode log rows and parse each value with a regex fast path, falling back to the JSON parser.

    Most values have the exact format written by replay and ingest, and are ``_matched`` by the regex. ``_groups`` then
    holds the captured field strings, followed by the timestamp. Only the ``_other`` values are parsed into ``_json``.
    """
    body_pattern = replayed_record_pattern(captured_fields)
    pattern = rf"{re.escape(OPENING)}{body_pattern}{re.escape(BEFORE_TIME)}([\d:.TZ-]++){re.escape(CLOSING)}\z"
    # No group contains a quote, so one replacement can emit them all, quote-delimited. Non-matches yield empty groups.
    replacement = '"'.join(f"${i + 1}" for i in range(len(captured_fields) + 1))
    groups = split(
        regexp_replace("msg_value", rf"\A(?:{pattern}|(?s:.*+))", replacement), '"'
    )
    df = with_columns_evaluated_once(decode(log_df), {"_groups": groups})
    is_match = coalesce(element_at("_groups", -1) != "", lit(False))
    df = with_columns_evaluated_once(
        df, {"_matched": is_match, "_other": when(~is_match, col("msg_value"))}
    )
    df = with_columns_evaluated_once(
        df, {"_json": strict_json.parse_within_limits("_other")}
    )
    return with_columns_evaluated_once(
        df, {"_json": coalesce("_json", _abridged_fallback_expr())}
    )


@functools.cache
def _abridged_fallback_expr() -> Column:
    """Build the shallow-parse fallback expression, which is cached because it is large."""
    return strict_json.parse_shallow("_other", keeping="action")


def _extract_time_text() -> Column:
    parsed_time = strict_json.as_text(strict_json.member("_json", "time"))
    return when(col("_matched"), element_at("_groups", -1)).otherwise(parsed_time)


def _with_parsed_fields(df: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    """Replace the temporary columns of :func:`_parse_envelopes` with ``is_object``, ``event_time`` and ``fields``."""
    is_object = col("_matched") | col("_json").isNotNull() & col("_other").rlike(
        r"\A\s*\{"
    )
    df = with_columns_evaluated_once(
        df, {"is_object": is_object, "event_time": _extract_time_text(), **fields}
    )
    return with_columns_evaluated_once(
        df, {"event_time": envelope_time(col("event_time"))}
    ).drop(*_WORKING_COLUMNS)


def replayed_record_pattern(captured_fields: Sequence[str] = ()) -> str:
    """Build a regex for a record as serialized by replay, with a capture group for each of ``captured_fields``.

    It requires all 15 fields in their standard order, with no escapes, no exponents and no trailing spaces in strings.
    """

    def build_member_pattern(name: str) -> str:
        group_start = "(" if name in captured_fields else "(?:"
        number_pattern = rf"{group_start}-?+(?:0|[1-9]\d*+)(?:\.\d++)?+)"
        string_pattern = rf'" *+{group_start}[^"\\\x00-\x1f]++)(?<! )"'
        return f'"{wire_name(name)}":{number_pattern if name in NUMERIC_FIELDS else string_pattern}'

    return r"\{" + ",".join(map(build_member_pattern, FIELDS)) + r"\}"
