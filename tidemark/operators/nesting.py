"""Unwrap nested envelopes, which occur when a producer republishes messages it consumed from the log.

A layer is a JSON object with an ``action`` and a valid ``time``. A forwarding loop can exceed the JSON parser's
nesting limit, so layers are stripped by text position, which also preserves the body's original text.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    forall,
    get,
    instr,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    try_element_at,
    try_parse_json,
    when,
)

from tidemark.frames import with_columns_evaluated_once
from tidemark.functions import strict_json
from tidemark.functions.json_outline import JsonOutline, outlined
from tidemark.functions.literals import let_binding
from tidemark.functions.times import envelope_time, envelope_time_text
from tidemark.operators import envelopes
from tidemark.operators.records import is_complete
from tidemark.schemas import CLASSES, LOG, MODEL_FIELDS


def unwrap(
    log: DataFrame, *passthrough_cols: str, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Return the outermost and innermost timestamps and the ``body`` of each entry with two or more ``layers``."""
    value = col("msg_value").cast("string")
    # Prefilter to avoid parsing every value: two layers have two timestamps ending in Z", unless the Z is escaped.
    has_two_timestamps = substring_index(value, 'Z"', 2) != value
    candidates_df = envelopes.decode(
        log.filter(has_two_timestamps | value.contains("\\u005"))
    )
    unwrapped = coalesce(_replayed_core(col("msg_value")), outlined("msg_value", _core))
    nested_df = with_columns_evaluated_once(candidates_df, {"_core": unwrapped}).filter(
        col("_core.layers") >= 2
    )
    nested_df = with_columns_evaluated_once(
        nested_df,
        {"_record": envelopes.census_members(strict_json.parse_variant("_core.body"))},
    )
    return envelopes.deduplicate_entries(
        nested_df.withColumns(
            {
                name: envelopes.census_field(col("_record"), name)
                for name in MODEL_FIELDS
            }
        ),
        *passthrough_cols,
        "_core.layers",
        "_core.outer_time",
        "_core.inner_time",
        strict_json.compacted(col("_core.body")).alias("body"),
        is_complete(classes).alias("complete"),
    )


def repair_nested_envelopes(log: DataFrame) -> DataFrame:
    """Return nested entries as log rows with only the innermost envelope, so that they can be scored."""
    value = envelopes.wrap_in_envelope(col("body"), envelope_time_text("inner_time"))
    binary_cols = {
        "msg_key": col("msg_key").cast("binary"),
        "msg_value": value.cast("binary"),
    }
    return (
        unwrap(log, "msg_key", "log_time", "time_type")
        .withColumns(binary_cols)
        .select(LOG.names)
    )


def _replayed_core(value: Column) -> Column:
    """Unwrap a replayed record in ingest-format envelopes, or return null. A regex fast path for :func:`_core`."""
    opening, before_time, closing = map(
        re.escape, (envelopes.OPENING, envelopes.BEFORE_TIME, envelopes.CLOSING)
    )
    suffix_pattern = rf"{before_time}([\d:.TZ-]++){closing}"
    pattern = rf"\A(?:{opening})++({envelopes.replayed_record_pattern()})(?:{suffix_pattern})++\z"

    def build_result_if_valid(body: Column, times: Column) -> Column:
        is_balanced = instr(value, body) - 1 == len(envelopes.OPENING) * size(times)
        result = _unwrap_result(
            size(times), try_element_at(times, lit(-1)), get(times, 0), body
        )
        return when(is_balanced & forall(times, lambda time: time.isNotNull()), result)

    def parse_layers(body: Column) -> Column:
        timestamps = transform(
            regexp_extract_all(value, lit(suffix_pattern)), envelope_time
        )
        return when(
            body != "",
            let_binding(timestamps, lambda times: build_result_if_valid(body, times)),
        )

    return let_binding(regexp_extract(value, pattern, 1), parse_layers)


def _unwrap_result(
    layers: Column, outer_time: Column, inner_time: Column, body: Column
) -> Column:
    time_cols = outer_time.alias("outer_time"), inner_time.alias("inner_time")
    return struct(layers.alias("layers"), *time_cols, body.alias("body"))


def _core(outline: JsonOutline) -> Column:
    """Extract the layer count, timestamps and body of valid JSON in one pass over its members, outermost first."""

    def with_sort_key(member: Column) -> Column:
        # At each depth, sort "time" before "action". The last duplicate key takes precedence, so it sorts first.
        return struct(
            member.depth, member.key == "action", -member.before, member.alias("member")
        )

    def update_state(acc: Column, member: Column) -> Column:
        in_current_layer = (member.depth == acc.layers + 1) & member.before.between(
            acc.before, acc.after
        )
        member_time = envelope_time(
            strict_json.as_text(try_parse_json(outline.first_token(member)))
        )
        layer_time = get(acc.times, 0)
        inner_state = _unwrap_state(
            acc.layers + 1,
            member.before,
            member.after,
            coalesce(acc.outer_time, layer_time),
            layer_time,
        )
        return (
            when(~in_current_layer, acc)
            .when((member.key == "action") & layer_time.isNotNull(), inner_state)
            .when(
                (member.key == "time") & (size(acc.times) == 0),
                acc.withField("times", array(member_time)),
            )
            .otherwise(acc)
        )

    envelope_members = F.filter(
        outline.members(), lambda member: member.key.isin("action", "time")
    )
    null_time = lit(None).cast("timestamp")
    return aggregate(
        sort_array(transform(envelope_members, with_sort_key)).member,
        _unwrap_state(lit(0), lit(-1), size(outline.tokens), null_time, null_time),
        update_state,
        lambda acc: _unwrap_result(
            acc.layers, acc.outer_time, acc.inner_time, outline.text(acc)
        ),
    )


def _unwrap_state(
    layers: Column,
    before: Column,
    after: Column,
    outer_time: Column,
    inner_time: Column,
) -> Column:
    """Build the accumulator for :func:`_core`.

    The remaining JSON lies between the tokens ``before`` and ``after``. ``times`` holds its timestamp once found.
    """
    return struct(
        layers.alias("layers"),
        before.alias("before"),
        after.alias("after"),
        outer_time.alias("outer_time"),
        inner_time.alias("inner_time"),
        array().cast("array<timestamp>").alias("times"),
    )
