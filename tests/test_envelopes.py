"""Test parsing of valid and malformed envelopes against a reference JSON parser."""

import json
import random
import re
from unittest import mock

from pyspark.sql.functions import lit

from tests import plain, samples
from tests.comparing import assert_rows_equal, collect_records, collect_sorted_rows
from tests.samples import (
    TIME,
    to_json_body,
    envelope,
    make_log_row,
    minutes_after_start,
    make_person,
)
from tidemark.operators import envelopes, nesting
from tidemark.plans.inputs import load_or_train_model
from tidemark.schemas import FIELDS

VALID_BODY = to_json_body(make_person())

# Synthetic edge cases: duplicate JSON keys, escape sequences and invalid UTF-8.
TRICKY_VALUES = [
    f'{{"action":1,"time":"x","action":{VALID_BODY},"time":"{TIME}"}}',
    f'{{"action":{VALID_BODY},"time":"{TIME}","time":null}}',
    envelope(VALID_BODY[:-1] + ',"age":50}'),
    envelope(VALID_BODY.replace("40.0", "1e999")),
    envelope(VALID_BODY).replace("action", "\\u0061ction").replace('Z"', '\\u005a"'),
    envelope(VALID_BODY).encode().replace(b"Clerk", b"Cl\xffrk"),
    b"\xff" + envelope(VALID_BODY).encode(),
]


def _make_log(spark, values):
    rows = [make_log_row(offset, value) for offset, value in enumerate(values)]
    return rows, samples.make_df(spark, "log_records", rows).repartition(2)


def _mutate_text(text: str, count: int) -> list[str]:
    """Return copies of the text with one or two characters randomly inserted, replaced or deleted."""
    rng, variants = random.Random(3), []
    for _ in range(count):
        variant = text
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(variant) + 1)
            variant = (
                variant[:pos]
                + rng.choice(["", *' \t\x0b"\\,:{}[]0-.eé'])
                + variant[pos + rng.randint(0, 1) :]
            )
        variants.append(variant)
    return variants


def test_parsed_records_and_event_times_match_reference(spark):
    rows, log_df = _make_log(
        spark,
        [
            *samples.EDGE_CASE_VALUES,
            *TRICKY_VALUES,
            *_mutate_text(envelope(VALID_BODY), 4000),
        ],
    )
    columns = [
        "log_offset",
        "msg_value",
        "is_object",
        "has_record",
        "event_time",
        *FIELDS,
    ]
    expected = [[row[name] for name in columns] for row in map(plain.opened, rows)]
    assert_rows_equal(envelopes.with_record(log_df, FIELDS).select(columns), expected)


def test_extract_bodies_requires_exact_ingest_format(spark):
    rows, log_df = _make_log(
        spark,
        [
            *samples.EDGE_CASE_VALUES,
            *TRICKY_VALUES,
            *_mutate_text(envelope('{"é":[1]}'), 1500),
        ],
    )
    expected = []
    for row in rows:
        value = plain.decoded(row["msg_value"]) or ""
        body = value[10:-35]
        event_time = plain.parse_timestamp({"time": value[-26:-2]})
        if (
            event_time
            and value == envelope(body, value[-26:-2])
            and plain.parse_json(body) is not plain.NOT_JSON
        ):
            expected.append((row["log_offset"], body, event_time))
    assert_rows_equal(
        envelopes.extract_bodies(log_df).select("log_offset", "body", "event_time"),
        expected,
    )


def test_unwraps_nested_envelopes_regardless_of_json_formatting(spark):
    two_layers = envelope(envelope(VALID_BODY, minutes_after_start(-1)))
    variants = [
        json.dumps(json.loads(envelope(two_layers, minutes_after_start(1))), indent=1),
        envelope(
            f'{{"time":"{TIME}","more":1,"action":{two_layers}}}',
            minutes_after_start(2),
        ),
        envelope(
            envelope(envelope(two_layers, "never"), minutes_after_start(1)),
            minutes_after_start(2),
        ),
        envelope(envelope("null")),
        envelope(envelope("\x0b1")),
        two_layers.replace('Z"', '\\u005a"'),
        f"\x0c{two_layers}\n",
    ]
    rows, log_df = _make_log(
        spark,
        [
            *samples.EDGE_CASE_VALUES,
            *variants,
            *_mutate_text(envelope(envelope(envelope("[1]"))), 1500),
        ],
    )
    expected = {}
    for row in rows:
        value = plain.parse_json(plain.decoded(row["msg_value"]))
        timestamps = []
        while plain.parse_timestamp(value) and "action" in value:
            timestamps.append(plain.parse_timestamp(value))
            value = value["action"]
        if len(timestamps) > 1:
            is_complete = plain.is_complete(plain.parse_record(value))
            expected[row["log_offset"]] = (
                len(timestamps),
                timestamps[0],
                timestamps[-1],
                value,
                is_complete,
            )

    actual = collect_records(nesting.unwrap(log_df.union(log_df)))
    assert len(actual) == len(expected)
    for row in actual:
        unwrapped = (
            row["layers"],
            row["outer_time"],
            row["inner_time"],
            json.loads(row["body"]),
            row["complete"],
        )
        assert unwrapped == expected[row["log_offset"]]


def test_replayed_record_fast_path_skips_tokenization_and_matches_fallback(spark):
    three_layers = envelope(
        envelope(envelope(VALID_BODY, minutes_after_start(0)), minutes_after_start(1)),
        minutes_after_start(2),
    )
    with mock.patch.object(nesting, "outlined", return_value=lit(None)):
        unwrapped_df = nesting.unwrap(_make_log(spark, [three_layers])[1])
    assert_rows_equal(
        unwrapped_df.select("layers", "outer_time", "inner_time", "body"),
        [(3, minutes_after_start(2), minutes_after_start(0), VALID_BODY)],
    )

    # Synthetic edge cases: unbalanced envelopes, an invalid date and random mutations.
    unbalanced = [
        envelopes.OPENING + three_layers,
        three_layers.removeprefix(envelopes.OPENING),
    ]
    invalid_date = envelope(
        envelope(envelope(three_layers, "2025-02-30T08:15:00.250Z"))
    )
    _, log_df = _make_log(
        spark,
        [three_layers, *unbalanced, invalid_date, *_mutate_text(three_layers, 1000)],
    )
    with mock.patch.object(nesting, "_replayed_core", return_value=lit(None)):
        fallback_rows = collect_sorted_rows(nesting.unwrap(log_df))
    assert_rows_equal(nesting.unwrap(log_df), fallback_rows)


def test_unwraps_thousands_of_layers_from_forwarding_loop(spark):
    value = VALID_BODY
    for layer in range(3000):
        value = envelope(value, minutes_after_start(layer))
    unwrapped_df = nesting.unwrap(_make_log(spark, [value])[1]).select(
        "layers", "outer_time", "inner_time", "complete"
    )
    assert_rows_equal(
        unwrapped_df, [(3000, minutes_after_start(2999), minutes_after_start(0), True)]
    )


def test_unwraps_deep_nesting_with_whitespace_and_preserves_numeric_literals(spark):
    value = body = f"[1e999,{'4' * 42}]"
    for _ in range(1100):
        value = f'{{ "action": {value}, "time": "{TIME}" }}\n'
    duplicate_keys = f'{{"time":1,"action":{envelope("1")},"action":{envelope("2")},"time":"{TIME}"}}'
    _, log_df = _make_log(spark, [value, duplicate_keys])
    assert_rows_equal(
        nesting.unwrap(log_df).select("layers", "body"), [(1100, body), (2, "2")]
    )


def test_raw_time_preserves_non_string_json_literals(spark):
    raw_times = [
        "1743063300.123456789",
        "1e999",
        '{"b":[1.50],"a":"\\u00e9 "}',
        samples.BEYOND_PARSER_LIMITS[0],
    ]
    _, log_df = _make_log(
        spark,
        [f'{{"time": 0, "time" : {time.replace(":", ": ")} }}' for time in raw_times],
    )
    assert_rows_equal(
        envelopes.with_raw_time(log_df).select("log_offset", "time_text"),
        enumerate(raw_times),
    )
