"""Tests for the text, JSON, timestamp, dataset split and evaluation metric column functions."""

import datetime
import itertools
from collections import Counter

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests import plain, samples
from tests.comparing import (
    apply_column_function,
    assert_binomial_count,
    collect_records,
    collect_sorted_rows,
)
from tidemark.frames import create_small_df
from tidemark.functions import json_outline, metrics, splits, strict_json, text, times


def test_trimming_removes_only_ascii_whitespace(spark):
    inputs = [" \t\n\x0b\f\ra b\r\n", "\xa0a\u2003", "\x00a", "", None]
    assert apply_column_function(spark, text.trimmed, inputs) == [
        "a b",
        "\xa0a\u2003",
        "\x00a",
        "",
        None,
    ]


def test_is_blank_matches_null_or_whitespace(spark):
    assert apply_column_function(
        spark, text.is_blank, [None, "", " \x0b\r\n", "\xa0", " x"]
    ) == [True, True, True, False, False]


def test_html_characters_are_escaped_once(spark):
    inputs = [" <a href='/'>\"&\"</a>\n", "&amp;"]
    expected = [
        "&lt;a href=&#x27;&#x2F;&#x27;&gt;&quot;&amp;&quot;&lt;&#x2F;a&gt;",
        "&amp;amp;",
    ]
    assert apply_column_function(spark, text.sanitized, inputs) == expected


def test_invalid_utf8_bytes_are_replaced(spark):
    # The invalid byte sequences are synthetic.
    inputs = [
        None,
        b"",
        "é😀".encode(),
        b"a\xffb",
        b"\xc3",
        b"\xf0\x9f\x98",
        b"\xc0\xaf",
    ]
    assert apply_column_function(spark, text.decoded, inputs, "binary") == list(
        map(plain.decoded, inputs)
    )


def test_camel_case(spark):
    expected = {
        "page_path": "pagePath",
        "Page_Path": "pagePath",
        "pagePath": "pagePath",
        "__a__b_": "aB",
        "URL_id": "uRLId",
        "marital-status": "marital-status",
        "É_é": "Éé",
        "_": "",
    }
    assert apply_column_function(spark, text.camel_case, expected) == list(
        expected.values()
    )


def test_only_strict_json_is_valid(spark):
    inputs = [
        *samples.VALID_JSON,
        '{"a":1,"a":2}',
        '"\\ud800"',
        None,
        "",
        " ",
        "1\x00",
        *samples.INVALID_JSON,
    ]
    actual = apply_column_function(spark, strict_json.is_valid, inputs)
    assert dict(zip(inputs, actual)) == {
        value: plain.parse_json(value) is not plain.NOT_JSON for value in inputs
    }


def test_json_validation_has_no_depth_or_length_limit(spark):
    valid = samples.BEYOND_PARSER_LIMITS
    invalid = [
        *(f"{value}]" for value in valid),
        "[" * 5000 + "]" * 4999 + "}",
        "0" * 2000,
        f"{valid[0]},{valid[0]}",
    ]
    assert apply_column_function(spark, strict_json.is_valid, valid + invalid) == [
        True
    ] * len(valid) + [False] * len(invalid)


def test_json_outline_accepts_exactly_the_valid_token_sequences(spark):
    tokens = ["[", "]", "{", "}", ",", '"a" :', " 1"]
    inputs = [
        "".join(sequence)
        for length in range(6)
        for sequence in itertools.product(tokens, repeat=length)
    ]
    inputs += [
        *samples.VALID_JSON,
        *samples.INVALID_JSON,
        '{"a":1,2}',
        '[1,"a":2]',
        '[{"a":[1,{}],"b":"]"},[]]',
    ]
    actual = apply_column_function(
        spark,
        lambda col: json_outline.outlined(col, lambda _: lit(1)).isNotNull(),
        inputs,
    )
    assert [
        value
        for value, is_valid in zip(inputs, actual)
        if is_valid != (plain.parse_json(value) is not plain.NOT_JSON)
    ] == []


def test_extracts_keys_from_json_exceeding_parser_limits(spark):
    long_key = "n" * 55_000
    nested_json = samples.BEYOND_PARSER_LIMITS[1]
    inputs = [
        f'{{"{long_key}": null, "b": null, "c": {nested_json}, "\\u0062": 1}}',
        samples.BEYOND_PARSER_LIMITS[0],
    ]
    actual = apply_column_function(spark, strict_json.member_nulls, inputs)
    assert list(map(dict, actual)) == [{long_key: True, "b": False, "c": False}, {}]


def test_json_fields_are_extracted_without_type_coercion(spark):
    inputs = [
        '{"a":40}',
        '{"a":"40"}',
        '{"a":true}',
        '{"a":null}',
        '{"a":[4]}',
        '{"a":1,"a":"x"}',
        "{}",
        "[]",
    ]
    numbers, strings = (
        apply_column_function(
            spark,
            lambda col, convert=convert: convert(
                strict_json.member(strict_json.parse_variant(col), "a")
            ),
            inputs,
        )
        for convert in (strict_json.as_number, strict_json.as_text)
    )
    assert numbers == [40.0, None, None, None, None, None, None, None]
    assert strings == [None, "40", None, None, None, "x", None, None]


def test_json_minification_preserves_string_contents(spark):
    inputs = [' { "a b" : [ 1.50 , "\\" ,\\\\" ] }\n', '"' + '\\" ' * 20_000 + '" ']
    assert apply_column_function(spark, strict_json.compacted, inputs) == [
        '{"a b":[1.50,"\\" ,\\\\"]}',
        inputs[1].rstrip(),
    ]


def test_event_time_requires_valid_timestamp_in_exact_format(spark):
    actual = apply_column_function(
        spark,
        times.envelope_time,
        ["2024-02-29T23:59:59.250Z", samples.TIME + "\n", *samples.INVALID_TIMESTAMPS],
    )
    assert actual[0] == datetime.datetime(2024, 2, 29, 23, 59, 59, 250_000)
    assert not any(actual[1:])


def test_iso_timestamps_allow_up_to_six_fractional_digits(spark):
    inputs = [
        f"2025-03-29T08:00:00{fraction}Z"
        for fraction in ("", ".5", ".000001", ".0000001", ".")
    ]
    micros = [
        ts and ts.microsecond
        for ts in apply_column_function(spark, times.iso_time, inputs)
    ]
    assert micros == [0, 500_000, 1, None, None]


def test_timestamps_are_truncated_to_milliseconds(spark):
    inputs = [
        datetime.datetime(2025, 3, 29, 23, 59, 59, 999_999),
        datetime.datetime(1969, 12, 31, 23, 59, 59, 999_500),
    ]
    expected = ["2025-03-29T23:59:59.999Z", "1969-12-31T23:59:59.999Z"]
    assert (
        apply_column_function(spark, times.envelope_time_text, inputs, "timestamp")
        == expected
    )


def test_split_and_fold_assignments_are_independent(spark):
    id_col = F.col("id")
    assignments = collect_sorted_rows(
        spark.range(30_000).select(
            splits.random_split(id_col), splits.random_fold(id_col, folds=3)
        )
    )
    assert len(set(assignments)) == 9
    for (split_key, _), count in Counter(assignments).items():
        assert_binomial_count(
            count, len(assignments), {1: 0.64, 2: 0.16, 3: 0.20}[split_key] / 3
        )


def test_random_split_depends_on_seed_but_not_on_partitioning(spark):
    def assign_splits(num_partitions: int, seed: int) -> list[tuple]:
        return collect_sorted_rows(
            spark.range(0, 200, 1, num_partitions).select(
                "id", splits.random_split(F.col("id"), seed)
            )
        )

    assert (
        assign_splits(1, seed=1) == assign_splits(7, seed=1) != assign_splits(7, seed=2)
    )


def test_weighted_f1_matches_spark_ml(spark):
    pairs = [(1.0, 1.0)] * 5 + [(0.0, 1.0)] * 2 + [(1.0, 0.0)] * 3 + [(0.0, 0.0)] * 11
    scored_df = create_small_df(spark, pairs, "label double, prediction double")
    counts_df = scored_df.agg(
        *metrics.confusion_counts(scored_df.label == 1, scored_df.prediction == 1)
    )
    f1 = MulticlassClassificationEvaluator(metricName="f1").evaluate(scored_df)
    expected = {
        "total": 21,
        "matched": 16,
        "missed": 5,
        "match_pct": 1600 / 21,
        "f1": f1,
        "test_error": 1 - f1,
    }
    assert collect_records(counts_df.select(metrics.accuracy_summary())) == [
        pytest.approx(expected)
    ]


def test_f1_is_zero_for_class_without_true_positives_and_null_for_empty_input(spark):
    counts_df = create_small_df(
        spark,
        [(0, 0, 1, 1), (0, 0, 0, 4), (0, 0, 0, 0)],
        "tp long, fp long, fn long, tn long",
    )
    assert collect_sorted_rows(counts_df.select(metrics.weighted_f1())) == [
        (None,),
        (pytest.approx(1 / 3),),
        (1.0,),
    ]
