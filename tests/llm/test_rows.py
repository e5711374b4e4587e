"""Tests for selecting a subset of documents without shuffling the full corpus."""

from unittest import mock

import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, with_conflicting_columns
from tidemark.frames import create_small_df
from tidemark.llm import rows


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_join_returns_same_rows_with_and_without_broadcast(spark, max_broadcast_rows):
    input_df = documents(
        spark, [(-1, "a"), (1, "b"), (1, "b"), (2, "c"), (3, None), (None, "d")]
    )
    labels_df = create_small_df(
        spark, [(-1, 0), (1, 1), (3, 1), (4, 0), (None, 1)], "doc_id int, quality int"
    )
    with mock.patch.object(rows, "MAX_BROADCAST_ROWS", max_broadcast_rows):
        joined_df = rows.join_selected_documents(
            with_conflicting_columns(input_df, "word", "marks"), labels_df
        )
    assert_rows_equal(
        joined_df.select("doc_id", "text", "quality"),
        [(-1, "a", 0), (1, "b", 1), (1, "b", 1), (3, None, 1)],
    )


@pytest.mark.parametrize(("ids_per_word", "passing_share"), [(5, 0.02), (20, 0.25)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, ids_per_word, passing_share
):
    n_selected = 1000 * ids_per_word
    n_unselected = 100_000
    ids_df = spark.range(-n_selected, n_unselected).toDF("doc_id")
    with mock.patch.object(rows, "_FILTER_WORDS", 1000):
        match_counts = dict(
            rows.bloom_filter_documents(ids_df, ids_df.filter("doc_id < 0"))
            .groupBy(col("doc_id") < 0)
            .count()
            .collect()
        )
    assert (
        match_counts[True] == n_selected
        and match_counts[False] < passing_share * n_unselected
    )
