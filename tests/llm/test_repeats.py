"""Tests for substring deduplication against a brute-force count of every sliding window."""

import itertools
import random
from collections import Counter

import pytest

from tests.comparing import assert_rows_equal, get_physical_plan, collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tidemark.llm.repeats import MatchLengths, remove_repeats


def _assert_matches_brute_force(
    spark, rows: list[tuple], lengths: MatchLengths
) -> None:
    def get_windows(words: list[str]) -> list[tuple]:
        return [
            tuple(words[start : start + lengths.window])
            for start in range(len(words) - lengths.window + 1)
        ]

    window_counts = Counter(
        window for _, text in rows for window in get_windows(split_words(text))
    )
    expected = Counter()
    for doc_id, text in rows:
        words = split_words(text)
        repeat_starts = [
            start
            for start, window in enumerate(get_windows(words))
            if window_counts[window] > 1
        ]
        removed_indices = frozenset(
            start + offset
            for start in repeat_starts
            for offset in range(lengths.window)
        )
        remaining_words = tuple(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        expected[
            doc_id, len(words), len(removed_indices), removed_indices, remaining_words
        ] += 1

    actual = Counter()
    for row in collect_records(
        remove_repeats(
            with_conflicting_columns(documents(spark, rows), "findings", "run"), lengths
        )
    ):
        n_words, n_removed, spans = row["findings"].values()
        assert row["run"] == "extra" and all(
            left["end"] < right["start"] for left, right in itertools.pairwise(spans)
        )
        removed_indices = frozenset(
            index for span in spans for index in range(span["start"], span["end"])
        )
        actual[
            row["doc_id"],
            n_words,
            n_removed,
            removed_indices,
            tuple(split_words(row["text"])),
        ] += 1
    assert actual == expected
    assert sum(0 < n_removed < n_words for _, n_words, n_removed, *_ in expected) > 10


def test_matches_brute_force_near_length_threshold_and_on_edge_cases(spark):
    rng = random.Random(1)
    source_words = split_words(prose(rng, 3000))
    shared_passage = prose(rng, 50)
    excerpts = [
        " ".join(source_words[100 * i :][:length])
        for i, length in enumerate(range(25, 50))
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(source_words),
        f"{prose(rng, 60_000)} {shared_passage}",
    ]
    texts += [
        f"{prose(rng, rng.randrange(30))}\n{excerpt}\t{prose(rng, rng.randrange(30))}"
        for excerpt in excerpts
    ]
    texts += [
        f"{prose(rng, offset)} {shared_passage} {prose(rng, 30 - offset)}"
        for offset in range(31)
    ]
    texts += [
        "la " * 35,
        "lu " * 36,
        "x " + "to and fro " * 40 + "y",
        f"{prose(rng, 40)} again " * 2,
        shared_passage.upper(),
    ]
    rows = [*enumerate(texts), *[(1000, prose(rng, 60))] * 2, (1000, prose(rng, 60))]
    _assert_matches_brute_force(
        spark,
        [*rows, (None, prose(rng, 60)), (None, f"{shared_passage} more")],
        MatchLengths(),
    )


@pytest.mark.parametrize("lengths", [MatchLengths(14, 4), MatchLengths(14, 14)])
def test_handles_anchor_collisions_with_two_word_vocabulary(spark, lengths):
    rng = random.Random(2)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(120))))
        for doc_id in range(60)
    ]
    _assert_matches_brute_force(spark, rows, lengths)


def test_preserves_whitespace_in_remaining_text(spark):
    texts = [
        " A\tfirst line\nx y z\nlast  line\n",
        "only\n\nx  y z ",
        "x y z",
        " untouched \n",
        None,
    ]
    expected = [" A\tfirst line\nlast  line\n", "only", "", " untouched \n", None]
    deduped_df = remove_repeats(documents(spark, enumerate(texts)), MatchLengths(3, 2))
    assert_rows_equal(deduped_df.select("doc_id", "text"), enumerate(expected))


def test_heavily_duplicated_row_uses_skew_join_and_reuses_exchange(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "1k")
    skewed_df = session.range(0, 20_000, 1, 8).selectExpr(
        "least(id, 5) AS doc_id", "'a b c ' || least(id, 5) AS text"
    )
    deduped_df = remove_repeats(skewed_df, MatchLengths(4, 1))
    assert Counter(row.findings.n_removed for row in deduped_df.collect()) == {
        0: 5,
        4: 19_995,
    }
    assert "skew=true" in get_physical_plan(
        deduped_df
    ) and "ReusedExchange" in get_physical_plan(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_rejects_anchor_longer_than_window():
    with pytest.raises(ValueError, match="anchor <= window"):
        MatchLengths(window=5, anchor=6)
