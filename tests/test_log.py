"""Tests for batch jobs and reports over the message log."""

import datetime
import itertools
import random

import pytest

from tests import plain, samples
from tests.comparing import assert_quantile, assert_rows_equal, collect_records, run_sql
from tests.samples import envelope, make_log_row, minutes_after_start, make_person
from tidemark.jobs import archive
from tidemark.operators import log_audit
from tidemark.operators.retention import RetentionPolicy, surviving_entries
from tidemark.plans import log
from tidemark.plans.inputs import SCORING_TOPIC
from tidemark.schemas import CATEGORIES

ENTRIES = plain.deduplicate_log_rows(map(plain.opened, samples.LOG))


def test_detects_offset_gaps_across_bitmask_and_block_boundaries(spark):
    rng = random.Random(5)
    boundaries = [0, 64, 2**26, 2**32, 2**46, 2**63 - 100]
    offsets_by_partition = [
        [
            boundary + rng.randrange(-90, 90)
            for boundary in boundaries
            for _ in range(150)
        ],
        list(range(2**26 - 130, 2**26 + 130)),
        [0, 63],
        [2**63 - 1] * 3,
    ]
    rows, expected = [], []
    for partition_no, offsets in enumerate(offsets_by_partition):
        rows += [
            make_log_row(offset, None, partition_no=partition_no) for offset in offsets
        ]
        unique_offsets = sorted(set(offsets))
        gaps = [
            curr - prev - 1
            for prev, curr in itertools.pairwise(unique_offsets)
            if curr - prev > 1
        ]
        counts = (
            len(unique_offsets),
            len(offsets) - len(unique_offsets),
            len(gaps),
            max(gaps, default=0),
        )
        expected.append(
            (
                SCORING_TOPIC,
                partition_no,
                unique_offsets[0],
                unique_offsets[-1],
                *counts,
                samples.START,
            )
        )
    assert_rows_equal(
        log_audit.summarize_partition_offsets(
            samples.make_df(spark, "log_records", rows)
        ),
        expected,
    )


@pytest.mark.parametrize("tables", ["odd_tables", "medium_tables"])
def test_approx_distinct_key_and_value_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = collect_records(run_sql("FROM log_records", data_dir))
    groups = plain.group_by(rows, lambda row: (row["topic"], row["log_time"].date()))
    for actual in collect_records(log.approx_distinct_keys(spark, data_dir)):
        group = groups.pop((actual["topic"], actual["log_day"]))
        assert actual["n"] == len(group)
        for estimate, column in (
            (actual["approx_keys"], "msg_key"),
            (actual["approx_messages"], "msg_value"),
        ):
            assert estimate == pytest.approx(
                len({row[column] for row in group} - {None}), rel=0.05
            )
    assert not groups


@pytest.mark.parametrize("tables", ["odd_tables", "medium_tables"])
def test_approx_event_lag_percentiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    timestamped_rows = [
        row
        for row in map(
            plain.opened, collect_records(run_sql("FROM log_records", data_dir))
        )
        if row["event_time"]
    ]
    groups = plain.group_by(timestamped_rows, lambda row: row["topic"])
    millisecond = datetime.timedelta(milliseconds=1)
    for actual in collect_records(log.approx_event_lag(spark, data_dir)):
        lags = [
            (row["log_time"] - row["event_time"]) // millisecond
            for row in groups.pop(actual["topic"])
        ]
        assert (actual["n"], actual["min_lag_ms"], actual["max_lag_ms"]) == (
            len(lags),
            min(lags),
            max(lags),
        )
        assert actual["over_ten_minutes"] == sum(lag > 600_000 for lag in lags)
        for percentile in (50, 95, 99):
            assert_quantile(actual[f"p{percentile}_ms"], lags, percentile / 100)
    assert not groups


def test_backfill_overwrites_only_requested_days(spark, tmp_path):
    def make_log_df(*days: int):
        rows = [
            make_log_row(offset, envelope("1", minutes_after_start(24 * 60 * day)))
            for offset, day in enumerate(days)
        ]
        return samples.make_df(spark, "log_records", rows)

    day0, day1, day2 = (minutes_after_start(24 * 60 * day).date() for day in range(3))
    archive.backfill_windows(make_log_df(0, 1, 2), str(tmp_path))
    backfilled_df = archive.backfill_windows(
        make_log_df(0, 0, 1, 1), str(tmp_path), days=[day1, day2]
    )
    assert_rows_equal(backfilled_df.select("window_day", "n"), [(day0, 1), (day1, 2)])
    remaining_df = archive.backfill_windows(make_log_df(0), str(tmp_path), days=[day1])
    assert_rows_equal(remaining_df.select("window_day", "n"), [(day0, 1)])


def test_expiry_and_compaction_retain_expected_entries_and_are_idempotent(spark):
    def make_entry(
        offset: int, key: bytes | None, value: str | None, minutes: int, **overrides
    ) -> dict:
        return make_log_row(
            offset,
            value,
            msg_key=key,
            log_time=minutes_after_start(minutes),
            **overrides,
        )

    retained = [
        make_entry(2, b"a", "", -9),
        make_entry(3, None, None, -1),
        make_entry(4, None, "x", -1),
        make_entry(6, b"", None, 0),
    ]
    retained += [
        make_entry(1, b"a", "x", -1, partition_no=1),
        *(make_entry(n, b"a", "x", 0, topic="expiring") for n in (1, 2)),
    ]
    removed = [
        make_entry(1, b"a", "x", 9),
        make_entry(5, b"", "x", 1),
        make_entry(7, b"b", "x", 1),
        make_entry(8, b"b", None, -1),
    ]
    log_df = samples.make_df(
        spark,
        "log_records",
        [*retained, *removed, make_entry(3, None, "x", -1, topic="expiring")] * 2,
    )
    cutoff = minutes_after_start(0).replace(tzinfo=datetime.UTC)
    for _ in range(2):
        log_df = surviving_entries(
            log_df,
            {"expiring": RetentionPolicy.EXPIRE},
            RetentionPolicy.COMPACT,
            cutoff,
        )
        assert_rows_equal(log_df, (row.values() for row in retained))


def test_unwraps_nested_envelopes_in_archive(spark, odd_tables):
    unwrapped_df = log.envelope_unwrap_nested(spark, odd_tables).select(
        "layers", "inner_time", "complete"
    )
    assert_rows_equal(
        unwrapped_df,
        [(2, minutes_after_start(-1), True), (3, minutes_after_start(-2), False)],
    )


def test_envelope_nesting_does_not_change_prediction(spark, odd_tables, deployed):
    rescored_df = log.nested_messages_rescore(
        spark, odd_tables, samples.SMALL_TREE_SETTINGS
    )
    rescored_df = rescored_df.select("event_time", "label", "predicted_label")
    assert_rows_equal(
        rescored_df, [(minutes_after_start(-1), "low", deployed.predict(make_person()))]
    )


def test_model_metrics_per_topic_and_day(spark, odd_tables, deployed):
    topic_names = {topic["topic_id"]: topic["topic_name"] for topic in samples.TOPICS}
    scorable = filter(deployed.preparation.can_score, ENTRIES)
    expected = []
    for (topic, day), rows in plain.group_by(
        scorable, lambda row: (row["topic"], row["event_time"].date())
    ).items():
        pairs = deployed.pairs(rows)
        counts = (
            len(rows),
            sum(label == "high" for label, _ in pairs),
            *plain.confusion_counts(pairs),
        )
        expected.append(
            (
                topic,
                day,
                topic_names.get(topic),
                *counts,
                plain.accuracy(pairs),
                plain.weighted_f1(pairs),
            )
        )
    assert_rows_equal(
        log.log_rescore_daily(spark, odd_tables, samples.SMALL_TREE_SETTINGS), expected
    )


def test_accuracy_per_category_value(spark, odd_tables, deployed):
    scorable = [
        row
        for row in ENTRIES
        if row["topic"] == SCORING_TOPIC and deployed.preparation.can_score(row)
    ]
    expected = []
    for column in CATEGORIES:
        for value in {row[column] for row in scorable}:
            tp, fp, fn, tn = plain.confusion_counts(
                deployed.pairs(row for row in scorable if row[column] == value)
            )
            total = tp + fp + fn + tn
            expected.append(
                (
                    column,
                    value,
                    total,
                    tp + fn,
                    tp + fp,
                    tp + tn,
                    100 * (tp + tn) / total,
                )
            )
    assert_rows_equal(
        log.hits_by_category(spark, odd_tables, samples.SMALL_TREE_SETTINGS), expected
    )


def test_retraining_learns_unseen_categories_from_messages_before_cutoff(
    spark, odd_tables
):
    valid_rows = [
        row
        for row in ENTRIES
        if row["topic"] == SCORING_TOPIC
        and row["event_time"]
        and plain.is_complete(row)
    ]
    cutoff_groups = plain.group_by(
        valid_rows,
        lambda row: row["event_time"] < log.RETRAINING_CUTOFF.replace(tzinfo=None),
    )
    census_rows = plain.get_complete_records(samples.CENSUS)
    original = plain.ReferencePreprocessor(census_rows)
    refitted = plain.ReferencePreprocessor(census_rows + cutoff_groups[True])
    expected = [
        (
            row["partition_no"],
            row["log_offset"],
            row["label"],
            original.knows(row),
            refitted.knows(row),
        )
        for row in cutoff_groups[False]
    ]
    assert {row[3:] for row in expected} == {
        (True, True),
        (False, True),
        (False, False),
    }

    rescored_table = log.retrain_and_rescore(
        spark, odd_tables, samples.SMALL_TREE_SETTINGS
    ).toArrow()
    assert_rows_equal(rescored_table.drop_columns("predicted_label"), expected)
    rows = collect_records(rescored_table)
    assert all(row["known_now"] == (row["predicted_label"] is not None) for row in rows)
    assert (
        plain.accuracy(
            [(row["label"], row["predicted_label"]) for row in rows if row["known_now"]]
        )
        >= 0.8
    )
