"""Tests for streaming queries with no SQL equivalent, checked against a pure-Python reference on edge-case tables."""

import datetime

import pytest

from tests import plain, samples
from tests.comparing import (
    assert_rows_equal,
    collect_records,
    collect_sorted_rows,
    run_sql,
)
from tidemark.plans import census_sql, streams
from tidemark.plans.inputs import SCORING_TOPIC

ROWS = [row for row in map(plain.opened, samples.LOG) if row["topic"] == SCORING_TOPIC]
TEN_MINUTES = datetime.timedelta(minutes=10)


def _expected_window_sums(
    model: plain.ReferenceModel, rows: list[dict]
) -> dict[tuple, tuple]:
    rows_by_window = plain.group_by(
        filter(model.preparation.can_score, rows), plain.window_of
    )
    return {
        window: model.sums(window_rows)
        for window, window_rows in rows_by_window.items()
    }


def test_sums_per_key_and_window(spark, odd_tables, deployed):
    expected = [
        (*window, *sums)
        for window, sums in _expected_window_sums(deployed, ROWS).items()
    ]
    assert_rows_equal(
        streams.stream_score_windows(spark, odd_tables, samples.SMALL_TREE_SETTINGS),
        expected,
    )


def test_one_prediction_per_log_entry(spark, odd_tables, deployed):
    expected = []
    for row in filter(deployed.preparation.can_score, plain.deduplicate_log_rows(ROWS)):
        predicted = deployed.predict(row)
        input_values = [
            row[name]
            for name in ("partition_no", "log_offset", "msg_key", "event_time", "label")
        ]
        expected.append(
            (
                *input_values,
                float(predicted == "high"),
                predicted,
                float(predicted == row["label"]),
            )
        )
    assert_rows_equal(
        streams.stream_score_records(spark, odd_tables, samples.SMALL_TREE_SETTINGS),
        expected,
    )


def test_service_counts_all_rows_published_after_subscribing(
    spark, odd_tables, deployed
):
    actual = collect_sorted_rows(
        streams.stream_score_live_broker(spark, odd_tables, samples.SMALL_TREE_SETTINGS)
    )
    assert {row[:3]: row[3:6] for row in actual} == _expected_window_sums(
        deployed, ROWS
    )


def test_model_refresh_preserves_window_sums(spark, odd_tables, deployed):
    rows = collect_sorted_rows(
        streams.stream_model_refresh(spark, odd_tables, samples.SMALL_TREE_SETTINGS)
    )
    old_model_sums = _expected_window_sums(deployed, ROWS)
    assert {row[6:] for row in rows} == {(1, 1), (1, 2), (2, 2)}
    assert all(row[3:6] == old_model_sums[row[:3]] for row in rows if row[6:] == (1, 1))
    counts = {row[:3]: row[5] for row in rows}
    assert all(counts[window] >= n for window, (_, _, n) in old_model_sums.items())
    # The refitted preprocessor accepts categories that the old one rejected as unseen.
    assert sum(counts.values()) > sum(n for _, _, n in old_model_sums.values())


def test_deduplicates_within_ten_minutes_without_losing_messages(spark, odd_tables):
    rows_by_message = plain.group_by(
        map(plain.opened, samples.LOG),
        lambda row: (row["topic"], row["msg_key"], row["msg_value"]),
    )
    for *message, emitted_count in collect_sorted_rows(
        streams.stream_distinct_bounded(spark, odd_tables)
    ):
        log_times = {row["log_time"] for row in rows_by_message.pop(tuple(message))}
        assert (
            1
            <= emitted_count
            <= (1 if max(log_times) - min(log_times) < TEN_MINUTES else len(log_times))
        )
    assert not rows_by_message


@pytest.mark.parametrize("tables", ["odd_tables", "small_tables"])
def test_closed_windows_include_all_on_time_rows(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    parsed_rows = map(
        plain.opened,
        collect_records(run_sql("FROM log_records ORDER BY log_time", data_dir)),
    )
    timestamped_rows = [
        row
        for row in parsed_rows
        if row["topic"] == SCORING_TOPIC and row["event_time"]
    ]
    max_event_time = datetime.datetime.min
    max_event_time_at = {}
    for row in timestamped_rows:
        max_event_time = max_event_time_at[row["log_time"]] = max(
            max_event_time, row["event_time"]
        )

    output_rows = collect_sorted_rows(streams.stream_windows_closed(spark, data_dir))
    counts = {row[:3]: row[3] for row in output_rows}
    assert len(counts) == len(output_rows) > 0
    for window, rows in plain.group_by(timestamped_rows, plain.window_of).items():
        if window[2] <= max_event_time - TEN_MINUTES:
            on_time_count = sum(
                max_event_time_at[row["log_time"]] - row["event_time"] < TEN_MINUTES
                for row in rows
            )
            assert on_time_count <= counts.pop(window, 0) <= len(rows)
    assert not counts


@pytest.mark.parametrize("size", [0, 4, len(samples.LOG)])
def test_lifecycle_events_count_all_input_rows(spark, tmp_path, size):
    data_dir = samples.write_tables(tmp_path, {"log_records": samples.LOG[:size]})
    expected = [
        ("started", 2, 0, 0),
        ("progress", min(size, 4), size, 0),
        ("terminated", 2, 0, 0),
    ]
    assert_rows_equal(streams.stream_lifecycle_events(spark, data_dir), expected)


def test_replay_to_window_hits_end_to_end(spark, odd_tables, deployed):
    start = streams.REPLAY_START.replace(tzinfo=None)
    messages = [
        line
        | {
            "msg_key": "census",
            "event_time": start + datetime.timedelta(seconds=line["line_no"]),
        }
        for line in collect_records(run_sql(census_sql.WELL_FORMED_LINES, odd_tables))
    ]
    expected = []
    for window, published in plain.group_by(messages, plain.window_of).items():
        sum_inferred, sum_matched, n = deployed.sums(
            list(filter(deployed.preparation.can_score, published))
        )
        expected.append(
            (*window, len(published), n, len(published) - n, sum_inferred, sum_matched)
        )
    assert_rows_equal(
        streams.replay_to_window_hits(spark, odd_tables, samples.SMALL_TREE_SETTINGS),
        expected,
    )
