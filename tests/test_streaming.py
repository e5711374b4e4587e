"""Tests for streaming job behavior across micro-batches and restarts."""

import datetime
import logging
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, count, lit, sha2, spark_partition_id

from tests import plain, samples
from tests.comparing import assert_rows_equal, collect_records
from tests.samples import (
    to_json_body,
    envelope,
    make_log_row,
    minutes_after_start,
    make_person,
)
from tidemark.jobs import training
from tidemark.operators import envelopes
from tidemark.operators.windows import aggregate_by_window
from tidemark.plans.inputs import read_complete_census, load_or_train_model
from tidemark.sources.log import EARLIEST, FolderLog
from tidemark.streaming import distinct, lifecycle, scoring, windows
from tidemark.streaming.job import StreamJob, append_job, run, running
from tidemark.streaming.replay import Replay


class StreamingLogHarness:
    """A folder-backed log that tests publish to, with a subscription for a single job."""

    def __init__(self, spark, folder):
        self.log = FolderLog(spark, f"{folder}/log")
        self.job_folder = f"{folder}/job"
        self.records = self.log.subscribe(None, self.job_folder, EARLIEST)
        self._commits = folder / "job/checkpoint/commits"

    def publish(self, *rows: dict) -> None:
        self.log.append(
            samples.make_df(self.log.spark, "log_records", rows).coalesce(1)
        )

    def feed(self, job: StreamJob, *batches: list[dict]) -> int:
        """Run the job over the batches and return the final number of state store rows."""
        with running(job):
            job.catch_up()
            for rows in batches:
                self.publish(*rows)
                job.catch_up()
            return sum(
                state.numRowsTotal for state in job.query.lastProgress.stateOperators
            )

    def lose_commit(self, batch_id: int) -> None:
        """Delete a checkpoint commit to simulate a crash after the batch was written but before it was committed."""
        for name in (str(batch_id), f".{batch_id}.crc"):
            (self._commits / name).unlink()


@pytest.fixture
def live(spark, tmp_path) -> StreamingLogHarness:
    return StreamingLogHarness(spark, tmp_path)


def _make_log_rows_at(*minutes: float) -> list[dict]:
    return [
        make_log_row(offset, envelope("1", minutes_after_start(minute)))
        for offset, minute in enumerate(minutes)
    ]


def _make_counting_job(harness: StreamingLogHarness) -> StreamJob:
    counts_df = aggregate_by_window(
        envelopes.with_event_time(harness.records), ["msg_key"], count("*").alias("n")
    )
    return windows.running_totals_job(counts_df, "counts", harness.job_folder)


def test_late_rows_update_old_windows_and_batch_retry_is_idempotent(spark, live):
    live.feed(
        _make_counting_job(live),
        _make_log_rows_at(0, 4, 3000),
        _make_log_rows_at(3.99, 3000),
    )
    live.lose_commit(1)
    live.feed(_make_counting_job(live), _make_log_rows_at(0))
    window_counts = [
        (row["window_start"], row["n"])
        for row in collect_records(spark.table("counts"))
    ]
    assert window_counts == [
        (minutes_after_start(3000), 2),
        (minutes_after_start(4), 1),
        (minutes_after_start(0), 3),
    ]


def test_latest_windows_are_logged_after_each_non_empty_batch(live, caplog):
    with caplog.at_level(logging.INFO, "tidemark"):
        live.feed(
            _make_counting_job(live),
            _make_log_rows_at(*range(0, 160, 4)),
            [],
            _make_log_rows_at(40, 0),
        )
    reports = [
        message.splitlines()[2:]
        for message in caplog.messages
        if message.startswith("Newest windows")
    ]
    assert [len(report) for report in reports] == [30, 30]
    last_rows = [report[-1].split() for report in reports]
    assert [(cells[2], cells[-1]) for cells in last_rows] == [
        ("08:40:00", "1"),
        ("08:40:00", "2"),
    ]


def test_closed_window_is_emitted_once_and_evicted_from_state(live):
    job = windows.closed_windows_job(live.records, live.job_folder)
    live.feed(job, _make_log_rows_at(0, 13.99))
    assert job.result().isEmpty()
    open_windows = live.feed(job, _make_log_rows_at(3, 14), _make_log_rows_at(2))
    assert_rows_equal(
        job.result(), [("census", minutes_after_start(0), minutes_after_start(4), 2)]
    )
    assert open_windows == 1


def test_deduplication_state_survives_restart_and_expires_after_ten_minutes(live):
    def make_row(minute: float, value: str) -> dict:
        return make_log_row(int(minute), value, log_time=minutes_after_start(minute))

    job = distinct.distinct_messages_job(live.records, live.job_folder)
    live.feed(job, [make_row(0, "a"), make_row(0, "a")])
    state_rows = live.feed(
        job, [make_row(9, "a"), make_row(30, "b")], [make_row(60, "a")]
    )
    assert_rows_equal(
        job.result().select("msg_value", "log_offset"), [("a", 0), ("b", 30), ("a", 60)]
    )
    assert state_rows == 0


def test_deduplication_keeps_late_messages_and_distinguishes_invalid_utf8(live):
    times = [
        plain.EPOCH,
        plain.EPOCH - datetime.timedelta(milliseconds=1),
        datetime.datetime(1969, 1, 1),
    ]
    # The invalid UTF-8 payloads are synthetic test data.
    rows = [
        make_log_row(offset, bytes([0xFD + offset]), log_time=time)
        for offset, time in enumerate(times)
    ]
    job = distinct.distinct_messages_job(live.records, live.job_folder)
    live.feed(job, [*rows[:2], make_log_row(3, "new")])
    live.feed(job, [*rows, rows[1] | {"log_time": plain.EPOCH}])
    assert_rows_equal(
        job.result().select("log_offset", "msg_value"),
        enumerate([*"\ufffd" * 3, "new"]),
    )


def test_pre_epoch_windows_are_counted_across_restart(live):
    times = [
        datetime.datetime(1969, 7, 1),
        plain.EPOCH - datetime.timedelta(milliseconds=1),
        plain.EPOCH,
    ]
    rows = [
        make_log_row(offset, envelope("1", time)) for offset, time in enumerate(times)
    ]
    job = windows.closed_windows_job(live.records, live.job_folder)
    live.feed(job, rows[:1])
    live.feed(job, rows[1:], _make_log_rows_at(0))
    assert_rows_equal(
        job.result(), ((*plain.window_of(plain.opened(row)), 1) for row in rows)
    )


def test_subscriber_receives_only_subscribed_topics(live):
    job = distinct.tail_job(
        live.log.subscribe(["a", "c"], live.job_folder), live.job_folder
    )
    live.feed(job, [make_log_row(1, "value", topic=topic) for topic in "abc"])
    assert_rows_equal(job.result().select("topic"), ["a", "c"])


def test_batch_retry_does_not_duplicate_predictions_or_dead_letters(
    spark, live, odd_tables, deployed
):
    valid_row = make_log_row(1, envelope(to_json_body(make_person())))
    job = scoring.predictions_job(
        live.records,
        load_or_train_model(spark, odd_tables, samples.SMALL_TREE_SETTINGS),
        live.job_folder,
    )
    live.feed(job, [valid_row, make_log_row(2, "{")])
    live.lose_commit(0)
    state_rows = live.feed(job, [valid_row, valid_row | {"log_offset": 3}])
    assert_rows_equal(job.result().select("log_offset"), [(1,), (3,)])
    dead_letters_df = scoring.open_dead_letters(spark, live.job_folder).read()
    assert_rows_equal(
        dead_letters_df.select("log_offset", "msg_value", "reason"),
        [(2, "{", "bad_json")],
    )
    assert state_rows == 0


def test_service_reloads_model_and_scores_or_dead_letters_every_record(
    spark, live, odd_tables, deployed, tmp_path
):
    models_dir = f"{tmp_path}/models"
    load_or_train_model(spark, odd_tables, samples.SMALL_TREE_SETTINGS).save(
        spark, models_dir
    )
    valid_row, unseen_category_row = (
        make_log_row(1, envelope(to_json_body(record)))
        for record in (make_person(), make_person(race="New"))
    )
    service = scoring.service_job(live.records, models_dir, live.job_folder)
    with running(service):
        live.publish(valid_row, unseen_category_row)
        service.catch_up()
        labeled_df = training.materialize_labelled_entries(
            samples.make_df(spark, "log_records", [unseen_category_row])
        )
        training.retrain(
            read_complete_census(spark, odd_tables),
            labeled_df,
            models_dir,
            samples.SMALL_TREE_SETTINGS,
        )
        live.publish(unseen_category_row, make_log_row(2, None))
        service.catch_up()
    live.lose_commit(1)
    live.feed(service)
    assert_rows_equal(
        service.result().select("n", "first_version", "last_version"), [(2, 1, 2)]
    )
    dead_letters_df = scoring.open_dead_letters(spark, live.job_folder).read()
    assert_rows_equal(
        dead_letters_df.select("reason"), [("unseen_category",), ("bad_json",)]
    )


def test_interrupted_batch_is_retried_with_original_model_version(
    spark, live, odd_tables, deployed, tmp_path
):
    models_dir = f"{tmp_path}/models"
    load_or_train_model(spark, odd_tables, samples.SMALL_TREE_SETTINGS).save(
        spark, models_dir
    )
    valid_row, unseen_category_row = (
        make_log_row(1, envelope(to_json_body(record)))
        for record in (make_person(), make_person(race="New"))
    )
    with mock.patch.object(windows.TotalsView, "upsert", side_effect=ConnectionError):
        with pytest.raises(StreamingQueryException):
            live.feed(
                scoring.service_job(live.records, models_dir, live.job_folder),
                [valid_row, unseen_category_row],
            )
    labeled_df = training.materialize_labelled_entries(
        samples.make_df(spark, "log_records", [unseen_category_row])
    )
    training.retrain(
        read_complete_census(spark, odd_tables),
        labeled_df,
        models_dir,
        samples.SMALL_TREE_SETTINGS,
    )

    service = scoring.service_job(live.records, models_dir, live.job_folder)
    live.feed(service)
    assert_rows_equal(service.result().select("n", "last_version"), [(1, 1)])
    live.feed(service, [unseen_category_row])
    assert_rows_equal(service.result().select("n", "last_version"), [(2, 2)])
    assert scoring.open_dead_letters(spark, live.job_folder).read().count() == 1


def test_subscriber_starts_at_latest_and_resumes_from_saved_position(live, tmp_path):
    folder = f"{tmp_path}/late-comer"
    live.publish(make_log_row(1, "before"))
    live.log.subscribe(None, folder)
    live.publish(make_log_row(2, "while down"))
    job = distinct.tail_job(live.log.subscribe(None, folder, EARLIEST), folder)
    live.feed(job, [make_log_row(3, "live")])
    assert_rows_equal(job.result().select("msg_value"), [("while down",), ("live",)])


def test_lifecycle_events_keep_job_id_across_restart_and_record_failure(
    spark, live, monkeypatch
):
    monkeypatch.setattr(lifecycle, "EVENTS_PER_FILE", 2)
    job = append_job(
        live.records.select((1 / col("log_offset")).alias("share")),
        "fragile",
        live.job_folder,
    )
    live.feed(job, [make_log_row(1, None), make_log_row(2, None)], [])
    live.publish(make_log_row(0, None))
    with pytest.raises(StreamingQueryException, match="DIVIDE_BY_ZERO"):
        run(job)
    assert not spark.streams.active
    assert job.events().select("job_name", "job_id").distinct().count() == 1
    expected_summary = [
        ("started", 2, 0, 0),
        ("progress", 1, 2, 0),
        ("terminated", 2, 0, 1),
    ]
    assert_rows_equal(lifecycle.summarize(job.events()), expected_summary)
    assert len(job.events().inputFiles()) == 3


def test_replay_writes_batches_without_sorting(spark, tmp_path):
    log = FolderLog(spark, str(tmp_path))
    log_df = samples.make_df(
        spark,
        "log_records",
        [make_log_row(offset, envelope("1")) for offset in range(9)],
    )
    replay = Replay(log_df.coalesce(1), col("log_offset") % 3, log)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    write_plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in write_plan and "Sort" not in write_plan
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    replay.release(up_to=1)
    assert_rows_equal(
        log.read().select("log_offset"), [(0,), (1,), (3,), (4,), (6,), (7,)]
    )


def test_replay_batch_written_by_one_task_is_read_in_parallel(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "4")
    log = FolderLog(session, str(tmp_path))
    num_rows = 120_000
    # Use synthetic payloads that compress poorly.
    payload = sha2(col("id").cast("string"), 512).cast("binary")
    log_df = session.range(0, num_rows, 1, 1).select(
        col("id").alias("log_offset"), payload.alias("msg_value")
    )
    Replay(log_df, lit(0), log).release()
    partition_counts = [
        row["count"]
        for row in log.read().groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) == num_rows and max(partition_counts) < num_rows / 2
