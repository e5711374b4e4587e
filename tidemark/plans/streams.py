"""Queries that replay the archived log through a streaming job and return the job's output.

The log is replayed in batches, ordered by log time. Jobs that support checkpoint recovery are stopped before the
last batch.
"""

import datetime
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tidemark import schemas
from tidemark.frames import repartition_if_small, union_all
from tidemark.jobs import training
from tidemark.jobs.chain import run_chain
from tidemark.learning.baselines import CategoryBaseline
from tidemark.learning.boosting import STANDARD, TreeSettings
from tidemark.operators.windows import count_labels
from tidemark.plans import inputs
from tidemark.plans.inputs import SCORING_TOPIC, TEST_TOPIC
from tidemark.sources.log import EARLIEST, LATEST, START_POSITIONS, FolderLog
from tidemark.sources.tables import read_table
from tidemark.sources.workspace import new_folder
from tidemark.streaming import distinct, lifecycle, scoring, windows
from tidemark.streaming.job import StreamJob, append_job, running
from tidemark.streaming.replay import Replay

# Subscribers initially start at the first log time and go offline at the second.
SUBSCRIBER_CUTS = (
    datetime.datetime(2025, 3, 30, tzinfo=datetime.UTC),
    datetime.datetime(2025, 4, 1, tzinfo=datetime.UTC),
)

# Start time for replaying the census deliveries.
REPLAY_START = datetime.datetime(2025, 3, 27, tzinfo=datetime.UTC)


def _run_with_replay(
    spark: SparkSession,
    data_dir: str,
    make_job: Callable[..., StreamJob],
    topics: Sequence[str] | None = (SCORING_TOPIC,),
    restart: bool = False,
    start: str = EARLIEST,
    **job_arguments,
) -> DataFrame:
    """Replay the full log through ``make_job(subscription, folder=..., **job_arguments)`` and return its result."""
    folder = new_folder(spark, "stream")
    log = FolderLog(spark, f"{folder}/log")
    replay = Replay.in_time_order(inputs.log_records(spark, data_dir), "log_time", log)
    job = make_job(
        log.subscribe(topics, f"{folder}/job", start),
        folder=f"{folder}/job",
        **job_arguments,
    )
    (replay.feed_with_restart if restart else replay.feed)(job)
    return job.result()


def stream_log_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record on partition 0 of the test and scoring topics, across a restart."""
    return _run_with_replay(
        spark, data_dir, distinct.tail_job, [TEST_TOPIC, SCORING_TOPIC], restart=True
    )


def stream_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and deduplicate the records of the scoring topic, across a restart."""
    return _run_with_replay(
        spark, data_dir, distinct.distinct_records_job, restart=True
    )


def stream_distinct_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each message is emitted by a job whose deduplication state expires after ten minutes."""
    deduped_df = _run_with_replay(
        spark, data_dir, distinct.distinct_messages_job, topics=None, restart=True
    )
    return (
        deduped_df.groupBy("topic", "msg_key", "msg_value", "content")
        .agg(count("*").alias("emitted"))
        .drop("content")
    )


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring topic's rows that cannot be scored, each with its rejection reason."""
    preparation = inputs.fit_and_reload_preparation(spark, data_dir)
    dead_letters_df = _run_with_replay(
        spark, data_dir, scoring.dead_letters_job, preparation=preparation
    )
    return dead_letters_df.select(
        "partition_no", "log_offset", "msg_key", "msg_value", "reason"
    )


def stream_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a feature vector for each scorable row of the scoring topic, using the saved preprocessing steps."""
    preparation = inputs.fit_and_reload_preparation(spark, data_dir)
    return _run_with_replay(
        spark, data_dir, scoring.feature_vectors_job, preparation=preparation
    ).drop("topic")


def stream_score_records(
    spark: SparkSession, data_dir: str, settings: TreeSettings = STANDARD
) -> DataFrame:
    """Return one persisted prediction from the deployed model per scorable log entry, across a restart."""
    model = inputs.load_or_train_model(spark, data_dir, settings)
    predictions = _run_with_replay(
        spark, data_dir, scoring.predictions_job, restart=True, model=model
    )
    return predictions.drop("topic", "log_time").withColumnRenamed(
        "prediction", "inferred"
    )


def stream_score_windows(
    spark: SparkSession, data_dir: str, settings: TreeSettings = STANDARD
) -> DataFrame:
    """Return running sums of the deployed model's predictions and hits per key and window, across a restart."""
    model = inputs.load_or_train_model(spark, data_dir, settings)
    return _run_with_replay(
        spark, data_dir, scoring.window_hits_job, restart=True, scorer=model
    )


def stream_baseline_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running sums of :func:`stream_score_windows` for an education-only baseline, for comparison."""
    baseline = CategoryBaseline.fit(
        inputs.read_complete_census(spark, data_dir), "education"
    )
    return _run_with_replay(
        spark,
        data_dir,
        scoring.window_hits_job,
        restart=True,
        scorer=baseline,
        name="baseline_hits",
    )


def stream_newest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final report of a job that shows the 30 latest running window counts after each non-empty batch."""
    preparation = inputs.fit_and_reload_preparation(spark, data_dir)

    def make_job(records: DataFrame, folder: str) -> StreamJob:
        return windows.running_totals_job(
            count_labels(records, preparation), "window_counts", folder
        )

    return windows.get_latest_windows(_run_with_replay(spark, data_dir, make_job))


def stream_windows_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts per key and window, each emitted once, ten minutes after the window ends."""
    return _run_with_replay(spark, data_dir, windows.closed_windows_job)


def stream_start_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-partition counts and offset ranges for subscribers starting at the earliest and latest positions.

    Both start after the first replay batch, consume the second, and are offline while the third is published.
    """
    folder = new_folder(spark, "subscribers")
    log = FolderLog(spark, f"{folder}/log")
    replay = Replay.cut_at(
        inputs.log_records(spark, data_dir), col("log_time"), SUBSCRIBER_CUTS, log
    )

    def create_subscribers() -> list[StreamJob]:
        jobs = []
        for start in START_POSITIONS:
            records = log.subscribe([SCORING_TOPIC], f"{folder}/{start}", start)
            offsets_df = records.select(
                lit(start).alias("start_position"), "partition_no", "log_offset"
            )
            jobs.append(
                append_job(offsets_df, f"subscriber_{start}", f"{folder}/{start}")
            )
        return jobs

    replay.release(up_to=0)
    subscribers = create_subscribers()
    with running(*subscribers):
        replay.release(up_to=1)
        for subscriber in subscribers:
            subscriber.catch_up()
    replay.release(up_to=2)
    replay.feed(*create_subscribers())

    consumed_df = union_all(subscriber.result() for subscriber in subscribers)
    return consumed_df.groupBy("start_position", "partition_no").agg(
        count("*").alias("n"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
    )


def stream_lifecycle_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lifecycle events of a job that reads the full log in four batches and restarts once."""
    folder = new_folder(spark, "lifecycle")
    log = FolderLog(spark, f"{folder}/log")
    replay = Replay.dealt(read_table(spark, data_dir, "log_records"), log, waves=4)
    offsets_df = log.subscribe(None, f"{folder}/job", EARLIEST).select(
        *schemas.LOG_ENTRY
    )
    job = append_job(offsets_df, "receipts", f"{folder}/job")
    replay.feed_with_restart(job)
    return lifecycle.summarize(job.events())


def stream_model_refresh(
    spark: SparkSession, data_dir: str, settings: TreeSettings = STANDARD
) -> DataFrame:
    """Return per-window sums and model versions from a job that hot-reloads a retrained model.

    Version 1 is the deployed model and scores the first replay batch. Version 2 adds that batch to its training data,
    which also changes its fitted preprocessing, and scores the rest.
    """
    folder = new_folder(spark, "refresh")
    log = FolderLog(spark, f"{folder}/log")
    models_folder = f"{folder}/models"
    replay = Replay.in_time_order(
        inputs.read_scoring_records(spark, data_dir), "log_time", log, waves=2
    )
    inputs.load_or_train_model(spark, data_dir, settings).save(spark, models_folder)
    records = log.subscribe([SCORING_TOPIC], f"{folder}/job", EARLIEST)
    service = scoring.service_job(
        records, models_folder, f"{folder}/job", name="refreshed_hits"
    )
    with running(service):
        replay.release()
        service.catch_up()
        labelled_df = training.materialize_labelled_entries(log.read())
        training.retrain(
            inputs.read_complete_census(spark, data_dir),
            labelled_df,
            models_folder,
            settings,
        )
        replay.release()
        service.catch_up()
    return service.result()


def stream_score_live_broker(
    spark: SparkSession, data_dir: str, settings: TreeSettings = STANDARD
) -> DataFrame:
    """Return window sums from the scoring service, subscribed at the latest offsets before the replay starts.

    The command ``score kafka://...`` runs the same service continuously against a broker.
    """
    # The service loads models itself; this only ensures that one exists.
    inputs.load_or_train_model(spark, data_dir, settings)
    models_folder = inputs.deployment_folder(spark, data_dir, settings)
    return _run_with_replay(
        spark,
        data_dir,
        scoring.service_job,
        start=LATEST,
        models=models_folder,
        name="live_hits",
    )


def replay_to_window_hits(
    spark: SparkSession, data_dir: str, settings: TreeSettings = STANDARD
) -> DataFrame:
    """Run the end-to-end pipeline: train, replay the deliveries as posts, ingest them and sum the hits per window."""
    census_df = inputs.read_complete_census(spark, data_dir)
    lines_df = repartition_if_small(read_table(spark, data_dir, "census_lines"))
    return run_chain(
        census_df,
        lines_df,
        new_folder(spark, "chain"),
        SCORING_TOPIC,
        REPLAY_START,
        settings,
    )
