"""Batch queries on the archived log."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs import archive, training
from tidemark.learning.boosting import STANDARD, TreeSettings
from tidemark.learning.preparation import Preprocessor
from tidemark.operators import drift, envelopes, log_audit, nesting, scoring
from tidemark.operators.retention import RetentionPolicy
from tidemark.plans.inputs import (
    SCORING_TOPIC,
    read_complete_census,
    load_or_train_model,
    log_records,
    read_scoring_records,
)
from tidemark.schemas import LOG_ENTRY
from tidemark.sources.tables import read_table
from tidemark.sources.workspace import new_folder

# Messages before this time are used for retraining; the rest are held out for evaluation.
RETRAINING_CUTOFF = datetime.datetime(2025, 3, 31, tzinfo=datetime.UTC)

# Entries before this time are eligible for deletion.
RETENTION_CUTOFF = datetime.datetime(2025, 3, 31, tzinfo=datetime.UTC)


def log_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the full log as a table with decoded keys and values, event times and lags."""
    return archive.decode(log_records(spark, data_dir), new_folder(spark, "decoded"))


def envelope_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the scoring topic's entries into typed census columns."""
    return envelopes.flatten(read_scoring_records(spark, data_dir)).drop("topic")


def envelope_unwrap_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and unwrap messages with nested envelopes."""
    return nesting.unwrap(log_records(spark, data_dir))


def log_partition_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the earliest and latest offsets, gaps and redeliveries for each log partition."""
    return log_audit.summarize_partition_offsets(
        read_table(spark, data_dir, "log_records")
    )


def log_repeated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates caused by redeliveries and producer retries for each key."""
    return log_audit.count_duplicate_messages(
        read_table(spark, data_dir, "log_records")
    )


def log_expire_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire old entries in the scoring topic, compact the other topics by key, and return the retained entries."""
    log_df = read_table(spark, data_dir, "log_records")
    policies = {SCORING_TOPIC: RetentionPolicy.EXPIRE}
    retained_df = archive.apply_retention(
        log_df,
        new_folder(spark, "trimmed"),
        policies,
        RetentionPolicy.COMPACT,
        RETENTION_CUTOFF,
    )
    return envelopes.decode(retained_df).select(
        *LOG_ENTRY, "log_time", "time_type", "msg_key", "msg_value"
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct keys and messages per topic and day."""
    return log_audit.approx_distinct_per_day(read_table(spark, data_dir, "log_records"))


def approx_event_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize event-time lag per topic to help choose a watermark delay."""
    return log_audit.summarize_event_lag(log_records(spark, data_dir))


def window_counts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the counts per topic, key and window into a table partitioned by day."""
    return archive.backfill_windows(
        log_records(spark, data_dir), new_folder(spark, "windows")
    ).drop("window_day")


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scorable log rows and dead letters by reason, per topic and day."""
    return scoring.dead_letter_summary(
        log_records(spark, data_dir),
        Preprocessor.fit(read_complete_census(spark, data_dir)),
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category values in the scoring topic that were not seen in training."""
    return drift.unseen_categories(
        read_scoring_records(spark, data_dir),
        Preprocessor.fit(read_complete_census(spark, data_dir)),
    )


def category_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scoring topic's daily categorical feature drift relative to the census."""
    return drift.category_drift(
        read_scoring_records(spark, data_dir), read_complete_census(spark, data_dir)
    )


def measure_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scoring topic's daily numeric feature drift relative to the census."""
    return drift.measure_drift(
        read_scoring_records(spark, data_dir), read_complete_census(spark, data_dir)
    )


def log_rescore_daily(
    spark: SparkSession, data_dir: str, settings: TreeSettings = STANDARD
) -> DataFrame:
    """Score the full log with the deployed model and report its metrics per topic and day."""
    model = load_or_train_model(spark, data_dir, settings)
    return scoring.daily_quality(
        log_records(spark, data_dir), model, read_table(spark, data_dir, "topics")
    )


def hits_by_category(
    spark: SparkSession, data_dir: str, settings: TreeSettings = STANDARD
) -> DataFrame:
    """Break down the deployed model's correct and incorrect predictions on the scoring topic by category."""
    return scoring.hits_by_category(
        read_scoring_records(spark, data_dir),
        load_or_train_model(spark, data_dir, settings),
    )


def nested_messages_rescore(
    spark: SparkSession, data_dir: str, settings: TreeSettings = STANDARD
) -> DataFrame:
    """Score the messages that the scoring job skipped only because their envelopes were nested."""
    scored_df = scoring.outcomes(
        nesting.repair_nested_envelopes(log_records(spark, data_dir)),
        load_or_train_model(spark, data_dir, settings),
    )
    return scoring.predictions(scored_df).drop("log_time")


def retrain_and_rescore(
    spark: SparkSession, data_dir: str, settings: TreeSettings = STANDARD
) -> DataFrame:
    """Retrain on the census and older messages, then score newer ones, even with previously unseen categories."""
    census_df = read_complete_census(spark, data_dir)
    log_df = read_scoring_records(spark, data_dir)
    models_dir = new_folder(spark, "retrained")
    return training.retrain_and_rescore(
        census_df, log_df, RETRAINING_CUTOFF, models_dir, settings
    ).drop("topic")
