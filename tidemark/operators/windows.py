"""Per-key aggregations over four-minute tumbling event-time windows, for batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, count_if, desc, window

from tidemark.learning.preparation import Preprocessor
from tidemark.operators.envelopes import with_record
from tidemark.operators.records import is_complete
from tidemark.operators.scoring import scorable, triage
from tidemark.schemas import CLASSES

WINDOW_DURATION = "4 minutes"
WINDOW_KEY = ("msg_key", "window_start")


def aggregate_by_window(
    df: DataFrame, group_cols: list[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate by ``group_cols`` and ``event_time`` window. Window starts are inclusive and ends exclusive."""
    aggregated_df = df.groupBy(*group_cols, window("event_time", WINDOW_DURATION)).agg(
        *agg_exprs
    )
    window_bounds = [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]
    return aggregated_df.select(
        *group_cols, *window_bounds, *aggregated_df.columns[len(group_cols) + 1 :]
    )


def aggregate_hits(scored_df: DataFrame) -> DataFrame:
    """Return the prediction sum, correct prediction count and row count per key and window."""
    return aggregate_by_window(
        scored_df,
        ["msg_key"],
        F.sum("prediction").alias("sum_inferred"),
        F.sum("matched").alias("sum_matched"),
        count("*").alias("n"),
    )


def count_labels(log_df: DataFrame, preprocessor: Preprocessor) -> DataFrame:
    """Count scorable rows, and those with the positive (high) label, per key and window."""
    return aggregate_by_window(
        scorable(triage(log_df, preprocessor)),
        ["msg_key"],
        count("*").alias("n"),
        count_if(col("label") == preprocessor.classes[1]).alias("n_high"),
    )


def count_traffic(log_df: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Count rows with an event time per topic, key and window.

    Also counts the complete records and how many of those have the positive (high) label.
    """
    return aggregate_by_window(
        with_record(log_df).withColumn("complete", is_complete(classes)),
        ["topic", "msg_key"],
        count("*").alias("n"),
        count_if("complete").alias("n_complete"),
        count_if(col("complete") & (col("label") == classes[1])).alias("n_high"),
    )


def newest_first() -> list[Column]:
    """Return the sort order for window listings: start time descending, then key with nulls first."""
    return [desc("window_start"), asc_nulls_first("msg_key")]
