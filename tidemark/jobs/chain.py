"""End-to-end pipeline: train a model, replay input lines as posts, ingest them and score the resulting log."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tidemark.jobs import census, ingest, training
from tidemark.learning.boosting import STANDARD, TreeSettings
from tidemark.operators.windows import aggregate_by_window
from tidemark.sources.log import EARLIEST
from tidemark.streaming.job import running
from tidemark.streaming.scoring import open_dead_letters, service_job


def run_chain(
    valid_df: DataFrame,
    lines_df: DataFrame,
    output_dir: str,
    topic: str,
    start: datetime.datetime,
    settings: TreeSettings = STANDARD,
) -> DataFrame:
    """Run all stages in order. Each reads the previous stage's output and writes under the new ``output_dir``.

    Returns one row per key and window with the ``published`` post count, the scored count ``n`` and its sums, and the
    ``dead_letters`` count.
    """
    spark = valid_df.sparkSession
    models_dir = f"{output_dir}/models"
    census.prepare(valid_df, f"{output_dir}/prepared")
    training.train(spark, f"{output_dir}/prepared", models_dir, [settings], folds=0)

    sinks = ingest.IngestSinks.under(spark, f"{output_dir}/ingested")
    ingest.ingest(
        census.replay_at_fixed_rate(lines_df, f"{output_dir}/posts", topic, start),
        sinks,
    )

    records = sinks.log.subscribe([topic], f"{output_dir}/scoring", EARLIEST)
    scoring_job = service_job(
        records, models_dir, f"{output_dir}/scoring", name="replayed_hits"
    )
    with running(scoring_job):
        scoring_job.catch_up()
    return _reconcile_counts(
        scoring_job.result(), open_dead_letters(spark, scoring_job.folder).read()
    )


def _reconcile_counts(
    window_sums_df: DataFrame, dead_letters_df: DataFrame
) -> DataFrame:
    dead_letter_counts_df = aggregate_by_window(
        dead_letters_df, ["msg_key"], count("*").alias("dead_letters")
    )
    sum_cols = ["n", "dead_letters", "sum_inferred", "sum_matched"]
    combined_df = window_sums_df.unionByName(
        dead_letter_counts_df, allowMissingColumns=True
    ).fillna(0, sum_cols)
    return combined_df.groupBy("msg_key", "window_start", "window_end").agg(
        F.sum(col("n") + col("dead_letters")).alias("published"),
        *(F.sum(name).alias(name) for name in sum_cols),
    )
