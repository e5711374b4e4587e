"""Streaming jobs that apply a saved preprocessor or model to the live log without failing on invalid messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidemark import schemas
from tidemark.frames import cached
from tidemark.learning.model import Model
from tidemark.learning.preparation import Preprocessor
from tidemark.operators import scoring, windows
from tidemark.operators.scoring import Scorer
from tidemark.reporting import logger
from tidemark.sources import files, versions
from tidemark.sources.keyed import InsertOnceTable, UpsertTable
from tidemark.sources.segments import AppendTable
from tidemark.streaming.job import StreamJob, append_job, make_batch_namer
from tidemark.streaming.windows import TotalsView, running_totals_job


def window_hits_job(
    records: DataFrame, scorer: Scorer, folder: str, name: str = "window_hits"
) -> StreamJob:
    """Score each record with one model or rule, and keep running sums of predictions and hits per key and window."""
    return running_totals_job(
        windows.aggregate_hits(scoring.score_log(records, scorer)), name, folder
    )


def dead_letters_job(
    records: DataFrame,
    preparation: Preprocessor,
    folder: str,
    name: str = "dead_letters",
) -> StreamJob:
    """Append each record that cannot be scored to a dead-letter table, with the rejection reason."""
    return append_job(
        scoring.dead_letters(scoring.triage(records, preparation)), name, folder
    )


def feature_vectors_job(
    records: DataFrame,
    preparation: Preprocessor,
    folder: str,
    name: str = "feature_vectors",
) -> StreamJob:
    """Append each scorable record's feature vector to a table, using the same preprocessing as training."""
    features_df = preparation.transform(
        scoring.scorable(scoring.triage(records, preparation))
    )
    return append_job(
        features_df.select(*schemas.LOG_ENTRY, "event_time", "label", "norm_features"),
        name,
        folder,
    )


def predictions_job(
    records: DataFrame, model: Model, folder: str, name: str = "predictions"
) -> StreamJob:
    """Write one prediction per log entry to ``<folder>/predictions``, even with duplicate or late deliveries.

    Records that cannot be scored go to the :func:`open_dead_letters` table. Each record is parsed once for both sinks.
    """
    spark = records.sparkSession
    scored_df = scoring.outcomes(records, model)
    predictions = InsertOnceTable(
        spark,
        f"{folder}/predictions",
        scoring.predictions(scored_df).schema,
        schemas.LOG_ENTRY,
        "log_time",
    )
    dead_letters = open_dead_letters(spark, folder)
    get_batch_name = make_batch_namer(spark, folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            predictions.insert(scoring.predictions(batch_df))
            dead_letters.append(
                scoring.dead_letters(batch_df), get_batch_name(batch_id)
            )

    return StreamJob(
        spark,
        name,
        folder,
        scored_df.writeStream.foreachBatch(write_batch),
        predictions.read,
    )


def service_job(
    records: DataFrame, models: str, folder: str, name: str = "window_hits"
) -> StreamJob:
    """Create the long-running scoring job. Each record is either aggregated into its window or dead-lettered.

    Each batch uses the latest model in ``models``, so new versions are picked up without a restart. Spark's streaming
    state requires a fixed query plan, so each batch's sums are merged into the :func:`open_window_hits` table instead.
    """
    spark = records.sparkSession
    model = Model.load(spark, models)
    totals, dead_letters = open_window_hits(spark, folder), open_dead_letters(
        spark, folder
    )
    view, get_batch_name = TotalsView(totals, name), make_batch_namer(spark, folder)

    def pin_model_version(batch_id: int) -> int:
        # A retried batch must use the same model, or a record could be both dead-lettered and counted.
        version, _, pinned_batch_name = (
            files.read_marker(spark, f"{folder}/batch_model") or ""
        ).partition("-")
        if pinned_batch_name != get_batch_name(batch_id):
            version = versions.latest_version(spark, models)
            files.write_marker(
                spark, f"{folder}/batch_model", f"{version}-{get_batch_name(batch_id)}"
            )
        return int(version)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal model
        if (version := pin_model_version(batch_id)) != model.version:
            model = Model.load(spark, models, version)
            logger.info("Job %s takes up model version %d", name, model.version)
        version_cols = dict.fromkeys(
            ("first_version", "last_version"), lit(model.version)
        )
        with cached(scoring.outcomes(batch_df, model)) as scored_df:
            dead_letters.append(
                scoring.dead_letters(scored_df), get_batch_name(batch_id)
            )
            view.upsert(
                windows.aggregate_hits(scoring.predictions(scored_df)).withColumns(
                    version_cols
                ),
                get_batch_name(batch_id),
            )

    writer = records.writeStream.foreachBatch(write_batch)
    return StreamJob(spark, name, folder, writer, totals.read, on_input=view.show)


def open_window_hits(spark: SparkSession, job_folder: str) -> UpsertTable:
    """Open the table of window totals maintained by a :func:`service_job`."""
    merge_ops = {
        "sum_inferred": "sum",
        "sum_matched": "sum",
        "n": "sum",
        "first_version": "min",
        "last_version": "max",
    }
    return UpsertTable(
        spark,
        f"{job_folder}/totals",
        schemas.WINDOW_HITS,
        windows.WINDOW_KEY,
        "window_start",
        merge_ops,
    )


def open_dead_letters(spark: SparkSession, job_folder: str) -> AppendTable:
    """Open the table of records that a :func:`service_job` or :func:`predictions_job` could not score."""
    return AppendTable(spark, f"{job_folder}/dead_letters", schemas.DEAD_LETTERS)
