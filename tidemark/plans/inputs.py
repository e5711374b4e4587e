"""Shared input tables and models for the named queries, loaded from a data directory."""

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemark.frames import repartition_if_small
from tidemark.jobs import census, training
from tidemark.learning.boosting import FOLDS, STANDARD, TreeSettings
from tidemark.learning.model import Model
from tidemark.learning.preparation import Preprocessor
from tidemark.operators.records import get_complete_records
from tidemark.sources import files, versions
from tidemark.sources.tables import read_table, table_path
from tidemark.sources.workspace import new_folder, run_folder

# Topic IDs for census messages to be scored and for test messages.
SCORING_TOPIC = "67e0aa00c0ffee0000000002"
TEST_TOPIC = "67e0aa00c0ffee0000000001"


def read_complete_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the census records that have all fields required for training."""
    return get_complete_records(read_table(spark, data_dir, "census"))


def log_records(
    spark: SparkSession, data_dir: str, topics: Sequence[str] | None = None
) -> DataFrame:
    """Read the archived log, optionally filtered by topic, and repartition small inputs for parallel parsing."""
    log_df = read_table(spark, data_dir, "log_records")
    return repartition_if_small(
        log_df if topics is None else log_df.filter(col("topic").isin(*topics))
    )


def read_scoring_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived log records for the scoring topic."""
    return log_records(spark, data_dir, [SCORING_TOPIC])


def fit_and_reload_preparation(spark: SparkSession, data_dir: str) -> Preprocessor:
    """Fit a preprocessor on the census, save it and return the reloaded copy."""
    preprocessor_dir = new_folder(spark, "preparation")
    Preprocessor.fit(read_complete_census(spark, data_dir)).save(
        spark, preprocessor_dir
    )
    return Preprocessor.load(spark, preprocessor_dir)


def train_on_census(
    spark: SparkSession,
    data_dir: str,
    models_dir: str,
    grid: Sequence[TreeSettings] = (STANDARD,),
    folds: int = FOLDS,
) -> str:
    """Preprocess and split the census, fit and save a model on the training split, and return the splits directory."""
    splits_dir = new_folder(spark, "prepared")
    census.prepare(read_complete_census(spark, data_dir), splits_dir)
    training.train(spark, splits_dir, models_dir, grid, folds)
    return splits_dir


def deployment_folder(
    spark: SparkSession, data_dir: str, settings: TreeSettings = STANDARD
) -> str:
    """Return this application's model directory, keyed by the current census fingerprint and the hyperparameters."""
    cache_key = (
        files.fingerprint(spark, table_path(data_dir, "census")),
        *dataclasses.astuple(settings),
    )
    return f"{run_folder(spark)}/models-{'-'.join(map(str, cache_key))}"


def load_or_train_model(
    spark: SparkSession,
    data_dir: str,
    settings: TreeSettings = STANDARD,
    cross_validated: bool = False,
) -> Model:
    """Load the saved model for these hyperparameters, training it first if needed.

    Cross-validating a single configuration adds a score but does not change the trees, so it is opt-in.
    """
    models_dir = deployment_folder(spark, data_dir, settings)
    if versions.latest_version(spark, models_dir):
        model = Model.load(spark, models_dir)
        if model.grid or not cross_validated:
            return model
    train_on_census(
        spark, data_dir, models_dir, [settings], folds=FOLDS if cross_validated else 0
    )
    return Model.load(spark, models_dir)
