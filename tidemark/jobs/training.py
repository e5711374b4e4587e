"""Jobs that train, validate and retrain the model."""

import dataclasses
import datetime
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidemark import reporting
from tidemark.functions.splits import TRAIN, VALIDATE
from tidemark.learning import evaluation
from tidemark.learning.boosting import FOLDS, STANDARD, TreeSettings
from tidemark.learning.model import Model
from tidemark.learning.preparation import Preprocessor
from tidemark.operators.envelopes import get_complete_entries
from tidemark.schemas import CLASSES, MODEL_FIELDS
from tidemark.sources import versions
from tidemark.sources.split_folders import filter_split, read_splits
from tidemark.sources.workspace import materialize


class TrainingSet(NamedTuple):
    """One version of a prepared dataset: the fitted preprocessor and the training split it produced."""

    version: int
    preparation: Preprocessor
    records: DataFrame


def load_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    """Load the latest version of the prepared dataset in ``data_dir``."""
    version, _ = versions.resolve_version(spark, data_dir)
    preprocessor = Preprocessor.load(spark, data_dir, version)
    if not preprocessor.row_count:
        raise ValueError(f"There are no complete records to train on in {data_dir}")
    return TrainingSet(
        version,
        preprocessor,
        filter_split(read_splits(spark, data_dir, version), TRAIN),
    )


def train(
    spark: SparkSession,
    data_dir: str,
    models_dir: str,
    grid: Sequence[TreeSettings] = (STANDARD,),
    folds: int = FOLDS,
) -> int:
    """Fit a model on the training split of a prepared dataset, save it, and return its version.

    Cross-validates the grid and refits the best point. For a single-point grid, ``folds=0`` skips cross-validation.
    """
    if folds < 2 and (folds or len(grid) != 1):
        raise ValueError(
            "Cross-validation needs two or more folds; only a single grid point can do with none"
        )
    splits_version, preprocessor, train_df = load_training_set(spark, data_dir)
    if folds:
        model = Model.cross_validate(preprocessor, train_df, grid, folds)
    else:
        model = Model.fit(preprocessor, train_df, grid[0])
    return dataclasses.replace(model, splits_version=splits_version).save(
        spark, models_dir
    )


def validate(
    spark: SparkSession, data_dir: str, models_dir: str, split_key: int = VALIDATE
) -> DataFrame:
    """Load the latest model, show its parameters and a sample, and return its metrics on a held-out split.

    Uses the dataset version the model was trained on, since a later version's held-out split may contain records
    the model saw in training.
    """
    model = Model.load(spark, models_dir)
    # Build the vectors with the model's own preprocessor, since retraining fits a new one.
    eval_df = model.preparation.transform(
        filter_split(read_splits(spark, data_dir, model.splits_version), split_key)
    )
    reporting.show(
        "Held-out records of label index 1", evaluation.sample_positives(model, eval_df)
    )
    reporting.show(
        f"Parameters of model version {model.version}", model.parameters(spark)
    )
    reporting.logger.info("All settings of the trees:\n%s", model.trees.explainParams())
    if model.grid:
        reporting.show(
            "Cross-validated settings",
            evaluation.grid_scores(spark, model),
            len(model.grid),
        )
    return evaluation.validation_summary(model, eval_df)


def materialize_labelled_entries(
    log_df: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Parse the log once and materialize its complete, labelled entries for reuse."""
    return materialize(
        get_complete_entries(log_df, "event_time", *MODEL_FIELDS, classes=classes),
        "entries",
    )


def retrain(
    census_df: DataFrame,
    entries_df: DataFrame,
    models_dir: str,
    settings: TreeSettings = STANDARD,
    classes: Sequence[str] = CLASSES,
    splits_version: int | None = None,
) -> int:
    """Fit a new preprocessor and model on complete census records plus labelled entries; return the saved version."""
    train_df = census_df.select(*MODEL_FIELDS).unionByName(
        entries_df.select(*MODEL_FIELDS)
    )
    preprocessor = Preprocessor.fit(train_df, classes)
    model = Model.fit(
        preprocessor,
        preprocessor.stored_vectors(preprocessor.transform(train_df)),
        settings,
    )
    return dataclasses.replace(model, splits_version=splits_version).save(
        census_df.sparkSession, models_dir
    )


def retrain_and_rescore(
    census_df: DataFrame,
    log_df: DataFrame,
    cutoff: datetime.datetime,
    models_dir: str,
    settings: TreeSettings = STANDARD,
) -> DataFrame:
    """:func:`retrain` with the entries before the cutoff, then score the remaining entries with the reloaded model.

    ``known_before`` and ``known_now`` indicate whether all of an entry's categorical values appear in the census data
    and in the new training set, respectively. Entries that still have unseen values get no prediction.
    """
    entries_df = materialize_labelled_entries(log_df)
    before_cutoff = col("event_time") < lit(cutoff)
    version = retrain(census_df, entries_df.filter(before_cutoff), models_dir, settings)
    model = Model.load(census_df.sparkSession, models_dir, version)
    old_prep = Preprocessor.fit(census_df)
    newer_df = old_prep.with_codes(entries_df.filter(~before_cutoff)).withColumn(
        "known_before", old_prep.knows_inputs()
    )
    return model.score(newer_df).select(
        "topic",
        "partition_no",
        "log_offset",
        "label",
        "known_before",
        model.preparation.knows_inputs().alias("known_now"),
        "predicted_label",
    )
