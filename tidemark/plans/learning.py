"""Queries that train models on the census and evaluate them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemark.frames import repartition_if_small
from tidemark.functions.splits import TEST, TRAIN, VALIDATE, random_split, stable_split
from tidemark.jobs import promotion, training
from tidemark.learning import baselines, evaluation
from tidemark.learning.boosting import STANDARD, TreeSettings, build_settings_grid
from tidemark.learning.model import Model
from tidemark.learning.preparation import Preprocessor
from tidemark.operators import lines, scoring
from tidemark.plans.inputs import (
    read_complete_census,
    load_or_train_model,
    deployment_folder,
    read_scoring_records,
    train_on_census,
)
from tidemark.sources.split_folders import filter_split, read_splits
from tidemark.sources.tables import read_table, write_new_table
from tidemark.sources.workspace import new_folder

# The default hyperparameters and cheaper alternatives.
GRID = build_settings_grid(rounds=(30, 120), max_depth=(3, 5))

# Challenger configurations with the same model size, followed by the default hyperparameters.
CHALLENGE_GRID = build_settings_grid(
    max_bins=(32, 83), step_size=(0.1, 0.21), min_gain=(0.0, 0.0001)
)


def _prepare_split(
    spark: SparkSession, data_dir: str, model: Model, split_key: int
) -> DataFrame:
    """Preprocess one split. Assignment depends only on the record ID, so it matches the split made during training."""
    split_df = read_complete_census(spark, data_dir).filter(
        random_split(col("record_id")) == split_key
    )
    return model.preparation.transform(split_df)


def census_train_validate(
    spark: SparkSession, data_dir: str, settings: TreeSettings = STANDARD
) -> DataFrame:
    """Cross-validate, train and deploy the model, then reload it and report its validation metrics."""
    models_dir = deployment_folder(spark, data_dir, settings)
    return training.validate(
        spark, train_on_census(spark, data_dir, models_dir, [settings]), models_dir
    )


def gbt_score_census(
    spark: SparkSession, data_dir: str, settings: TreeSettings = STANDARD
) -> DataFrame:
    """Train and save a GBT model, then reload it and score every complete record."""
    models_dir = new_folder(spark, "models")
    splits_dir = train_on_census(spark, data_dir, models_dir, [settings], folds=0)
    scored_df = Model.load(spark, models_dir).predict(read_splits(spark, splits_dir))
    return scored_df.select(
        "record_id",
        "split_key",
        "label",
        "indexed_label",
        "probability",
        "prediction",
        "predicted_label",
        "matched",
    )


def gbt_cross_validate(
    spark: SparkSession, data_dir: str, settings: TreeSettings = STANDARD
) -> DataFrame:
    """Return an out-of-fold prediction for every record in the stable training split, with per-fold scores."""
    census_df = read_complete_census(spark, data_dir)
    preprocessor = Preprocessor.fit(census_df)
    train_df = preprocessor.transform(
        census_df.filter(stable_split(col("record_id")) == TRAIN)
    )
    return evaluation.out_of_fold_predictions(preprocessor, train_df, settings)


def gbt_grid_search(
    spark: SparkSession, data_dir: str, grid: Sequence[TreeSettings] = GRID
) -> DataFrame:
    """Run a cross-validated grid search, refit and save the best model, and report each configuration's scores."""
    models_dir = new_folder(spark, "grid-models")
    splits_dir = train_on_census(spark, data_dir, models_dir, grid)
    validation_df = filter_split(read_splits(spark, splits_dir), VALIDATE)
    return evaluation.grid_report(Model.load(spark, models_dir), validation_df).drop(
        "max_bins", "step_size", "min_gain"
    )


def gbt_challenger_promote(
    spark: SparkSession,
    data_dir: str,
    grid: Sequence[TreeSettings] = CHALLENGE_GRID,
    settings: TreeSettings = STANDARD,
) -> DataFrame:
    """Promote the grid's best challenger in a copy of the deployment if it beats the champion on the scoring topic."""
    champion = load_or_train_model(spark, data_dir, settings)
    models_dir = new_folder(spark, "challenged")
    champion.save(spark, models_dir)
    splits = (
        _prepare_split(spark, data_dir, champion, split_key)
        for split_key in (TRAIN, VALIDATE)
    )
    return promotion.run_champion_challenger(
        *splits, read_scoring_records(spark, data_dir), models_dir, grid
    )


def census_csv_predict(
    spark: SparkSession, data_dir: str, settings: TreeSettings = STANDARD
) -> DataFrame:
    """Score each CSV data line, labelled or not, with the deployed model, or report why it cannot be scored."""
    typed_df = lines.with_typed_fields(
        lines.get_data_lines(
            repartition_if_small(read_table(spark, data_dir, "census_lines"))
        )
    )
    outcomes_df = scoring.line_outcomes(
        typed_df, load_or_train_model(spark, data_dir, settings), "file_id", "line_no"
    )
    return write_new_table(outcomes_df, new_folder(spark, "predicted"))


def gbt_holdout_confusion(
    spark: SparkSession, data_dir: str, settings: TreeSettings = STANDARD
) -> DataFrame:
    """Compute the deployed model's confusion matrix, accuracy and weighted F1 on the held-out test split."""
    model = load_or_train_model(spark, data_dir, settings)
    return evaluation.confusion_matrix(
        model, _prepare_split(spark, data_dir, model, TEST)
    )


def gbt_positive_sample(
    spark: SparkSession, data_dir: str, settings: TreeSettings = STANDARD
) -> DataFrame:
    """Return ten minority-class validation records with their features and the deployed model's predictions."""
    model = load_or_train_model(spark, data_dir, settings)
    return evaluation.sample_positives(
        model, _prepare_split(spark, data_dir, model, VALIDATE)
    )


def gbt_validation_hits(
    spark: SparkSession, data_dir: str, settings: TreeSettings = STANDARD
) -> DataFrame:
    """Return the validation records that the deployed model classifies correctly, with their confidence scores."""
    model = load_or_train_model(spark, data_dir, settings)
    return evaluation.correct_predictions(
        model, _prepare_split(spark, data_dir, model, VALIDATE)
    )


def gbt_parameter_report(
    spark: SparkSession, data_dir: str, settings: TreeSettings = STANDARD
) -> DataFrame:
    """Report the hyperparameters and structure of the deployed model, as loaded from its directory."""
    return load_or_train_model(
        spark, data_dir, settings, cross_validated=True
    ).parameters(spark)


def gbt_loss_by_round(
    spark: SparkSession, data_dir: str, settings: TreeSettings = STANDARD
) -> DataFrame:
    """Compute the deployed model's training and validation loss after each boosting round."""
    model = load_or_train_model(spark, data_dir, settings)
    return evaluation.loss_by_round(
        model,
        _prepare_split(spark, data_dir, model, TRAIN),
        _prepare_split(spark, data_dir, model, VALIDATE),
    )


def gbt_feature_importance(
    spark: SparkSession, data_dir: str, settings: TreeSettings = STANDARD
) -> DataFrame:
    """Rank the twelve input fields by feature importance in the deployed model."""
    return load_or_train_model(spark, data_dir, settings).field_importance(spark)


def learner_comparison(
    spark: SparkSession, data_dir: str, settings: TreeSettings = STANDARD
) -> DataFrame:
    """Compare the deployed GBT model with random forest and logistic regression on the same splits and features."""
    model = load_or_train_model(spark, data_dir, settings)
    return evaluation.compare_learners(
        model,
        _prepare_split(spark, data_dir, model, TRAIN),
        _prepare_split(spark, data_dir, model, VALIDATE),
    )


def baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rule-based baselines that a trained model must beat."""
    return baselines.evaluate_baselines(read_complete_census(spark, data_dir))
