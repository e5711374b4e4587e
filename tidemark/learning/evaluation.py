"""Model evaluation on preprocessed census records. Label index 1 is the positive class."""

import dataclasses
import itertools
from functools import partial

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, greatest, inline, lit, struct, when

from tidemark.frames import create_small_df, union_all
from tidemark.functions import metrics
from tidemark.functions.splits import DEFAULT_SEED, random_fold
from tidemark.learning import boosting
from tidemark.learning.boosting import FOLDS, SETTINGS_COLUMNS, STANDARD, TreeSettings
from tidemark.learning.model import Model
from tidemark.learning.preparation import Preprocessor
from tidemark.sources.workspace import new_folder

SAMPLE_SIZE = 10


def _indexed_confusion_counts() -> list[Column]:
    return metrics.confusion_counts(col("indexed_label") == 1, col("prediction") == 1)


def _complete_row_count(model: Model) -> Column:
    return lit(model.preparation.row_count).cast("bigint").alias("complete_rows")


def validation_summary(model: Model, holdout_df: DataFrame) -> DataFrame:
    """Return one row with the cross-validation F1 and the holdout confusion counts and accuracy metrics."""
    cv_f1 = lit(model.cv_f1).cast("double").alias("cv_f1")
    counts = model.predict(holdout_df).agg(*_indexed_confusion_counts())
    return counts.select(
        _complete_row_count(model),
        cv_f1,
        *metrics.CONFUSION_COLUMNS,
        *metrics.accuracy_summary(),
    ).select(
        "complete_rows",
        "cv_f1",
        "total",
        *metrics.CONFUSION_COLUMNS,
        "matched",
        "missed",
        "match_pct",
        "f1",
        "test_error",
    )


def sample_positives(
    model: Model, holdout_df: DataFrame, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Score the positive-class records with the lowest IDs. Only the sampled rows are preprocessed and scored."""
    sample = (
        holdout_df.filter(col("indexed_label") == 1).orderBy("record_id").limit(size)
    )
    return model.score(sample).select(
        "record_id", "prediction", "label", "indexed_label", "indexed_features"
    )


def correct_predictions(model: Model, holdout_df: DataFrame) -> DataFrame:
    """Return correctly classified records with ``confidence``, the probability of the predicted label."""
    confidence = greatest("probability", 1 - col("probability")).alias("confidence")
    return (
        model.predict(holdout_df)
        .filter(col("matched") == 1)
        .select("record_id", "label", confidence)
    )


def confusion_matrix(model: Model, holdout_df: DataFrame) -> DataFrame:
    """Return one row per confusion matrix cell, including empty cells, with overall accuracy and weighted F1."""
    negative, positive = model.preparation.classes
    counts = model.predict(holdout_df).agg(
        *metrics.confusion_counts(
            col("label") == positive, col("predicted_label") == positive
        )
    )
    cell_labels = zip(
        ("tn", "fp", "fn", "tp"), itertools.product((negative, positive), repeat=2)
    )
    cells = [
        struct(
            lit(label).alias("label"),
            lit(predicted).alias("predicted_label"),
            col(count_col).alias("n"),
        )
        for count_col, (label, predicted) in cell_labels
    ]
    return counts.select(
        inline(array(*cells)),
        _complete_row_count(model),
        metrics.accuracy().alias("accuracy"),
        metrics.weighted_f1().alias("f1"),
    )


def out_of_fold_predictions(
    preprocessor: Preprocessor,
    train_df: DataFrame,
    settings: TreeSettings = STANDARD,
    num_folds: int = FOLDS,
) -> DataFrame:
    """Return each record's out-of-fold prediction, with its fold's F1 and the mean F1 across folds."""
    folds_df = train_df.withColumn("fold", random_fold(col("record_id"), num_folds))
    examples = boosting.Examples.of(train_df, num_folds)
    scores, predictions = [], []
    for fold, fold_model in enumerate(
        boosting.fit_fold_models(examples, settings), start=1
    ):
        scores.append(boosting.f1_score(fold_model, examples.only(fold)))
        scored_df = Model(preprocessor, fold_model).predict(
            folds_df.filter(col("fold") == fold)
        )
        predictions.append(
            scored_df.select(
                "record_id",
                "fold",
                "label",
                "predicted_label",
                lit(scores[-1]).alias("fold_f1"),
            )
        )
    return union_all(predictions).withColumn(
        "cv_f1", lit(boosting.GridPoint(settings, scores).cv_f1)
    )


def grid_scores(spark: SparkSession, model: Model) -> DataFrame:
    """Return one row per point in the model's grid search, with its hyperparameters and scores."""
    best = boosting.select_best_point(model.grid)
    rows = [
        (
            *dataclasses.astuple(point.settings),
            point.fold_f1,
            point.cv_f1,
            point is best,
        )
        for point in model.grid
    ]
    return create_small_df(
        spark,
        rows,
        f"{SETTINGS_COLUMNS}, fold_f1 array<double>, cv_f1 double, is_best boolean",
    )


def grid_report(model: Model, holdout_df: DataFrame) -> DataFrame:
    """Return :func:`grid_scores` with the holdout F1 added for the best grid point."""
    validation_f1 = validation_summary(model, holdout_df).first()["f1"]
    grid_df = grid_scores(holdout_df.sparkSession, model)
    f1_if_best = when(col("is_best"), lit(validation_f1).cast("double"))
    return grid_df.select(
        "*", f1_if_best.alias("validation_f1"), _complete_row_count(model)
    )


def loss_by_round(
    model: Model, train_df: DataFrame, holdout_df: DataFrame
) -> DataFrame:
    """Compute training and validation loss after each boosting round, in a single pass over each dataset."""
    spark = train_df.sparkSession
    train_loss, validation_loss = boosting.map_concurrently(
        spark,
        lambda df: boosting.log_loss_by_round(model.trees, df),
        [train_df, holdout_df],
    )
    best_index = (
        None if None in validation_loss else validation_loss.index(min(validation_loss))
    )
    rows = [
        (index + 1, *losses, index == best_index)
        for index, losses in enumerate(zip(train_loss, validation_loss))
    ]
    loss_df = create_small_df(
        spark,
        rows,
        "round_no int, train_loss double, validation_loss double, is_best boolean",
    )
    return loss_df.select("*", _complete_row_count(model))


def compare_learners(
    model: Model, train_df: DataFrame, holdout_df: DataFrame
) -> DataFrame:
    """Compare the GBT model with random forest and logistic regression baselines trained on the same features."""
    column_params = {
        "featuresCol": "vector",
        "labelCol": "indexed_label",
        "weightCol": "weight",
    }
    baselines = {
        "random_forest": RandomForestClassifier(
            **column_params,
            numTrees=40,
            maxDepth=8,
            featureSubsetStrategy="onethird",
            seed=DEFAULT_SEED,
        ),
        "logistic_regression": LogisticRegression(
            **column_params, maxIter=50, regParam=0.0001
        ),
    }
    examples = boosting.Examples.of(model.preparation.stored_vectors(train_df)).rows
    fitted = boosting.map_concurrently(
        train_df.sparkSession,
        partial(_fit_and_reload, examples),
        list(baselines.values()),
    )
    classifiers = {"boosted_trees": model.trees, **dict(zip(baselines, fitted))}

    scored_df = boosting.to_ml_vectors(holdout_df)
    for name, classifier in classifiers.items():
        scored_df = classifier.transform(scored_df).select(
            *scored_df.columns, col("prediction").alias(name)
        )
    per_learner = [
        struct(
            lit(name).alias("learner"),
            *metrics.confusion_counts(col("indexed_label") == 1, col(name) == 1),
        )
        for name in classifiers
    ]
    counts = scored_df.agg(array(*per_learner).alias("learners")).select(
        inline("learners")
    )
    return counts.select(
        "*",
        metrics.accuracy().alias("accuracy"),
        metrics.weighted_f1().alias("f1"),
        _complete_row_count(model),
    )


def _fit_and_reload(examples: DataFrame, learner: Estimator) -> Transformer:
    """Fit a model, then save and reload it to drop its session reference, which can break task serialization."""
    spark = examples.sparkSession
    fitted = learner.fit(examples)
    folder = new_folder(spark, "learner")
    fitted.write().session(spark).save(folder)
    return type(fitted).read().session(spark).load(folder)
