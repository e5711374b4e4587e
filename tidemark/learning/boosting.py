"""Fitting and cross-validating Spark ML's gradient-boosted trees on prepared records."""

import dataclasses
import itertools
import math
import statistics
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, xxhash64

from tidemark.functions.metrics import confusion_counts, weighted_f1
from tidemark.functions.splits import DEFAULT_SEED, random_fold
from tidemark.learning import sparse_boosting
from tidemark.learning.binning import Bins, DatasetStats
from tidemark.learning.tree_files import Tree, to_spark_model
from tidemark.sources.workspace import shared_folder

FOLDS = 3
METRIC = "f1"

# Maximum number of concurrent fits. A single fit runs hundreds of short jobs and leaves the cluster idle between them.
CONCURRENT_FITS = 8

# Session config key for the number of training records per additional task. Each tree level runs a job over all
# examples, so tasks must be large enough to justify their scheduling overhead.
TASK_SIZE_SETTING = "spark.tidemark.recordsPerTrainingTask"
_RECORDS_PER_TASK = 100_000

# Session config key for the largest dataset (examples x features) trained with Spark ML's tree learners. They store and
# scan a bin for every feature, including zeros, but their jobs have less startup overhead than the sparse trainer's.
DENSE_SIZE_SETTING = "spark.tidemark.maxDenseTrainingCells"
_DENSE_CELLS = 10_000_000

# Vectors with up to this many features are scored in dense form. Sparse ones need an index search at every tree node.
DENSE_SCORING_SLOTS = 512


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for a single fit. The defaults define the standard model."""

    rounds: int = 120
    max_depth: int = 5
    max_bins: int = 83
    step_size: float = 0.21
    min_gain: float = 0.0001

    def learner(self) -> GBTClassifier:
        """Build an estimator configured for the columns of :class:`Examples`."""
        return GBTClassifier(
            featuresCol="vector",
            labelCol="indexed_label",
            weightCol="weight",
            maxIter=self.rounds,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            stepSize=self.step_size,
            minInfoGain=self.min_gain,
            seed=DEFAULT_SEED,
        )


STANDARD = TreeSettings()
SETTINGS_COLUMNS = (
    "rounds int, max_depth int, max_bins int, step_size double, min_gain double"
)


def build_settings_grid(**choices: Sequence[float]) -> tuple[TreeSettings, ...]:
    """Return all combinations of the given values, the last argument varying fastest. Other settings use defaults."""
    return tuple(
        TreeSettings(**dict(zip(choices, values)))
        for values in itertools.product(*choices.values())
    )


@dataclass(frozen=True)
class GridPoint:
    """A hyperparameter combination and its weighted F1 on each held-out fold."""

    settings: TreeSettings
    fold_f1: list[float]

    @property
    def cv_f1(self) -> float:
        """The unweighted mean of the per-fold F1 scores."""
        return statistics.fmean(self.fold_f1)


def select_best_point(points: Sequence[GridPoint]) -> GridPoint:
    """Return the grid point with the highest F1, breaking ties by fewest rounds, then by smallest depth."""
    return min(
        points,
        key=lambda point: (
            -point.cv_f1,
            point.settings.rounds,
            point.settings.max_depth,
        ),
    )


def to_ml_vectors(prepared: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the Spark ML input columns ``vector`` and ``indexed_label``, plus any ``extra_cols``."""
    return prepared.select(
        col("norm_vector").alias("vector"), "indexed_label", *extra_cols
    )


@dataclass(frozen=True)
class Examples:
    """Training examples with ``vector``, ``indexed_label`` and ``weight`` columns, checkpointed for repeated scans.

    Duplicate records are merged into one example weighted by their count, which avoids task skew. Each example also
    stores its weight per fold, so one table serves every fold as well as the fit on the full dataset.
    """

    rows: DataFrame
    folds: range
    partitions: int

    @classmethod
    def of(cls, prepared: DataFrame, folds: int = 0) -> Self:
        """Deduplicate the records, partition and sort them by hash, and checkpoint them to the shared folder.

        Folds are assigned from ``record_id``. Spark ML samples split points by row position, and boosting pairs
        examples with their errors by row position. The layout therefore depends only on the records and
        :data:`TASK_SIZE_SETTING`, not on the cluster. Unlike a shuffle, the checkpoint preserves row order when an
        executor is lost.
        """
        spark = prepared.sparkSession
        fold_ids = range(1, folds + 1)
        shared_folder(spark)
        partitions = 1 + math.ceil(
            prepared.count()
            / int(spark.conf.get(TASK_SIZE_SETTING, str(_RECORDS_PER_TASK)))
        )
        fold_counts = [
            count_if(random_fold(col("record_id"), folds) == k).alias(f"in_{k}")
            for k in fold_ids
        ]
        grouped = prepared.groupBy(col("norm_vector").alias("vector"), "indexed_label")
        df = grouped.agg(count("*").alias("weight"), *fold_counts)
        key = xxhash64("vector", "indexed_label")
        return cls(
            df.repartition(partitions, key).sortWithinPartitions(key).checkpoint(),
            fold_ids,
            partitions,
        )

    def only(self, fold: int) -> DataFrame:
        """Return the examples in the given fold."""
        return _apply_weights(self.rows, col(f"in_{fold}"))

    def weight_without(self, fold: int | None) -> Column:
        """Return each example's weight excluding the given fold, or its full weight if ``fold`` is None."""
        return col("weight") if fold is None else col("weight") - col(f"in_{fold}")


def _apply_weights(examples: DataFrame, weight: Column) -> DataFrame:
    return examples.withColumn("weight", weight).filter(col("weight") > 0)


def map_concurrently[Item, Result](
    spark: SparkSession, work: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply ``work`` to each item in a thread pool so that their Spark jobs run concurrently."""
    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


def is_within_dense_limit(spark: SparkSession, extent: DatasetStats) -> bool:
    """Return whether the dense size (examples x features) is within :data:`DENSE_SIZE_SETTING`."""
    return extent.examples * extent.width <= int(
        spark.conf.get(DENSE_SIZE_SETTING, str(_DENSE_CELLS))
    )


def fit_trees(
    examples: DataFrame, settings: TreeSettings = STANDARD
) -> GBTClassificationModel:
    """Fit a single gradient-boosted tree model."""
    return fit_models(examples, [(settings, col("weight"))])[0]


def fit_models(
    examples: DataFrame, tasks: Sequence[tuple[TreeSettings, Column]]
) -> list[GBTClassificationModel]:
    """Fit one model per (settings, weight column) pair. Small fits run concurrently; large fits share Spark jobs."""
    spark = examples.sparkSession
    weighted_dfs = [_apply_weights(examples, weight) for _, weight in tasks]
    dataset_stats = map_concurrently(spark, DatasetStats.of, weighted_dfs)
    if not all(stats.examples for stats in dataset_stats):
        raise ValueError("There are no complete records to train on")
    if all(is_within_dense_limit(spark, stats) for stats in dataset_stats):
        return map_concurrently(
            spark,
            lambda i: tasks[i][0].learner().fit(weighted_dfs[i]),
            range(len(tasks)),
        )

    def build_fit_spec(i: int) -> sparse_boosting.FitSpec:
        (settings, weight), stats = tasks[i], dataset_stats[i]
        # copy() triggers Spark ML's parameter validation, as fit() would.
        estimator = settings.learner().copy()
        return sparse_boosting.FitSpec(
            weight,
            stats,
            Bins.fit(weighted_dfs[i], stats, settings.max_bins),
            estimator,
        )

    def build_model(
        fit_result: tuple[sparse_boosting.FitSpec, list[Tree]],
    ) -> GBTClassificationModel:
        spec, trees = fit_result
        return to_spark_model(spark, spec.learner, trees, spec.extent.width)

    models = []
    for task_indices in itertools.batched(range(len(tasks)), CONCURRENT_FITS):
        specs = map_concurrently(spark, build_fit_spec, task_indices)
        models += map_concurrently(
            spark,
            build_model,
            list(zip(specs, sparse_boosting.grow_trees(examples, specs))),
        )
    return models


def f1_score(trees: GBTClassificationModel, examples: DataFrame) -> float:
    """Return the model's weighted F1 on the examples, or 0 if there are none."""
    count_exprs = confusion_counts(
        col("indexed_label") == 1, col("prediction") == 1, weight=col("weight")
    )
    if trees.numFeatures <= DENSE_SCORING_SLOTS:
        examples = examples.withColumn(
            "vector", array_to_vector(vector_to_array(col("vector")))
        )
    return (
        trees.transform(examples).agg(*count_exprs).select(weighted_f1()).first()[0]
        or 0.0
    )


def fit_fold_models(
    examples: Examples, settings: TreeSettings
) -> list[GBTClassificationModel]:
    """Fit one model per fold, each trained on the remaining folds."""
    return fit_models(
        examples.rows,
        [(settings, examples.weight_without(fold)) for fold in examples.folds],
    )


def cross_validate(
    examples: Examples, grid: Sequence[TreeSettings]
) -> tuple[list[GridPoint], GBTClassificationModel]:
    """Score every grid point on the same random folds; return the scores and the best model refitted on all data.

    Boosting only appends trees, so points that differ only in ``rounds`` reuse the fit with the most rounds. For a
    single-point grid the best point is known in advance, so the refit runs alongside the per-fold fits.
    """
    spark = examples.rows.sparkSession

    def with_max_rounds(settings: TreeSettings) -> TreeSettings:
        variants = [
            other
            for other in grid
            if dataclasses.replace(other, rounds=settings.rounds) == settings
        ]
        return max(variants, key=lambda other: other.rounds)

    tasks = [
        (settings, fold)
        for settings in dict.fromkeys(map(with_max_rounds, grid))
        for fold in examples.folds
    ]
    if len(grid) == 1:
        tasks.append((grid[0], None))
    weighted_tasks = [
        (settings, examples.weight_without(fold)) for settings, fold in tasks
    ]
    models = dict(zip(tasks, fit_models(examples.rows, weighted_tasks)))

    def evaluate_fold(settings: TreeSettings, fold: int) -> float:
        trees = truncate_ensemble(
            models[with_max_rounds(settings), fold], settings.rounds
        )
        return f1_score(trees, examples.only(fold))

    def evaluate_settings(settings: TreeSettings) -> GridPoint:
        return GridPoint(
            settings, [evaluate_fold(settings, fold) for fold in examples.folds]
        )

    points = map_concurrently(spark, evaluate_settings, grid)
    best = select_best_point(points).settings
    return points, (
        models[best, None] if (best, None) in models else fit_trees(examples.rows, best)
    )


def truncate_ensemble(
    trees: GBTClassificationModel, rounds: int
) -> GBTClassificationModel:
    """Keep the first ``rounds`` trees, for prediction. Calls the JVM constructor because PySpark does not wrap it."""
    if rounds >= trees.getNumTrees:
        return trees
    java_model = trees._java_obj
    java_class = (
        SparkSession.active()._jvm.org.apache.spark.ml.classification.GBTClassificationModel
    )
    truncated = java_class(
        trees.uid,
        java_model.trees()[:rounds],
        java_model.treeWeights()[:rounds],
        trees.numFeatures,
    )
    return GBTClassificationModel(truncated).setFeaturesCol(trees.getFeaturesCol())


def log_loss_by_round(
    trees: GBTClassificationModel, prepared: DataFrame
) -> list[float | None]:
    """Return the mean log loss after each boosting round."""
    examples = to_ml_vectors(prepared).withColumn("weight", lit(1))
    if examples.isEmpty():
        return [None] * trees.getNumTrees
    # Spark reports deviance, which is twice the log loss.
    return [deviance / 2 for deviance in trees.evaluateEachIteration(examples)]
