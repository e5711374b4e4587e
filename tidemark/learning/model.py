"""A fitted preprocessor and the gradient-boosted trees (GBT) trained on its output, saved and loaded together."""

import dataclasses
import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tidemark.frames import create_small_df
from tidemark.learning import boosting
from tidemark.learning.boosting import FOLDS, METRIC, STANDARD, GridPoint, TreeSettings
from tidemark.learning.preparation import Preprocessor
from tidemark.sources import files, versions


@dataclass(frozen=True)
class Model:
    """A fitted preprocessor and GBT classifier with their training metadata.

    ``grid`` and ``metric`` describe the cross-validation run, if any. ``version`` is set on load.
    ``splits_version`` is the version of the prepared dataset that supplied the training split, if any.
    ``partitions`` is the training partition count; the same data and partition count reproduce the same trees.
    """

    preparation: Preprocessor
    trees: GBTClassificationModel
    grid: Sequence[GridPoint] = ()
    metric: str | None = None
    version: int | None = None
    splits_version: int | None = None
    partitions: int | None = None

    @classmethod
    def fit(
        cls,
        preprocessor: Preprocessor,
        train_df: DataFrame,
        settings: TreeSettings = STANDARD,
    ) -> Self:
        """Fit a GBT classifier on records already transformed by the preprocessor."""
        examples = boosting.Examples.of(train_df)
        return cls(
            preprocessor,
            boosting.fit_trees(examples.rows, settings),
            partitions=examples.partitions,
        )

    @classmethod
    def cross_validate(
        cls,
        preprocessor: Preprocessor,
        train_df: DataFrame,
        param_grid: Sequence[TreeSettings] = (STANDARD,),
        num_folds: int = FOLDS,
    ) -> Self:
        """Like :meth:`fit`, but select hyperparameters by cross-validation on random folds keyed on ``record_id``."""
        examples = boosting.Examples.of(train_df, num_folds)
        grid_points, trees = boosting.cross_validate(examples, param_grid)
        return cls(
            preprocessor, trees, grid_points, METRIC, partitions=examples.partitions
        )

    @property
    def settings(self) -> TreeSettings:
        """The hyperparameters used to fit the trees."""
        param_names = ("maxIter", "maxDepth", "maxBins", "stepSize", "minInfoGain")
        return TreeSettings(*map(self.trees.getOrDefault, param_names))

    @property
    def cv_f1(self) -> float | None:
        """The mean cross-validation F1 of the best grid point, or None if the model was not cross-validated."""
        return boosting.select_best_point(self.grid).cv_f1 if self.grid else None

    def score(self, df: DataFrame) -> DataFrame:
        """Preprocess a batch or streaming DataFrame of complete records and run :meth:`predict`."""
        return self.predict(self.preparation.transform(df))

    def predict(self, prepared: DataFrame) -> DataFrame:
        """Add ``probability`` of label index 1, ``prediction``, ``predicted_label`` and the 0/1 flag ``matched``.

        All four are null for records that have no feature vector because of an unseen value.
        """
        has_vector = col("l1_norm").isNotNull()
        use_dense = self.preparation.width <= boosting.DENSE_SCORING_SLOTS
        vector = self.preparation.dense_vector() if use_dense else col("norm_vector")
        scored_df = self.trees.transform(prepared.withColumn("vector", vector)).select(
            *prepared.columns,
            when(has_vector, vector_to_array(col("probability"))[1]).alias(
                "probability"
            ),
            when(has_vector, col("prediction")).alias("prediction"),
        )
        return self.preparation.with_predicted_label(scored_df)

    def save(self, spark: SparkSession, folder: str) -> int:
        """Save the model as the folder's latest version, replacing older ones, and return the version number."""

        def write_artifacts(path: str) -> None:
            self.trees.write().session(spark).save(f"{path}/trees")
            self.preparation.write_into(spark, path)
            grid = [dataclasses.asdict(point) for point in self.grid]
            provenance = {
                "splits_version": self.splits_version,
                "partitions": self.partitions,
            }
            metadata = {"metric": self.metric, "grid": grid, **provenance}
            files.write_text(
                spark, f"{path}/validation.json", json.dumps(metadata, indent=1)
            )

        return versions.save(spark, folder, write_artifacts)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, version: int | None = None) -> Self:
        """Load a saved model, defaulting to the latest version."""
        version, path = versions.resolve_version(spark, folder, version)
        metadata = json.loads(files.read_text(spark, f"{path}/validation.json"))
        return cls(
            Preprocessor.load(spark, folder, version),
            GBTClassificationModel.read().session(spark).load(f"{path}/trees"),
            [
                GridPoint(TreeSettings(**point["settings"]), point["fold_f1"])
                for point in metadata["grid"]
            ],
            metadata["metric"],
            version,
            metadata.get("splits_version"),
            metadata.get("partitions"),
        )

    def parameters(self, spark: SparkSession) -> DataFrame:
        """Return one row with the model's hyperparameters and size statistics."""
        trees = self.trees
        summary = {
            "rounds int": trees.getMaxIter(),
            "max_depth int": trees.getMaxDepth(),
            "max_bins int": trees.getMaxBins(),
            "step_size double": trees.getStepSize(),
            "min_gain double": trees.getMinInfoGain(),
            "subsampling_rate double": trees.getSubsamplingRate(),
            "loss string": trees.getLossType(),
            "folds int": len(self.grid[0].fold_f1) if self.grid else None,
            "metric string": self.metric,
            "labels array<string>": self.preparation.labels,
            "feature_count int": trees.numFeatures,
            "tree_count int": trees.getNumTrees,
            "node_count int": trees.totalNumNodes,
        }
        return create_small_df(spark, [summary.values()], ", ".join(summary))

    def field_importance(self, spark: SparkSession) -> DataFrame:
        """Rank input fields by gain-based feature importance, summing over each categorical field's one-hot slots."""
        slots = self.preparation.slots
        importances = self.trees.featureImportances.toArray()
        totals = {
            name: float(importances[indices.start : indices.stop].sum())
            for name, indices in slots.items()
        }
        ranked = sorted(slots, key=lambda name: (-totals[name], name))
        rows = [
            (rank, name, totals[name], len(slots[name]))
            for rank, name in enumerate(ranked, start=1)
        ]
        return create_small_df(
            spark,
            rows,
            "importance_rank int, field_name string, importance double, slots int",
        )
