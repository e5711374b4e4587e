"""Convert trees trained outside Spark ML into a Spark ML model by writing and loading its persistence format."""

import itertools
import json
import time
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import SparkSession

from tidemark.frames import create_small_df
from tidemark.sources import files
from tidemark.sources.workspace import new_folder

# The children of node n are 2n and 2n + 1.
ROOT = 1

_NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)
_TREE_PARAM_NAMES = (
    "featuresCol",
    "labelCol",
    "weightCol",
    "maxBins",
    "maxDepth",
    "minInfoGain",
    "seed",
)


@dataclass
class Node:
    """A tree node's total sample weight, target statistics and optional split.

    ``total`` and ``squares`` are the weighted sum and weighted sum of squares of the targets.
    """

    weight: float
    total: float
    squares: float = 0.0
    examples: int = 0
    gain: float | None = None
    slot: int | None = None
    threshold: float | None = None

    @property
    def prediction(self) -> float:
        """The weighted mean of the targets."""
        return self.total / self.weight


class Tree(NamedTuple):
    """A tree's nodes, keyed by node ID, and its weight in the ensemble."""

    nodes: dict[int, Node]
    weight: float


def to_spark_model(
    spark: SparkSession, learner: GBTClassifier, trees: list[Tree], num_features: int
) -> GBTClassificationModel:
    """Build a ``GBTClassificationModel`` from the trees, using the estimator's params and the given feature count."""
    model_params = {
        param.name: value for param, value in learner.extractParamMap().items()
    }

    def build_metadata(
        class_name: str, uid: str, param_map: dict, **extra_metadata: int
    ) -> str:
        provenance = {
            "timestamp": int(1000 * time.time()),
            "sparkVersion": spark.version,
            "uid": uid,
        }
        params = {"paramMap": param_map, "defaultParamMap": {}}
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.{class_name}",
                **provenance,
                **params,
                **extra_metadata,
            }
        )

    tree_params = {name: model_params[name] for name in _TREE_PARAM_NAMES}
    tree_rows = [
        (
            i,
            build_metadata(
                "regression.DecisionTreeRegressionModel",
                f"{learner.uid}_{i}",
                tree_params,
            ),
            tree.weight,
        )
        for i, tree in enumerate(trees)
    ]
    node_rows = [
        (i, row)
        for i, tree in enumerate(trees)
        for row in _flatten_subtree(tree.nodes, ROOT, 0)
    ]
    dimensions = {"numFeatures": num_features, "numTrees": len(trees)}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", learner.uid, model_params, **dimensions
    )
    folder = new_folder(spark, "trees")
    files.write_text(spark, f"{folder}/metadata/part-00000", model_metadata)
    create_small_df(spark, tree_rows, "_1 int, _2 string, _3 double").coalesce(
        1
    ).write.parquet(f"{folder}/treesMetadata")
    create_small_df(spark, node_rows, _NODES_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/data"
    )
    return GBTClassificationModel.read().session(spark).load(folder)


def _flatten_subtree(nodes: dict[int, Node], node_id: int, row_id: int) -> list[tuple]:
    """Flatten a subtree into rows in pre-order. As in Spark ML, sibling leaves with equal predictions are merged."""
    node = nodes[node_id]
    variance = max(node.squares / node.weight - node.prediction**2, 0.0)
    prediction = node.prediction
    statistics = (variance, [node.weight, node.total, node.squares], node.examples)
    if node.slot is not None:
        left = _flatten_subtree(nodes, 2 * node_id, row_id + 1)
        right = _flatten_subtree(nodes, 2 * node_id + 1, row_id + 1 + len(left))
        predictions = {row[1] for row in itertools.chain(left, right)}
        if len(predictions) > 1:
            split = (
                node.gain,
                left[0][0],
                right[0][0],
                (node.slot, [node.threshold], -1),
            )
            return [(row_id, prediction, *statistics, *split), *left, *right]
        [prediction] = predictions
    return [(row_id, prediction, *statistics, -1.0, -1, -1, (-1, [], -1))]
