"""Tests comparing training on wide sparse vectors with Spark ML's estimators. All examples are synthetic."""

import pickle
from unittest import mock

import pytest
from pyspark import RDD
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector, SparseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod, when

from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.samples import SMALL_TREE_SETTINGS
from tidemark.functions.vectors import sparse_vector
from tidemark.learning import boosting, sparse_boosting
from tidemark.learning.binning import BINNING_SAMPLE_SIZE, Bins, DatasetStats
from tidemark.learning.boosting import TreeSettings
from tidemark.plans import learning

SHALLOW_TREE_SETTINGS = TreeSettings(rounds=2, max_depth=2)


def _make_prepared_df(
    spark: SparkSession, num_rows: int, num_features: int
) -> DataFrame:
    """Build labeled sparse vectors with two numeric and two one-hot encoded features.

    One numeric feature can be negative. One categorical feature has four values; the other has high cardinality,
    but only a few records differ from its default value.
    """

    def hash_bucket(salt: int, num_buckets: int):
        return pmod(F.hash("id", lit(salt)), lit(num_buckets))

    rare_category_index = when(
        hash_bucket(4, 50) == 0, hash_bucket(5, num_features - 7) + 7
    ).otherwise(6)
    indices = array(lit(0), lit(1), hash_bucket(3, 4) + 2, rare_category_index)
    values = array(
        hash_bucket(1, 500) / 500, hash_bucket(2, 9) - 4.0, lit(1.0), lit(1.0)
    )
    score = (
        hash_bucket(1, 500)
        + 40 * hash_bucket(2, 9)
        + 90 * hash_bucket(3, 4)
        + hash_bucket(6, 700)
    )
    return spark.range(0, num_rows, 1, 3).select(
        col("id").alias("record_id"),
        sparse_vector(num_features, indices, values, lit(True)).alias("norm_vector"),
        (score > 950).cast("double").alias("indexed_label"),
    )


def _forbid_dense_fits():
    return mock.patch.object(
        GBTClassifier,
        "fit",
        side_effect=AssertionError("A bin was stored for every slot"),
    )


@pytest.fixture
def sparse_session(spark) -> SparkSession:
    session = spark.newSession()
    session.conf.set(boosting.DENSE_SIZE_SETTING, "0")
    return session


@pytest.mark.parametrize("count", [BINNING_SAMPLE_SIZE // 4, 3 * BINNING_SAMPLE_SIZE])
def test_sparse_boosting_matches_spark_ml(sparse_session, monkeypatch, count):
    monkeypatch.setattr(sparse_boosting, "CHAINED_ROUNDS", 3)
    cv_examples = boosting.Examples.of(
        _make_prepared_df(sparse_session, count, 40), folds=2
    )
    examples_df = cv_examples.rows
    deep_settings = TreeSettings(5, 3, min_gain=0.01)
    shallow_settings = TreeSettings(2, 2, 32, 0.1, 0.0)
    with _forbid_dense_fits():
        sparse_models = boosting.fit_models(
            examples_df,
            [
                (deep_settings, col("weight")),
                (shallow_settings, cv_examples.weight_without(1)),
            ],
        )
    spark_ml_models = [
        deep_settings.learner().fit(examples_df),
        shallow_settings.learner().fit(cv_examples.only(2)),
    ]

    def predict_probabilities(model) -> list[float]:
        return (
            model.transform(examples_df)
            .select(vector_to_array(col("probability"))[1])
            .toArrow()[0]
            .to_pylist()
        )

    def get_last_root_stats(model) -> list[float]:
        root = model.trees[-1]._java_obj.rootNode()
        return [
            root.impurity(),
            root.gain(),
            root.impurityStats().rawCount(),
            *root.impurityStats().stats(),
        ]

    for actual, expected in zip(sparse_models, spark_ml_models, strict=True):
        assert (actual.totalNumNodes, actual.treeWeights) == (
            expected.totalNumNodes,
            expected.treeWeights,
        )
        assert predict_probabilities(actual) == pytest.approx(
            predict_probabilities(expected), abs=1e-9
        )
        assert actual.featureImportances.toArray() == pytest.approx(
            expected.featureImportances.toArray(), abs=1e-9
        )
        assert get_last_root_stats(actual) == pytest.approx(
            get_last_root_stats(expected)
        )


def test_binned_size_does_not_grow_with_vocabulary(spark):
    examples_df = boosting.Examples.of(_make_prepared_df(spark, 5_000, 1_000_000)).rows
    stats = DatasetStats.of(examples_df)
    blocks = (
        Bins.fit(examples_df, stats, 83).blocks(examples_df, [col("weight")]).collect()
    )
    assert sum(int(block.weights.sum()) for block in blocks) == 5_000
    assert len(pickle.dumps(blocks)) < 25 * stats.examples


def test_cross_validation_avoids_dense_binning_for_large_vocabulary(spark):
    examples = boosting.Examples.of(
        _make_prepared_df(spark, 3_000, 100_000), boosting.FOLDS
    )
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    with _forbid_dense_fits():
        [cv_result], model = boosting.cross_validate(examples, [SHALLOW_TREE_SETTINGS])
    assert (model.numFeatures, model.getNumTrees, model.getMaxBins()) == (
        100_000,
        2,
        83,
    )
    assert model.trees[0]._java_obj.rootNode().impurityStats().count() == 3_000
    assert len(cv_result.fold_f1) == 3 and min(cv_result.fold_f1) > 0.6
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before


def test_constant_features_produce_single_leaf_trees(sparse_session):
    constant_vector = sparse_vector(3, array(lit(0)), array(lit(1.0)), lit(True))
    examples_df = boosting.Examples.of(
        _make_prepared_df(sparse_session, 20, 40).withColumn(
            "norm_vector", constant_vector
        )
    ).rows
    assert (
        boosting.fit_trees(examples_df, SHALLOW_TREE_SETTINGS).totalNumNodes
        == SHALLOW_TREE_SETTINGS.rounds
    )


def test_batched_challenger_training_matches_individual_fits(
    spark, sparse_session, odd_tables, deployed
):
    grid = [
        SHALLOW_TREE_SETTINGS,
        TreeSettings(2, 2, max_bins=32, step_size=0.1),
        SMALL_TREE_SETTINGS,
    ]
    expected = collect_sorted_rows(
        learning.gbt_challenger_promote(spark, odd_tables, grid, SMALL_TREE_SETTINGS)
    )
    grow_trees_patch = mock.patch.object(
        sparse_boosting, "grow_trees", wraps=sparse_boosting.grow_trees
    )
    with _forbid_dense_fits(), grow_trees_patch as grow_trees_spy:
        assert_rows_equal(
            learning.gbt_challenger_promote(
                sparse_session, odd_tables, grid, SMALL_TREE_SETTINGS
            ),
            expected,
        )
    assert grow_trees_spy.call_count == 1


def test_batched_grid_search_matches_individual_fits(spark, sparse_session, odd_tables):
    grid = boosting.build_settings_grid(rounds=(1, 2), max_depth=(1, 2))
    expected = collect_sorted_rows(learning.gbt_grid_search(spark, odd_tables, grid))
    with _forbid_dense_fits():
        assert_rows_equal(
            learning.gbt_grid_search(sparse_session, odd_tables, grid), expected
        )


def test_blocks_are_persisted_deserialized(sparse_session):
    examples_df = boosting.Examples.of(_make_prepared_df(sparse_session, 200, 40)).rows
    with mock.patch.object(
        RDD, "persist", autospec=True, side_effect=RDD.persist
    ) as persist_spy:
        boosting.fit_trees(examples_df, SHALLOW_TREE_SETTINGS)
    storage_levels = [call.args[1] for call in persist_spy.call_args_list]
    assert storage_levels and all(
        level.deserialized and level.useDisk for level in storage_levels
    )


def test_scoring_densifies_only_narrow_vectors_without_changing_f1(spark, monkeypatch):
    examples_df = boosting.Examples.of(_make_prepared_df(spark, 500, 40)).rows
    model = boosting.truncate_ensemble(
        boosting.fit_trees(examples_df, SHALLOW_TREE_SETTINGS), 1
    )
    scores = []
    with mock.patch.object(
        GBTClassificationModel, "transform", wraps=model.transform
    ) as transform_spy:
        scores.append(boosting.f1_score(model, examples_df))
        monkeypatch.setattr(boosting, "DENSE_SCORING_SLOTS", 39)
        scores.append(boosting.f1_score(model, examples_df))
    assert [
        type(call.args[0].first().vector) for call in transform_spy.call_args_list
    ] == [DenseVector, SparseVector]
    assert scores[0] == scores[1] > 0.5
