"""Tests that feature vectors reach the estimators unchanged and without a JSON round trip."""

from unittest import mock

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unwrap_udt, xxhash64

from tests.comparing import assert_results_equal, get_physical_plan
from tests.samples import SMALL_TREE_SETTINGS
from tidemark.functions.splits import TRAIN, random_split
from tidemark.jobs import census, training
from tidemark.learning import boosting
from tidemark.learning.boosting import TreeSettings
from tidemark.learning.preparation import Preprocessor
from tidemark.plans import inputs, learning
from tidemark.sources.split_folders import read_splits


def _compute_digests(prepared_df: DataFrame) -> DataFrame:
    """Hash each row's vector and label. The hash determines training data layout, so equal digests give equal trees."""
    return prepared_df.select(
        xxhash64(unwrap_udt("norm_vector"), "indexed_label").alias("digest")
    )


def _spy_on_examples():
    return mock.patch.object(boosting.Examples, "of", wraps=boosting.Examples.of)


def test_retraining_preserves_vectors_without_json_parsing(spark, odd_tables, tmp_path):
    census_df = inputs.read_complete_census(spark, odd_tables)
    with _spy_on_examples() as examples_spy:
        training.retrain(
            census_df.filter("age < 40"),
            census_df.filter("age >= 40"),
            str(tmp_path),
            TreeSettings(1, 1),
        )
    [train_df] = examples_spy.call_args.args
    assert "from_json" not in get_physical_plan(train_df)
    assert_results_equal(
        _compute_digests(train_df),
        _compute_digests(Preprocessor.fit(census_df).transform(census_df)),
    )


def test_splits_are_written_without_json_and_read_back_with_vectors(
    spark, odd_tables, tmp_path
):
    census_df = inputs.read_complete_census(spark, odd_tables)
    with mock.patch.object(
        census, "write_splits", wraps=census.write_splits
    ) as write_splits_spy:
        census.prepare(census_df, str(tmp_path))
    assert "from_json" not in get_physical_plan(write_splits_spy.call_args.args[0])
    assert_results_equal(
        _compute_digests(read_splits(spark, str(tmp_path))),
        _compute_digests(Preprocessor.fit(census_df).transform(census_df)),
    )


def test_learner_comparison_preserves_vectors_without_json_parsing(
    spark, odd_tables, deployed
):
    with _spy_on_examples() as examples_spy:
        learning.learner_comparison(spark, odd_tables, SMALL_TREE_SETTINGS)
    [train_df] = examples_spy.call_args.args
    assert "from_json" not in get_physical_plan(train_df)
    census_df = inputs.read_complete_census(spark, odd_tables)
    expected_df = Preprocessor.fit(census_df).transform(
        census_df.filter(random_split(col("record_id")) == TRAIN)
    )
    assert_results_equal(_compute_digests(train_df), _compute_digests(expected_df))


def test_splits_are_written_without_sorting(spark, odd_tables, tmp_path):
    census_df = inputs.read_complete_census(spark, odd_tables)
    splits_df = census.prepare(census_df, str(tmp_path))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    write_plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in write_plan and "Sort" not in write_plan
    expected_df = census_df.select(
        "record_id", random_split(col("record_id")).alias("split_key")
    )
    assert_results_equal(splits_df.select(expected_df.columns), expected_df)
