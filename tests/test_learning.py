"""Tests for model training and evaluation. Reports are checked against a pure-Python traversal of the saved trees."""

import dataclasses
import math
import statistics
from unittest import mock

import pytest

from tests import plain, samples
from tests.comparing import (
    assert_binomial_count,
    assert_rows_equal,
    assert_results_equal,
    get_physical_plan,
    collect_records,
    collect_sorted_rows,
    run_sql,
)
from tests.samples import SMALL_TREE_SETTINGS
from tidemark.functions.splits import TEST, TRAIN, VALIDATE
from tidemark.jobs import training
from tidemark.jobs.census import prepare
from tidemark.learning import boosting
from tidemark.learning.boosting import GridPoint, TreeSettings
from tidemark.learning.model import Model
from tidemark.learning.preparation import Preprocessor
from tidemark.plans import census, census_sql, inputs, learning, log
from tidemark.schemas import CATEGORIES, MEASURES
from tidemark.sources import versions

COMPLETE_RECORDS = plain.get_complete_records(samples.CENSUS)
STUMP = TreeSettings(rounds=1, max_depth=1)


@pytest.fixture(scope="module")
def splits(spark, odd_tables) -> dict[int, list[dict]]:
    split_keys = dict(collect_sorted_rows(census.split_random(spark, odd_tables)))
    return plain.group_by(
        COMPLETE_RECORDS, lambda record: split_keys[record["record_id"]]
    )


def test_validation_report(validation, deployed, splits):
    pairs = deployed.pairs(splits[VALIDATE])
    assert tuple(
        validation[name] for name in ("tp", "fp", "fn", "tn")
    ) == plain.confusion_counts(pairs)
    assert (validation["complete_rows"], validation["total"]) == (
        len(COMPLETE_RECORDS),
        len(pairs),
    )
    assert validation["f1"] == pytest.approx(plain.weighted_f1(pairs))
    assert validation["match_pct"] == pytest.approx(100 * plain.accuracy(pairs))
    assert min(validation["f1"], validation["cv_f1"]) >= 0.8


def test_trees_are_fit_on_training_split_only(deployed, splits):
    root_sample_count = deployed.nodes[0, 0]["impurityStats"][0]
    assert root_sample_count == len(splits[TRAIN])


def test_all_predictions_match_cross_validated_model(
    spark, odd_tables, deployed, splits
):
    def make_expected_row(record: dict, split_key: int) -> tuple:
        label = record["label"]
        predicted = deployed.predict(record)
        prediction = (float(predicted == "high"), predicted, float(predicted == label))
        return (
            record["record_id"],
            split_key,
            label,
            float(label == "high"),
            deployed.probability(record),
            *prediction,
        )

    scored_df = learning.gbt_score_census(spark, odd_tables, SMALL_TREE_SETTINGS)
    assert_rows_equal(
        scored_df,
        (
            make_expected_row(record, split_key)
            for split_key in splits
            for record in splits[split_key]
        ),
    )


def test_confusion_matrix_on_test_split(spark, odd_tables, deployed, splits):
    pairs = deployed.pairs(splits[TEST])
    overall_metrics = (
        len(COMPLETE_RECORDS),
        plain.accuracy(pairs),
        plain.weighted_f1(pairs),
    )
    cells = [
        (label, predicted) for label in ("low", "high") for predicted in ("low", "high")
    ]
    expected = [(*cell, pairs.count(cell), *overall_metrics) for cell in cells]
    assert_rows_equal(
        learning.gbt_holdout_confusion(spark, odd_tables, SMALL_TREE_SETTINGS), expected
    )


def test_minority_class_sample(spark, odd_tables, deployed, splits):
    positives = sorted(
        (row for row in splits[VALIDATE] if row["label"] == "high"),
        key=lambda row: row["record_id"],
    )
    expected = [
        (
            row["record_id"],
            float(deployed.predict(row) == "high"),
            "high",
            1.0,
            deployed.preparation.recoded(row),
        )
        for row in positives[:10]
    ]
    assert_rows_equal(
        learning.gbt_positive_sample(spark, odd_tables, SMALL_TREE_SETTINGS), expected
    )


def test_correct_predictions_on_validation_split(spark, odd_tables, deployed, splits):
    expected = [
        (
            row["record_id"],
            row["label"],
            abs((row["label"] == "low") - deployed.probability(row)),
        )
        for row in splits[VALIDATE]
        if deployed.predict(row) == row["label"]
    ]
    assert_rows_equal(
        learning.gbt_validation_hits(spark, odd_tables, SMALL_TREE_SETTINGS), expected
    )


def test_parameters_are_read_from_saved_model(spark, odd_tables, deployed):
    hyperparams = (3, 3, 83, 0.21, 0.0001, 1.0, "logistic", 3, "f1")
    model_metadata = (
        ["low", "high"],
        len(deployed.preparation.features(COMPLETE_RECORDS[0])),
        3,
        len(deployed.nodes),
    )
    assert_rows_equal(
        learning.gbt_parameter_report(spark, odd_tables, SMALL_TREE_SETTINGS),
        [(*hyperparams, *model_metadata)],
    )


def test_log_loss_per_boosting_round(spark, odd_tables, deployed, splits):
    def log_loss(split_key: int, num_trees: int) -> float:
        label_probs = [
            abs((row["label"] == "low") - deployed.probability(row, num_trees))
            for row in splits[split_key]
        ]
        return -statistics.fmean(map(math.log, label_probs))

    best_round = min((1, 2, 3), key=lambda n: log_loss(VALIDATE, n))
    expected = [
        (
            n,
            log_loss(TRAIN, n),
            log_loss(VALIDATE, n),
            n == best_round,
            len(COMPLETE_RECORDS),
        )
        for n in (1, 2, 3)
    ]
    assert_rows_equal(
        learning.gbt_loss_by_round(spark, odd_tables, SMALL_TREE_SETTINGS), expected
    )


def test_feature_importance_ranks_predictive_features_first(
    spark, odd_tables, deployed
):
    ranks, names, importances, slot_counts = zip(
        *collect_sorted_rows(
            learning.gbt_feature_importance(spark, odd_tables, SMALL_TREE_SETTINGS)
        )
    )
    assert (list(ranks), set(names)) == (list(range(1, 13)), {*MEASURES, *CATEGORIES})
    assert {"education", "marital_status"} < set(names[:4])
    assert sum(importances) == pytest.approx(1)
    assert sum(slot_counts) == len(deployed.preparation.features(COMPLETE_RECORDS[0]))


def test_all_classifiers_are_evaluated_on_same_records(
    spark, odd_tables, deployed, splits
):
    tp, fp, fn, tn = plain.confusion_counts(deployed.pairs(splits[VALIDATE]))
    actual = {
        row["learner"]: row
        for row in collect_records(
            learning.learner_comparison(spark, odd_tables, SMALL_TREE_SETTINGS)
        )
    }
    assert set(actual) == {"boosted_trees", "random_forest", "logistic_regression"}
    assert (actual["boosted_trees"]["tp"], actual["boosted_trees"]["tn"]) == (tp, tn)
    for row in actual.values():
        assert (row["tp"] + row["fn"], row["fp"] + row["tn"]) == (tp + fn, fp + tn)
        assert row["f1"] >= 0.72


def test_out_of_fold_predictions(spark, odd_tables):
    actual = collect_records(
        learning.gbt_cross_validate(spark, odd_tables, SMALL_TREE_SETTINGS)
    )
    split_keys = {
        record_id: key
        for record_id, _, key in collect_sorted_rows(
            run_sql(census_sql.SPLIT_STABLE, odd_tables)
        )
    }
    expected = [
        (row["record_id"], row["label"])
        for row in COMPLETE_RECORDS
        if split_keys[row["record_id"]] == TRAIN
    ]
    assert sorted((row["record_id"], row["label"]) for row in actual) == sorted(
        expected
    )

    scores = {}
    for fold, rows in plain.group_by(actual, lambda row: row["fold"]).items():
        assert_binomial_count(len(rows), len(actual), 1 / 3)
        scores[fold] = plain.weighted_f1(
            [(row["label"], row["predicted_label"]) for row in rows]
        )
    assert set(scores) == {1, 2, 3} and min(scores.values()) >= 0.8
    for row in actual:
        assert (row["fold_f1"], row["cv_f1"]) == pytest.approx(
            (scores[row["fold"]], statistics.fmean(scores.values()))
        )


def test_grid_search_selects_best_hyperparameters(spark, odd_tables, validation):
    grid = [
        TreeSettings(rounds=1, max_depth=1),
        TreeSettings(rounds=2, max_depth=1),
        SMALL_TREE_SETTINGS,
    ]
    *stumps, best = sorted(
        collect_records(learning.gbt_grid_search(spark, odd_tables, grid)),
        key=lambda row: row["rounds"],
    )
    assert [(row["is_best"], row["validation_f1"]) for row in stumps] == [
        (False, None)
    ] * 2
    assert best["is_best"] and best["cv_f1"] > max(row["cv_f1"] for row in stumps)
    assert (best["cv_f1"], best["validation_f1"]) == pytest.approx(
        (validation["cv_f1"], validation["f1"])
    )
    assert best["cv_f1"] == pytest.approx(statistics.fmean(best["fold_f1"]))


def test_csv_prediction_reports_outcome_for_every_line(spark, odd_tables, deployed):
    rejected_lines = collect_sorted_rows(
        run_sql(census_sql.CENSUS_CSV_REJECTS, odd_tables)
    )
    expected = [
        (*line[:2], "malformed", None, None, None, None) for line in rejected_lines
    ]
    for line in collect_records(run_sql(census_sql.WELL_FORMED_LINES, odd_tables)):
        outcome, prediction = "scored", (None, None, None)
        if not plain.is_complete(line | {"label": "low"}):
            outcome = "incomplete"
        elif not deployed.preparation.knows(line):
            outcome = "unseen_category"
        else:
            matched = (
                float(deployed.predict(line) == line["label"])
                if plain.is_complete(line)
                else None
            )
            prediction = (deployed.probability(line), deployed.predict(line), matched)
        expected.append(
            (line["file_id"], line["line_no"], outcome, line["label"], *prediction)
        )
    assert len({row[2] for row in expected}) == 4
    assert_rows_equal(
        learning.census_csv_predict(spark, odd_tables, SMALL_TREE_SETTINGS), expected
    )


def test_weaker_challenger_is_not_promoted(spark, odd_tables, deployed, validation):
    grid = [STUMP, dataclasses.replace(STUMP, step_size=0.5), SMALL_TREE_SETTINGS]
    *candidates, incumbent = collect_sorted_rows(
        learning.gbt_challenger_promote(spark, odd_tables, grid, SMALL_TREE_SETTINGS)
    )
    entries = [
        row
        for row in plain.deduplicate_log_rows(map(plain.opened, samples.LOG))
        if row["topic"] == inputs.SCORING_TOPIC
    ]
    pairs = deployed.pairs(filter(deployed.preparation.can_score, entries))
    live_metrics = (
        len(pairs),
        sum(label == "high" for label, _ in pairs),
        *plain.confusion_counts(pairs),
        plain.weighted_f1(pairs),
    )
    assert incumbent == pytest.approx(
        (
            3,
            *dataclasses.astuple(SMALL_TREE_SETTINGS),
            validation["f1"],
            "incumbent",
            *live_metrics,
            True,
        )
    )
    candidate_statuses = [(row[7], row[-2] is None, row[-1]) for row in candidates]
    assert candidate_statuses == [("challenger", False, False), ("other", True, False)]


def test_grid_search_breaks_ties_in_favor_of_smaller_model():
    points = [
        GridPoint(TreeSettings(num_trees, depth), [0.9])
        for num_trees, depth in ((120, 3), (30, 5), (30, 3))
    ]
    assert boosting.select_best_point(points) is points[2]


def test_training_optimizations_do_not_change_predictions(spark, odd_tables):
    """Merging duplicates into weighted examples and truncating a larger ensemble matches a direct fit on all rows."""
    complete_df = inputs.read_complete_census(spark, odd_tables)
    prepared_df = Preprocessor.fit(complete_df).transform(
        complete_df.union(complete_df.filter("age < 30"))
    )
    vectors_df = boosting.to_ml_vectors(prepared_df, "record_id").selectExpr(
        "*", "1 AS weight"
    )
    baseline_model = boosting.fit_trees(
        vectors_df, dataclasses.replace(SMALL_TREE_SETTINGS, rounds=2)
    )
    optimized_model = boosting.truncate_ensemble(
        boosting.fit_trees(boosting.Examples.of(prepared_df).rows, SMALL_TREE_SETTINGS),
        2,
    )
    assert optimized_model.getNumTrees == 2
    assert_results_equal(
        *(
            model.transform(vectors_df).select("record_id", "prediction")
            for model in (optimized_model, baseline_model)
        )
    )


def test_multi_partition_examples_are_read_without_shuffle(spark, odd_tables):
    session = spark.newSession()
    session.conf.set(boosting.TASK_SIZE_SETTING, "50")
    complete_df = inputs.read_complete_census(session, odd_tables)
    examples_df = boosting.Examples.of(
        Preprocessor.fit(complete_df).transform(complete_df)
    ).rows
    assert (
        examples_df.rdd.getNumPartitions() > 10
        and "Exchange" not in get_physical_plan(examples_df)
    )
    assert (
        examples_df.count()
        < examples_df.groupBy().sum("weight").first()[0]
        == len(COMPLETE_RECORDS)
    )


def test_trees_do_not_depend_on_input_partitioning(spark, data_root):
    def fit_with_partitions(num_partitions: int) -> tuple[int, list[str]]:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", str(num_partitions))
        complete_df = inputs.read_complete_census(
            session, f"{data_root}/sf0.1"
        ).repartition(num_partitions)
        preprocessor = Preprocessor.fit(complete_df)
        assert preprocessor.row_count > 12_000
        model = Model.fit(
            preprocessor, preprocessor.transform(complete_df), TreeSettings(rounds=2)
        )
        return model.partitions, model.trees.toDebugString.splitlines()[1:]

    training_partitions, tree_dump = fit_with_partitions(1)
    assert training_partitions > 1 and fit_with_partitions(7) == (
        training_partitions,
        tree_dump,
    )


@pytest.mark.parametrize(
    ("query", "settings"),
    [(learning.gbt_cross_validate, STUMP), (learning.gbt_grid_search, [STUMP])],
)
def test_cross_validation_excludes_held_out_fold_from_training(
    spark, odd_tables, query, settings
):
    with mock.patch.object(boosting, "f1_score", wraps=boosting.f1_score) as f1_spy:
        query(spark, odd_tables, settings)
    train_sizes, holdout_sizes = [], []
    for (model, examples_df), _ in f1_spy.call_args_list:
        train_sizes.append(model.trees[0]._java_obj.rootNode().impurityStats().count())
        holdout_sizes.append(examples_df.groupBy().sum("weight").first()[0])
    assert len(holdout_sizes) == 3 and train_sizes == [
        sum(holdout_sizes) - size for size in holdout_sizes
    ]


def test_default_hyperparameters_and_search_grid():
    estimator = boosting.STANDARD.learner()
    params = [
        estimator.getOrDefault(name)
        for name in ("maxIter", "maxDepth", "maxBins", "stepSize", "minInfoGain")
    ]
    assert (params, boosting.FOLDS) == ([120, 5, 83, 0.21, 0.0001], 3)
    expected_grid = [
        (*shape, 83, 0.21, 0.0001) for shape in ((30, 3), (30, 5), (120, 3), (120, 5))
    ]
    assert list(map(dataclasses.astuple, learning.GRID)) == expected_grid


def test_model_with_custom_settings_is_not_deployed_as_default(
    spark, odd_tables, deployed
):
    assert (
        versions.latest_version(spark, inputs.deployment_folder(spark, odd_tables)) == 0
    )


def test_model_save_load_round_trip_preserves_predictions(spark, odd_tables, tmp_path):
    complete_df = inputs.read_complete_census(spark, odd_tables)
    preprocessor = Preprocessor.fit(complete_df)
    fitted = Model.fit(
        preprocessor,
        preprocessor.transform(complete_df),
        TreeSettings(rounds=2, max_depth=2),
    )
    fitted.save(spark, str(tmp_path))
    reloaded = Model.load(spark, str(tmp_path))
    assert reloaded.preparation == preprocessor
    before, after = (
        collect_sorted_rows(model.score(complete_df).select("record_id", "probability"))
        for model in (fitted, reloaded)
    )
    assert before == after


def test_validation_uses_original_holdout_after_resplitting(
    spark, odd_tables, splits, tmp_path
):
    complete_df = inputs.read_complete_census(spark, odd_tables)
    prepared_dir = f"{tmp_path}/prepared"
    models_dir = f"{tmp_path}/models"
    prepare(complete_df, prepared_dir)
    training.train(
        spark, prepared_dir, models_dir, [TreeSettings(rounds=1, max_depth=1)], folds=0
    )
    resplit_df = prepare(complete_df, prepared_dir, seed=1)
    assert resplit_df.filter(resplit_df.split_key == VALIDATE).count() != len(
        splits[VALIDATE]
    )
    assert training.validate(spark, prepared_dir, models_dir).first().total == len(
        splits[VALIDATE]
    )


def test_training_requires_complete_records(spark, empty_tables):
    with pytest.raises(ValueError, match="no complete records"):
        learning.census_train_validate(spark, empty_tables)


def test_grid_search_requires_at_least_two_folds(spark):
    with pytest.raises(ValueError, match="two or more folds"):
        training.train(spark, "prepared", "models", learning.GRID, folds=0)


@pytest.mark.slow
def test_default_model_is_accurate_on_holdout_and_log_records(spark, medium_tables):
    holdout_metrics = learning.gbt_holdout_confusion(spark, medium_tables).first()
    assert inputs.load_or_train_model(spark, medium_tables).trees.getNumTrees == 120
    assert min(holdout_metrics.accuracy, holdout_metrics.f1) >= 0.8
    assert (
        log.log_rescore_daily(spark, medium_tables)
        .selectExpr("sum(tp + tn) / sum(n)")
        .first()[0]
        >= 0.8
    )
