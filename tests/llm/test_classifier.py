"""Tests for the quality classifier's n-gram counts, solver and held-out accuracy."""

import random
import zlib
from unittest import mock

import numpy as np
import pytest

from tests.comparing import get_physical_plan, collect_records, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)
from tidemark.frames import create_small_df
from tidemark.llm import classifier, linear, queries
from tidemark.llm.classifier import TrainingSettings

SMALL_TRAINING_SETTINGS = TrainingSettings(feature_bits=16)

_rng = random.Random(1)
ROWS = [
    (doc_id, (prose if doc_id % 4 else junk)(_rng, _rng.randint(20, 200)))
    for doc_id in range(300)
]
LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]


def _make_labels_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, quality int"), "text"
    )


def test_classifies_unlabelled_texts_and_scores_edge_cases(spark, tmp_path):
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, start=1000),
        (None, "no id"),
        ROWS[250],
        (2000, prose(_rng, 100_000)),
    ]
    input_df = with_conflicting_columns(
        documents(spark, ROWS + edge_case_rows), "score", "quality"
    )
    edge_case_labels = [
        LABELS[1],
        (201, None),
        (202, 7),
        (None, 0),
        (204, 0),
        (204, 1),
        (1000, 1),
        (5000, 0),
    ]
    model = classifier.train(
        input_df,
        _make_labels_df(spark, LABELS + edge_case_labels),
        SMALL_TRAINING_SETTINGS,
    )
    scored_rows = collect_sorted_rows(model.score(input_df).select("doc_id", "score"))
    scores = dict(scored_rows)
    assert len(scored_rows) == len(ROWS + edge_case_rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert all(
        (scores[doc_id] >= 0.7) == (doc_id % 4 > 0) for doc_id in range(200, 300)
    )
    assert scores[1000] == scores[1001] == scores[1002] and scores[2000] >= 0.7

    reloaded_model = classifier.QualityModel.load(
        spark, str(tmp_path), model.save(spark, str(tmp_path))
    )
    assert (
        collect_sorted_rows(reloaded_model.score(input_df).select("doc_id", "score"))
        == scored_rows
    )
    filtered_df = model.keep_good(input_df, 0.7)
    assert (
        filtered_df.columns == input_df.columns
        and "Exchange" not in get_physical_plan(filtered_df)
    )
    assert filtered_df.count() == sum(score >= 0.7 for _, score in scored_rows)


def test_training_caps_sample_but_counts_all_labelled_texts_regardless_of_partitioning(
    spark,
):
    settings = TrainingSettings(feature_bits=16, sample_texts=60, sample_bytes=30_000)
    with mock.patch.object(linear, "fit_hinge", wraps=linear.fit_hinge) as fit_spy:
        model_a, model_b = (
            classifier.train(
                documents(spark, ROWS).repartition(n_partitions),
                _make_labels_df(spark, LABELS),
                settings,
            )
            for n_partitions in (1, 5)
        )
    assert 20 < len(fit_spy.call_args.args[0]) < 48
    seen_features = np.unique(
        np.concatenate(
            [classifier.hash_ngrams(text.encode(), 16) for _, text in ROWS[:200]]
        )
    )
    # Only the small calibration set is excluded from the counts.
    assert (
        0.97 * len(seen_features)
        < np.count_nonzero(model_a.ratios[seen_features])
        == np.count_nonzero(model_a.ratios)
    )
    assert (
        np.array_equal(model_a.coefficients, model_b.coefficients)
        and model_a.intercept == model_b.intercept
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), (LABELS[1:4], 0.8)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    input_df = documents(spark, ROWS[:8])
    model = classifier.train(
        input_df.limit(2 * len(labels)),
        _make_labels_df(spark, labels),
        SMALL_TRAINING_SETTINGS,
    )
    assert (
        collect_sorted_rows(model.score(input_df).select("score"))
        == [(pytest.approx(score),)] * 8
    )
    assert model.score(documents(spark, [])).isEmpty()


def test_log_count_ratios():
    ratios = classifier.log_count_ratios(
        np.array([[3, 0, 0], [1, 0, 5]]), smoothing=0.9
    )
    assert ratios == pytest.approx(
        np.log([(1 / 6 + 0.1) / 1.1, 1, (5 / 6 + 0.1) / 0.1])
    )


def test_dual_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(80, 3))
    is_positive = points @ [1, -2, 0] + rng.normal(size=80) > 0.5

    def objective(weights: np.ndarray) -> float:
        margins = np.where(is_positive, 1, -1) * (points @ weights[:3] + weights[3])
        return weights @ weights / 2 + 0.1 * np.maximum(1 - margins, 0).sum()

    vectors = [(np.arange(3), point) for point in points]
    weights = np.append(
        *linear.fit_hinge(
            vectors, is_positive, width=3, cost=0.1, seed=0, tolerance=1e-4
        )
    )
    assert all(
        objective(weights) <= objective(weights + step) + 1e-3
        for step in rng.normal(0, 0.05, (2000, 4))
    )


def test_quality_scores_are_accurate_on_held_out_documents(spark, medium_tables):
    labels = dict(
        collect_sorted_rows(
            queries.read_corpus_table(spark, medium_tables, "labels").select(
                "doc_id", "quality"
            )
        )
    )
    with mock.patch.object(classifier, "train", wraps=classifier.train) as train_spy:
        scored_rows = collect_records(queries.quality_scores(spark, medium_tables))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in scored_rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in scored_rows)
    held_out = {
        row["doc_id"]: row["predicted"]
        for row in scored_rows
        if row["held_out"] and row["doc_id"] in labels
    }
    assert {
        row["doc_id"] for row in collect_records(train_spy.call_args.args[1])
    } == labels.keys() - held_out.keys()
    assert (
        np.mean([predicted == labels[doc_id] for doc_id, predicted in held_out.items()])
        >= 0.95
    )
