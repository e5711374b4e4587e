"""Tests for loading, replaying, preprocessing and splitting census records."""

import json
from collections import Counter
from unittest import mock

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    Normalizer,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
    VectorIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, when

from tests import plain, samples
from tests.comparing import (
    assert_binomial_count,
    assert_quantile,
    assert_rows_equal,
    assert_results_equal,
    collect_records,
    collect_sorted_rows,
    run_sql,
)
from tests.samples import to_csv_line, make_person
from tidemark import frames
from tidemark.jobs import census as census_jobs
from tidemark.jobs.training import load_training_set
from tidemark.learning import preparation as preparation_module
from tidemark.learning.preparation import Preprocessor
from tidemark.plans import census, census_sql
from tidemark.plans.inputs import SCORING_TOPIC, read_complete_census
from tidemark.schemas import CATEGORIES, FIELDS, MEASURES, wire_name
from tidemark.sources.census_csv import HEADER

SPLIT_PROBABILITIES = {1: 0.64, 2: 0.16, 3: 0.20}


def _make_census_df(spark, *records):
    return samples.make_df(
        spark,
        "census",
        [{"record_id": i, **record} for i, record in enumerate(records)],
    )


def _write_csv(directory, filename, *lines) -> str:
    (directory / filename).write_text("\n".join([HEADER, *lines]))
    return str(directory / filename)


def _assert_split_sizes(split_keys: list[int]) -> None:
    for split_key, probability in SPLIT_PROBABILITIES.items():
        assert_binomial_count(split_keys.count(split_key), len(split_keys), probability)


def test_feature_vectors_match_spark_ml_pipeline(spark, odd_tables):
    complete_df = read_complete_census(spark, odd_tables)
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in CATEGORIES] for suffix in ("index", "slots")
    )
    stages = [
        StringIndexer(
            inputCols=[*CATEGORIES, "label"], outputCols=[*index_cols, "indexed_label"]
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=[*MEASURES, *one_hot_cols], outputCol="features"),
        VectorIndexer(
            maxCategories=4, inputCol="features", outputCol="indexed_features"
        ),
        Normalizer(p=1.0, inputCol="indexed_features", outputCol="norm_features"),
    ]
    # Spark ML rejects single-valued categorical columns and breaks ties by UTF-16 code unit instead of code point.
    input_df = complete_df.withColumn("race", col("sex")).filter(
        col("relationship") != "😀"
    )
    vector_cols = ["features", "indexed_features", "norm_features"]
    expected_df = Pipeline(stages=stages).fit(input_df).transform(input_df)
    assert_results_equal(
        Preprocessor.fit(input_df)
        .transform(input_df)
        .select("record_id", "indexed_label", *vector_cols),
        expected_df.select(
            "record_id",
            "indexed_label",
            *(vector_to_array(name).alias(name) for name in vector_cols),
        ),
    )


def test_single_record_produces_empty_one_hot_encoding_and_zero_vector(spark):
    census_df = _make_census_df(spark, make_person())
    prepared_df = Preprocessor.fit(census_df).transform(census_df)
    assert_rows_equal(
        prepared_df.select("sex_vec", "l1_norm", "norm_features"),
        [([], 0.0, [0.0] * 5)],
    )


def test_unseen_values_produce_null_vector(spark):
    preprocessor = Preprocessor.fit(
        _make_census_df(
            spark, make_person(label="low"), make_person(label="high", sex="M")
        )
    )
    assert preprocessor.labels == ["high", "low"]
    prepared_df = preprocessor.transform(
        _make_census_df(spark, make_person(), make_person(sex="X"), make_person(age=40))
    )
    actual_df = prepared_df.select(
        "record_id",
        preprocessor.knows_inputs().alias("known"),
        col("norm_features").isNotNull(),
    )
    assert_rows_equal(
        actual_df, [(0, True, True), (1, False, False), (2, False, False)]
    )


def test_rare_value_lookup_table_produces_same_vectors(
    spark, odd_tables, tmp_path, monkeypatch
):
    complete_df = read_complete_census(spark, odd_tables)
    train_df = complete_df.filter(col("relationship") != "aunt")
    in_memory = Preprocessor.fit(train_df)
    monkeypatch.setattr(preparation_module, "FREQUENT_VALUES", 2)
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 100)
    Preprocessor.fit(train_df).save(spark, str(tmp_path))
    table_backed = Preprocessor.load(spark, str(tmp_path))
    assert (
        len(table_backed.values["relationship"]) == 2
        and table_backed.slots == in_memory.slots
    )
    dense_features = when(
        table_backed.knows_inputs(), vector_to_array("norm_vector")
    ).alias("norm_features")
    expected_df = in_memory.transform(complete_df).select("record_id", "norm_features")
    assert_results_equal(
        table_backed.transform(complete_df).select("record_id", dense_features),
        expected_df,
    )
    assert_results_equal(
        table_backed.category_maps(spark), in_memory.category_maps(spark)
    )


def test_line_with_millions_of_commas_is_quarantined(spark, tmp_path):
    csv_path = _write_csv(
        tmp_path, "wide.csv", "," * 2_000_000, to_csv_line(make_person())
    )
    assert census_jobs.load(spark, csv_path, f"{tmp_path}/table").count() == 1
    quarantine_df = spark.read.parquet(f"{tmp_path}/table/000001/outcome=quarantined")
    assert_rows_equal(
        quarantine_df.select("reason", "field_count"), [("field_count", 2_000_001)]
    )


def test_reload_replaces_records_and_quarantine(spark, tmp_path):
    output_path = str(tmp_path / "table")
    dirty_csv = _write_csv(
        tmp_path,
        "dirty.csv",
        to_csv_line(make_person()),
        "",
        "short, line",
        to_csv_line(make_person(age="old")),
    )
    assert census_jobs.load(spark, dirty_csv, output_path).count() == 1
    quarantine_path = f"{output_path}/000001/outcome=quarantined"
    assert_rows_equal(
        spark.read.parquet(quarantine_path).select(
            col("source_file").endswith("dirty.csv"), "line_text", "reason"
        ),
        [
            (True, "short, line", "field_count"),
            (True, to_csv_line(make_person(age="old")), "bad_number"),
        ],
    )

    clean_csv = _write_csv(tmp_path, "clean.csv", to_csv_line(make_person(age=50)))
    assert_rows_equal(
        census_jobs.load(spark, clean_csv, output_path).select("age"), [(50,)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{output_path}/000002").select("outcome"), [("loaded",)]
    )


def test_prepare_files_is_idempotent(spark, tmp_path):
    lines = [
        *(to_csv_line(make_person(age=age)) for age in range(20, 80)),
        to_csv_line(make_person(label="?")),
        "short",
    ]
    csv_path = _write_csv(tmp_path, "census.csv", *lines)
    output_path = tmp_path / "prepared"
    first_run_rows = collect_sorted_rows(
        census_jobs.prepare_files(spark, csv_path, str(output_path))
    )
    assert (
        collect_sorted_rows(
            census_jobs.prepare_files(spark, csv_path, str(output_path))
        )
        == first_run_rows
    )
    assert len(first_run_rows) == 60
    assert sorted(
        partition_dir.name for partition_dir in output_path.glob("000002/splits/key=*")
    ) == ["key=1", "key=2", "key=3"]
    quarantine_df = spark.read.parquet(
        f"{output_path}/lines/000002/outcome=quarantined"
    )
    assert_rows_equal(
        quarantine_df.select("reason"), [("incomplete",), ("field_count",)]
    )


def test_splits_and_preprocessor_commit_atomically_with_snapshot_isolation(
    spark, tmp_path
):
    old_df, new_df = (
        _make_census_df(spark, *[make_person(sex=sex)] * 10) for sex in "FM"
    )
    snapshot_df = census_jobs.prepare(old_df, str(tmp_path))

    def load_sex_values() -> tuple[list, list]:
        _, preprocessor, records_df = load_training_set(spark, str(tmp_path))
        return preprocessor.values["sex"], sorted(
            {row["sex"] for row in collect_records(records_df)}
        )

    with mock.patch.object(
        Preprocessor, "write_into", side_effect=ConnectionError
    ), pytest.raises(ConnectionError):
        census_jobs.prepare(new_df, str(tmp_path))
    assert load_sex_values() == (["F"], ["F"])
    census_jobs.prepare(new_df, str(tmp_path))
    assert load_sex_values() == (["M"], ["M"])
    assert_rows_equal(snapshot_df.select("sex"), [("F",)] * 10)


def test_census_prepare_split_matches_reference(spark, odd_tables):
    complete_records = plain.get_complete_records(
        collect_records(run_sql(census_sql.CENSUS_CSV_LOAD, odd_tables))
    )
    reference = plain.ReferencePreprocessor(complete_records)
    expected = [
        (
            row["label"],
            float(reference.labels.index(row["label"])),
            reference.features(row),
            reference.normalised(row),
        )
        for row in complete_records
    ]
    result = census.census_prepare_split(spark, odd_tables).toArrow()
    assert_rows_equal(result.drop_columns("split_key"), expected)
    _assert_split_sizes(result["split_key"].to_pylist())


def test_replayed_messages_round_trip_to_loaded_records(spark, odd_tables):
    published = collect_records(census.census_replay_publish(spark, odd_tables))
    assert {(row["topic"], row["msg_key"]) for row in published} == {
        (SCORING_TOPIC, "census")
    }
    messages = [json.loads(row["message"]) for row in published]
    assert all(list(message) == list(map(wire_name, FIELDS)) for message in messages)
    assert_rows_equal(
        run_sql(census_sql.CENSUS_CSV_LOAD, odd_tables),
        (message.values() for message in messages),
    )


def test_post_ids_are_unique_across_replays(spark, tmp_path):
    csv_path = _write_csv(
        tmp_path, "census.csv", to_csv_line(make_person()), to_csv_line(make_person())
    )
    first_df, second_df = (
        census_jobs.replay(spark, csv_path, str(tmp_path / name), "topic")
        for name in "ab"
    )
    assert first_df.union(second_df).select("post_id").distinct().count() == 4


def test_random_split_proportions_hold_in_every_id_range(spark, medium_tables):
    assignments = collect_sorted_rows(census.split_random(spark, medium_tables))
    assert_rows_equal(
        run_sql("SELECT record_id FROM census", medium_tables),
        ([record_id] for record_id, _ in assignments),
    )
    split_keys = [split_key for _, split_key in assignments]
    decile_size = len(assignments) // 10
    _assert_split_sizes(split_keys)
    for start in range(0, len(assignments), decile_size):
        _assert_split_sizes(split_keys[start : start + decile_size])


@pytest.mark.parametrize("tables", ["odd_tables", "medium_tables"])
def test_bin_edges_are_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    complete_records = plain.get_complete_records(
        collect_records(run_sql("FROM census", data_dir))
    )
    values = {name: [record[name] for record in complete_records] for name in MEASURES}
    edges = collect_sorted_rows(census.approx_feature_bins(spark, data_dir))
    assert Counter((name, n) for name, _, _, n in edges) == {
        (name, len(complete_records)): 82 for name in MEASURES
    }
    assert edges == sorted(edges, key=lambda row: (row[0], row[2]))
    for name, edge_no, edge, _ in edges:
        assert_quantile(edge, values[name], edge_no / 83)
