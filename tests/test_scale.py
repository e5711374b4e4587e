"""Scalability tests for queries on large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, expr, input_file_name, when

from tests.comparing import assert_rows_equal, assert_results_equal, get_physical_plan
from tidemark import frames
from tidemark.operators import store
from tidemark.operators.numbering import with_row_numbers
from tidemark.plans import census, log, messages
from tidemark.plans.catalog import get_queries_by_name
from tidemark.plans.inputs import SCORING_TOPIC, TEST_TOPIC
from tidemark.sources.tables import read_table


def _find_table_scans(plan: str, table: str) -> list[str]:
    return re.findall(rf"Location: .*/{table}\.parquet\]\n(?:.+\n)*", plan)


@pytest.mark.parametrize(
    "name",
    [
        "baseline_report",
        "category_drift_daily",
        "census_csv_infer_types",
        "census_profile",
        "envelope_unwrap_nested",
        "ingest_outcomes_daily",
        "log_partition_positions",
        "log_store_reconcile",
        "message_field_names",
        "unseen_categories",
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, small_tables, name
):
    plan = get_physical_plan(get_queries_by_name()[name](spark, small_tables))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython", plan
    )


def test_topic_filters_are_pushed_down(spark, small_tables):
    assert f"EqualTo(topic,{TEST_TOPIC})" in get_physical_plan(
        messages.messages_of_topic(spark, small_tables)
    )
    assert f"EqualTo(topic,{SCORING_TOPIC})" in get_physical_plan(
        log.envelope_flatten(spark, small_tables)
    )


def test_unused_payload_columns_are_pruned(spark, small_tables):
    [log_scan] = _find_table_scans(
        get_physical_plan(log.log_partition_positions(spark, small_tables)),
        "log_records",
    )
    [store_scan] = _find_table_scans(
        get_physical_plan(messages.topic_activity(spark, small_tables)),
        "stored_messages",
    )
    assert "msg_value" not in log_scan and "message:" not in store_scan


def test_row_level_queries_do_not_shuffle(spark, small_tables):
    for query in (
        census.feature_normalize,
        census.census_csv_rejects,
        messages.message_topic_names,
    ):
        assert (
            "partitioning" not in get_physical_plan(query(spark, small_tables)).lower()
        )


def test_large_topic_table_is_not_broadcast(spark, small_tables, monkeypatch):
    broadcast_join_df = messages.message_topic_names(spark, small_tables)
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 100)
    shuffle_join_df = messages.message_topic_names(spark, small_tables)
    assert "Broadcast" in get_physical_plan(
        broadcast_join_df
    ) and "Broadcast" not in get_physical_plan(shuffle_join_df)
    assert_results_equal(shuffle_join_df, broadcast_join_df)


def test_skew_join_is_used_when_topics_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    session = spark.newSession()
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "4k")
    stored_df = session.range(0, 20_000, 1, 8).withColumn(
        "topic", expr("if(id % 10 = 0, string(id), 'frequent')")
    )
    result_df = store.filter_to_shared_topics(stored_df, stored_df)
    assert len(result_df.collect()) == 20_000 and "skew=true" in get_physical_plan(
        result_df
    )


def test_repair_shuffles_only_hashes_of_stored_messages(spark, small_tables):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables = (
        read_table(session, small_tables, name)
        for name in ("log_records", "stored_messages")
    )
    after_store_scan = get_physical_plan(
        store.find_missing_from_store(*tables)
    ).partition("stored_messages.parquet")[2]
    assert set(re.findall(r"\) Exchange\nInput \[(\d+)\]", after_store_scan)) == {"1"}


def test_split_reads_use_partition_pruning(spark, small_tables):
    plan = get_physical_plan(census.split_folders_balance(spark, small_tables))
    assert re.findall(r"PartitionFilters: .*key#\d+ = (\d)", plan) == ["1", "2", "3"]


def test_row_numbering_spreads_skewed_key_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(0, 3000, 1, 5).withColumn(
        "topic", when(col("id") >= 500, "frequent").otherwise("rare")
    )
    numbered_df = with_row_numbers(df, "position", asc("topic"), asc("id"))
    assert_rows_equal(
        numbered_df.select("position", "id"),
        enumerate([*range(500, 3000), *range(500)], start=1),
    )
    assert (
        numbered_df.groupBy(input_file_name()).count().agg(F.max("count")).first()[0]
        < 1000
    )
