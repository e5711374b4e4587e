"""Tests for source mixing: target sizes, the splitting tree and shard contents."""

import dataclasses
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests import plain
from tests.comparing import assert_rows_equal, collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tidemark.llm import queries
from tidemark.llm.mixing import MixSettings, mix
from tidemark.llm.splitting_tree import SplittingTree


def test_targets_iteratively_redistribute_excess_from_capped_sources():
    settings = MixSettings(
        {"a": 5, "b": 2, None: 1, "unwanted": 0, "empty": 3}, scale=1.5, max_passes=2
    )
    targets = settings.targets(
        {"a": 100, "b": 300, None: 550, "unwanted": 50, "empty": 0}
    )
    assert targets == {"a": 200, "b": 600, None: 700, "unwanted": 0, "empty": 0}
    with pytest.raises(ValueError, match="not negative"):
        MixSettings({"a": -1})


def test_each_block_is_assigned_once_and_shards_are_balanced():
    quotas = [5000, 0, 1, 777, 2300]
    tree = SplittingTree(quotas, blocks_per_shard=40, seed=1)
    shard_blocks = {
        shard: list(zip(sources, blocks))
        for shard, sources, blocks in tree.draws(range(tree.n_shards))
    }
    all_blocks = [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert (
        sorted(pair for pairs in shard_blocks.values() for pair in pairs) == all_blocks
    )
    assert set(map(len, shard_blocks.values())) == {39, 40}
    assert [
        list(zip(sources, blocks)) for _, sources, blocks in tree.draws(range(77, 79))
    ] == [shard_blocks[77], shard_blocks[78]]

    # A source's block count per shard has the variance of a global shuffle, and its blocks are not contiguous.
    counts = [
        sum(source == 0 for source, _ in pairs) for pairs in shard_blocks.values()
    ]
    fraction = 5000 / sum(quotas)
    assert np.var(counts) == pytest.approx(40 * fraction * (1 - fraction), rel=0.3)
    assert np.ptp([block for source, block in shard_blocks[0] if source == 0]) > 1000


def test_row_shards_match_block_assignments(spark):
    tree = SplittingTree([200, 0, 1, 64, 65], blocks_per_shard=7, seed=2)
    blocks_df = tree.schedule(spark).withColumn("shard", lit("extra"))
    expected = [
        (*map(int, pair), shard)
        for shard, *assignment in tree.draws(range(tree.n_shards))
        for pair in zip(*assignment)
    ]
    assert_rows_equal(
        tree.deal(blocks_df, col("source"), col("block"), "shard"), expected
    )


def test_shard_assignment_uses_broadcast_join_for_thirty_trillion_words(spark):
    settings = MixSettings({"web": 1})
    n_words = 30 * 10**12
    tree = SplittingTree(
        [n_words // settings.block_size_in(n_words)],
        settings.blocks_per_shard,
        settings.seed,
    )
    sharded_df = tree.deal(
        spark.range(n_words),
        (col("id") % 1).cast("int"),
        col("id") % tree.n_blocks,
        "shard",
    )
    assert tree.n_shards == settings.max_shards
    assert (
        "BroadcastHashJoin"
        in sharded_df._jdf.queryExecution().executedPlan().toString()
    )


def test_max_shards_does_not_change_sampled_documents(spark):
    rng = random.Random(2)
    input_df = documents(
        spark,
        [(doc_id, prose(rng, 20), "en", "ab"[doc_id % 2]) for doc_id in range(300)],
    )
    base_settings = MixSettings(
        {"a": 2, "b": 1}, scale=1.2, max_passes=2, block_size=20, blocks_per_shard=10
    )
    base_rows, capped_rows = (
        collect_records(mix(input_df, settings).documents)
        for settings in (
            base_settings,
            dataclasses.replace(base_settings, max_shards=3),
        )
    )
    assert (
        max(row["shard"] for row in capped_rows)
        <= 3
        < 30
        < max(row["shard"] for row in base_rows)
    )
    assert Counter(row["doc_id"] for row in capped_rows) == Counter(
        row["doc_id"] for row in base_rows
    )


def test_sources_meet_targets_in_shuffled_shards_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sources = rng.choices(["big", "small", None, "unlisted"], [12, 1, 5, 1], k=900)
    rows = [
        (doc_id, prose(rng, rng.randint(1, 40)), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(None, text, None, "big") for text in EDGE_CASE_TEXTS] + [
        (-1, "a repeated row", "en", "small")
    ] * 2
    rows += [(-2, None, "en", "wordless"), (-3, prose(rng, 5000), "en", "one long")]
    weights = {
        "big": 4,
        "small": 5,
        None: 0.25,
        "wordless": 1,
        "absent": 1,
        "one long": 1,
    }
    settings = MixSettings(
        weights, scale=1.5, max_passes=2, block_size=200, blocks_per_shard=30
    )
    input_df = with_conflicting_columns(documents(spark, rows), "shard", "block")
    mix_result = mix(input_df, settings)
    sampled_rows = collect_records(
        mix_result.documents.withColumn("task", spark_partition_id())
    )

    word_counts = {
        source: [len(split_words(row[1])) for row in rows if row[3] == source]
        for source in weights
    }
    targets = settings.targets({source: sum(word_counts[source]) for source in weights})
    assert_rows_equal(
        mix_result.sources.drop("blocks"),
        ((name, sum(word_counts[name]), float(targets[name])) for name in weights),
    )
    for source, target in targets.items():
        n_words = sum(
            len(split_words(row["text"]))
            for row in sampled_rows
            if row["source"] == source
        )
        assert abs(n_words - target) <= max(word_counts[source], default=0) / 2
    assert {row["source"] for row in sampled_rows} == {"big", "small", None, "one long"}
    sample_counts = Counter((row["doc_id"], row["text"]) for row in sampled_rows)
    assert sample_counts.pop((-1, "a repeated row")) == 4 and set(
        sample_counts.values()
    ) == {1, 2}

    shards = plain.group_by(sampled_rows, lambda row: row["shard"])
    assert len(shards) > 3 and all(
        row["task"] == row["shard"] and row["block"] == "extra" for row in sampled_rows
    )
    assert all(
        len({row["source"] for row in shard[:100]}) > 1 for shard in shards.values()
    )
    original_order = [(row["doc_id"], row["text"]) for row in sampled_rows]
    for seed in (0, 1):
        rerun_rows = collect_records(
            mix(
                input_df.repartition(5), dataclasses.replace(settings, seed=seed)
            ).documents
        )
        assert (
            [(row["doc_id"], row["text"]) for row in rerun_rows] == original_order
        ) == (seed == settings.seed)


def test_empty_input_returns_empty_mix(spark):
    assert mix(documents(spark, []), MixSettings({"web": 1})).documents.isEmpty()


def test_sources_are_weighted_in_code_point_order_with_null_last(spark):
    rows = [(0, "", "en", source) for source in (None, "😀", "Ａ", "a", "Z", "", "a")]
    assert queries.build_mix_settings(documents(spark, rows)).weights == {
        "": 5,
        "Z": 2,
        "a": 1,
        "Ａ": 5,
        "😀": 2,
        None: 1,
    }


def test_mixed_words_reports_sampled_word_counts_per_document(spark, small_tables):
    input_rows = collect_records(
        queries.read_corpus_table(spark, small_tables, "documents")
    )
    result_rows = collect_records(queries.mixed_words(spark, small_tables))
    expected_sizes = Counter(
        (row["doc_id"], len(split_words(row["text"]))) for row in input_rows
    )
    assert (
        Counter((row["doc_id"], row["size"]) for row in result_rows) == expected_sizes
    )
    assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in result_rows)
    by_source = plain.group_by(
        result_rows, lambda row: (row["source"], row["source_size"], row["target"])
    )
    assert sum(target for *_, target in by_source) == pytest.approx(
        1.5 * sum(row["size"] for row in result_rows)
    )
    for (_, source_size, target), rows in by_source.items():
        assert source_size == sum(row["size"] for row in rows)
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(row["size"] for row in rows) / 2
        )
