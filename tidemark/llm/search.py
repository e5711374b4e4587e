"""Exact top-k inner product search over shards, each indexed by a ball tree.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size; a task searches one shard for
one block. Each query probes the shards in waves of increasing size, starting with a single shard. Its current kth
score is the threshold for the next wave, whose trees prune nodes that cannot reach it and return only candidates that
do. A wave therefore yields only a small multiple of k candidates per query, regardless of its number of shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    floor,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tidemark.frames import create_empty_df
from tidemark.llm.ball_tree import MIN_SCORE, BallTree
from tidemark.sources.workspace import materialize

_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["query", "query_id", "vec_id", "score"], pa.int64())
)
_MAX_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings for the search. They do not affect the result."""

    vectors_per_shard: int = 32_768
    queries_per_block: int = 16_384
    leaf_size: int = 128
    # Ratio of the number of shards in a wave to the total in all previous waves.
    wave_growth: int = 15

    def __post_init__(self):
        if (
            min(
                self.vectors_per_shard,
                self.queries_per_block,
                self.leaf_size,
                self.wave_growth,
            )
            < 1
        ):
            raise ValueError(f"All numbers must be at least 1, not {self}")

    def waves(self, n_shards: int) -> Iterator[range]:
        """Yield the shard offsets of each wave, relative to a query's first shard."""
        shard_offsets = range(1)
        while shard_offsets:
            yield shard_offsets
            shard_offsets = range(
                shard_offsets.stop,
                min(n_shards, shard_offsets.stop * (1 + self.wave_growth)),
            )


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x), or to null if the result is not a 64-bit integer."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``vector``, an array of integers; other columns are ignored. Ranks start at 1,
    and ties go to the smaller ``vec_id``. With ``exclude_self``, candidates with the query's id are excluded.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and scores that overflow
    64 bits are clamped to plus or minus ``2**63 - 1``. Duplicate rows are treated as separate candidates and separate
    queries. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    queries_df = _with_row_ids(queries, "queries")
    candidates_df = _with_row_ids(candidates, "vectors")
    n_shards = max(1, math.ceil(candidates_df.count() / sharding.vectors_per_shard))
    n_blocks = max(1, math.ceil(queries_df.count() / sharding.queries_per_block))

    def search(probes: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(probes, shard, k, exclude_self, sharding.leaf_size)

    def search_wave(probes_df: DataFrame, blocks_per_shard: int) -> DataFrame:
        probes_df = probes_df.select(
            "*", _hash_bucket("block", blocks_per_shard)
        ).groupBy("shard", "block")
        shards_df = candidates_df.select(
            "id",
            "vector",
            _hash_bucket("shard", n_shards),
            _explode_range("block", range(blocks_per_shard)),
        )
        return probes_df.cogroup(shards_df.groupBy("shard", "block")).applyInArrow(
            search, from_arrow_schema(_RESULT_SCHEMA)
        )

    top_k_df = _keep_top_k(
        create_empty_df(queries.sparkSession, from_arrow_schema(_RESULT_SCHEMA)), k
    )
    for shard_offsets in sharding.waves(n_shards):
        thresholds_df = top_k_df.where(col("rank") == k).selectExpr(
            "query AS row", "score AS floor", "vec_id AS floor_id"
        )
        probes_df = queries_df.join(thresholds_df, "row", "left").select(
            "*", _explode_range("turn", shard_offsets)
        )
        probes_df = probes_df.withColumn(
            "shard", (_hash_bucket("shard", n_shards) + col("turn")) % n_shards
        ).drop("turn")
        matches_df = search_wave(
            probes_df, math.ceil(n_blocks * len(shard_offsets) / n_shards)
        )
        top_k_df = materialize(
            _keep_top_k(top_k_df.drop("rank").unionByName(matches_df), k), "best-so-far"
        )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _keep_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    return matches_df.withColumn("rank", rank).where(col("rank") <= k)


def _with_row_ids(vectors: DataFrame, label: str) -> DataFrame:
    """Drop invalid rows and add a row id. Partitioning by it avoids skew from duplicate ids and vectors."""
    typed_df = vectors.select(
        col("vec_id").cast("bigint").alias("id"), col("vector").cast("array<bigint>")
    )
    valid_df = typed_df.where(col("id").isNotNull() & ~exists("vector", isnull))
    return materialize(valid_df.withColumn("row", monotonically_increasing_id()), label)


def _hash_bucket(name: str, n_buckets: int) -> Column:
    return pmod(xxhash64("row", lit(name)), lit(n_buckets)).cast("int").alias(name)


def _explode_range(name: str, numbers: range) -> Column:
    return explode(sequence(lit(numbers[0]), lit(numbers[-1]))).alias(name)


def _search_shard(
    probes: pa.Table, shard: pa.Table, k: int, exclude_self: bool, leaf_size: int
) -> pa.Table:
    if not len(probes) or not len(shard):
        return _RESULT_SCHEMA.empty_table()
    n_dims = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (probes, shard)
    )
    query_ids = probes["id"].to_numpy()
    thresholds = probes["floor"].fill_null(MIN_SCORE).to_numpy()
    tree = BallTree(
        shard["id"].to_numpy(), _to_matrix(shard["vector"], n_dims), leaf_size
    )
    neighbors = tree.search(
        _to_matrix(probes["vector"], n_dims),
        k,
        thresholds,
        query_ids if exclude_self else None,
    )
    wins_tie = (
        neighbors.ids <= probes["floor_id"].fill_null(_MAX_ID).to_numpy()[:, None]
    )
    meets_threshold = (neighbors.scores > thresholds[:, None]) | (
        (neighbors.scores == thresholds[:, None]) & wins_tie
    )
    query_idx = np.nonzero(meets_threshold)[0]
    columns = [
        probes["row"].take(query_idx),
        query_ids[query_idx],
        neighbors.ids[meets_threshold],
        neighbors.scores[meets_threshold],
    ]
    return pa.table(columns, schema=_RESULT_SCHEMA)


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
