"""Assign blocks from several sources to shards as a global random shuffle would, without performing that shuffle.

The root of a binary tree over the shards holds every source's quota. Each node samples enough blocks to fill its left
subtree's shards from a multivariate hypergeometric distribution and passes the rest to its right subtree. Quotas are
therefore met exactly, and shard sizes differ by at most one block. Each node's sample is seeded by its position, so
any task can traverse the tree to its own shards without coordinating with other tasks.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    struct,
)

from tidemark.llm.arrays import concat_ranges
from tidemark.llm.rows import broadcast_if_small, private

# The largest population that NumPy's hypergeometric sampler supports.
_MAX_BLOCKS = 10**9 - 1

_SHARDS_PER_TASK = 2048

# A page lists the shards of this many consecutive blocks. Twelve entries take as much space as one separate row.
_PAGE_BLOCKS, _ENTRIES_PER_ROW = 64, 12


class SplittingTree:
    """A binary tree that splits per-source block quotas across shards. Sources are identified by index in ``quotas``."""

    def __init__(self, quotas: Sequence[int], blocks_per_shard: int, seed: int):
        self.quotas = list(quotas)
        self.n_blocks = sum(quotas)
        self._seed = seed
        if self.n_blocks > _MAX_BLOCKS:
            raise ValueError(
                f"{self.n_blocks} blocks are too many to draw from; choose larger blocks"
            )
        self.n_shards = max(1, math.ceil(self.n_blocks / blocks_per_shard))
        rng = np.random.default_rng(seed)
        self._permutations = np.array(
            [_affine_permutation(max(quota, 1), rng) for quota in quotas], np.int64
        )

    def deal(
        self, df: DataFrame, source: Column, block: Column, output_col: str
    ) -> DataFrame:
        """Add the shard assigned to each row's block as ``output_col``, replacing any column of that name.

        The schedule is joined in pages, so up to ten million blocks can be broadcast without shuffling ``df``.
        """

        def get_page_index(block_idx: Column) -> Column:
            return call_function("div", block_idx, lit(_PAGE_BLOCKS))

        source_col, page_col, shards_col = temp_cols = [
            private(name) for name in ("owner", "page", "shards")
        ]
        page_shards = sort_array(collect_list(struct("block", "shard"))).shard
        pages_df = (
            self.schedule(df.sparkSession)
            .groupBy("source", get_page_index(col("block")))
            .agg(page_shards)
            .toDF(*temp_cols)
        )
        n_pages = sum(math.ceil(quota / _PAGE_BLOCKS) for quota in self.quotas)
        pages_df = broadcast_if_small(
            pages_df, n_pages + self.n_blocks // _ENTRIES_PER_ROW
        )
        joined_df = df.join(
            pages_df,
            (source == col(source_col)) & (get_page_index(block) == col(page_col)),
        )
        return joined_df.withColumn(
            output_col, get(shards_col, (block % _PAGE_BLOCKS).cast("int"))
        ).drop(*temp_cols)

    def schedule(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``source`` and ``block``, with its assigned ``shard``."""

        def generate_assignments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for first_shard in (
                first_shard
                for batch in batches
                for first_shard in batch["id"].to_pylist()
            ):
                for shard, sources, blocks in self.draws(
                    range(first_shard, first_shard + _SHARDS_PER_TASK)
                ):
                    shards = np.full(len(blocks), shard, np.int32)
                    yield pa.record_batch(
                        {"source": sources, "block": blocks, "shard": shards}
                    )

        first_shards_df = spark.range(
            0,
            self.n_shards,
            _SHARDS_PER_TASK,
            math.ceil(self.n_shards / _SHARDS_PER_TASK),
        )
        return first_shards_df.mapInArrow(
            generate_assignments, "source int, block bigint, shard int"
        )

    def draws(self, shard_range: range) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each non-empty shard in ``shard_range``, with the source and index of each of its blocks.

        Each shard takes the next contiguous range of a source's positions, so shards never overlap. A permutation
        maps positions to block indices.
        """
        quotas = np.array(self.quotas, np.int64)
        stack = (
            [(0, self.n_shards, np.zeros_like(quotas), quotas)] if self.n_blocks else []
        )
        while stack:
            low, high, offsets, counts = stack.pop()
            if high <= shard_range.start or shard_range.stop <= low:
                continue
            if high - low == 1:
                sources = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
                factors, shifts, moduli = self._permutations[sources].T
                yield low, sources, (
                    factors * concat_ranges(offsets, counts) + shifts
                ) % moduli
            else:
                middle = (low + high) // 2
                left_capacity = (
                    self.n_blocks * middle // self.n_shards
                    - self.n_blocks * low // self.n_shards
                )
                left_counts = np.random.default_rng(
                    [self._seed, low, high]
                ).multivariate_hypergeometric(counts, left_capacity)
                stack += [
                    (middle, high, offsets + left_counts, counts - left_counts),
                    (low, middle, offsets, left_counts),
                ]


def _affine_permutation(size: int, rng: np.random.Generator) -> tuple[int, int, int]:
    """Return the factor, shift and modulus of a random affine permutation of ``range(size)``."""
    factor, shift = rng.integers(size, size=2).tolist()
    while math.gcd(factor, size) != 1:
        factor += 1
    return factor, shift, size
