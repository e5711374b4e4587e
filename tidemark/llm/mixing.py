"""Weighted sampling of data sources into shuffled shards.

1. A seeded hash assigns each document a *position*. A source is included in as many full passes as fit its target
   size, followed by a partial pass up to the position at which the target is met.
2. Each pass is split by position into *blocks* of roughly equal size, which gives the source's exact block quota.
3. :mod:`tidemark.llm.splitting_tree` distributes the quotas across shards, and each shard samples its blocks.
4. Documents are repartitioned by shard in a single shuffle and randomly ordered within each shard.

Only sizes and positions are shuffled before the last step. No step collects a whole source in one place, so large
sources do not become a bottleneck.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tidemark.frames import create_small_df
from tidemark.llm import rows
from tidemark.llm.splitting_tree import SplittingTree
from tidemark.sources.workspace import materialize

Source = str | None

# Keeps the per-source lookup tables small enough to broadcast.
MAX_SOURCES = 200_000

_POSITION_BITS = 62

# The last pass's cutoff is found with three progressively finer histograms, which drop this many low position bits.
_HISTOGRAM_SHIFTS = (52, 40, 0)


@dataclass(frozen=True)
class MixSettings:
    """Configuration for a data mix. All sizes use the same unit as the document sizes."""

    weights: Mapping[Source, float]
    # The size of the mix, as a multiple of the total size of all weighted sources.
    scale: float = 1.0
    # Maximum number of times a document can be sampled.
    max_passes: int = 1
    block_size: int = 2**16
    blocks_per_shard: int = 64
    seed: int = 0
    # Soft limit on the shard count. Larger mixes use larger blocks instead of more shards.
    max_shards: int = 100_000

    def __post_init__(self):
        if len(self.weights) > MAX_SOURCES:
            raise ValueError(f"A recipe can weigh {MAX_SOURCES} sources at most")
        if not all(
            0 <= value < math.inf
            for value in (self.scale, self.max_passes, *self.weights.values())
        ):
            raise ValueError(
                "Weights, scale and passes must be finite and not negative"
            )
        if min(self.block_size, self.blocks_per_shard, self.max_shards) < 1:
            raise ValueError(
                "Block size, blocks per shard and shards must be at least 1"
            )

    def block_size_in(self, mix_size: Fraction) -> int:
        """Return the block size for ``mix_size``. It affects shard assignment, but not which documents are sampled."""
        return max(
            self.block_size,
            math.ceil(mix_size / (self.max_shards * self.blocks_per_shard)),
        )

    def targets(self, sizes: Mapping[Source, int]) -> dict[Source, Fraction]:
        """Allocate target sizes by weight, capping each source at ``max_passes`` and redistributing the excess."""
        weights = {
            source: Fraction(weight)
            for source, weight in self.weights.items()
            if weight
        }
        limits = {
            source: Fraction(self.max_passes * sizes[source]) for source in weights
        }
        targets = dict.fromkeys(self.weights, Fraction(0))
        remaining_size = Fraction(self.scale) * sum(sizes.values())
        remaining_weight = sum(weights.values())
        for source in sorted(
            weights, key=lambda source: limits[source] / weights[source]
        ):
            targets[source] = min(
                limits[source], remaining_size * weights[source] / remaining_weight
            )
            remaining_size = remaining_size - targets[source]
            remaining_weight = remaining_weight - weights[source]
        return targets


@dataclass(frozen=True)
class MixResult:
    """The result of :func:`mix`."""

    # One row per sampled copy of a document, with zero-based ``shard`` and ``epoch``. One sorted partition per shard.
    documents: DataFrame
    # One row per configured ``source``, with its ``source_size``, ``target`` size and quota of ``blocks``.
    sources: DataFrame


def mix(
    documents: DataFrame,
    settings: MixSettings,
    size: Column | None = None,
    sampling_key: Column | None = None,
    shard: str = "shard",
    epoch: str = "epoch",
) -> MixResult:
    """Sample whole documents from each ``source`` to within half a document of its target size, and shard them.

    ``size`` defaults to the word count of ``text``, with null treated as 0. ``sampling_key`` determines a document's
    pseudorandom position and defaults to a hash of ``doc_id`` and ``text``, either of which may be null. The mix
    depends on nothing else, so it is reproducible under any input partitioning. Rows with the same key are sampled
    together, as if they were one larger document.

    Null is a valid source. Sources that are missing from ``settings`` or have size 0 are skipped, and empty input
    produces an empty mix. All input columns are preserved. ``shard`` and ``epoch`` name the two added columns, which
    replace any existing columns with those names.
    """
    spark = documents.sparkSession
    sources = list(settings.weights)
    size = rows.word_count(rows.text()) if size is None else coalesce(size, lit(0))
    sampling_key = xxhash64("doc_id", "text") if sampling_key is None else sampling_key
    name_col, source_id_col, position_col, alloc_col = map(
        rows.private, ("name", "number", "position", "cut")
    )

    source_lookup = broadcast(
        create_small_df(
            spark, enumerate(sources), f"{source_id_col} int, {name_col} string"
        )
    )
    hashed = documents.join(
        source_lookup, col("source").eqNullSafe(col(name_col))
    ).drop(name_col)
    hashed = hashed.withColumn(
        position_col, shiftrightunsigned(xxhash64(lit(settings.seed), sampling_key), 2)
    )
    doc_sizes = materialize(
        hashed.select(source_id_col, position_col, size).toDF(
            "number", "position", "size"
        ),
        "sizes",
    )

    totals = dict(doc_sizes.groupBy("number").sum("size").collect())
    source_sizes = [totals.get(i, 0) for i in range(len(sources))]
    targets = list(settings.targets(dict(zip(sources, source_sizes))).values())
    passes = [
        divmod(target, total or 1) for target, total in zip(targets, source_sizes)
    ]
    cutoffs = _find_last_pass_cutoffs(
        doc_sizes,
        {i: float(remainder) for i, (_, remainder) in enumerate(passes) if remainder},
    )
    block_size = settings.block_size_in(sum(targets))
    allocations = [
        _SourceAllocation(
            whole_passes, cutoffs.get(i, 0), max(1, math.ceil(total / block_size))
        )
        for i, ((whole_passes, _), total) in enumerate(zip(passes, source_sizes))
    ]
    tree = SplittingTree(
        [a.quota for a in allocations], settings.blocks_per_shard, settings.seed
    )

    alloc_lookup = (
        (i, (a.whole_passes, a.end, a.blocks_per_pass, a.width))
        for i, a in enumerate(allocations)
    )
    alloc_lookup = create_small_df(
        spark,
        alloc_lookup,
        f"{source_id_col} int, {alloc_col} struct<passes:int,end:long,blocks:long,width:long>",
    )
    n_epochs = col(alloc_col).passes + (col(position_col) < col(alloc_col).end).cast(
        "int"
    )
    sampled = hashed.join(broadcast(alloc_lookup), source_id_col).filter(n_epochs > 0)
    sampled = sampled.withColumn(epoch, explode(sequence(lit(0), n_epochs - 1)))
    block = col(epoch) * col(alloc_col).blocks + call_function(
        "div", col(position_col), col(alloc_col).width
    )

    sharded = tree.deal(sampled, col(source_id_col), block, shard).repartitionById(
        tree.n_shards, shard
    )
    shuffled = sharded.sortWithinPartitions(xxhash64(position_col, epoch)).drop(
        source_id_col, position_col, alloc_col
    )
    stats = zip(sources, source_sizes, map(float, targets), tree.quotas)
    return MixResult(
        shuffled,
        create_small_df(
            spark,
            stats,
            "source string, source_size bigint, target double, blocks bigint",
        ),
    )


@dataclass(frozen=True)
class _SourceAllocation:
    """A source's pass count and block layout. ``end`` is the exclusive cutoff position of the last, partial pass."""

    whole_passes: int
    end: int
    blocks_per_pass: int

    @property
    def width(self) -> int:
        return math.ceil(Fraction(2**_POSITION_BITS, self.blocks_per_pass))

    @property
    def quota(self) -> int:
        return self.whole_passes * self.blocks_per_pass + math.ceil(
            Fraction(self.end, self.width)
        )


def _find_last_pass_cutoffs(
    doc_sizes: DataFrame, remainders: Mapping[int, float]
) -> dict[int, int]:
    """For each source id, find the exclusive cutoff position whose cumulative size is closest to its remainder."""
    target_bins = create_small_df(
        doc_sizes.sparkSession, remainders.items(), "number int, rest double"
    ).withColumn("within", lit(0))
    bin_window = Window.partitionBy("number").orderBy("bin")
    for coarse_shift, fine_shift in zip(
        (_POSITION_BITS, *_HISTOGRAM_SHIFTS), _HISTOGRAM_SHIFTS
    ):
        candidates = doc_sizes.join(broadcast(target_bins), "number").filter(
            shiftright("position", coarse_shift) == col("within")
        )
        bins = candidates.groupBy(
            "number", "rest", shiftright("position", fine_shift).alias("bin")
        )
        bins = bins.agg(F.sum("size").alias("size"))
        bins = bins.withColumn(
            "rest", col("rest") - (F.sum("size").over(bin_window) - col("size"))
        )
        target_bins = bins.filter("rest > 0 AND rest <= size").selectExpr(
            "number", "rest", "bin AS within", "size AS last"
        )
    return dict(
        target_bins.selectExpr("number", "within + int(2 * rest >= last)").collect()
    )
