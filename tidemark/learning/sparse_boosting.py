"""Histogram-based gradient boosting whose cost scales with the number of non-zero entries rather than vector size.

Each Spark job grows one tree level for all fits, with tasks summing weights and residuals per node and bin. Binning,
loss and gain match Spark ML, so the trees are identical except where splits tie.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Column, DataFrame

from tidemark.learning.binning import Bins, Block, DatasetStats
from tidemark.learning.tree_files import ROOT, Node, Tree

# Margins are updated incrementally each round. Recompute them from the base RDD at this interval to keep lineage short.
CHAINED_ROUNDS = 25

# Residuals (magnitude at most 4) are summed in fixed point. With this many bits shared by the total weight and the
# scale factor, every sum is exact in a double, so the trees do not depend on summation order.
_SUM_BITS = 51

# With more tasks than this, partial sums are merged on the executors before reaching the driver.
_DIRECT_RESULTS = 32


class FitSpec(NamedTuple):
    """Inputs for one fit: integer sample weights, dataset statistics, bins and an estimator.

    Only the estimator's ``maxIter``, ``maxDepth``, ``stepSize`` and ``minInfoGain`` affect tree growth.
    """

    weight: Column
    extent: DatasetStats
    bins: Bins
    learner: GBTClassifier

    @property
    def unit(self) -> float:
        """The fixed-point quantization step for residuals."""
        return 2.0 ** (self.extent.weight.bit_length() - _SUM_BITS)


class _NodeSplit(NamedTuple):
    """A split routing bins ``first`` through ``last`` to ``side`` (0 left, 1 right) and the rest to the other child."""

    slot_no: int
    first: int
    last: int
    side: int


class _BoostingStep(NamedTuple):
    """The executor-side representation of a tree: its splits and each leaf's contribution to the margin."""

    forks: dict[int, _NodeSplit]
    leaves: dict[int, float]


class _LevelSpec(NamedTuple):
    """Task inputs for computing histograms of the ``wanted`` nodes at one tree level, using the fit's own bins."""

    forks: dict[int, _NodeSplit]
    wanted: list[int]
    own_bins: np.ndarray
    blank: int
    unit: float
    is_first: bool


def grow_trees(examples: DataFrame, fits: Sequence[FitSpec]) -> list[list[Tree]]:
    """Train the trees for each fit. All fits share one cached copy of the examples, encoded with common bins."""
    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    common_bins = Bins.common([fit.bins for fit in fits])
    bin_maps = [common_bins.within(fit.bins) for fit in fits]
    trees = [[] for _ in fits]
    steps = [[] for _ in fits]
    with ExitStack() as cleanup:

        def persist_blocks(blocks: RDD) -> RDD:
            cleanup.callback(blocks.unpersist)
            # Blocks are already bytes. A serialised storage level would compress every round and decompress every job.
            return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)

        current_rdd = base_rdd = persist_blocks(
            common_bins.blocks(examples, [fit.weight for fit in fits]).coalesce(
                parallelism
            )
        )
        reduce_depth = 1 if base_rdd.getNumPartitions() <= _DIRECT_RESULTS else 2
        for round_idx in range(max(fit.learner.getMaxIter() for fit in fits)):
            previous_rdd, active_fits = current_rdd, [
                i for i, fit in enumerate(fits) if round_idx < fit.learner.getMaxIter()
            ]
            builders = {
                i: _TreeBuilder(
                    fits[i], common_bins, bin_maps[i], is_first=not round_idx
                )
                for i in active_fits
            }
            if round_idx:
                source_rdd, num_applied = (
                    (previous_rdd, round_idx - 1)
                    if round_idx % CHAINED_ROUNDS
                    else (base_rdd, 0)
                )
                current_rdd = persist_blocks(
                    source_rdd.map(
                        partial(
                            _update_margins,
                            {i: steps[i][num_applied:] for i in builders},
                        )
                    )
                )
            while levels := {
                i: builder.level
                for i, builder in builders.items()
                if builder.level.wanted
            }:
                partial_sums = current_rdd.mapPartitions(
                    partial(_compute_level_histograms, levels)
                )
                for fit_idx, sums in partial_sums.treeReduce(
                    _merged, reduce_depth
                ).items():
                    builders[fit_idx].split(sums)
            if previous_rdd is not base_rdd:
                previous_rdd.unpersist()
            for fit_idx, builder in builders.items():
                trees[fit_idx].append(Tree(builder.nodes, builder.weight))
                steps[fit_idx].append(builder.as_step())
        partial_sums = base_rdd.mapPartitions(
            partial(_compute_leaf_stats, steps, [fit.unit for fit in fits])
        )
        leaf_stats = partial_sums.treeReduce(_merged, reduce_depth)
    for (fit_idx, round_idx), sums in leaf_stats.items():
        for node_id, count, sum_squares in zip(
            steps[fit_idx][round_idx].leaves, *sums.tolist()
        ):
            while node := trees[fit_idx][round_idx].nodes.get(node_id):
                node.examples += count
                node.squares += sum_squares * fits[fit_idx].unit
                node_id //= 2
    return trees


class _TreeBuilder:
    """Builds a tree level by level using histogram subtraction.

    Only the sibling with the lower weight is aggregated; the other's histogram is derived from the parent's.
    """

    def __init__(
        self, fit: FitSpec, common_bins: Bins, bin_map: np.ndarray, is_first: bool
    ):
        self.nodes: dict[int, Node] = {}
        self.weight = 1.0 if is_first else fit.learner.getStepSize()
        self.level = _LevelSpec({}, [ROOT], bin_map, fit.bins.blank, fit.unit, is_first)
        self._fit, self._common = fit, common_bins
        self._above = {}

    def split(self, level_histograms: np.ndarray) -> None:
        """Split the current level's nodes that meet the minimum gain, then advance to the next level."""
        bins = self._fit.bins
        learner = self._fit.learner
        splits = self.level.forks
        next_nodes = []
        first_max_depth_id, histograms = 2 ** learner.getMaxDepth(), dict(
            zip(self.level.wanted, level_histograms)
        )
        histograms |= {
            node_id ^ 1: self._above[node_id // 2] - sums
            for node_id, sums in histograms.items()
            if node_id != ROOT
        }
        for node_id, sums in histograms.items():
            node = self._add(node_id, sums[:, bins.blank])
            gain, split_bin, left_sums = _find_best_split(sums, bins, self.level.unit)
            if (
                node_id < first_max_depth_id
                and gain > 0
                and gain >= learner.getMinInfoGain()
            ):
                splits[node_id] = self._fork(split_bin)
                node.gain, node.threshold = gain, float(bins.bounds[split_bin])
                node.slot = int(self._common.slots[splits[node_id].slot_no])
                children = self._add(2 * node_id, left_sums), self._add(
                    2 * node_id + 1, sums[:, bins.blank] - left_sums
                )
                if 2 * node_id < first_max_depth_id:
                    next_nodes.append(
                        2 * node_id + (children[1].weight < children[0].weight)
                    )
        self._above, self.level = histograms, self.level._replace(wanted=next_nodes)

    def as_step(self) -> _BoostingStep:
        """Convert the finished tree to its executor-side representation."""
        leaves = {
            node_id: self.weight * node.prediction
            for node_id, node in self.nodes.items()
            if node.slot is None
        }
        return _BoostingStep(self.level.forks, leaves)

    def _fork(self, split_bin: int) -> _NodeSplit:
        """Express a split as a range of common bins. Zeros are not stored, so use the side that excludes them."""
        bins = self._fit.bins
        bin_map = self.level.own_bins
        slot_idx = np.searchsorted(bins.starts, split_bin, "right") - 1
        side = int(bins.zeros[slot_idx] <= split_bin)
        start, stop = (bins.starts[slot_idx], split_bin + 1, bins.starts[slot_idx + 1])[
            side : side + 2
        ]
        first, last = np.flatnonzero((bin_map >= start) & (bin_map < stop))[
            [0, -1]
        ].tolist()
        return _NodeSplit(
            int(np.searchsorted(self._common.slots, bins.slots[slot_idx])),
            first,
            last,
            side,
        )

    def _add(self, node_id: int, totals: np.ndarray) -> Node:
        return self.nodes.setdefault(
            node_id, Node(float(totals[0]), float(totals[1]) * self.level.unit)
        )


def _find_best_split(
    sums: np.ndarray, bins: Bins, unit: float
) -> tuple[float, int, np.ndarray]:
    """Return the best split's variance reduction, last left bin and left-child sums. Ties go to the first split."""
    totals = sums[:, bins.blank :]
    histogram = sums[:, : bins.blank].copy()
    if not bins.blank:
        return 0.0, 0, totals[:, 0]
    histogram[:, bins.zeros] += totals - np.add.reduceat(
        histogram, bins.starts[:-1], axis=1
    )
    # Each feature's bins now sum to the totals, so subtracting the totals resets the cumulative sum at each feature.
    histogram[:, bins.starts[1:-1]] -= totals
    left = histogram.cumsum(axis=1)
    right = totals - left
    mean_diff = unit * (
        left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(right[0], 1)
    )
    gains = (left[0] / totals[0]) * (right[0] / totals[0]) * mean_diff**2
    best_bin = int(gains.argmax())
    return float(gains[best_bin]), best_bin, left[:, best_bin]


def _iter_leaf_masks(
    block: Block, fit_idx: int, splits: Mapping[int, _NodeSplit]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf's node ID and a boolean mask of the fit's examples routed to it."""
    stack = [(ROOT, block.weights[fit_idx] > 0)]
    while stack:
        node_id, mask = stack.pop()
        if split := splits.get(node_id):
            bin_ids = block.lanes[block.lane_of[split.slot_no]]
            in_range = mask & (bin_ids >= split.first) & (bin_ids <= split.last)
            stack += [
                (2 * node_id + split.side, in_range),
                (2 * node_id + 1 - split.side, mask ^ in_range),
            ]
        else:
            yield node_id, mask


def _leaf_indices(block: Block, fit_idx: int, step: _BoostingStep) -> np.ndarray:
    """Return the position in ``step.leaves`` of the leaf that each of the fit's examples is routed to."""
    indices = np.zeros(len(block.signs), np.min_scalar_type(len(step.leaves)))
    index_by_node = dict(
        zip(step.leaves, np.arange(len(step.leaves), dtype=indices.dtype))
    )
    for node_id, mask in _iter_leaf_masks(block, fit_idx, step.forks):
        indices += mask.view(np.uint8) * index_by_node[node_id]
    return indices.astype(np.intp)


def _pseudo_residuals(
    signs: np.ndarray, margins: np.ndarray, is_first: bool
) -> np.ndarray:
    """Return the regression targets: signed labels for the first tree, then the negative log loss gradient."""
    with np.errstate(over="ignore"):
        return (
            signs.astype(float)
            if is_first
            else 4 * signs / (1 + np.exp(2 * signs * margins))
        )


def _merged(sums: dict, more: Mapping) -> dict:
    for key, partial_sum in more.items():
        sums[key] = sums.get(key, 0) + partial_sum
    return sums


def _compute_level_histograms(
    levels: Mapping[int, _LevelSpec], blocks: Iterable[Block]
) -> Iterator[dict]:
    """Yield the requested nodes' weight and fixed-point residual histograms by fit. The blank bin holds the totals."""
    # Pack weights and residuals into the real and imaginary parts to accumulate both in a single pass.
    sums = {
        (i, node_id): np.zeros(len(level.own_bins), complex)
        for i, level in levels.items()
        for node_id in level.wanted
    }
    for block in blocks:
        for i, level in levels.items():
            for node_id, mask in _iter_leaf_masks(block, i, level.forks):
                if (i, node_id) in sums:
                    _add_rows_to_histogram(
                        sums[i, node_id],
                        block,
                        i,
                        slice(None) if node_id == ROOT else np.flatnonzero(mask),
                        level,
                    )
    yield {
        i: np.array([_to_fit_bins(sums[i, node_id], level) for node_id in level.wanted])
        for i, level in levels.items()
    }


def _add_rows_to_histogram(
    histogram: np.ndarray,
    block: Block,
    fit_idx: int,
    rows: np.ndarray | slice,
    level: _LevelSpec,
) -> None:
    residuals = _pseudo_residuals(
        block.signs[rows], block.margins[fit_idx][rows], level.is_first
    )
    packed_stats = block.weights[fit_idx][rows].astype(complex)
    packed_stats.imag = packed_stats.real * np.rint(residuals / level.unit)
    total = histogram[-1] + packed_stats.sum()
    for bin_ids in (
        block.lanes if isinstance(rows, slice) else block.lanes.take(rows, axis=1)
    ):
        np.add.at(histogram, bin_ids.astype(np.intp), packed_stats)
    histogram[-1] = total


def _to_fit_bins(histogram: np.ndarray, level: _LevelSpec) -> np.ndarray:
    fit_histogram = np.zeros(level.blank + 1, complex)
    np.add.at(fit_histogram, level.own_bins.astype(np.intp), histogram)
    fit_histogram[-1] = histogram[-1]
    return np.array([fit_histogram.real, fit_histogram.imag], np.int64)


def _update_margins(steps: Mapping[int, list[_BoostingStep]], block: Block) -> Block:
    """Return a copy of the block with the given trees' predictions added to their fits' margins."""
    margins = block.margins.astype(float)
    for fit_idx, new_steps in steps.items():
        for step in new_steps:
            margins[fit_idx] += np.take(
                list(step.leaves.values()), _leaf_indices(block, fit_idx, step)
            )
    return block._replace(margins=margins)


def _compute_leaf_stats(
    steps: list[list[_BoostingStep]], units: list[float], blocks: Iterable[Block]
) -> Iterator[dict]:
    """Yield per-leaf example counts and fixed-point squared residual sums by fit and round, as saved trees require."""
    sums = {}
    for block in blocks:
        for fit_idx, (weights, margins) in enumerate(
            zip(block.weights, block.margins.astype(float))
        ):
            for round_idx, step in enumerate(steps[fit_idx]):
                leaf_indices = _leaf_indices(block, fit_idx, step)
                packed_stats = (weights > 0).astype(complex)
                packed_stats.imag = weights * np.rint(
                    _pseudo_residuals(block.signs, margins, not round_idx) ** 2
                    / units[fit_idx]
                )
                np.add.at(
                    leaf_stats := np.zeros(len(step.leaves), complex),
                    leaf_indices,
                    packed_stats,
                )
                _merged(
                    sums,
                    {
                        (fit_idx, round_idx): np.array(
                            [leaf_stats.real, leaf_stats.imag], np.int64
                        )
                    },
                )
                margins += np.take(list(step.leaves.values()), leaf_indices)
    yield sums
