"""Feature binning for sparse examples, in a format that scales with nonzero entries rather than vector size."""

import itertools
import pickle
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, raise_error, unwrap_udt, when

from tidemark.functions.splits import DEFAULT_SEED

# Spark ML computes split thresholds from a sample of about this many examples, or max_bins squared if that is larger.
BINNING_SAMPLE_SIZE = 10_000

_BATCHES_PER_BLOCK = 5


class DatasetStats(NamedTuple):
    """Example count, total weight and feature vector size. The size is 0 if the vectors are not sparse."""

    examples: int
    weight: int
    width: int

    @classmethod
    def of(cls, examples_df: DataFrame) -> Self:
        """Compute the statistics in a single pass."""
        stats_row = examples_df.agg(
            F.count("*"), F.sum("weight"), F.max(unwrap_udt("vector")["size"])
        ).first()
        return cls(*(value or 0 for value in stats_row))


class Block(NamedTuple):
    """A block of binned examples with -1/+1 labels in ``signs``. ``weights`` and ``margins`` have one row per fit.

    Mutually exclusive features, such as a one-hot encoded category, are bundled into one row of ``lanes``. That row
    holds each example's bin index, or the ``Bins.blank`` sentinel if all of the bundled features are zero.
    """

    lanes: np.ndarray
    lane_of: np.ndarray
    weights: np.ndarray
    signs: np.ndarray
    margins: np.ndarray


@dataclass(frozen=True)
class Bins:
    """Consecutively indexed bins for all features that have a split threshold. ``slots`` holds the feature indices.

    The bins of feature ``slots[i]`` begin at ``starts[i]``, and ``zeros[i]`` is the bin containing 0. ``bounds`` holds
    the inclusive upper bound of each bin.
    """

    slots: np.ndarray
    starts: np.ndarray
    zeros: np.ndarray
    bounds: np.ndarray

    @classmethod
    def fit(cls, examples_df: DataFrame, stats: DatasetStats, max_bins: int) -> Self:
        """Compute the bins Spark ML's trees would use for these examples. Features without bins are never split on."""
        fraction = min(1.0, max(max_bins**2, BINNING_SAMPLE_SIZE) / stats.examples)
        sample = _unpack_vectors(
            _sample_examples(examples_df, fraction), [col("weight")]
        ).toArrow()
        features, rows, values = _nonzero_entries(sample)
        weights = _flatten_to_numpy(sample["weights"])[rows]
        num_bins = min(max_bins, stats.examples)
        bounds = {}
        for feature, start, count in zip(
            *np.unique(features, return_index=True, return_counts=True)
        ):
            span = slice(start, start + count)
            if thresholds := _compute_thresholds(
                values[span], weights[span], fraction * stats.weight, num_bins
            ):
                bounds[feature] = [*thresholds, np.inf]
        return cls._of(bounds)

    @classmethod
    def common(cls, binnings: Sequence[Self]) -> Self:
        """Merge several binnings by taking the union of their thresholds for each feature."""
        bounds = {}
        for bins in binnings:
            for feature, span in bins._spans().items():
                bounds[feature] = np.union1d(bounds.get(feature, []), bins.bounds[span])
        return cls._of({feature: bounds[feature] for feature in sorted(bounds)})

    @classmethod
    def _of(cls, bounds: Mapping[int, Sequence[float]]) -> Self:
        starts = np.cumsum([0, *map(len, bounds.values())])
        zero_bins = starts[:-1] + np.array(
            [np.searchsorted(edges, 0.0) for edges in bounds.values()], int
        )
        return cls(
            np.array(list(bounds), int),
            starts,
            zero_bins,
            np.concatenate([[], *bounds.values()]),
        )

    @property
    def blank(self) -> int:
        """The sentinel index for an empty entry, one past the last bin."""
        return len(self.bounds)

    def within(self, coarse: Self) -> np.ndarray:
        """Map each bin, and the ``blank`` sentinel, to the coarser bin containing it, or else to ``coarse.blank``."""
        mapping = np.full(
            self.blank + 1, coarse.blank, np.min_scalar_type(coarse.blank)
        )
        spans = coarse._spans()
        for feature, span in self._spans().items():
            if feature in spans:
                mapping[span] = spans[feature].start + np.searchsorted(
                    coarse.bounds[spans[feature]], self.bounds[span]
                )
        return mapping

    def blocks(self, examples_df: DataFrame, weight_cols: Sequence[Column]) -> RDD:
        """Convert the examples to an RDD of :class:`Block` objects, with one fit per weight column."""

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in itertools.batched(filter(len, batches), _BATCHES_PER_BLOCK):
                yield pa.record_batch(
                    {"block": [pickle.dumps(self._block(pa.Table.from_batches(chunk)))]}
                )

        serialized_df = _unpack_vectors(examples_df, weight_cols).mapInArrow(
            serialize_blocks, "block binary"
        )
        return serialized_df.rdd.map(lambda row: pickle.loads(row.block))

    def _spans(self) -> dict[int, slice]:
        return dict(
            zip(
                self.slots.tolist(),
                itertools.starmap(slice, itertools.pairwise(self.starts)),
            )
        )

    def _block(self, examples: pa.Table) -> Block:
        features, rows, values = _nonzero_entries(examples)
        empty_lane = np.full(len(examples), self.blank, np.min_scalar_type(self.blank))
        lanes, lane_indices = [empty_lane.copy()], []
        spans = map(
            slice,
            np.searchsorted(features, self.slots),
            np.searchsorted(features, self.slots, "right"),
        )
        for span, (start, stop) in zip(spans, itertools.pairwise(self.starts)):
            if (lanes[-1][rows[span]] != self.blank).any():
                lanes.append(empty_lane.copy())
            lanes[-1][rows[span]] = start + np.searchsorted(
                self.bounds[start:stop], values[span]
            )
            lane_indices.append(len(lanes) - 1)
        weights = _flatten_to_numpy(examples["weights"]).reshape(len(examples), -1).T
        return Block(
            np.stack(lanes),
            np.array(lane_indices, np.int32),
            weights.astype(np.min_scalar_type(weights.max()), order="C"),
            (2 * examples["indexed_label"].to_numpy() - 1).astype(np.int8),
            np.zeros(weights.shape, np.int8),
        )


def _sample_examples(examples_df: DataFrame, fraction: float) -> DataFrame:
    """Reproduce the sample Spark ML uses for split thresholds. PySpark's own samplers would select different rows."""
    if fraction == 1:
        return examples_df
    spark = examples_df.sparkSession
    seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
        DEFAULT_SEED
    ).nextInt()
    sampled_rdd = examples_df._jdf.javaRDD().sample(False, fraction, seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, examples_df._jdf.schema()),
        spark,
    )


def _unpack_vectors(examples_df: DataFrame, weight_cols: Sequence[Column]) -> DataFrame:
    vector = unwrap_udt("vector")
    label = col("indexed_label")
    return examples_df.select(
        vector["indices"].alias("places"),
        vector["values"].alias("values"),
        when(label.isin(0, 1), label)
        .otherwise(raise_error("Labels must be 0 or 1"))
        .alias("indexed_label"),
        array(*weight_cols).cast("array<bigint>").alias("weights"),
    )


def _flatten_to_numpy(list_array: pa.ChunkedArray) -> np.ndarray:
    return list_array.combine_chunks().flatten().to_numpy()


def _nonzero_entries(examples: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature indices, row indices and values of all nonzero entries, sorted by feature index."""
    features = _flatten_to_numpy(examples["places"])
    values = _flatten_to_numpy(examples["values"])
    rows = np.repeat(
        np.arange(len(examples)),
        examples["places"].combine_chunks().value_lengths().to_numpy(),
    )
    order = np.argsort(features, kind="stable")
    order = order[values[order] != 0]
    return features[order], rows[order], values[order]


def _compute_thresholds(
    values: np.ndarray, weights: np.ndarray, total_weight: float, num_bins: int
) -> list[float]:
    """Return midpoints that split a feature's values into bins of roughly equal weight.

    Any part of ``total_weight`` not covered by ``weights`` is assigned to implicit zeros.
    """
    if (zero_weight := total_weight - weights.sum()) > 100 * len(values) * np.finfo(
        float
    ).eps:
        values = np.append(values, 0.0)
        weights = np.append(weights, zero_weight)
    unique_values, inverse = np.unique(values, return_inverse=True)
    midpoints = ((unique_values[:-1] + unique_values[1:]) / 2).tolist()
    if len(midpoints) < num_bins:
        return midpoints
    thresholds = []
    target_weight = total_weight / num_bins
    for midpoint, (below, above) in zip(
        midpoints, itertools.pairwise(np.bincount(inverse, weights).cumsum().tolist())
    ):
        if abs(below - target_weight) < abs(above - target_weight):
            thresholds.append(midpoint)
            target_weight += total_weight / num_bins
    return thresholds
