"""Hamming distance similarity join on 64-bit fingerprints, using pivot distance tables.

By the triangle inequality, two fingerprints within distance d have distances to any pivot that differ by at most d.
Each fingerprint gets a row of distances to many pivots. A pair is pruned if its rows differ by more than d in any
column, and exact distances are computed only for the remaining candidates.

A table for a whole corpus would not fit in one task, so fingerprints are partitioned into cells without missing any
pair. If the bits are split into d + 2 blocks, two near fingerprints match on at least two blocks and therefore share
the cell keyed by those blocks. Oversized cells are subdivided on their remaining bits until every cell is small enough.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, explode, lit, map_from_arrays

from tidemark.frames import union_all
from tidemark.functions.literals import array_literal
from tidemark.llm.components import spanning_stars
from tidemark.llm.rows import broadcast_if_small
from tidemark.sources.workspace import materialize

_CELL_KEY = ["mask", "bits"]


@dataclass(frozen=True)
class PivotTableSettings:
    """Size settings for the pivot distance tables. They do not affect the result."""

    pivots: int = 32
    max_rows: int = 1024
    seed: int = 0


def find_near_edges(
    fingerprints: DataFrame,
    max_distance: int,
    settings: PivotTableSettings = PivotTableSettings(),
) -> DataFrame:
    """Return ``(left, right)`` edges with the same connected components as all pairs within ``max_distance`` bits.

    The ``fingerprint`` column must be unique. Each task emits at most one edge per fingerprint per cell.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError(f"max_distance must be from 0 to 8, not {max_distance}")
    pivots = np.random.default_rng(settings.seed).integers(
        2**64, size=settings.pivots, dtype=np.uint64
    )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell_ids, members in _iter_complete_cells(batches):
            left, right = find_near_pairs(
                cell_ids, members.view(np.uint64), pivots, max_distance
            )
            yield pa.record_batch(
                list(spanning_stars(members[left], members[right])), ["left", "right"]
            )

    # A cell with fewer unmasked bits than blocks cannot be subdivided, but is already small.
    cells = _partition_into_cells(
        fingerprints, max_distance, max(settings.max_rows, 2 ** (max_distance + 1))
    )
    sorted_cells = (
        cells.repartition(*_CELL_KEY)
        .sortWithinPartitions(*_CELL_KEY)
        .select("mask", "fingerprint")
    )
    return sorted_cells.mapInArrow(build_edges, "left bigint, right bigint")


def find_near_pairs(
    cell_ids: np.ndarray,
    fingerprints: np.ndarray,
    pivots: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Return a (2, n) index array of all fingerprint pairs that share a cell and are within ``max_distance`` bits."""
    indices = np.flatnonzero(np.bincount(cell_ids)[cell_ids] > 1)
    distances = np.bitwise_count(fingerprints[indices, None] ^ pivots).astype(np.int8)
    # Sort by cell and distance to the first pivot, so each fingerprint's candidates immediately follow it.
    sort_keys = cell_ids[indices] * 128 + distances[:, 0]
    order = np.argsort(sort_keys)
    indices = indices[order]
    distances = distances[order]
    sort_keys = np.append(sort_keys[order], np.iinfo(np.int64).max)

    matches = [np.empty((2, 0), np.int64)]
    left = np.arange(len(indices))
    for offset in itertools.count(1):
        left = left[sort_keys[left + offset] - sort_keys[left] <= max_distance]
        if not len(left):
            return np.hstack(matches)
        candidates = left[
            np.abs(distances[left] - distances[left + offset]).max(axis=1)
            <= max_distance
        ]
        pairs = indices[np.stack((candidates, candidates + offset))]
        matches.append(
            pairs[
                :,
                np.bitwise_count(fingerprints[pairs[0]] ^ fingerprints[pairs[1]])
                <= max_distance,
            ]
        )


def _partition_into_cells(
    fingerprints: DataFrame, max_distance: int, max_rows: int
) -> DataFrame:
    """Return one row per fingerprint per cell. Members of a cell share the same ``bits`` under its ``mask``."""
    members = _subdivide_cells(
        fingerprints.withColumn("mask", lit(0)), [0], max_distance
    )
    completed = []
    while True:
        oversized = (
            members.groupBy(*_CELL_KEY)
            .count()
            .filter(col("count") > max_rows)
            .select(*_CELL_KEY)
        )
        oversized = materialize(oversized, "crowded-cells")
        n_oversized, masks = oversized.agg(count("*"), collect_set("mask")).first()
        if not n_oversized:
            return union_all([*completed, members])
        completed.append(
            members.join(
                broadcast_if_small(oversized, n_oversized), _CELL_KEY, "left_anti"
            )
        )
        to_split = members.join(
            broadcast_if_small(oversized, n_oversized), _CELL_KEY, "left_semi"
        )
        # Two cells can produce the same subcell. Deduplicate its members, or it would never shrink to the limit.
        members = materialize(
            _subdivide_cells(to_split, masks, max_distance).distinct(), "finer-cells"
        )


def _subdivide_cells(
    members: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    refined_masks = [_refine_mask(mask, max_distance) for mask in masks]
    mask_lookup = map_from_arrays(
        array_literal(masks, "bigint"), array_literal(refined_masks, "array<bigint>")
    )
    exploded = members.select(
        explode(mask_lookup[col("mask")]).alias("mask"), "fingerprint"
    )
    return exploded.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Return ``mask`` extended by each pair of its ``max_distance + 2`` blocks of unset bits, as signed integers."""
    unset_bits = [
        bit
        for bit in (*(1 << shift for shift in range(63)), -(1 << 63))
        if not mask & bit
    ]
    blocks = [
        sum(unset_bits[start :: max_distance + 2]) for start in range(max_distance + 2)
    ]
    return [
        mask | block_a | block_b
        for block_a, block_b in itertools.combinations(blocks, 2)
    ]


def _iter_complete_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield cell ids and fingerprints from rows sorted by cell, carrying each batch's last cell into the next batch."""
    masks = members = np.empty(0, np.int64)
    for batch in batches:
        masks = np.append(masks, batch["mask"].to_numpy())
        members = np.append(members, batch["fingerprint"].to_numpy())
        bits = members & masks
        cell_ids = np.cumsum(
            np.append(False, (masks[1:] != masks[:-1]) | (bits[1:] != bits[:-1]))
        )
        last_cell_start = np.searchsorted(cell_ids, cell_ids[-1])
        yield cell_ids[:last_cell_start], members[:last_cell_start]
        masks = masks[last_cell_start:]
        members = members[last_cell_start:]
    yield np.zeros(len(members), np.int64), members
