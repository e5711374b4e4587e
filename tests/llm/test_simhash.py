"""Tests for SimHash deduplication against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import xxhash

from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tidemark.frames import create_small_df
from tidemark.llm import simhash
from tidemark.llm.components import connected_components
from tidemark.llm.hamming import PivotTableSettings, find_near_edges, find_near_pairs


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _reference_simhash(text: str | None) -> int:
    words = [
        "".join(char.lower() if char.isascii() else char for char in word)
        for word in split_words(text)
    ]
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return _to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def _brute_force_near_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    pairs = itertools.combinations(sorted(set(fingerprints)), 2)
    return [
        (left, right)
        for left, right in pairs
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def _reference_components(edges) -> dict[int, int]:
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def _make_clustered_fingerprints(rng: random.Random) -> list[int]:
    """Generate fingerprints from random walks in Hamming space, plus a dense cluster that varies in ten bits."""
    fingerprints = set()
    centre = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(63), 9)]
    for _ in range(30):
        bits = rng.getrandbits(64)
        for _ in range(20):
            bits ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            fingerprints |= {
                bits,
                centre ^ sum(1 << bit for bit in variable_bits if rng.random() < 0.3),
            }
    return sorted(map(_to_signed_int64, fingerprints))


def test_pivot_pruning_preserves_all_near_pairs():
    fingerprints = np.array(_make_clustered_fingerprints(random.Random(1)))
    pivots = np.random.default_rng(1).integers(2**64, size=32, dtype=np.uint64)
    for max_distance in (0, 2, 3):
        pair_indices = find_near_pairs(
            np.zeros(len(fingerprints), int),
            fingerprints.view(np.uint64),
            pivots,
            max_distance,
        )
        assert sorted(
            map(tuple, np.sort(fingerprints[pair_indices].T).tolist())
        ) == _brute_force_near_pairs(fingerprints.tolist(), max_distance)


def test_splitting_oversized_cells_preserves_connected_components(spark):
    session = spark.newSession()
    fingerprints = _make_clustered_fingerprints(random.Random(2))
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    edges_df = find_near_edges(
        create_small_df(session, zip(fingerprints), "fingerprint bigint"),
        2,
        PivotTableSettings(max_rows=16),
    )
    assert _reference_components(
        collect_sorted_rows(edges_df)
    ) == _reference_components(_brute_force_near_pairs(fingerprints, 2))


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [
        *itertools.pairwise(range(30)),
        *((99, leaf) for leaf in range(50, 90)),
        (5, 5),
        (1, 0),
    ]
    edges += [(rng.randrange(-150, 0), rng.randrange(-150, 0)) for _ in range(90)]
    components_df = connected_components(
        create_small_df(spark, edges, "one bigint, other bigint")
    )
    assert_rows_equal(
        components_df,
        (
            (node, root)
            for node, root in _reference_components(edges).items()
            if node != root
        ),
    )


def test_clusters_near_duplicates_and_keeps_smallest_id(spark):
    rng = random.Random(4)
    original_words = split_words(prose(rng, 1500))
    near_duplicates = [
        " ".join(original_words[:index] + original_words[index + 1 :])
        for index in range(0, 1500, 150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        *(prose(rng, 80) for _ in range(10)),
        *["TWO\twords"] * 20,
        prose(rng, 70_000),
    ]
    rows = [(100 - i, text) for i, text in enumerate(texts)]
    rows += [
        (None, "one"),
        (None, "alone without an id"),
        *[(3, "a repeated row")] * 2,
        (3, "same id but other text"),
    ]
    fingerprints = [_reference_simhash(text) for _, text in rows]
    roots = _reference_components(_brute_force_near_pairs(fingerprints, 2))
    clusters = {}
    for row, bits in zip(rows, fingerprints):
        clusters.setdefault(roots.get(bits, bits), []).append(row)
    representatives = {
        root: min(members, key=lambda row: (row[0] is None, row[0]))
        for root, members in clusters.items()
    }
    assert roots

    input_df = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "component_id", "n_rows"
    )
    expected = [
        (row[0], bits, representatives[roots.get(bits, bits)][0])
        for row, bits in zip(rows, fingerprints)
    ]
    assert_rows_equal(simhash.find_near_duplicates(input_df), expected)
    deduped_df = simhash.drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert_rows_equal(deduped_df.select("doc_id", "text"), representatives.values())


def test_empty_input_returns_no_clusters(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).isEmpty()
