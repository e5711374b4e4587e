"""A ball tree over one shard of integer vectors, for branch-and-bound maximum inner product search.

For a query q, the score of any vector in a ball with centre c and radius r is at most dot(q, c) + r|q| (Ram and Gray,
"Maximum Inner-Product Search using Cone Trees", 2012).
"""

import heapq
import itertools
from typing import NamedTuple

import numpy as np

MAX_SCORE = np.iinfo(np.int64).max
MIN_SCORE = -MAX_SCORE
NO_SCORE = MIN_SCORE - 1

# Radii are padded by this fraction of the vector norm, which far exceeds any rounding error in a bound.
_TOLERANCE = 1e-9

# Conservative limits for exact integer arithmetic in float64 and int64.
_EXACT_IN_DOUBLES = 2.0**52
_EXACT_IN_LONGS = 2.0**62


class _Ball(NamedTuple):
    centre: np.ndarray
    radius: float
    # Upper bound on the norm of any member.
    reach: float
    members: np.ndarray
    halves: tuple["_Ball", ...]

    def bounds(self, queries: np.ndarray, query_norms: np.ndarray) -> np.ndarray:
        return np.maximum(queries @ self.centre + self.radius * query_norms, MIN_SCORE)


class TopKCandidates:
    """The running top ``k`` candidates for each query. Ties are broken by the smaller id."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.scores = np.full((len(min_scores), k), NO_SCORE)
        self.ids = np.zeros((len(min_scores), k), np.int64)
        # Minimum qualifying score per query: the kth best score so far, or a threshold supplied by the caller.
        self.floors = min_scores.copy()
        self.n_scored = 0

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Update the top ``k`` from a score matrix with one row per query index and one column per id."""
        self.n_scored += scores.size
        has_candidate = scores.max(axis=1) >= self.floors[query_indices]
        query_indices = query_indices[has_candidate]
        k = self.scores.shape[1]
        all_scores = np.hstack((self.scores[query_indices], scores[has_candidate]))
        all_ids = np.hstack(
            (
                self.ids[query_indices],
                np.broadcast_to(ids, (len(query_indices), len(ids))),
            )
        )
        kth_scores = np.partition(all_scores, -k, axis=1)[:, -k]
        row, column = np.nonzero(all_scores >= kth_scores[:, None])
        order = np.lexsort((all_ids[row, column], ~all_scores[row, column], row))
        top_columns = column[order][
            np.searchsorted(row, np.arange(len(query_indices)))[:, None] + np.arange(k)
        ]
        self.scores[query_indices] = np.take_along_axis(all_scores, top_columns, axis=1)
        self.ids[query_indices] = np.take_along_axis(all_ids, top_columns, axis=1)
        self.floors[query_indices] = np.maximum(self.floors[query_indices], kth_scores)


class BallTree:
    """An index of one or more vectors, built by recursive median splits along the axis between two distant points."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int):
        self._ids = ids
        self._vectors = vectors
        self._points = vectors.astype(float)
        self._root = self._ball(np.arange(len(ids)), leaf_size)

    def search(
        self,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray,
        query_ids: np.ndarray | None = None,
    ) -> TopKCandidates:
        """Find each query's top ``k`` vectors that meet its minimum score. Pass ``query_ids`` to exclude self-matches.

        Queries traverse the tree as a batch, so each leaf is scored with one matrix product. Nodes are visited in
        order of highest upper bound, and only for queries whose threshold that bound still meets.
        """
        top_k = TopKCandidates(min_scores, k)
        points = queries.astype(float)
        query_norms = np.linalg.norm(points, axis=1)
        tiebreaker = itertools.count()
        heap = [
            (
                0.0,
                next(tiebreaker),
                self._root,
                np.arange(len(queries)),
                self._root.bounds(points, query_norms),
            )
        ]
        while heap:
            *_, node, active_indices, bounds = heapq.heappop(heap)
            active_indices = active_indices[bounds >= top_k.floors[active_indices]]
            if not len(active_indices):
                continue
            for child in node.halves:
                bounds = child.bounds(
                    points[active_indices], query_norms[active_indices]
                )
                heapq.heappush(
                    heap,
                    (-bounds.max(), next(tiebreaker), child, active_indices, bounds),
                )
            if not node.halves:
                ids = self._ids[node.members]
                score_bounds = query_norms[active_indices] * node.reach
                scores = _inner_products(
                    queries[active_indices], self._vectors[node.members], score_bounds
                )
                if query_ids is not None:
                    scores[query_ids[active_indices, None] == ids] = NO_SCORE
                top_k.offer(active_indices, ids, scores)
        return top_k

    def _ball(self, members: np.ndarray, leaf_size: int) -> _Ball:
        points = self._points[members]
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        children = ()
        if len(members) > leaf_size:
            left_pivot = points[distances.argmax()]
            right_pivot = points[np.linalg.norm(points - left_pivot, axis=1).argmax()]
            sorted_members = members[
                np.argsort(points @ (right_pivot - left_pivot), kind="stable")
            ]
            children = tuple(
                self._ball(half, leaf_size)
                for half in np.array_split(sorted_members, 2)
            )
        norm_bound = np.linalg.norm(centre) + distances.max()
        return _Ball(
            centre,
            distances.max() + _TOLERANCE * norm_bound,
            norm_bound,
            members,
            children,
        )


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, score_bounds: np.ndarray
) -> np.ndarray:
    """Compute inner products using the fastest dtype that is exact up to each query's score bound."""
    if score_bounds.max() < _EXACT_IN_DOUBLES:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    scores = queries @ vectors.T
    may_overflow = score_bounds >= _EXACT_IN_LONGS
    scores[may_overflow] = (
        queries[may_overflow].astype(object) @ vectors.astype(object).T
    ).clip(MIN_SCORE, MAX_SCORE)
    return scores
