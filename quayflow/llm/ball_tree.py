"""Exact maximum inner product search in one shard of integer vectors, using branch and bound.

For a ball with centre c and radius r, dot(q, c) + r|q| is an upper bound on the inner product of a
query q with any vector in the ball (Ram and Gray, "Maximum inner-product search using cone trees",
2012).
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

LOWEST_SCORE, HIGHEST_SCORE = -(2**63), 2**63 - 1

# Relative margin added to the upper bounds, well above any floating-point rounding error.
_TOLERANCE = 1e-9


class BallNode(NamedTuple):
    """A tree node covering the row range ``[first, end)``."""

    first: int
    end: int
    centre: np.ndarray
    radius: float
    children: tuple[BallNode, ...]


class TopK:
    """The running top-k rows and scores of each query. Unfilled slots have row index -1.

    ``floors`` holds each query's pruning threshold: rows scoring below it cannot enter the top k.
    It can be initialised from the results of other shards.
    """

    def __init__(self, min_scores: np.ndarray, k: int):
        self.floors = min_scores.copy()
        self.rows = np.full((len(min_scores), k), -1)
        self.scores = np.full((len(min_scores), k), LOWEST_SCORE)

    def offer(
        self, query_ids: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge candidates into each given query's top k, breaking ties by lowest row index."""
        rows = np.hstack([self.rows[query_ids], rows])
        scores = np.where(
            rows < 0, LOWEST_SCORE, np.hstack([self.scores[query_ids], scores])
        )
        top_indices = np.lexsort((rows.view(np.uint64), ~scores))[
            :, : self.rows.shape[1]
        ]
        self.rows[query_ids] = np.take_along_axis(rows, top_indices, axis=1)
        self.scores[query_ids] = np.take_along_axis(scores, top_indices, axis=1)
        self.floors[query_ids] = np.maximum(
            self.floors[query_ids], self.scores[query_ids, -1]
        )


class BallTree:
    """A ball tree over ``vectors``, whose components are integers stored as doubles."""

    def __init__(self, vectors: np.ndarray, leaf_size: int = 128):
        self._vectors = vectors
        self._leaf_size = leaf_size
        self._order = np.arange(len(vectors))
        self._root = self._build(0, len(vectors))
        self.products_computed = 0

    def _build(self, start: int, end: int) -> BallNode:
        """Build a subtree by splitting at the median along the axis between two distant points."""
        rows = self._order[start:end]
        points = self._vectors[rows]
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        radius = distances.max() + _TOLERANCE * (
            distances.max() + np.linalg.norm(centre)
        )
        if len(rows) <= self._leaf_size:
            return BallNode(start, end, centre, radius, ())
        pivot_a = points[distances.argmax()]
        pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
        rows[:] = rows[np.argsort(points @ (pivot_a - pivot_b))]
        middle = (start + end) // 2
        children = self._build(start, middle), self._build(middle, end)
        return BallNode(start, end, centre, radius, children)

    def search(self, queries: np.ndarray, top_k: TopK, excluded: np.ndarray) -> None:
        """Update ``top_k`` in place. Query i skips rows in ``[excluded[0, i], excluded[1, i])``.

        Queries traverse the tree as one batch, visiting the node with the highest upper bound
        first. A node is pruned for a query if its bound is below that query's threshold.
        """
        norms = np.linalg.norm(queries, axis=1)
        heap = [
            (0.0, 0, self._root, np.arange(len(queries)), np.full(len(queries), np.inf))
        ]
        while heap:
            _, _, node, query_ids, bounds = heapq.heappop(heap)
            query_ids = query_ids[
                ~(np.maximum(bounds, LOWEST_SCORE) < top_k.floors[query_ids])
            ]
            if not len(query_ids):
                continue
            for child in node.children:
                bounds = (
                    queries[query_ids] @ child.centre + norms[query_ids] * child.radius
                )
                heapq.heappush(
                    heap, (-bounds.max(), child.first, child, query_ids, bounds)
                )
            if not node.children:
                self._scan(
                    self._order[node.first : node.end],
                    queries,
                    query_ids,
                    top_k,
                    excluded,
                )

    def _scan(
        self,
        rows: np.ndarray,
        queries: np.ndarray,
        query_ids: np.ndarray,
        top_k: TopK,
        excluded: np.ndarray,
    ) -> None:
        scores = _exact_inner_products(queries[query_ids], self._vectors[rows])
        self.products_computed += scores.size
        is_candidate = scores >= top_k.floors[query_ids, None]
        has_candidates = is_candidate.any(axis=1)
        query_ids = query_ids[has_candidates]
        is_candidate = is_candidate[has_candidates]
        is_candidate &= (rows < excluded[0, query_ids, None]) | (
            rows >= excluded[1, query_ids, None]
        )
        top_k.offer(query_ids, np.where(is_candidate, rows, -1), scores[has_candidates])


def _exact_inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute inner products in doubles, exact below 2**53, or in Python integers beyond that."""
    if np.abs(queries).sum(axis=1).max() * np.abs(vectors).max(initial=0) < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    to_int = np.frompyfunc(int, 1, 1)
    return (
        (to_int(queries) @ to_int(vectors).T)
        .clip(LOWEST_SCORE, HIGHEST_SCORE)
        .astype(np.int64)
    )
