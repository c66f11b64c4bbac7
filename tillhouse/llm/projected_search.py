"""Per-task approximate nearest neighbour search using a kd-tree over 2-stable random projections.

Under a Gaussian projection to m dimensions, the ratio of two vectors' squared projected distance to
their squared true distance is chi-square distributed with m degrees of freedom. So once all points
within a projected radius are verified, the probability of missing a closer one is known (Sun, Wang,
Qin, Zhang and Lin, "SRS: Solving c-Approximate Nearest Neighbor Queries", 2014).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

MAX_LEAF_POINTS = 128
_GROWTH_FACTOR = 1.5
_QUERY_BATCH_SIZE = 256
_MAX_BATCH_ELEMENTS = 1 << 16


class Points(NamedTuple):
    """Vectors of equal dimension, one per row, with their ids and projections."""

    ids: np.ndarray
    vectors: np.ndarray
    projections: np.ndarray


class _SplitNode(NamedTuple):
    axis: int
    value: float
    below: _SplitNode | int
    above: _SplitNode | int


class KdTree:
    """A median-split kd-tree. Each leaf has at most ``leaf_size`` points, unless all are equal."""

    def __init__(self, points: np.ndarray, leaf_size: float):
        self.leaves: list[np.ndarray] = []
        self._root = self._grow(points, np.arange(len(points)), leaf_size)

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        leaf_ids = np.zeros(len(points), np.int64)
        for leaf, point_indices in self.within(points, np.full(len(points), -1)):
            leaf_ids[point_indices] = leaf
        return leaf_ids

    def within(
        self, centres: np.ndarray, sq_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf that intersects any query ball, with the indices of those balls.

        The balls are defined by their centres and squared radii.
        """
        stack = [(self._root, np.arange(len(centres)), np.zeros_like(centres))]
        while stack:
            node, ball_indices, axis_sq_dists = stack.pop()
            if not len(ball_indices):
                continue
            if isinstance(node, int):
                yield node, ball_indices
                continue
            offsets = centres[ball_indices, node.axis] - node.value
            for child, is_inside in (
                (node.below, offsets < 0),
                (node.above, offsets >= 0),
            ):
                child_sq_dists = axis_sq_dists.copy()
                child_sq_dists[~is_inside, node.axis] = offsets[~is_inside] ** 2
                intersects = is_inside | (
                    child_sq_dists.sum(axis=1) <= sq_radii[ball_indices]
                )
                stack.append(
                    (child, ball_indices[intersects], child_sq_dists[intersects])
                )

    def _grow(
        self, points: np.ndarray, rows: np.ndarray, leaf_size: float
    ) -> _SplitNode | int:
        if len(rows) > leaf_size and (spans := np.ptp(points[rows], axis=0)).any():
            axis = int(spans.argmax())
            coords = points[rows, axis]
            split_value = float(
                max(np.median(coords), coords[coords > coords.min()].min())
            )
            sides = (rows[coords < split_value], rows[coords >= split_value])
            return _SplitNode(
                axis,
                split_value,
                *(self._grow(points, side, leaf_size) for side in sides),
            )
        self.leaves.append(rows)
        return len(self.leaves) - 1


def chi_square_quantile(dof: int, probability: float) -> float:
    """Return the chi-square inverse CDF at ``probability`` for ``dof`` degrees of freedom."""

    def cdf(value: float) -> float:
        exponents = (dof / 2 + n for n in range(200 + int(value)))
        return sum(
            math.exp(p * math.log(value / 2) - value / 2 - math.lgamma(p + 1))
            for p in exponents
        )

    low, high = 0.0, 10.0 * dof + 100
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


def compute_stopping_radii(
    bounds: np.ndarray, projections: np.ndarray, quantile: float
) -> np.ndarray:
    """Return the squared projected radii at which to stop, given the squared k-th distances.

    A small tolerance absorbs rounding error, which would otherwise hide exact duplicates of a query.
    """
    return quantile * bounds + 1e-9 * np.square(projections).sum(axis=1)


def search(
    points: Points, queries: Points, bounds: np.ndarray, k: int, quantile: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query ids, neighbour ids and squared distances for up to ``k`` neighbours per query.

    ``bounds`` holds each query's maximum squared distance; points beyond it are ignored.
    """
    tree = KdTree(points.projections, MAX_LEAF_POINTS)
    for start in range(0, len(bounds), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        searcher = _ProjectedNeighborSearch(
            tree, points, Points(*(field[batch] for field in queries)), bounds[batch], k
        )
        searcher.run(quantile)
        yield queries.ids[batch][searcher.askers], searcher.ids, searcher.distances


class _ProjectedNeighborSearch:
    """Searches a batch of queries in expanding shells of projected distance, innermost first."""

    def __init__(
        self, tree: KdTree, points: Points, queries: Points, bounds: np.ndarray, k: int
    ):
        self._tree = tree
        self._points = points
        self._queries = queries
        self._k = k
        self._bounds = bounds.copy()
        self.askers, self.ids = np.zeros((2, 0), np.int64)
        self.distances = np.zeros(0)

    def run(self, quantile: float) -> None:
        centres = self._queries.projections
        point_projections = self._points.projections
        max_offsets = np.maximum(
            centres - point_projections.min(axis=0),
            point_projections.max(axis=0) - centres,
        )
        max_radii = compute_stopping_radii(
            np.square(max_offsets).sum(axis=1), centres, 1.01
        )
        inner = np.full(len(centres), -np.inf)
        outer = max_radii * 1e-3
        active = np.arange(len(centres))
        while len(active):
            self._keep_best(list(self._shell(active, inner, outer)))
            stopping_radii = np.minimum(
                compute_stopping_radii(self._bounds, centres, quantile), max_radii
            )
            active = active[outer[active] < stopping_radii[active]]
            inner = outer
            outer = np.minimum(
                np.nextafter(outer * _GROWTH_FACTOR, np.inf), stopping_radii
            )

    def _shell(
        self, active: np.ndarray, inner: np.ndarray, outer: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Verify the points whose squared projected distance is in ``(inner, outer]``."""
        points, queries = self._points, self._queries
        batch_size = _MAX_BATCH_ELEMENTS // points.vectors.shape[1] + 1
        for leaf, ball_indices in self._tree.within(
            queries.projections[active], outer[active]
        ):
            leaf_queries = active[ball_indices]
            leaf_rows = self._tree.leaves[leaf]
            centres = queries.projections[leaf_queries]
            point_projections = points.projections[leaf_rows]
            sq_norm_sums = np.square(centres).sum(axis=1)[:, None] + np.square(
                point_projections
            ).sum(axis=1)
            projected_dists = sq_norm_sums - 2 * centres @ point_projections.T
            pairs = np.argwhere(
                (projected_dists > inner[leaf_queries, None])
                & (projected_dists <= outer[leaf_queries, None])
            )
            for start in range(0, len(pairs), batch_size):
                batch = pairs[start : start + batch_size]
                query_rows = leaf_queries[batch[:, 0]]
                point_rows = leaf_rows[batch[:, 1]]
                distances = np.square(
                    queries.vectors[query_rows] - points.vectors[point_rows]
                ).sum(axis=1)
                is_not_self = queries.ids[query_rows] != points.ids[point_rows]
                is_candidate = is_not_self & (distances <= self._bounds[query_rows])
                yield query_rows[is_candidate], points.ids[
                    point_rows[is_candidate]
                ], distances[is_candidate]

    def _keep_best(self, candidates: list[tuple[np.ndarray, ...]]) -> None:
        current = (self.askers, self.ids, self.distances)
        query_rows, ids, distances = map(np.concatenate, zip(current, *candidates))
        order = np.lexsort((ids, distances, query_rows))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_rows[order], query_rows[order]
        )
        top_k = order[ranks < self._k]
        kth = order[ranks == self._k - 1]
        self.askers, self.ids, self.distances = (
            query_rows[top_k],
            ids[top_k],
            distances[top_k],
        )
        self._bounds[query_rows[kth]] = distances[kth]
