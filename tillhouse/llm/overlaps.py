"""Pairwise comparison of two bounded groups of sets within a task, without emitting the pairs."""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from tillhouse.llm.batches import run_start_mask

_COLUMN_BATCH_SIZE = 2048


class SparseRows(NamedTuple):
    """A sparse COO matrix with ``count`` rows, holding ``values`` at (``rows``, ``keys``)."""

    count: int
    rows: np.ndarray
    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of_sets(cls, sets: list[np.ndarray]) -> SparseRows:
        """Build a binary indicator matrix with one row per set."""
        rows = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
        return cls(len(sets), rows, np.concatenate(sets), np.ones(len(rows), np.int8))


def as_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction so it can be applied in integer arithmetic."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10_000)


def isin_sorted(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ``keys`` that are present in ``sorted_keys``."""
    if not len(sorted_keys):
        return np.zeros(len(keys), bool)
    return sorted_keys.take(sorted_keys.searchsorted(keys), mode="clip") == keys


def pairwise_dot_products(left: SparseRows, right: SparseRows) -> np.ndarray:
    """Compute the dot product of every left and right row pair; undefined for a row with itself."""
    keys = np.sort(left.keys)
    keys = keys[
        (
            ~run_start_mask(keys)
            if left is right
            else isin_sorted(keys, np.sort(right.keys))
        )
    ]
    keys = keys[run_start_mask(keys)]
    products = np.zeros((left.count, right.count), np.int64)
    for start in range(0, len(keys), _COLUMN_BATCH_SIZE):
        columns = keys[start : start + _COLUMN_BATCH_SIZE]
        products += (_to_dense(left, columns) @ _to_dense(right, columns).T).astype(
            np.int64
        )
    return products


def meets_jaccard_threshold(
    overlaps: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return a boolean mask of the pairs whose Jaccard similarity is at least ``threshold``."""
    union_sizes = left_sizes[:, None] + right_sizes - overlaps
    return threshold.denominator * overlaps >= threshold.numerator * union_sizes


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, given the edge endpoints."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return root


def _to_dense(matrix: SparseRows, columns: np.ndarray) -> np.ndarray:
    mask = isin_sorted(matrix.keys, columns)
    dense = np.zeros((matrix.count, len(columns)), np.float32)
    dense[matrix.rows[mask], columns.searchsorted(matrix.keys[mask])] = matrix.values[
        mask
    ]
    return dense
