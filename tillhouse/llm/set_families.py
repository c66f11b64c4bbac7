"""Two optimizations for the Jaccard similarity join that run inside its tasks.

Both come from Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity
Join" (2017).

*Answer-level skipping.* A family is a bounded group of similar sets, stored as one representative
``leader`` set plus a small delta per member. Only the leaders of two families are intersected; the
member overlaps are derived from that intersection and the deltas.

*Index-level skipping.* A posting list holds the families that have a given shingle in a member's
prefix. The later the shingle's position in that prefix, the smaller the largest set the member can
still match (its max match size). Posting lists are split into blocks by set size and ordered by
position within each block, so a block scan can stop at the first entry that fails the filter.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from fractions import Fraction
from operator import itemgetter
from typing import NamedTuple

import numpy as np

from tillhouse.llm.overlaps import (
    SparseRows,
    meets_jaccard_threshold,
    isin_sorted,
    pairwise_dot_products,
    find_component_roots,
)

# Posting list entry: (block, negated max match size, set size, family). Posting lists are sorted.
PrefixEntry = tuple[int, int, int, int]


class SetFamily(NamedTuple):
    """A group of similar sets, delta-encoded against ``leader``.

    Member ``owners[i]`` adds or removes shingle ``changes[i]``, depending on ``signs[i]``.
    """

    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    leader: np.ndarray
    owners: np.ndarray
    changes: np.ndarray
    signs: np.ndarray

    def differences(self) -> SparseRows:
        """Return each member's signed delta from the leader as a sparse row."""
        return SparseRows(len(self.nodes), self.owners, self.changes, self.signs)

    def gains(self, other_leader: np.ndarray) -> np.ndarray:
        """Return each member's overlap with ``other_leader``, minus the leader's overlap."""
        weights = self.signs * isin_sorted(self.changes, other_leader)
        return np.bincount(self.owners, weights, len(self.nodes)).astype(np.int64)


def build_family(
    nodes: np.ndarray, copies: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray]
) -> SetFamily:
    """Build a family whose leader consists of the shingles found in a majority of ``sets``."""
    shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
    leader = shingles[2 * counts > len(sets)]
    deltas = SparseRows.of_sets(
        [np.setxor1d(s, leader, assume_unique=True) for s in sets]
    )
    signs = np.where(isin_sorted(deltas.keys, leader), -1, 1)
    return SetFamily(nodes, copies, sizes, leader, deltas.rows, deltas.keys, signs)


def build_prefix_entries(
    sizes: np.ndarray, sets: list[np.ndarray], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each prefix shingle with its smallest set size and largest max match size.

    ``sets`` must be in the join's global order (rarest first) and exclude shingles that occur in
    only one set.
    """
    members = SparseRows.of_sets(sets)
    suffix_lengths = np.concatenate([np.arange(len(s), 0, -1) for s in sets])
    size, (numerator, denominator) = sizes[members.rows], threshold.as_integer_ratio()
    max_match_size = suffix_lengths * (denominator + numerator) // numerator - size
    prefix_idx = np.flatnonzero(denominator * suffix_lengths >= numerator * size)
    prefix_idx = prefix_idx[np.argsort(members.keys[prefix_idx])]
    shingles, group_starts = np.unique(members.keys[prefix_idx], return_index=True)
    min_sizes = np.minimum.reduceat(size[prefix_idx], group_starts)
    return (
        shingles,
        min_sizes,
        np.maximum.reduceat(max_match_size[prefix_idx], group_starts),
    )


def find_candidate_pairs(
    probes: list[PrefixEntry], posting_list: list[PrefixEntry]
) -> Iterator[tuple[int, int]]:
    """Yield pairs of families in which neither size exceeds the other's max match size."""
    blocks = [
        list(block) for _, block in itertools.groupby(posting_list, itemgetter(0))
    ]
    min_sizes = [min(size for _, _, size, _ in block) for block in blocks]
    for _, neg_max_size, size, family in probes:
        for block, min_size in zip(blocks, min_sizes):
            if min_size > -neg_max_size:
                break
            for _, other_neg_max_size, other_size, other_family in block:
                if size > -other_neg_max_size:
                    break
                if other_size <= -neg_max_size and other_family != family:
                    yield min(family, other_family), max(family, other_family)


def link_similar_members(
    left: SetFamily, right: SetFamily, threshold: Fraction
) -> np.ndarray:
    """Return a (node, component root, match count) row for each member that has a match.

    Passing the same family twice compares its members with each other.
    """
    is_self_join = left is right
    left_deltas = left.differences()
    overlaps = (
        isin_sorted(left.leader, right.leader).sum()
        + left.gains(right.leader)[:, None]
        + right.gains(left.leader)
        + pairwise_dot_products(
            left_deltas, left_deltas if is_self_join else right.differences()
        )
    )
    is_match = meets_jaccard_threshold(overlaps, left.sizes, right.sizes, threshold)
    if is_self_join:
        np.fill_diagonal(is_match, False)
        nodes, counts = left.nodes, is_match @ left.copies
    else:
        nodes = np.concatenate([left.nodes, right.nodes])
        counts = np.concatenate([is_match @ right.copies, left.copies @ is_match])
    left_idx, right_idx = np.nonzero(is_match)
    roots = find_component_roots(
        len(nodes), left_idx, right_idx + len(nodes) - len(right.nodes)
    )
    return np.column_stack([nodes, nodes[roots], counts])[counts > 0]
