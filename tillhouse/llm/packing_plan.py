"""Bin-packing plans for training sequences, computed only from a histogram of piece lengths.

The histogram has at most ``capacity`` entries, so the plan's size and cost do not depend on the
number of documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout repeated ``sequences`` times, with ``pieces[length]`` pieces of each length."""

    pieces: Counter[int]
    sequences: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that exactly cover ``histogram``, a mapping of length to count.

    Each sequence starts with the longest remaining piece. The gap is filled with one, two or three
    pieces that sum to it exactly. If no such complement exists, the best-fitting piece is added and
    the search repeats on the remaining gap. The pattern is repeated as often as the counts allow,
    which at least halves one of the counts and leaves it below the capacity.
    """
    inventory = PieceInventory(histogram, capacity)
    patterns = []
    while longest := inventory.best_fit(capacity, Counter()):
        pieces = Counter([longest])
        gap = capacity - longest
        while fill_lengths := inventory.complement(gap, pieces) or _singleton_or_empty(
            inventory.best_fit(gap, pieces)
        ):
            pieces.update(fill_lengths)
            gap -= sum(fill_lengths)
        patterns.append(PackingPattern(pieces, inventory.consume(pieces)))
    return patterns


class PieceInventory:
    """Remaining piece counts, indexed by the sums of one, two and three lengths.

    ``_ways[k][s]`` is the number of ways to write ``s`` as a sum of ``k`` available lengths. Sums
    are small integers that index the table directly, so one lookup shows if a gap can be filled.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        if not all(
            length is not None and 0 < length <= capacity for length in histogram
        ):
            raise ValueError(f"every length must be from 1 to {capacity}")
        self._counts = np.zeros(capacity + 1, np.int64)
        self._counts[list(histogram)] = list(histogram.values())
        self._ways = np.zeros((4, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for n_terms in (1, 2, 3):
            self._ways[n_terms] = np.convolve(
                self._ways[n_terms - 1], self._counts > 0
            )[: capacity + 1]

    def complement(self, gap: int, reserved: Counter[int]) -> tuple[int, ...]:
        """Return the fewest lengths (up to three) summing to ``gap``, excluding reserved pieces."""
        for n_terms in (1, 2, 3):
            for lengths in self._sums(gap, n_terms, gap):
                if all(
                    self._counts[n] >= reserved[n] + lengths.count(n) for n in lengths
                ):
                    return lengths
        return ()

    def best_fit(self, gap: int, reserved: Counter[int]) -> int:
        """Return the longest length that fits in ``gap``, excluding reserved pieces, or 0."""
        candidates = np.flatnonzero(self._counts[: gap + 1])[::-1]
        return next((int(n) for n in candidates if self._counts[n] > reserved[n]), 0)

    def consume(self, pieces: Counter[int]) -> int:
        """Remove ``pieces`` as many times as the counts allow and return the number of repeats."""
        repeats = int(
            min(self._counts[length] // copies for length, copies in pieces.items())
        )
        for length, copies in pieces.items():
            self._counts[length] -= repeats * copies
            if not self._counts[length]:
                self._forget(length)
        return repeats

    def _sums(
        self, total: int, n_terms: int, max_length: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield descending lengths summing to ``total``, balanced first to conserve short pieces."""
        if not self._ways[n_terms, total]:
            return
        if not n_terms:
            yield ()
            return
        first_lengths = np.arange(-(-total // n_terms), min(max_length, total) + 1)
        is_feasible = (
            self._ways[1, first_lengths]
            * self._ways[n_terms - 1, total - first_lengths]
            > 0
        )
        for first in first_lengths[is_feasible].tolist():
            for rest in self._sums(total - first, n_terms - 1, first):
                yield (first, *rest)

    def _forget(self, length: int) -> None:
        """Remove the sums that contain ``length``, using inclusion-exclusion."""
        size = len(self._counts)
        for n_terms, coefficients in ((3, (-3, 3, -1)), (2, (-2, 1)), (1, (-1,))):
            for multiplicity, coefficient in enumerate(coefficients, 1):
                shift = min(multiplicity * length, size)
                self._ways[n_terms, shift:] += (
                    coefficient * self._ways[n_terms - multiplicity, : size - shift]
                )


def _singleton_or_empty(length: int) -> tuple[int, ...]:
    return (length,) if length else ()
