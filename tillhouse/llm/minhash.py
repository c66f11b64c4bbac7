"""Banded MinHash signatures for locality-sensitive hashing (LSH) of similar sets."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from tillhouse.llm.shingles import combined


class LshBanding(NamedTuple):
    """LSH parameters. Two sets collide if all ``rows`` MinHashes match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int = 32) -> LshBanding:
        """Return the most selective banding that achieves ``recall`` at similarity ``threshold``.

        The result exceeds ``max_hashes`` only if single-row bands already require more hashes.
        """

        def required_bands(rows: int) -> int:
            miss_probability = 1 - threshold**rows
            return (
                math.ceil(math.log(1 - recall, miss_probability))
                if miss_probability
                else 1
            )

        rows = 1
        while (rows + 1) * required_bands(rows + 1) <= max_hashes:
            rows += 1
        return cls(required_bands(rows), rows)

    def keys(
        self, shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return a row of 64-bit keys, one per band, for each non-empty slice of ``shingles``."""
        # Pad by one element so that reduceat accepts a slice ending at the last shingle.
        values = np.append(shingles.astype(np.uint32), np.uint32(0))
        bounds = np.column_stack([starts, ends]).ravel()
        seeds = np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        multipliers = combined(seeds, seeds).astype(np.uint32) | 1
        keys = np.tile(seeds[: self.bands, None], len(starts))
        for hash_index, multiplier in enumerate(multipliers):
            min_hashes = np.minimum.reduceat(values * multiplier, bounds)[::2]
            keys[hash_index // self.rows] = combined(
                keys[hash_index // self.rows], min_hashes
            )
        return keys.T
