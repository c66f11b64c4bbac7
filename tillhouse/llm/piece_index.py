"""A compact hash table of short byte strings, with vectorized lookups and inserts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.batches import flatten_bytes

# Fixed key width. A key holds a piece shorter than this, zero-padded, and a final length byte.
KEY_BYTES = 24

_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)


def pieces_to_keys(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode each piece as a row of 64-bit words, and return the keys and a mask of pieces that fit.

    The key of an oversized piece never equals the key of a piece that fits.
    """
    data, offsets = flatten_bytes(pieces)
    sizes = np.minimum(np.diff(offsets), KEY_BYTES).astype(np.uint8)
    keys = sliding_window_view(np.pad(data, (0, KEY_BYTES)), KEY_BYTES)[offsets[:-1]]
    keys *= np.arange(KEY_BYTES, dtype=np.uint8) < sizes[:, None]
    keys[:, -1] = sizes
    return keys.view(np.uint64), sizes < KEY_BYTES


class PieceIndex:
    """An open-addressing hash table mapping up to ``capacity`` keys to sequential ids from 0.

    Each entry uses about 32 bytes. Keys are compared in full, so there are no false positives.
    """

    def __init__(self, keys: np.ndarray, slots: np.ndarray):
        self.keys, self.slots = keys, slots
        self.capacity = len(keys) - 1
        self.size = int(slots.max()) + 1

    @classmethod
    def empty(cls, capacity: int) -> PieceIndex:
        """Create an empty index sized for a load factor of at most 0.5."""
        slots = np.full(1 << max(1, 2 * capacity - 1).bit_length(), -1, np.int32)
        return cls(np.zeros((capacity + 1, len(_HASH_MULTIPLIERS)), np.uint64), slots)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the id of each key, or -1 if it is missing."""
        result = np.full(len(keys), -1, np.int64)
        pending = np.arange(len(keys))
        slots = self._first_slots(keys)
        while len(pending):
            ids = self.slots[slots]
            is_hit = (self.keys.take(ids, axis=0) == keys.take(pending, axis=0)).all(
                axis=1
            )
            result[pending[is_hit]] = ids[is_hit]
            is_collision = ~is_hit & (ids >= 0)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self.slots)
        return result

    def add(self, keys: np.ndarray) -> None:
        """Insert keys with the next ids. They must be distinct, new and fit within the capacity."""
        ids = np.arange(self.size, self.size + len(keys))
        slots = self._first_slots(keys)
        self.keys[ids] = keys
        self.size += len(keys)
        while len(ids):
            is_free = self.slots[slots] < 0
            self.slots[slots[is_free]] = ids[is_free]
            is_collision = self.slots[slots] != ids
            ids = ids[is_collision]
            slots = (slots[is_collision] + 1) % len(self.slots)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys @ _HASH_MULTIPLIERS
        hashes = (hashes ^ hashes >> np.uint64(32)) * _HASH_MULTIPLIERS[0]
        return (hashes >> np.uint64(65 - len(self.slots).bit_length())).astype(np.int64)
