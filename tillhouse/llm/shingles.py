"""Vectorized 64-bit hashing of words and word shingles over batches of texts.

Texts are split on ASCII whitespace and ASCII letters are lowercased. The probability of a hash
collision between two distinct shingles is about one in 2**64.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tillhouse.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    run_start_mask,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOWERCASE_TABLE = bytes(range(256)).lower()
_WHITESPACE = b" \t\n\v\f\r"


class TokenizedTexts(NamedTuple):
    """Concatenated word hashes of a batch of texts. ``offsets`` marks where each text starts."""

    hashes: np.ndarray
    offsets: np.ndarray
    line_offsets: np.ndarray

    def rows_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the row index of the text that contains each word."""
        return np.searchsorted(self.offsets, word_indices, side="right") - 1


def find_word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start and end byte offsets in ``data``; texts begin at ``offsets``."""
    is_word_byte = np.pad((data != ord(" ")) & (data - ord("\t") > 4), 1)
    is_mid_word = is_word_byte[:-1] & is_word_byte[1:]
    is_mid_word[offsets] = False
    return np.flatnonzero(is_word_byte[1:] & ~is_mid_word), np.flatnonzero(
        is_word_byte[:-1] & ~is_mid_word
    )


def tokenize_texts(texts: pa.Array) -> TokenizedTexts:
    """Split the texts into words and hash them. Each distinct word is hashed only once."""
    data, offsets = flatten_bytes(texts)
    starts, ends = find_word_bounds(data, offsets)
    word_bytes = np.frombuffer(
        data.tobytes().translate(_LOWERCASE_TABLE, _WHITESPACE), np.uint8
    )
    words = to_binary_array(
        word_bytes, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)
    text_offsets = np.searchsorted(starts, offsets)
    line_starts = np.searchsorted(starts, np.flatnonzero(data == ord("\n")))
    line_offsets = np.union1d(text_offsets, line_starts)
    return TokenizedTexts(hashes[words.indices.to_numpy()], text_offsets, line_offsets)


def combined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive hashes."""
    mixed = first * _HASH_MULTIPLIER + second
    mixed ^= mixed >> np.uint64(32)
    mixed *= _HASH_MULTIPLIER
    return mixed ^ mixed >> np.uint64(29)


def reduce_windows(values: np.ndarray, width: int, combine=combined) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine`` (by default, hash it).

    The window size doubles at each step, so the cost is logarithmic in ``width``. Sub-windows can
    overlap, so ``combine`` must tolerate seeing a value twice.
    """
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = combine(values[:-step], values[step:])
        window_size += step
    return values


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
    """
    words = tokenize_texts(texts)
    shingles = reduce_windows(words.hashes, width)
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= width:
            sorted_shingles = np.sort(shingles[start : end - width + 1])
            sets.append(sorted_shingles[run_start_mask(sorted_shingles)])
        else:
            text_hash = xxhash.xxh3_64_intdigest(words.hashes[start:end])
            sets.append(np.array([text_hash] if end > start else [], np.uint64))
    return sets


def fingerprint_sets(sets: list[np.ndarray]) -> pa.Array:
    """Return a 128-bit fingerprint of each set, for equality comparison."""
    return pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary(), size=len(sets))
