"""Pre-tokenization with a per-worker cache, so repeated pre-tokens are not tokenized again.

BPE tokenizers first split text with a regex and never merge across those boundaries. Some
boundaries can be detected from the adjacent bytes alone, regardless of context. Each batch of texts
is split into pieces at those boundaries, and only cache misses are sent to the tokenizer. Nearly
every piece is a single pre-token; the tokenizer splits the rest further.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillhouse.llm.batches import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    get_worker_cached,
)
from tillhouse.llm.piece_index import PieceIndex, pieces_to_keys

# Columns named ``ids`` store token ids as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Pre-tokenization regexes for byte-level BPE and for BPE with end-of-word markers.
BYTE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""

EncodeFn = Callable[[list[str]], tuple[list[int], list[int]]]

# About 110 MB per worker once the cache is full.
MAX_CACHED_PIECES = 1 << 21
_IDS_PER_PIECE = 5
_PIECES_PER_CALL = 2048


def _build_byte_mask(pattern: bytes) -> np.ndarray:
    return np.array([bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256)])


_ALPHANUMERIC = _build_byte_mask(rb"[0-9A-Za-z]")
_PUNCTUATION = _build_byte_mask(rb"[.,;:!?]")
_VISIBLE = _build_byte_mask(rb"[!-~]")
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_MAYBE_WIDE_SPACE = _build_byte_mask(rb"[\x80\x81\x9a\xc2]")


def pretokenize(
    texts: pa.Array, at_splits: bool = True
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into pieces. Return all pieces in order, and each text's offset into them.

    A piece starts at a space or line feed that follows non-whitespace, and at punctuation that
    follows an ASCII letter or digit. If ``at_splits`` is false, each text is a single piece.
    """
    data, offsets = flatten_bytes(texts)
    is_start = np.zeros(len(data) + 1, bool)
    if at_splits:
        positions = np.flatnonzero(data[1:] <= ord("?")) + 1
        byte = data[positions]
        prev_byte = data[positions - 1]
        follows_non_space = (
            _VISIBLE[prev_byte]
            | (prev_byte > 127) & ~_MAYBE_WIDE_SPACE[data[positions - 2]]
        )
        is_space = (byte == ord(" ")) | (byte == ord("\n"))
        is_start[positions] = (
            is_space & follows_non_space | _PUNCTUATION[byte] & _ALPHANUMERIC[prev_byte]
        )
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return to_binary_array(data, starts).dictionary_encode(), np.searchsorted(
        starts, offsets
    )


class CachedEncoder:
    """Encodes texts piece by piece, caching the token ids of up to ``capacity`` short pieces.

    ``encode_fn`` takes a list of pieces and returns their flattened ids and the id count per piece.
    """

    def __init__(
        self, encode_fn: EncodeFn, at_splits: bool, capacity: int = MAX_CACHED_PIECES
    ):
        self.at_splits = at_splits
        self._encode = encode_fn
        self._index = PieceIndex.empty(capacity)
        self._ids = np.zeros(capacity * _IDS_PER_PIECE, TOKEN_ID_DTYPE)
        self._offsets = np.zeros(capacity + 1, np.int32)

    def pieces(self, pieces: pa.Array) -> pa.Array:
        """Return a list of token ids for each piece. The pieces must be distinct."""
        keys, is_cacheable = pieces_to_keys(pieces)
        cache_indices = self._index.find(keys)
        is_hit = cache_indices >= 0
        cached = to_list_array(self._ids, self._offsets[: self._index.size + 1]).take(
            cache_indices[is_hit]
        )
        encoded = self._encoded(pieces.filter(~is_hit))
        self._remember(
            keys[~is_hit & is_cacheable], encoded.filter(is_cacheable[~is_hit])
        )
        positions = (
            np.where(is_hit, is_hit.cumsum(), len(cached) + (~is_hit).cumsum()) - 1
        )
        return pa.concat_arrays([cached, encoded]).take(positions)

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts, and each text's offset into them."""
        pieces, text_offsets = pretokenize(texts, self.at_splits)
        ids, offsets = flatten_lists(
            self.pieces(pieces.dictionary).take(pieces.indices)
        )
        return ids, offsets[text_offsets]

    def _encoded(self, pieces: pa.Array) -> pa.Array:
        strings = pieces.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        ids, lengths = [], []
        for start in range(0, len(strings), _PIECES_PER_CALL):
            batch_ids, batch_lengths = self._encode(
                strings[start : start + _PIECES_PER_CALL]
            )
            ids += batch_ids
            lengths += batch_lengths
        return to_list_array(np.array(ids, TOKEN_ID_DTYPE), lengths_to_offsets(lengths))

    def _remember(self, keys: np.ndarray, encoded: pa.Array) -> None:
        """Cache the pieces, or clear the cache if full. One batch restores the frequent pieces."""
        ids, offsets = flatten_lists(encoded)
        n_pieces = self._index.size
        n_ids = self._offsets[self._index.size]
        if n_pieces + len(keys) > self._index.capacity or n_ids + len(ids) > len(
            self._ids
        ):
            self._index = PieceIndex.empty(self._index.capacity)
            return
        self._ids[n_ids : n_ids + len(ids)] = ids
        self._offsets[n_pieces : n_pieces + len(offsets)] = n_ids + offsets
        self._index.add(keys)


def flatten_encodings(encodings: list[list[int]]) -> tuple[list[int], list[int]]:
    """Flatten lists of token ids into the ``(ids, lengths)`` that :class:`CachedEncoder` expects."""
    return list(chain.from_iterable(encodings)), list(map(len, encodings))


class Vocabulary:
    """A tokenizer file, broadcast so that executors do not need a local copy.

    A relative ``path`` is resolved against the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, path: str):
        file_path = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        content = file_path.read_bytes()
        self.suffix = file_path.suffix
        self._digest = xxhash.xxh3_128_hexdigest(content)
        self._content = spark.sparkContext.broadcast(content)

    def compiled[T](self, cache_key: str, factory: Callable[[bytes], T]) -> T:
        """Return ``factory(content)``, computed once per worker for each ``cache_key``."""
        return get_worker_cached(
            (cache_key, self._digest), lambda: factory(self._content.value)
        )

    def library_encoder(self) -> CachedEncoder:
        """Return the worker's encoder: sentencepiece for ``.model`` files, otherwise tokenizers.

        The encoder does not add special tokens, truncate or pad.
        """
        factory = (
            _build_sentencepiece_encoder
            if self.suffix == ".model"
            else _build_tokenizers_encoder
        )
        return self.compiled("library", factory)


def append_end_token(
    ids: np.ndarray, offsets: np.ndarray, end_id: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id``, if given, to each document and return the updated ids and offsets."""
    if end_id is None:
        return ids, offsets
    return np.insert(ids, offsets[1:], end_id), lengths_to_offsets(np.diff(offsets) + 1)


def _build_sentencepiece_encoder(content: bytes) -> CachedEncoder:
    model = SentencePieceProcessor(model_proto=content)
    return CachedEncoder(
        lambda pieces: flatten_encodings(model.encode(pieces, num_threads=1)), False
    )


def _build_tokenizers_encoder(content: bytes) -> CachedEncoder:
    # Spark allocates one core per task, so a thread pool would only add contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(pieces: list[str]) -> tuple[list[int], list[int]]:
        encoded = tokenizer.encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )
        piece_indices = np.array(encoded.word_ids, np.int64)
        return encoded.ids, np.bincount(piece_indices, minlength=len(pieces)).tolist()

    return CachedEncoder(encode, _supports_pretokenization(json.loads(content)))


def _supports_pretokenization(config: dict) -> bool:
    """Return whether the tokenizer is known to split wherever :func:`pretokenize` does.

    Other tokenizers are given whole texts.
    """

    def get_steps(component: dict | None, key: str) -> list[dict]:
        return component.get(key, [component]) if component else []

    def is_split_safe(step: dict) -> bool:
        collapses_whitespace = (
            step.get("pattern") == {"Regex": r"\s+"} and step.get("content") == " "
        )
        return collapses_whitespace or step["type"] in ("NFC", "Lowercase")

    def uses_known_pattern(step: dict) -> bool:
        if step["type"] == "ByteLevel":
            return step.get("use_regex", True)
        keeps_matches = step.get("behavior") == "Removed" and step.get("invert")
        return bool(keeps_matches) and step["pattern"].get("Regex") in (
            BYTE_PATTERN,
            WORD_PATTERN,
        )

    pretokenizers = get_steps(config.get("pre_tokenizer"), "pretokenizers")
    return (
        all(map(is_split_safe, get_steps(config.get("normalizer"), "normalizers")))
        and any(map(uses_known_pattern, pretokenizers[:1]))
        and all(step["type"] == "ByteLevel" for step in pretokenizers[1:])
        and not any(step.get("add_prefix_space") for step in pretokenizers)
        and not any(
            token["rstrip"]
            or token["single_word"]
            or re.search(r"[\s.,;:!?]", token["content"])
            for token in config.get("added_tokens", [])
        )
    )
