"""Corpus-wide duplicate key detection for documents with hundreds of keys each.

One row per key would make the shuffle many times larger than the text. Instead, each task packs its
keys into one binary row per bucket. It first resolves local duplicates on the map side, which
limits skew: even for a key in a third of all documents, it sends only one occurrence to that key's
bucket. The results are shuffled back to their documents in the same packed format.

Which occurrence is sent depends on row order within the task, so a task retried after executor loss
must read its rows in the same order. File scans and sorted partitions both guarantee this.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tillhouse.llm.batches import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    run_start_mask,
    split_batches,
)
from tillhouse.llm.shingles import combined
from tillhouse.session import get_shuffle_partitions

# Maps a batch to its 64-bit keys, each key's row index, and each key's position within that row.
KeyExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]
# Maps doc ids sorted by key, and the offsets of each key's run, to a mask of occurrences to report.
_KeyPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

MAX_KEYS_IN_MEMORY = 1 << 20


def find_duplicate_keys(
    df: DataFrame, extract_keys: KeyExtractor, n_keys: int
) -> DataFrame:
    """Return each ``doc_id`` that has duplicate keys, with their sorted positions in ``places``.

    Keys are truncated for the shuffle, so about one in 4,000 unique keys is a false positive.
    ``df`` must have a non-null ``doc_id`` and a ``text`` column. ``n_keys`` is an estimate used
    only to size the buckets.
    """
    return _shuffle_and_filter_keys(df, extract_keys, n_keys, np.uint32, _is_duplicate)


def find_previously_seen_keys(
    df: DataFrame, extract_keys: KeyExtractor, n_keys: int
) -> DataFrame:
    """Like :func:`find_duplicate_keys`, but for exactly the keys a smaller ``doc_id`` also has."""
    return _shuffle_and_filter_keys(
        df, extract_keys, n_keys, np.uint64, _has_earlier_doc
    )


def _is_duplicate(_docs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.diff(offsets) > 1, np.diff(offsets))


def _has_earlier_doc(docs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return docs > np.repeat(np.minimum.reduceat(docs, offsets[:-1]), np.diff(offsets))


def _shuffle_and_filter_keys(
    df: DataFrame,
    extract_keys: KeyExtractor,
    n_keys: int,
    key_dtype: type,
    predicate: _KeyPredicate,
) -> DataFrame:
    n_partitions = get_shuffle_partitions(df.sparkSession)
    n_buckets = n_partitions * max(
        1, math.ceil(n_keys / (n_partitions * MAX_KEYS_IN_MEMORY))
    )
    match_serializer = _BucketSerializer(
        n_buckets, {"docs": np.int64, "places": np.int32}
    )
    key_serializer = _BucketSerializer(
        n_buckets, {"keys": key_dtype, **match_serializer.types, "settled": bool}
    )

    def pack_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, docs, positions in _buffer_keys(batches, extract_keys):
            is_local_match, is_first = _evaluate_predicate(keys, docs, predicate)
            route_by_doc = is_local_match & ~is_first
            hashes = np.where(route_by_doc, _hash_doc_ids(docs), keys)
            yield key_serializer.packed(
                hashes, keys * ~route_by_doc, docs, positions, is_local_match
            )

    def filter_bucket(blocks: pa.Table) -> pa.Table:
        keys, docs, positions, is_local_match = key_serializer.unpacked(blocks)
        is_match = is_local_match | _evaluate_predicate(keys, docs, predicate)[0]
        return pa.table(
            match_serializer.packed(
                _hash_doc_ids(docs[is_match]), docs[is_match], positions[is_match]
            )
        )

    def collect_positions(blocks: pa.Table) -> pa.Table:
        docs, positions = match_serializer.unpacked(blocks)
        order = np.lexsort((positions, docs))
        offsets = _run_offsets(docs[order])
        doc_ids = docs[order[offsets[:-1]]]
        return pa.table(
            {"doc_id": doc_ids, "places": to_list_array(positions[order], offsets)}
        )

    def group_by_bucket(blocks_df: DataFrame) -> GroupedData:
        return blocks_df.repartitionById(n_partitions, "bucket").groupBy("bucket")

    keys_df = df.mapInArrow(pack_keys, key_serializer.schema)
    matches_df = group_by_bucket(keys_df).applyInArrow(
        filter_bucket, match_serializer.schema
    )
    return group_by_bucket(matches_df).applyInArrow(
        collect_positions, "doc_id bigint, places array<int>"
    )


class _BucketSerializer(NamedTuple):
    """Serializes parallel arrays of the given ``types`` to one row of binary columns per bucket."""

    n_buckets: int
    types: dict[str, type]

    @property
    def schema(self) -> str:
        return ", ".join(["bucket int", *(f"{name} binary" for name in self.types)])

    def packed(self, hashes: np.ndarray, *arrays: np.ndarray) -> pa.RecordBatch:
        buckets = (hashes >> np.uint64(32)) % self.n_buckets
        order = np.argsort(
            buckets.astype(np.min_scalar_type(self.n_buckets)), kind="stable"
        )
        offsets = _run_offsets(buckets[order])
        dtypes = self.types.values()
        blocks = [
            to_binary_array(array[order].astype(dtype), offsets)
            for array, dtype in zip(arrays, dtypes)
        ]
        bucket_ids = buckets[order[offsets[:-1]]].astype(np.int32)
        return pa.record_batch([bucket_ids, *blocks], ["bucket", *self.types])

    def unpacked(self, blocks: pa.Table) -> list[np.ndarray]:
        columns = (
            (blocks[name].combine_chunks(), dtype) for name, dtype in self.types.items()
        )
        return [flatten_bytes(column)[0].view(dtype) for column, dtype in columns]


def _hash_doc_ids(docs: np.ndarray) -> np.ndarray:
    return combined(docs.view(np.uint64), np.uint64(0))


def _buffer_keys(
    batches: Iterator[pa.RecordBatch], extract_keys: KeyExtractor
) -> Iterator[list[np.ndarray]]:
    """Yield keys with their doc ids and positions, in chunks of about ``MAX_KEYS_IN_MEMORY``."""
    buffer, n_buffered = [], 0
    for batch in split_batches(batches):
        keys, row_indices, positions = extract_keys(batch)
        buffer.append(
            (keys, batch["doc_id"].to_numpy()[row_indices], positions.astype(np.int32))
        )
        n_buffered += len(keys)
        if n_buffered >= MAX_KEYS_IN_MEMORY:
            yield [np.concatenate(arrays) for arrays in zip(*buffer)]
            buffer, n_buffered = [], 0
    if n_buffered:
        yield [np.concatenate(arrays) for arrays in zip(*buffer)]


def _evaluate_predicate(
    keys: np.ndarray, docs: np.ndarray, predicate: _KeyPredicate
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: the occurrences matching ``predicate``, and one occurrence of each key."""
    order = np.argsort(keys)
    offsets = _run_offsets(keys[order])
    is_match, is_first = np.zeros((2, len(keys)), bool)
    is_match[order] = predicate(docs[order], offsets)
    is_first[order[offsets[:-1]]] = True
    return is_match, is_first


def _run_offsets(values: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))
