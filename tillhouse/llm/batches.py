"""Helpers for processing Arrow batches inside tasks, in bounded memory and without copying text."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_WORKER_CACHE_SIZE = 4


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    target_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``target_bytes`` of ``column`` each, without splitting any row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in chunk_ranges(lengths, target_bytes):
            yield batch.slice(start, end - start)


def chunk_ranges(lengths: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Split ``lengths`` into contiguous index ranges.

    Excluding its last item, each range sums to less than ``chunk_size``.
    """
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(lengths)[:-1] // chunk_size)
    )
    return pairwise([*starts.tolist(), len(lengths)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by slicing ``data`` at ``offsets``, given in elements, not bytes."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array by slicing ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements and offsets of a list array, treating nulls as empty."""
    lengths = pc.list_value_length(values).fill_null(0).to_numpy()
    return pc.list_flatten(values).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def arrays_of(values: pa.Array) -> list[np.ndarray]:
    """Convert a list array to one NumPy array per row."""
    elements, offsets = flatten_lists(values)
    return [elements[start:end] for start, end in pairwise(offsets.tolist())]


def arrays_to_list_column(arrays: Sequence[np.ndarray]) -> pa.Array:
    """Build a list array from one NumPy array per row. The inverse of :func:`arrays_of`."""
    return to_list_array(
        np.concatenate(arrays),
        lengths_to_offsets(np.array([len(arr) for arr in arrays])),
    )


def get_worker_cached[T](key: Hashable, factory: Callable[[], T]) -> T:
    """Return the object for ``key`` from this Python worker's cache, calling ``factory`` on a miss.

    This package is serialized with each task, so its own globals do not persist across tasks. The
    objects are stored in a small LRU cache on a separate module instead.
    """
    module_name = "tillhouse_worker_objects"
    cache = vars(
        sys.modules.setdefault(module_name, types.ModuleType(module_name))
    ).setdefault("held", {})
    cache[key] = cache.pop(key) if key in cache else factory()
    while len(cache) > _WORKER_CACHE_SIZE:
        del cache[next(iter(cache))]
    return cache[key]
