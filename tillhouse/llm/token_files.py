"""Read and write token ids as flat binary files that a training job can memory-map.

A folder contains shards, each made up of three headerless little-endian files:

- ``<shard>.bin``: the documents' concatenated token ids, as unsigned ``id_bytes``-byte integers.
- ``<shard>.idx``: unsigned 64-bit offsets into those ids, one per document plus the end offset.
- ``<shard>.docs``: the signed 64-bit ``doc_id`` of each document whose id is not null.

The ``manifest`` Parquet table lists each shard with its ``base``, the number of tokens in all
preceding shards. This is a prefix sum of the shard sizes, so no task has to wait for another or
rewrite a file. Each task attempt writes to unique file names and the manifest is written last:
files from failed attempts are never read, and a folder without a manifest is incomplete.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterable, Iterator
from typing import Any
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    split_batches,
    chunk_ranges,
)
from tillhouse.llm.corpus import texts
from tillhouse.llm.pretokens import TOKEN_ID_DTYPE, Vocabulary, append_end_token
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage.files import HadoopPath

_SHARD_SCHEMA = (
    "task bigint, serial bigint, shard string, n_documents bigint, n_tokens bigint"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    tokenizer: str,
    folder: str,
    end_id: int | None = None,
    id_bytes: int = 2,
    shard_tokens: int = 1 << 28,
) -> DataFrame:
    """Tokenize all texts into ``folder`` in ascending ``doc_id`` order and return the manifest.

    ``folder`` must be new or empty, and accessible to PyArrow on every executor: a shared mount,
    HDFS or an object store. The job fails if a token id does not fit in ``id_bytes`` (2 or 4). A
    shard is closed once it reaches ``shard_tokens``; documents are never split across shards.

    A null text is treated as empty and produces only ``end_id``. Rows with a null id come first.
    Rows with duplicate ids are all written, ordered by text. Other columns are ignored, and empty
    input produces a manifest with no shards.
    """
    spark = docs.sparkSession
    target = HadoopPath(spark, folder)
    if target.names():
        raise FileExistsError(f"{target} is not empty")
    if id_bytes not in (2, 4):
        raise ValueError("id_bytes must be 2 or 4")
    vocabulary = Vocabulary(spark, tokenizer)
    uri = str(target)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = (
            (
                batch["doc_id"],
                *append_end_token(
                    *vocabulary.library_encoder().texts(batch["text"]), end_id
                ),
            )
            for batch in split_batches(batches)
        )
        for shard_index, first_batch in enumerate(encoded_batches):
            shard_info = _write_shard(
                uri,
                itertools.chain([first_batch], encoded_batches),
                id_bytes,
                shard_tokens,
            )
            sort_key = {"task": TaskContext.get().partitionId(), "serial": shard_index}
            yield pa.RecordBatch.from_pylist([sort_key | shard_info])

    sorted_docs = (
        texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )
    # With one small row per shard, a single-partition window is fine even for a million shards.
    base = F.sum("n_tokens").over(Window.orderBy("task", "serial")) - F.col("n_tokens")
    manifest = sorted_docs.mapInArrow(write_partition, _SHARD_SCHEMA).withColumns(
        {"base": base, "id_bytes": F.lit(id_bytes)}
    )
    manifest.write.parquet(f"{uri}/manifest")
    return spark.read.parquet(f"{uri}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global offset), ``n_tokens`` and ``ids``."""
    uri = str(HadoopPath(spark, folder))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from Shard(uri, entry["shard"], entry["id_bytes"]).batches(
                    entry["base"]
                )

    manifest = spark.read.parquet(f"{uri}/manifest")
    return manifest.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


class Shard:
    """Reader for a single shard. ``shard[n]`` returns the token ids of the document at index ``n``.

    Files on a mounted file system are memory-mapped; files in a remote store are downloaded.
    """

    def __init__(self, folder: str, name: str, id_bytes: int):
        self.ids = _load_array(folder, f"{name}.bin", f"<u{id_bytes}")
        self.offsets = _load_array(folder, f"{name}.idx", "<u8")
        non_null_ids = pa.array(_load_array(folder, f"{name}.docs", "<i8"))
        self.doc_ids = pa.concat_arrays(
            [pa.nulls(len(self) - len(non_null_ids), pa.int64()), non_null_ids]
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, number: int) -> np.ndarray:
        return self.ids[self.offsets[number] : self.offsets[number + 1]]

    def batches(self, base: int) -> Iterator[pa.RecordBatch]:
        """Yield the documents in order as record batches, with ``start`` offset by ``base``."""
        offsets = self.offsets.astype(np.int64)
        for start, end in chunk_ranges(
            np.diff(offsets), SLICE_BYTES // TOKEN_ID_DTYPE.itemsize
        ):
            bounds = offsets[start : end + 1]
            ids = to_binary_array(
                self.ids[bounds[0] : bounds[-1]].astype(TOKEN_ID_DTYPE),
                bounds - bounds[0],
            )
            columns = [
                self.doc_ids[start:end],
                base + bounds[:-1],
                np.diff(bounds),
                ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def _write_shard(
    folder: str,
    encoded_batches: Iterable[EncodedBatch],
    id_bytes: int,
    shard_tokens: int,
) -> dict[str, Any]:
    """Write batches from ``encoded_batches`` until the shard is full, and return its metadata."""
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    name = uuid.uuid4().hex
    n_documents = 0
    n_tokens = 0
    with (
        filesystem.open_output_stream(f"{path}/{name}.bin") as id_file,
        filesystem.open_output_stream(f"{path}/{name}.idx") as offset_file,
        filesystem.open_output_stream(f"{path}/{name}.docs") as document_file,
    ):
        for doc_ids, ids, offsets in encoded_batches:
            if int(ids.max(initial=0)) >= 256**id_bytes:
                raise ValueError(f"the id {ids.max()} does not fit in {id_bytes} bytes")
            id_file.write(ids.astype(f"<u{id_bytes}").tobytes())
            offset_file.write((n_tokens + offsets[:-1]).astype("<u8").tobytes())
            document_file.write(doc_ids.drop_null().to_numpy().astype("<i8").tobytes())
            n_documents, n_tokens = n_documents + len(doc_ids), n_tokens + len(ids)
            if n_tokens >= shard_tokens:
                break
        offset_file.write(n_tokens.to_bytes(8, "little"))
    return {"shard": name, "n_documents": n_documents, "n_tokens": n_tokens}


def _load_array(folder: str, name: str, dtype: str) -> np.ndarray:
    filesystem, path = _resolve_filesystem(folder)
    open_file = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    with open_file(f"{path}/{name}") as file:
        return np.frombuffer(file.read_buffer(), dtype)


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for ``folder``.

    Hadoop paths lack the percent-encoding that PyArrow expects in a URI, so it is added here.
    """
    return fs.FileSystem.from_uri(
        folder if folder.startswith("/") else quote(folder, safe=":/@")
    )
