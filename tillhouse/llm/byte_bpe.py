"""Byte-level BPE encoding and decoding from a ranks file, with no shuffle.

The file uses the tiktoken format: one base64-encoded token and its rank per line. Every worker
compiles the ranks into a :class:`~tillhouse.llm.transducers.MergeTransducer`.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, pre_tokenizers

from tillhouse.llm.batches import to_binary_array, flatten_bytes, split_batches
from tillhouse.llm.corpus import texts
from tillhouse.llm.pretokens import (
    BYTE_PATTERN,
    TOKEN_ID_DTYPE,
    CachedEncoder,
    Vocabulary,
    flatten_encodings,
)
from tillhouse.llm.transducers import MergeTransducer, Utf8StreamDecoder

_IDS_PER_BLOCK = 1 << 14


def encode(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = BYTE_PATTERN,
    and_decode: bool = False,
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens`` and ``ids``.

    Each match of ``pattern`` is encoded separately, and there are no special tokens. With
    ``and_decode``, the same task also decodes the ids into ``text``, avoiding a second worker.

    Null text is treated as empty and produces no tokens. Texts and words of any length are encoded
    in linear time, without truncation. Null and duplicate ``doc_id`` values are preserved, other
    columns are ignored, and empty input returns an empty result.
    """
    vocabulary = Vocabulary(docs.sparkSession, ranks_path)

    def compile_encoder(content: bytes) -> CachedEncoder:
        transducer = MergeTransducer(parse_ranks(content))
        # This regex engine matches the same Unicode letters as tiktoken's. Python's engines match
        # either newer letters or fewer of them.
        pre_tokenize = pre_tokenizers.Split(
            Regex(pattern), "removed", invert=True
        ).pre_tokenize_str

        def encode_piece(piece: str) -> list[int]:
            return [
                id_
                for match, _ in pre_tokenize(piece)
                for id_ in transducer.encode(match.encode())
            ]

        is_default_pattern = pattern == BYTE_PATTERN
        return CachedEncoder(
            lambda pieces: flatten_encodings(list(map(encode_piece, pieces))),
            is_default_pattern,
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids, offsets = vocabulary.compiled(pattern, compile_encoder).texts(
                batch["text"]
            )
            columns = {
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets),
            }
            if and_decode:
                columns["text"] = _decode_ids(vocabulary, columns["ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    schema = "doc_id bigint, n_tokens bigint, ids binary" + (
        ", text string" if and_decode else ""
    )
    return texts(docs).mapInArrow(encode_batches, schema)


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode the ``ids`` of each row, returning ``doc_id`` and ``text``.

    Null or empty ``ids`` decode to an empty string. Unknown ids and invalid UTF-8 become U+FFFD.
    """
    vocabulary = Vocabulary(encoded_df.sparkSession, ranks_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids"):
            text = _decode_ids(vocabulary, batch["ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": text})

    ids_df = encoded_df.selectExpr("bigint(doc_id) AS doc_id", "ids")
    return ids_df.mapInArrow(decode_batches, "doc_id bigint, text string")


class Decoder:
    """Decodes token ids to text."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._tokens = np.array(tokens, object)

    def stream(self, blocks: Iterable[np.ndarray]) -> Iterator[str]:
        """Decode blocks of ids incrementally, yielding the characters each block completes."""
        utf8_decoder = Utf8StreamDecoder()
        for block in blocks:
            yield utf8_decoder.feed(
                b"".join(self._tokens.take(block, mode="clip").tolist())
            )
        yield utf8_decoder.close()

    def text(self, ids: np.ndarray) -> str:
        """Decode the token ids of a single document."""
        starts = range(0, len(ids), _IDS_PER_BLOCK)
        return "".join(
            self.stream(ids[start : start + _IDS_PER_BLOCK] for start in starts)
        )


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse the contents of a ``.tiktoken`` file into a token-to-rank mapping."""
    lines = (line.split() for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _decode_ids(vocabulary: Vocabulary, ids: pa.Array) -> pa.Array:
    decoder = vocabulary.compiled(
        "decoder", lambda content: Decoder(parse_ranks(content))
    )
    data, offsets = flatten_bytes(ids)
    ids_per_row = (
        data[start:end].view(TOKEN_ID_DTYPE)
        for start, end in pairwise(offsets.tolist())
    )
    return pa.array(list(map(decoder.text, ids_per_row)), pa.string())
