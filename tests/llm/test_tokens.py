"""Tests for cached tokenization, token counts and token files, against the tokenizer libraries."""

import json
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    edge_case_rows,
    corpus,
    load_texts_by_id,
    reference_token_ids,
    packed,
    random_text,
    tokenizer_path,
    unpacked,
)
from tests.support import get_dataset_dir, rows
from tillhouse.llm import queries
from tillhouse.llm.piece_index import PieceIndex, pieces_to_keys
from tillhouse.llm.pretokens import CachedEncoder, Vocabulary, flatten_encodings
from tillhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tillhouse.llm.token_files import Shard, read_token_files, write_token_files

FRAGMENTS = [*" \n\t.,!?:'stA7é東́   \u0085\x1c", "  ", "'ll", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=8
)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_pretokenization_preserves_token_ids(spark, name):
    encoder = Vocabulary(spark, name).library_encoder()
    assert encoder.at_splits

    @settings(max_examples=400)
    @given(TEXTS)
    def assert_matches_reference(texts):
        ids, offsets = encoder.texts(pa.array(texts, pa.string()))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [reference_token_ids(name, text) for text in texts]

    assert_matches_reference()


def test_unsupported_pretokenizer_falls_back_to_whole_texts(spark, tmp_path):
    spec = json.loads(Path(tokenizer_path(BYTE_TOKENIZER)).read_text())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(spec))
    ids, _ = (
        Vocabulary(spark, str(path))
        .library_encoder()
        .texts(pa.array(["one, two\nthree"]))
    )
    assert ids.tolist() == reference_token_ids(str(path), "one, two\nthree")


def test_cache_encodes_each_piece_once_and_evicts_when_full():
    cache_misses = []

    def encode_as_lengths(pieces):
        cache_misses.extend(pieces)
        return flatten_encodings([[len(piece)] for piece in pieces])

    large_cache = CachedEncoder(encode_as_lengths, True)
    small_cache = CachedEncoder(encode_as_lengths, True, capacity=1)
    for encoder in (large_cache, large_cache, small_cache, small_cache):
        assert encoder.texts(pa.array(["a bb bb"]))[0].tolist() == [1, 3, 3]
    assert cache_misses == ["a", " bb"] * 3


def test_piece_index_finds_only_inserted_keys():
    known = [*(b"%d" % n for n in range(1022)), b"x" * 23, b"a\x00"]
    unknown = [b"1022", b"x" * 24, b"x" * 279, b"a", b"a\x00\x00"]
    keys, _ = pieces_to_keys(pa.array([*known, *unknown]))
    index = PieceIndex.empty(len(known))
    index.add(keys[:500])
    index.add(keys[500 : len(known)])
    assert index.find(keys).tolist() == [*range(len(known)), *[-1] * len(unknown)]
    assert PieceIndex.empty(0).find(keys[:1]).tolist() == [-1]


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_token_files_contain_all_rows_in_order(
    spark, tmp_path, like_a_large_table, id_bytes
):
    output_dir = str(tmp_path / "100% tokens")
    manifest = write_token_files(
        corpus(spark, edge_case_rows()), WORD_TOKENIZER, output_dir, 2, id_bytes
    )
    sorted_rows = sorted(
        edge_case_rows(), key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    expected, all_ids = [], []
    for doc_id, text in sorted_rows:
        ids = [*reference_token_ids(WORD_TOKENIZER, text), 2]
        expected.append((len(all_ids), doc_id, len(ids), ids))
        all_ids += ids

    stored = rows(
        read_token_files(spark, output_dir), "start", "doc_id", "n_tokens", "ids"
    )
    assert [(*row[:3], unpacked(row[3])) for row in stored] == expected
    shard_names = [name for _, name in rows(manifest, "base", "shard")]
    shards = [
        np.memmap(f"{output_dir}/{name}.bin", f"<u{id_bytes}", "r")
        for name in shard_names
    ]
    assert len(shards) > 1 and np.concatenate(shards).tolist() == all_ids
    assert Shard(output_dir, shard_names[0], id_bytes)[0].tolist() == expected[0][3]


def test_task_rolls_over_to_new_shard_when_full(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", "1")
    long_text = f"{random_text(1, 100)} " * 2000
    docs = corpus(spark, [(n, long_text) for n in range(5)])
    manifest = write_token_files(
        docs, BYTE_TOKENIZER, str(tmp_path / "t"), shard_tokens=10
    )
    stored = rows(
        read_token_files(spark, str(tmp_path / "t")), "doc_id", "start", "n_tokens"
    )
    n_tokens = stored[0][2]
    assert manifest.count() > 1 and stored == [
        (n, n * n_tokens, n_tokens) for n in range(5)
    ]


def test_orphaned_shards_are_ignored_and_output_is_not_overwritten(spark, tmp_path):
    output_dir = tmp_path / "tokens"
    write_token_files(corpus(spark, []), WORD_TOKENIZER, str(output_dir), 2)
    (output_dir / "lost.bin").write_bytes(b"\x01\x00")
    assert rows(read_token_files(spark, str(output_dir))) == []
    with pytest.raises(FileExistsError):
        write_token_files(corpus(spark, []), WORD_TOKENIZER, str(output_dir), 2)


def test_token_id_overflow_raises(spark, tmp_path):
    with pytest.raises(Exception, match="does not fit in 2 bytes"):
        write_token_files(
            corpus(spark, [(1, "a")]), WORD_TOKENIZER, str(tmp_path / "t"), 70_000
        )


def test_stored_token_ids_match_reference_tokenizer(spark):
    expected, start = [], 0
    for doc_id, text in sorted(load_texts_by_id().items()):
        ids = [*reference_token_ids(WORD_TOKENIZER, text), 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(packed(ids))))
        start += len(ids)
    assert rows(queries.stored_token_ids(spark, get_dataset_dir("sf0.01"))) == expected
