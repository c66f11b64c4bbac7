"""Test the BPE transducer against tiktoken, and streaming decoding against batch decoding."""

import hashlib
import itertools
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    edge_case_rows,
    corpus,
    load_texts_by_id,
    packed,
    tokenizer_path,
)
from tests.support import assert_same_tuples, get_dataset_dir, rows
from tillhouse.llm import byte_bpe, queries
from tillhouse.llm.pretokens import BYTE_PATTERN
from tillhouse.llm.queries import MULTILINGUAL_RANKS
from tillhouse.llm.transducers import MergeTransducer, Utf8StreamDecoder

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.parse_ranks(Path(tokenizer_path(MULTILINGUAL_RANKS)).read_bytes())


def build_tiktoken_encoding(ranks, pattern=BYTE_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("seed", range(20))
def test_transducer_matches_tiktoken_for_random_merge_ranks(seed):
    rng = random.Random(seed)
    words = [
        bytes(word)
        for size in (2, 3, 4, 5)
        for word in itertools.product(b"ab", repeat=size)
    ]
    ranks = SINGLE_BYTE_RANKS | {
        word: 256 + n for n, word in enumerate(rng.sample(words, 30))
    }
    transducer = MergeTransducer(ranks, max_transitions=50)
    reference = build_tiktoken_encoding(ranks)
    for _ in range(100):
        text = "".join(rng.choices("ab", k=rng.randint(1, 40)))
        assert transducer.encode(text.encode()) == reference.encode_ordinary(text)


@pytest.mark.parametrize(
    "word", [b"a" * 5000, b"theinger" * 600, "東京".encode() * 900]
)
def test_lookahead_is_bounded_for_long_words(ranks, word):
    transducer = MergeTransducer(ranks)
    state = b""
    max_lookahead = 0
    for byte in word:
        _, state = transducer.step(state, bytes([byte]))
        max_lookahead = max(max_lookahead, len(state))
    assert max_lookahead < 40


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        MergeTransducer({b"a": 0})


@settings(max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(b"a\x80\x9f\xa0\xbf\xc2\xe0\xe2\xed\xf0\xf4\xff")).map(
            bytes
        )
    )
)
def test_streaming_decode_matches_batch_decode(blocks):
    decoder = Utf8StreamDecoder()
    text = "".join(map(decoder.feed, blocks)) + decoder.close()
    assert text == b"".join(blocks).decode(errors="replace")


def test_multibyte_character_is_emitted_on_its_last_token():
    blocks = [np.array([byte]) for byte in "a€".encode()]
    assert list(byte_bpe.Decoder(SINGLE_BYTE_RANKS).stream(blocks)) == [
        "a",
        "",
        "",
        "€",
        "",
    ]


@pytest.mark.parametrize("pattern", [BYTE_PATTERN, r"\S+\s?|\s"])
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks, pattern):
    result_df = byte_bpe.encode(
        corpus(spark, edge_case_rows()), MULTILINGUAL_RANKS, pattern, True
    )
    encode = build_tiktoken_encoding(ranks, pattern).encode_ordinary
    expected = [
        (doc_id, len(ids := encode(text or "")), packed(ids), text or "")
        for doc_id, text in edge_case_rows()
    ]
    assert_same_tuples(rows(result_df), expected)


def test_decode_handles_null_unknown_and_truncated_ids(spark, frame, ranks):
    truncated_ids = packed([ranks[b"a"], ranks[b"\xe2"]])
    ids_df = frame(
        "doc_id int, ids binary",
        (1, None),
        (2, packed([4_000_000_000])),
        (3, truncated_ids),
    )
    decoded_df = byte_bpe.decode(ids_df, MULTILINGUAL_RANKS)
    assert rows(decoded_df) == [(1, ""), (2, "�"), (3, "a�")]
    assert rows(byte_bpe.encode(corpus(spark, []), MULTILINGUAL_RANKS)) == []


def test_corpus_matches_tiktoken_and_round_trips(spark, ranks):
    encode = build_tiktoken_encoding(ranks).encode_ordinary
    expected = [
        (
            doc_id,
            len(ids := encode(text)),
            hashlib.sha256(packed(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in sorted(load_texts_by_id().items())
    ]
    assert (
        rows(queries.encoded_and_decoded(spark, get_dataset_dir("sf0.01"))) == expected
    )
