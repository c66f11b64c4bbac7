"""Tests for packing plans, document chunking, and chunk placement."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    edge_case_rows,
    corpus,
    load_texts_by_id,
    reference_token_ids,
    packed,
)
from tests.support import assert_same_tuples, get_dataset_dir, rows
from tillhouse.llm import packing, queries
from tillhouse.llm.packing_plan import plan_sequences
from tillhouse.llm.queries import BYTE_TOKENIZER


def reference_chunks(doc_id, text, capacity):
    ids = [*reference_token_ids(BYTE_TOKENIZER, text), 0]
    ends = list(range(len(ids), 0, -capacity))[::-1]
    for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
        yield doc_id, chunk_index, start, end - start, packed(ids[start:end])


def best_fit_decreasing(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        gap = min((gap for gap in gaps if gap >= length), default=capacity)
        if gap < capacity:
            gaps.remove(gap)
        gaps.append(gap - length)
    return len(gaps)


def filled(packed_df, capacity):
    """Verify that no sequence has gaps or overlaps, then return each sequence's token count."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id] and offset + length <= capacity
        end_offsets[sequence_id] += length
    assert list(end_offsets) == list(range(len(end_offsets)))
    return list(end_offsets.values())


def patterns_to_lists(patterns):
    return [
        (sorted(chunks.elements(), reverse=True), count) for chunks, count in patterns
    ]


def test_fills_gaps_exactly_with_one_two_or_three_chunks():
    assert patterns_to_lists(plan_sequences({7: 2, 3: 2}, 10)) == [([7, 3], 2)]
    assert patterns_to_lists(plan_sequences({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == [
        ([5, 3, 2], 1),
        ([4, 4, 2], 1),
    ]
    assert patterns_to_lists(plan_sequences({11: 1, 8: 1, 3: 3}, 20)) == [
        ([11, 3, 3, 3], 1),
        ([8], 1),
    ]


def test_falls_back_to_best_fit_when_too_few_chunks_for_exact_fit():
    assert patterns_to_lists(plan_sequences({11: 1, 8: 1, 3: 2}, 20)) == [
        ([11, 8], 1),
        ([3, 3], 1),
    ]


@pytest.mark.parametrize("seed", range(5))
def test_plan_uses_every_chunk_and_is_no_worse_than_best_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = [min(512, 1 + int(rng.lognormvariate(4.8, 0.6))) for _ in range(2000)]
    patterns = patterns_to_lists(plan_sequences(Counter(lengths), 512))
    assert sorted(n for chunks, count in patterns for n in chunks * count) == sorted(
        lengths
    )
    assert all(sum(chunks) <= 512 for chunks, _ in patterns)
    assert sum(count for _, count in patterns) <= best_fit_decreasing(lengths, 512)


def test_plan_size_is_bounded_for_a_trillion_chunks():
    rng = random.Random(0)
    histogram = {length: rng.randrange(10**10) for length in range(1, 257)}
    assert len(plan_sequences(histogram, 256)) < 3 * 256


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_null_and_out_of_range_lengths(length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        plan_sequences({length: 1}, 10)


def test_edge_case_documents_are_chunked_packed_and_concatenated(
    spark, like_a_large_table
):
    chunks_df = packing.chunk_documents(
        corpus(spark, edge_case_rows()), BYTE_TOKENIZER, 0, 64
    )
    packed_df = packing.pack(chunks_df, 64)
    expected = [
        chunk for row in edge_case_rows() for chunk in reference_chunks(*row, 64)
    ]
    assert_same_tuples(
        rows(packed_df, "doc_id", "piece", "start", "length", "ids"), expected
    )
    ids_by_sequence = dict(rows(packing.sequences(packed_df), "sequence_id", "ids"))
    assert [len(ids) // 4 for ids in ids_by_sequence.values()] == filled(packed_df, 64)
    for sequence_id, offset, ids in rows(packed_df, "sequence_id", "offset", "ids"):
        assert ids_by_sequence[sequence_id][4 * offset :].startswith(ids)


def test_document_at_exact_capacity_is_not_split(spark):
    docs = corpus(spark, [(n, " a" * n) for n in (3, 4, 7)])
    chunks_df = packing.chunk_documents(docs, BYTE_TOKENIZER, 0, capacity=4)
    expected = [(3, 0, 4), (4, 0, 1), (4, 1, 4), (7, 0, 4), (7, 4, 4)]
    assert rows(chunks_df, "doc_id", "start", "length") == expected


def test_pack_preserves_extra_columns_and_handles_empty_input(frame):
    schema = (
        "doc_id long, piece int, length int, rank string, `a.b` string, offset string"
    )
    packed_df = packing.pack(
        frame(schema, (1, 0, 3, "r", "x", "old"), (2, 0, 1, None, "y", "old")), 4
    )
    assert rows(packed_df) == [(1, 0, 3, "r", "x", 0, 0), (2, 0, 1, None, "y", 0, 3)]
    assert rows(packing.pack(frame(schema))) == []


def test_corpus_packs_within_one_sequence_of_lower_bound(spark):
    packed_df = queries.packed_pieces(spark, get_dataset_dir("sf0.01"))
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for row in sorted(load_texts_by_id().items())
        for chunk in reference_chunks(*row, 2048)
    ]
    assert (
        rows(packed_df, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    )
    sizes = filled(packed_df, 2048)
    assert len(sizes) <= -(-sum(sizes) // 2048) + 1
