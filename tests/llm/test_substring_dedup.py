"""Tests for paragraph and substring deduplication, checked against a reference implementation."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from tests.llm.support import (
    edge_case_rows,
    corpus,
    replace_random_words,
    load_texts_by_id,
    reference_shingles,
    reference_words,
    random_text,
)
from tests.support import assert_same_tuples, get_dataset_dir, rows
from tillhouse.llm import queries, substring_dedup
from tillhouse.llm.minhash import LshBanding
from tillhouse.llm.shingles import tokenize_texts
from tillhouse.llm.substring_dedup import deduplicate_substrings, remove_word_ranges


def reference_deduplicated_words(texts):
    """Return the remaining words per document ID after brute-force paragraph and window dedup."""
    removed_positions = defaultdict(set)
    first_doc_by_window = {}
    paragraphs = []
    for doc_id, text in sorted(texts.items()):
        words = reference_words(text.encode().lower().decode())
        start = 0
        for pos in range(len(words) - 49):
            if (
                first_doc_by_window.setdefault(tuple(words[pos : pos + 50]), doc_id)
                < doc_id
            ):
                removed_positions[doc_id].update(range(pos, pos + 50))
        for line in text.split("\n"):
            if (size := len(reference_words(line))) >= 25:
                paragraphs.append(
                    (doc_id, range(start, start + size), reference_shingles(line))
                )
            start += size

    cluster_ids, shingle_index = list(range(len(paragraphs))), defaultdict(list)
    for idx, (_, _, shingles) in enumerate(paragraphs):
        for other in {
            other for shingle in shingles for other in shingle_index[shingle]
        }:
            if 4 * len(shingles & paragraphs[other][2]) >= 3 * len(
                shingles | paragraphs[other][2]
            ):
                low, high = sorted((cluster_ids[idx], cluster_ids[other]))
                cluster_ids = [low if label == high else label for label in cluster_ids]
        for shingle in shingles:
            shingle_index[shingle].append(idx)
    for idx, (doc_id, positions, _) in enumerate(paragraphs):
        removed_positions[doc_id].update(positions if cluster_ids[idx] < idx else ())
    return {
        doc_id: [
            word
            for pos, word in enumerate(reference_words(text))
            if pos not in removed_positions[doc_id]
        ]
        for doc_id, text in texts.items()
    }


def test_tuned_banding_has_high_recall_at_threshold():
    banding = LshBanding.tuned(0.75, 0.995)
    assert banding == (10, 3) and LshBanding.tuned(1.0, 0.995).bands == 1
    words = tokenize_texts(pa.array([random_text(n, 40) for n in range(3000)]))
    starts = words.offsets[:-1]
    full_keys, prefix_keys = (
        banding.keys(words.hashes, starts, starts + size) for size in (40, 30)
    )
    assert (full_keys == prefix_keys).any(axis=1).mean() > 0.99


@pytest.mark.parametrize(
    "cuts, kept, spans",
    [
        ([(0, 1)], "b\nç d\ne f", [(0, 1)]),
        ([(2, 4)], "ä b\ne f", [(4, 7)]),
        ([(2, 3)], "ä b\nd\ne f", [(4, 5)]),
        ([(1, 2), (5, 6)], "ä\nç d\ne", [(2, 3), (10, 11)]),
        ([(0, 4), (1, 2), (4, 6)], "", [(0, 11)]),
    ],
)
def test_remove_word_ranges_preserves_surrounding_lines(cuts, kept, spans):
    assert remove_word_ranges("ä b\nç d\ne f", cuts) == (kept, spans)


def test_removes_duplicates_but_keeps_first_occurrences_and_short_phrases(spark):
    paragraph = random_text(1, 45)
    passage = random_text(2, 50)
    phrase = random_text(3, 49)
    unique = [random_text(10 + n, 60) for n in range(8)]
    cases = [
        (
            20,
            f"{paragraph}\n{unique[0]} {passage}\n{unique[1]} {phrase}\nShort line",
            None,
        ),
        (
            21,
            f"{unique[2]}\n{replace_random_words(paragraph, 1, 1)}\nShort line",
            f"{unique[2]}\nShort line",
        ),
        (
            22,
            f"{unique[3]} {passage.upper().replace(' ', '\n', 3)} end",
            f"{unique[3]} end",
        ),
        (23, f"{unique[4]} {phrase} end", None),
        (24, f"{unique[5]}\n{unique[5]}", unique[5]),
        *[(25, paragraph, "")] * 2,
        (25, f"zzz {unique[6]}", None),
        *[(26, unique[7], None)] * 2,
        (None, paragraph, None),
        *((doc_id, text, None) for doc_id, text in edge_case_rows()),
    ]
    docs = corpus(spark, [case[:2] for case in cases])
    result = deduplicate_substrings(docs, spans="cuts")
    assert result.columns == docs.columns
    expected = [
        (doc_id, text if deduped is None else deduped)
        for doc_id, text, deduped in cases
    ]
    assert_same_tuples(rows(result, "doc_id", "text"), expected)
    assert rows(result.filter("doc_id = 22"), "cuts") == [
        ([(360, 360 + len(passage))],)
    ]


def test_skewed_bucket_is_split_without_losing_matches(
    spark, like_a_large_table, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "SEGMENT_PARAGRAPHS", 2)
    monkeypatch.setattr("tillhouse.llm.tiles.CROWDED_SEGMENTS", 2)
    chain_words = random_text(1, 200).split()
    lines = [replace_random_words(random_text(2, 48), n, n % 3) for n in range(60)]
    lines += [" ".join(chain_words[start : start + 45]) for start in range(0, 150, 3)]
    random.Random(0).shuffle(lines)
    texts = {n: f"{random_text(100 + n, 30)}\n{line}" for n, line in enumerate(lines)}
    result = deduplicate_substrings(corpus(spark, texts.items()))
    actual = {
        doc_id: reference_words(text) for doc_id, text in rows(result, "doc_id", "text")
    }
    assert actual == reference_deduplicated_words(texts)


def test_corpus_deduplication_matches_brute_force_reference(spark):
    result = queries.deduplicated_texts(spark, get_dataset_dir("sf0.01"))
    originals = load_texts_by_id()
    actual = rows(result, "doc_id", "text", "n_chars_removed")
    assert {
        doc_id: reference_words(text) for doc_id, text, _ in actual
    } == reference_deduplicated_words(originals)
    assert all(
        (text == originals[doc_id]) == (not n_removed)
        for doc_id, text, n_removed in actual
    )
