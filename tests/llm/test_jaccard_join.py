"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
from fractions import Fraction

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    replace_random_words,
    reference_shingles,
    random_text,
)
from tests.support import (
    assert_same_rows,
    get_dataset_dir,
    connect_duckdb,
    rows,
    values,
)
from tillhouse.llm import jaccard_join, queries, queries_sql, set_families
from tillhouse.llm.jaccard_join import drop_near_duplicates, find_similar_documents


def brute_force_similarity_join(texts, threshold=Fraction(3, 4), width=5):
    shingle_sets = [reference_shingles(text, width) for text in texts]
    components, degrees = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if left and len(left & right) >= threshold * len(left | right):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            low, high = sorted((components[i], components[j]))
            components = [low if label == high else label for label in components]
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), components, degrees)
    )


def test_matches_brute_force_on_duplicates_chains_ties_and_edge_cases(spark):
    chain = random_text(1, 400).split()
    boilerplate = random_text(2, 30)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["Two WORDS", "two\twords ", "two words more", "É b c", "é b c"],
        *[" ".join(chain[start : start + 100]) for start in range(0, 300, 12)],
        *[
            random_text(3, 7),
            random_text(3, 8),
            random_text(4, 78),
            random_text(4, 104),
            random_text(5, 79),
            random_text(5, 104),
        ],
        *[replace_random_words(random_text(6, 120), n, n % 5) for n in range(60)],
        *[f"{boilerplate}\n{random_text(100 + n, n)}" for n in range(20)],
        *[random_text(7, 30_000), replace_random_words(random_text(7, 30_000), 1, 500)],
    ]
    random.Random(0).shuffle(texts)
    result_df = find_similar_documents(
        corpus(spark, enumerate(texts)), count_links=True
    )
    assert rows(result_df) == brute_force_similarity_join(texts)


@pytest.mark.parametrize(
    "threshold, width, count_links",
    [(Fraction(3, 4), 1, False), (Fraction(2, 5), 2, True)],
)
def test_finds_all_matches_with_small_families_and_skewed_posting_lists(
    spark, like_a_large_table, monkeypatch, threshold, width, count_links
):
    monkeypatch.setattr(jaccard_join, "FAMILY_MEMBERS", 3)
    monkeypatch.setattr(jaccard_join, "LIST_SEGMENT", 2)
    monkeypatch.setattr("tillhouse.llm.tiles.CROWDED_SEGMENTS", 2)
    monkeypatch.setattr("tillhouse.llm.corpus.EDGES_IN_MEMORY", 400)
    rng = random.Random(width)
    letters = "abcdefghijklmnop"[: 16 // width**2 + 1]
    texts = [" ".join(rng.choices(letters, k=rng.randrange(14))) for _ in range(250)]
    result_df = find_similar_documents(
        corpus(spark, enumerate(texts)), float(threshold), width, count_links
    )
    assert rows(result_df) == [
        row[: 3 + count_links]
        for row in brute_force_similarity_join(texts, threshold, width)
    ]


def test_probing_stops_at_first_out_of_range_entry_in_block():
    # The third entry is out of order, so it would only match if the scan continued past the second.
    posting_list = [
        (0, -120, 90, 1),
        (0, -99, 90, 2),
        (0, -130, 90, 3),
        (1, -140, 105, 4),
    ]
    assert list(
        set_families.find_candidate_pairs([(0, -110, 100, 9)], posting_list)
    ) == [(1, 9), (4, 9)]
    assert list(
        set_families.find_candidate_pairs([(0, -104, 100, 9)], posting_list)
    ) == [(1, 9)]


def test_handles_null_and_duplicate_ids(spark):
    docs = corpus(
        spark, [(None, "a"), (1, "a"), (2, "a"), (2, "a"), (7, None), (7, None)]
    )
    expected = [
        (None, 1, None, 0),
        (1, 1, 1, 2),
        *[(2, 1, 1, 2)] * 2,
        *[(7, 0, 7, 0)] * 2,
    ]
    assert rows(find_similar_documents(docs, count_links=True)) == expected


def test_dedup_keeps_one_document_per_group_and_preserves_columns(spark):
    text = random_text(1, 200)
    docs = corpus(
        spark,
        [
            (9, text),
            (-3, replace_random_words(text, 1, 2)),
            (5, text),
            (6, ""),
            (None, text),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and values(deduped_df, "doc_id") == [
        None,
        -3,
        6,
    ]


def test_corpus_components_match_reference_sql(spark):
    expected = connect_duckdb(get_dataset_dir("sf0.01")).sql(
        queries_sql.NEAR_COPY_COMPONENTS
    )
    result_df = queries.near_copy_components(spark, get_dataset_dir("sf0.01"))
    assert_same_rows(result_df.toArrow(), expected.to_arrow_table())
