"""Test quality metrics against a pure-Python reference, and filter decisions against labels."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    edge_case_rows,
    corpus,
    load_texts_by_id,
    reference_words,
    random_text,
)
from tests.support import assert_same_tuples, get_dataset_dir, rows, values
from tillhouse.llm import queries
from tillhouse.llm.quality_rules import QualityRule, assess, keep_good
from tillhouse.sources.tables import read_table

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
GOOD_LINES = [f"the {random_text(n, 9)}" for n in range(10)]
GOOD_TEXT = "\n".join(GOOD_LINES)


def reference_counts(doc_id, text):
    words = reference_words(text)
    lines = [line for line in (text or "").split("\n") if reference_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


@given(st.lists(st.text("ab#😀 \n\r\x0b ", max_size=40), min_size=40, max_size=60))
def test_counts_match_reference_implementation(spark, texts):
    actual = rows(assess(corpus(spark, enumerate(texts))), *COUNT_COLUMNS)
    assert actual == [reference_counts(*row) for row in enumerate(texts)]


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many trigrams, about ten pairs collide on their 32-bit hash.
    text = " ".join(f"w{n}" for n in range(300_000))
    assessed_df = assess(
        corpus(spark, [(1, text), (2, f"{text} w7 w8 w9"), (3, "a a a a")])
    )
    assert rows(assessed_df, "doc_id", "n_repeat_words") == [(1, 0), (2, 6), (3, 4)]


def test_edge_case_rows_are_all_assessed_and_rejected(spark):
    assessed_df = assess(corpus(spark, edge_case_rows()))
    assert_same_tuples(
        rows(assessed_df, *COUNT_COLUMNS),
        [reference_counts(*row) for row in edge_case_rows()],
    )
    assert not any(values(assessed_df, "kept"))
    assert rows(assess(corpus(spark, []))) == []


def test_each_rule_flags_only_its_own_violation(frame):
    # All of these texts are synthetic.
    cases = {
        "": GOOD_TEXT,
        "too_short": f"the {random_text(1, 48)}",
        "repeated_words": f"{GOOD_TEXT} {' '.join(GOOD_LINES)}",
        "word_length": GOOD_TEXT + " " + "x" * 900,
        "symbols": GOOD_TEXT + "#" * 11,
        "few_letters": GOOD_TEXT + "".join(f" {n}" for n in range(1000, 1050)),
        "few_stop_words": random_text(1, 100),
        "repeated_lines": GOOD_TEXT + "\nmenu" * 13,
        "bullet_lines": "\n".join(f"- {line}" for line in GOOD_LINES),
        "ellipsis_lines": "\n".join(f"{line}... " for line in GOOD_LINES),
    }
    docs = frame(
        "doc_id string, text string, lang string",
        *((*case, "en") for case in cases.items()),
    )
    assert dict(rows(assess(docs), "doc_id", "failed_rules")) == {
        rule: rule.split() for rule in cases
    }


def test_stop_word_rule_applies_only_to_supported_languages(frame):
    input_rows = [
        (n, random_text(1, 60), lang) for n, lang in enumerate(["de", "fi", None])
    ]
    docs = frame("doc_id long, text string, lang string", *input_rows)
    assert values(keep_good(docs), "doc_id") == [1, 2]


def test_ratio_threshold_is_inclusive_and_columns_are_preserved(spark):
    docs = corpus(spark, [(1, "#" * 29 + " a" * 99), (2, "#" * 30 + " a" * 99)])
    filtered_df = keep_good(
        docs, [QualityRule("symbols", "n_symbols", per="n_words", most=0.29)]
    )
    assert filtered_df.columns == docs.columns and values(filtered_df, "doc_id") == [1]


@pytest.mark.parametrize("operator", [assess, keep_good])
def test_plan_splits_text_once_and_has_no_python_udf_or_shuffle(spark, operator):
    result_df = operator(read_table(spark, get_dataset_dir("sf0.001"), "documents"))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    plan_without_scans = "".join(
        line for line in plan.splitlines() if "FileScan" not in line
    )
    assert [
        plan_without_scans.count(f"{name}(")
        for name in ("split", "xxhash64", "sort_array")
    ] == [1, 1, 2]
    assert "Python" not in plan and "Exchange" not in plan


def test_corpus_counts_match_reference_and_decisions_match_labels(spark):
    assessed_df = queries.quality_verdicts(spark, get_dataset_dir("sf0.01"))
    expected = [reference_counts(*row) for row in sorted(load_texts_by_id().items())]
    expected = [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in expected]
    assert rows(assessed_df, *COUNT_COLUMNS, "base_failed") == expected
    labelled_df = assessed_df.join(
        read_table(spark, get_dataset_dir("sf0.01"), "labels"), "doc_id"
    )
    for base_failed, quality, kept in rows(
        labelled_df, "base_failed", "quality", "kept"
    ):
        assert kept == (quality == 1 and not base_failed)
