"""Heuristic quality rules: a table of thresholds, compiled into a single row-level expression.

Only built-in functions are used, so a corpus is assessed in a single scan with no shuffle and no
Python UDFs. The rules follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import bind_once, sanitized_text


class QualityRule(NamedTuple):
    """A document passes if ``count``, or its ratio to ``per``, is within ``[least, most]``.

    ``count`` and ``per`` name fields of :func:`compute_text_stats`. A null count or 0/0 passes.
    """

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


BASE_RULES = (
    QualityRule("too_short", "n_words", least=50),
    QualityRule("repeated_words", "n_repeat_words", per="n_words", most=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", least=3, most=10),
    QualityRule("symbols", "n_symbols", per="n_words", most=0.1),
    QualityRule("few_letters", "n_letter_words", per="n_words", least=0.7),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", least=0.02),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)

# The most common function words in each language.
STOP_WORDS = {
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
}

_WHITESPACE = r"[\x20\x09-\x0D]"
_NON_WHITESPACE = r"[^\x20\x09-\x0D]"


def assess(docs: DataFrame, rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """Return each row's ``doc_id``, :func:`compute_text_stats` fields, ``failed_rules`` and ``kept``.

    Null text is treated as empty, so it fails as too short. Texts are never truncated. The stop word
    rule applies only if the optional ``lang`` column names a language in ``STOP_WORDS``. Thresholds
    are inclusive. Null and duplicate ids are passed through, other columns are ignored, and empty
    input gives an empty result.
    """
    return docs.select("doc_id", _evaluate_rules(docs, rules).alias("found")).select(
        "doc_id", "found.*"
    )


def keep_good(docs: DataFrame, rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """Filter to the rows that :func:`assess` marks as ``kept``, preserving all columns."""
    return docs.filter(_evaluate_rules(docs, rules)["kept"])


def compute_text_stats(text: Column, language: Column) -> Column:
    """Return a struct of the statistics that rules can reference. Words split on ASCII whitespace.

    Blank lines are ignored. ``n_dup_lines`` counts lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by a word trigram that occurs more than once.
    """
    stop_words = sorted(
        {word for words in STOP_WORDS.values() for word in words.split()}
    )
    case_variants = [
        to_case(word)
        for word in stop_words
        for to_case in (str.lower, str.title, str.upper)
    ]

    def build_stats(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        n_stop_words = F.size(F.filter(words, lambda word: word.isin(case_variants)))
        stats = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_letter_words": _count_matches(words, r"\p{L}"),
            "n_stop_words": F.when(language.isin(list(STOP_WORDS)), n_stop_words),
            "n_lines": F.size(lines),
            "n_bullet_lines": _count_matches(
                lines, rf"\A{_WHITESPACE}*+[-*•‣◦]{_WHITESPACE}"
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in stats.items())
        )

    words = F.regexp_extract_all(text, F.lit(f"{_NON_WHITESPACE}+"), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_NON_WHITESPACE))
    return bind_once(F.struct(words.alias("words"), lines.alias("lines")), build_stats)


def _evaluate_rules(docs: DataFrame, rules: Sequence[QualityRule]) -> Column:
    def apply_rules(stats: Column) -> Column:
        violations = F.array(
            *(F.when(_violates_rule(rule, stats), rule.name) for rule in rules)
        )
        failed_rules = F.array_compact(violations.cast("array<string>"))
        return stats.withField("failed_rules", failed_rules).withField(
            "kept", F.size(failed_rules) == 0
        )

    language = F.col("lang") if "lang" in docs.columns else F.lit(None)
    return bind_once(
        sanitized_text(),
        lambda text: bind_once(
            compute_text_stats(text, language.cast("string")), apply_rules
        ),
    )


def _violates_rule(rule: QualityRule, stats: Column) -> Column:
    """Check whether the rule is violated, cross-multiplying ratios to avoid rounding error."""

    def compare_to(threshold: float) -> Column:
        fraction = Fraction(threshold).limit_denominator(1_000_000)
        total = stats[rule.per] if rule.per else F.lit(1)
        return stats[rule.count] * fraction.denominator - total * fraction.numerator

    too_low = F.lit(False) if rule.least is None else compare_to(rule.least) < 0
    return too_low if rule.most is None else too_low | (compare_to(rule.most) > 0)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Sorting makes equal trigrams adjacent, so the cost is O(n log n) rather than O(n^2). Only
    trigrams that share a hash are materialized as strings, which are then compared exactly.
    """

    def build_trigram(start: Column) -> Column:
        trigram = F.concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return F.struct(trigram.alias("window"), start.alias("at"))

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            previous, following = (
                F.get(trigrams, index + offset)["window"] for offset in (-1, 1)
            )
            return (trigram["window"] == previous) | (trigram["window"] == following)

        starts = F.filter(trigrams, is_duplicate)["at"]
        positions = F.flatten(
            F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
        )
        return F.size(F.array_distinct(positions))

    candidates = F.sort_array(
        F.transform(_find_colliding_windows(words), build_trigram)
    )
    return F.when(
        F.size(words) > 3, bind_once(candidates, count_covered_words)
    ).otherwise(0)


def _find_colliding_windows(words: Column) -> Column:
    """Return the start positions of trigrams that share a hash.

    Each sort key packs the hash into its high 32 bits and the start position into its low 32 bits.
    """

    def build_sort_key(word: Column, start: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(word, words[start + 1], words[start + 2]), 32
        ).bitwiseOR(start)

    def find_collisions(keys: Column) -> Column:
        def matches_previous_hash(index: Column) -> Column:
            return F.shiftright(keys[index].bitwiseXOR(keys[index - 1]), 32) == 0

        indices = F.filter(
            F.sequence(F.lit(1), F.size(keys) - 1), matches_previous_hash
        )
        colliding_keys = F.flatten(
            F.transform(indices, lambda index: F.array(keys[index - 1], keys[index]))
        )
        return F.transform(
            F.array_distinct(colliding_keys),
            lambda k: k.bitwiseAND(2**32 - 1).cast("int"),
        )

    return bind_once(
        F.sort_array(F.transform(F.slice(words, 1, F.size(words) - 2), build_sort_key)),
        find_collisions,
    )


def _count_matches(items: Column, pattern: str) -> Column:
    return F.size(F.filter(items, lambda item: item.rlike(pattern)))


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")
