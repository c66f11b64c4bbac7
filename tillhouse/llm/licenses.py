"""Licence notice detection with a trained paragraph classifier, using only built-in functions.

The model and the templates are embedded as literals in a single expression, so the corpus is
scanned once, with no joins, shuffles or Python UDFs.
"""

from __future__ import annotations

import functools
import json
import zlib
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import license_model, license_notices
from tillhouse.llm.corpus import bind_once, sanitized_text
from tillhouse.llm.license_model import STOP_WORDS, WORD_PATTERN, LicenseModel
from tillhouse.llm.license_notices import PROSE_LABEL, UNKNOWN_LABEL

_NGRAMS_PER_SLOT = 4

# Patterns for the context around a newline. The margin is indentation and comment markers.
_FULL_LINE_PATTERN = r"(?<=(?:\A|\n)[^\n]{49,99}[\p{L}\p{N},-]\r?\n)"
_MARGIN_PATTERN = r"[^\p{L}\p{N}\n]{0,8}+"
_NEW_SENTENCE_PATTERN = r"(?<= \p{Ll}{6,20}\r?\n)" + _MARGIN_PATTERN + r"\p{Lu}"
_PARAGRAPH_BREAK_PATTERN = rf"\n(?!{_FULL_LINE_PATTERN}(?!{_NEW_SENTENCE_PATTERN}){_MARGIN_PATTERN}[\p{{L}}\p{{N}}])"


@functools.cache
def standard_model() -> LicenseModel:
    """Return the default classifier, trained on :mod:`tillhouse.llm.license_notices`."""
    return license_model.fit(license_notices.generate_labelled_examples())


def detect_licenses(
    docs: DataFrame,
    model: LicenseModel | None = None,
    templates: Mapping[str, Sequence[str]] | None = None,
    min_match_ratio: float = 0.75,
) -> DataFrame:
    """Detect licences, returning ``doc_id``, ``license``, ``families`` and ``notices`` per row.

    A paragraph is a single line, or several hard-wrapped lines as in a file header: a line of 50 to
    100 characters that ends mid-sentence is joined with the next.

    Each paragraph is assigned at most one licence family. A prediction is accepted if it meets the
    model's probability threshold and the paragraph contains at least ``min_match_ratio`` of the
    bigrams of one of that family's ``templates``. Otherwise, a paragraph that resembles a licence
    grant is assigned the family ``unknown``. Each notice holds its ``paragraph`` index, ``family``,
    the ``probability`` of the top label and its ``text``. ``license`` is the family of the first
    notice, preferring known families, or null if there are no notices.

    Null and empty texts have no notices. Long texts are not truncated. Ties between labels go to
    the first label. Null and duplicate ids are preserved, other columns are ignored, and empty
    input produces an empty result.
    """
    model, templates = (
        model or standard_model(),
        templates or license_notices.build_templates(),
    )

    def build_notice(paragraph: Column, index: Column) -> Column:
        notice = bind_once(
            _tokenize_words(paragraph),
            lambda words: _detect_notice(words, model, templates, min_match_ratio),
        )
        return notice.withField("paragraph", index).withField("text", paragraph)

    candidates = F.transform(
        F.split(sanitized_text(), _PARAGRAPH_BREAK_PATTERN), build_notice
    )
    notices = F.filter(candidates, lambda notice: notice["family"].isNotNull())
    families = F.col("notices.family")
    primary_family = F.coalesce(
        F.get(F.array_remove(families, UNKNOWN_LABEL), 0), F.get(families, 0)
    )
    return docs.select("doc_id", notices.alias("notices")).select(
        "doc_id",
        primary_family.alias("license"),
        F.sort_array(F.array_distinct(families)).alias("families"),
        "notices",
    )


def classify(paragraph: Column, model: LicenseModel) -> Column:
    """Return a struct of the paragraph's predicted ``label`` and its calibrated ``probability``."""
    return bind_once(
        _tokenize_words(paragraph),
        lambda words: _predict_label(_candidate_features(words, model), model),
    )


def _detect_notice(
    words: Column,
    model: LicenseModel,
    templates: Mapping[str, Sequence[str]],
    min_match_ratio: float,
) -> Column:
    bigrams_by_label = {
        label: [license_model.extract_bigrams(phrase) for phrase in phrases]
        for label, phrases in templates.items()
    }
    template_bigrams = _nested_literal(
        bigrams_by_label, "map<string, array<array<string>>>"
    )

    def validate_prediction(prediction: Column) -> Column:
        label = prediction["label"]
        probability = prediction["probability"]

        def resolve_family(bigrams: Column) -> Column:
            def matches_template(template: Column) -> Column:
                n_matched = F.size(
                    F.filter(template, lambda bigram: F.array_contains(bigrams, bigram))
                )
                return (n_matched > 0) & (
                    n_matched >= min_match_ratio * F.size(template)
                )

            is_confident = probability >= model.least_probability
            confirmed = F.when(
                is_confident & F.exists(template_bigrams[label], matches_template),
                label,
            )
            return confirmed.when(
                F.exists(template_bigrams[UNKNOWN_LABEL], matches_template),
                UNKNOWN_LABEL,
            )

        family = F.when(
            label != PROSE_LABEL, bind_once(_extract_bigrams(words), resolve_family)
        )
        return F.struct(family.alias("family"), probability.alias("probability"))

    def classify_ngrams(ngrams: Column) -> Column:
        return F.when(
            F.size(ngrams) > 0,
            bind_once(_predict_label(ngrams, model), validate_prediction),
        )

    return bind_once(_candidate_features(words, model), classify_ngrams)


def _candidate_features(words: Column, model: LicenseModel) -> Column:
    """Return the model's feature words and the bigrams around them. No other n-gram has a weight."""
    feature_words = sorted(
        {word for ngram in model.weights for word in ngram.split()} - STOP_WORDS
    )

    def ngrams_at(word: Column, index: Column) -> Column:
        prev_word = F.get(words, index - 1)
        next_word = F.get(words, index + 1)
        ngrams = F.array(
            word, F.concat_ws(" ", prev_word, word), F.concat_ws(" ", word, next_word)
        )
        return F.when(word.isin(feature_words), ngrams)

    return F.flatten(
        F.filter(F.transform(words, ngrams_at), lambda ngrams: ngrams.isNotNull())
    )


def _predict_label(ngrams: Column, model: LicenseModel) -> Column:
    # Spark map lookups are linear scans, so hash the weights into many small buckets.
    buckets = [{} for _ in range(len(model.weights) // _NGRAMS_PER_SLOT + 1)]
    for ngram, weights in model.weights.items():
        buckets[zlib.crc32(ngram.encode()) % len(buckets)][ngram] = weights
    weight_table = _nested_literal(buckets, "array<map<string, array<double>>>")

    def lookup_weights(ngram: Column) -> Column:
        return weight_table[(F.crc32(ngram) % len(buckets)).cast("int")][ngram]

    def select_top_label(scores: Column) -> Column:
        max_score = F.array_max(scores)
        sum_exp = F.aggregate(
            scores, F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
        )
        label = F.element_at(
            F.lit(model.labels), F.array_position(scores, max_score).cast("int")
        )
        return F.struct(label.alias("label"), (1 / sum_exp).alias("probability"))

    scores = F.aggregate(
        F.filter(
            F.transform(F.array_distinct(ngrams), lookup_weights),
            lambda row: row.isNotNull(),
        ),
        _nested_literal(model.bias, "array<double>"),
        lambda acc, row: F.zip_with(acc, row, lambda total, weight: total + weight),
    )
    return bind_once(scores, select_top_label)


def _tokenize_words(paragraph: Column) -> Column:
    normalized = F.replace(F.lower(paragraph), F.lit("licence"), F.lit("license"))
    return F.regexp_extract_all(normalized, F.lit(WORD_PATTERN), 0)


def _extract_bigrams(words: Column) -> Column:
    leading_words = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.transform(
        leading_words, lambda word, index: F.concat_ws(" ", word, words[index + 1])
    )


def _nested_literal(value: Any, schema: str) -> Column:
    """Build a nested literal as a single plan node. The optimizer parses the JSON only once."""
    return F.from_json(F.lit(json.dumps(value)), schema)
