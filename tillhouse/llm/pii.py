"""Format-preserving pseudonymisation of personally identifiable information (PII) in text.

Card, account, social security and phone numbers, IP addresses, dates, emails and secrets are
replaced with other valid values of the same format. A pseudonym depends only on the key and the
value, so it is consistent across documents, tasks and runs without a lookup table or a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.feistel import Cipher
from tillhouse.llm.pii_formats import FORMATS, START

Span = tuple[str, int, int]

_RESULT_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

# Every PII format contains one of these and fits on a single line, so most lines can be skipped.
_PREFILTER_PATTERN = "[0-9@=:_]|AIza|AKIA|sk-|xox"
_PREFILTER_REGEX = re.compile(_PREFILTER_PATTERN)
_ANY_FORMAT_REGEX = re.compile(
    START + "(?:" + "|".join(f.context + f.pattern for f in FORMATS) + ")"
)
_FORMAT_REGEXES = [(f, re.compile(f"{f.context}({f.pattern})")) for f in FORMATS]


def pseudonymise(docs: DataFrame, key: bytes, spans: str | None = None) -> DataFrame:
    """Replace PII in the ``text`` column with pseudonyms derived from the secret ``key``.

    ``spans`` optionally names a column to add or overwrite with the ``kind``, ``start`` and ``end``
    of each replacement. These are 0-based character offsets, valid for both the original and the
    pseudonymised text because replacements preserve length.

    Numbers that fail validation are left unchanged. Null and empty texts are unchanged and have no
    spans. Long texts are not truncated. All other columns and duplicate rows are preserved, and
    empty input produces an empty result.
    """
    result = _replace_pii(Cipher(key))
    return docs.withColumns(
        {"text": result["text"]} | ({spans: result["spans"]} if spans else {})
    )


def restore(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse :func:`pseudonymise` using the same key.

    Numeric month-first dates may not round-trip, because their pseudonym can parse as day-first.
    """
    return docs.withColumn("text", _replace_pii(Cipher(key, reverse=True))["text"])


def rewrite(text: str, cipher: Cipher) -> tuple[str, list[Span]]:
    """Replace the PII in a single text and return the new text and the replaced spans."""
    parts, spans, last_end, line_start = [], [], 0, 0
    for line in text.split("\n"):
        for kind, offset, pseudonym in (
            _find_replacements(line, cipher) if _PREFILTER_REGEX.search(line) else ()
        ):
            start = line_start + offset
            parts += [text[last_end:start], pseudonym]
            last_end = start + len(pseudonym)
            spans.append((kind, start, last_end))
        line_start += len(line) + 1
    return "".join(parts) + text[last_end:], spans


def _find_replacements(line: str, cipher: Cipher) -> Iterator[tuple[str, int, str]]:
    position = 0
    while candidate := _ANY_FORMAT_REGEX.search(line, position):
        position = candidate.start() + 1
        for pii_format, pattern in _FORMAT_REGEXES:
            match = pattern.match(line, candidate.start())
            if match and (pseudonym := pii_format.replace(match[1], cipher)):
                yield pii_format.kind, match.start(1), pseudonym
                position = match.end()
                break


def _replace_pii(cipher: Cipher) -> Column:
    @F.arrow_udf(_RESULT_SCHEMA)
    def rewrite_batch(texts: pa.Array) -> pa.Array:
        may_contain_pii = pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(
            False
        )
        rewritten_texts, spans = [], [[]] * len(texts)
        for row in np.flatnonzero(may_contain_pii).tolist():
            text, spans[row] = rewrite(texts[row].as_py(), cipher)
            rewritten_texts.append(text)
        texts = pc.replace_with_mask(
            texts, may_contain_pii, pa.array(rewritten_texts, texts.type)
        )
        return pa.StructArray.from_arrays(
            [texts, pa.array(spans, _SPANS_ARROW_TYPE)], ["text", "spans"]
        )

    return rewrite_batch(F.make_valid_utf8(F.col("text").cast("string")))
