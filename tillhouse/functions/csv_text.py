"""Parse CSV text stored in a string column.

``from_csv`` parses a single record against a known schema and tolerates malformed quoting. Files
delivered by stores contain many records, have an unknown header and must be validated. The regexes
use possessive quantifiers, so matching takes linear time and constant stack at any field length.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as null. These match the default NA values in pandas.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_UNQUOTED_FIELD_PATTERN = r'(?!")(?:[^,\r\n]++|\r(?!\n))*+'
_FIELD_PATTERN = f"(?:{_QUOTED_FIELD_PATTERN}|{_UNQUOTED_FIELD_PATTERN})"
_RECORD_PATTERN = f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_RECORD_END_PATTERN = r"(?:\r?\n|\z)"
_PREAMBLE_PATTERN = r"\A\x{FEFF}?+(?:\r?\n)*+"


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),")
    )
    unquoted = F.transform(raw_fields, _unquote)
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ","))


def extract_header(text: Column) -> Column:
    """Return the raw first record, or an empty string if it is missing or has malformed quoting."""
    return F.regexp_extract(
        text, f"{_PREAMBLE_PATTERN}({_RECORD_PATTERN}){_RECORD_END_PATTERN}", 1
    )


def split_records(text: Column) -> Column:
    """Split well-formed CSV text into raw records, including the header and skipping empty lines."""
    pattern = rf"\G(?:{_PREAMBLE_PATTERN})?+({_RECORD_PATTERN}){_RECORD_END_PATTERN}"
    return F.array_remove(F.regexp_extract_all(text, F.lit(pattern)), "")


def is_well_formed(text: Column, max_fields: Column) -> Column:
    """Check that all quoted fields are properly closed and no record exceeds ``max_fields``."""
    pattern = F.concat(
        F.lit(f"{_PREAMBLE_PATTERN}(?:{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,"),
        (max_fields - 1).cast("string"),
        F.lit(rf"}}+{_RECORD_END_PATTERN})*+\z"),
    )
    return F.rlike(text, pattern)


def null_if_missing(field: Column, tokens: Collection[str] = MISSING_TOKENS) -> Column:
    """Return ``field``, or null if it is one of the missing-value tokens."""
    return F.when(~F.array_contains(F.lit(list(tokens)), field), field)


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
