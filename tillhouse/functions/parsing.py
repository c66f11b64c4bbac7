"""Strict parsing of strings into numbers and dates.

Spark's casts are lenient: they trim whitespace, accept ``+1`` and ``1e3``, and parse ``2024-3`` as
a date. To avoid guessing during a load, a value is converted only if it is in the expected format.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    LongType,
    NullType,
    StringType,
    TimestampNTZType,
)

from tillhouse.functions.times import from_epoch_micros

ISO_DATE_FORMAT = "yyyy-MM-dd"
# Sentinel for ISO 8601 timestamps with seconds, an optional fraction and an optional zone offset.
ISO_TIMESTAMP_FORMAT = "iso"

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?"
)
_ZONE_OFFSET_PATTERN = r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"

# Types that can be inferred from strings, ordered from narrowest to widest.
INFERRED_TYPES = ("bigint", "double", "string")
STRING_TYPE_RANK = INFERRED_TYPES.index("string")


def parse_date(text: Column) -> Column:
    """Parse ``text`` as a date, returning null unless it is a valid date in yyyy-MM-dd format."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast(DateType()))


def parse_timestamp(text: Column, pattern: str) -> Column:
    """Parse ``text`` as ``timestamp_ntz`` using a Spark datetime ``pattern``; null on mismatch.

    With ``ISO_TIMESTAMP_FORMAT``, timestamps that have a zone offset are converted to UTC.
    """
    if pattern == ISO_DATE_FORMAT:
        return parse_date(text).cast("timestamp_ntz")
    # Parse in UTC to preserve times that fall in a DST gap of the session time zone.
    if pattern == ISO_TIMESTAMP_FORMAT:
        zoned_text = F.when(
            text.rlike(rf"{_TIMESTAMP_PATTERN}{_ZONE_OFFSET_PATTERN}\z"), text
        )
        zoned_text = zoned_text.when(
            text.rlike(rf"{_TIMESTAMP_PATTERN}\z"), F.concat(text, F.lit("Z"))
        )
        instant = zoned_text.try_cast("timestamp_ltz")
    else:
        instant = F.try_to_timestamp(F.concat(text, F.lit("|Z")), F.lit(f"{pattern}|X"))
    return from_epoch_micros(F.unix_micros(instant))


def parse_text(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is malformed or out of range."""
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DecimalType):
        return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DateType):
        return parse_date(text)
    if isinstance(data_type, TimestampNTZType):
        return F.coalesce(
            parse_timestamp(text, ISO_TIMESTAMP_FORMAT), text.try_cast(data_type)
        )
    return text.try_cast(data_type)


def lossless_cast(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast ``value`` to ``target_type``, returning null if the cast is lossy (e.g. 19.99 to 19)."""
    is_same_type = source_type.simpleString() == target_type.simpleString()
    if (
        is_same_type
        or isinstance(source_type, NullType)
        or isinstance(target_type, StringType)
    ):
        return value.cast(target_type)
    if not isinstance(source_type, StringType):
        converted = value.try_cast(target_type)
        # Spark cannot compare maps, so compare their string representations.
        comparison_type = (
            "string" if "map<" in source_type.simpleString() else source_type
        )
        round_tripped = converted.try_cast(source_type).try_cast(comparison_type)
        return F.when(round_tripped == value.try_cast(comparison_type), converted)
    converted = parse_text(value, target_type)
    if isinstance(target_type, DecimalType):
        return F.when(
            ~value.rlike(rf"\.[0-9]{{{target_type.scale}}}0*[1-9]"), converted
        )
    return converted


def infer_type_rank(text: Column) -> Column:
    """Return the ``INFERRED_TYPES`` index of the narrowest type for ``text``; null for null input."""
    return (
        F.when(parse_text(text, LongType()).isNotNull(), 0)
        .when(text.rlike(_NUMBER_PATTERN), 1)
        .when(text.isNotNull(), STRING_TYPE_RANK)
    )


def type_name_from_rank(max_rank: Column) -> Column:
    """Return the type name for a column's highest type rank, or string if it has no values."""
    return F.get(
        F.lit(list(INFERRED_TYPES)), F.coalesce(max_rank, F.lit(STRING_TYPE_RANK))
    )
