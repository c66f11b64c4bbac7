"""Quoted column references and null-safe predicates."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import lru_cache, reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Lineage metadata: each row's source file and extraction time.
LINEAGE_COLUMNS = ("source_file", "extraction_timestamp")


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier.

    Names derived from headers or encoded values can contain dots, spaces and backticks.
    """
    return "`" + name.replace("`", "``") + "`"


@lru_cache(maxsize=4096)
def column(name: str) -> Column:
    """Return the column with the literal name ``name``. Cached to avoid repeated JVM calls."""
    return F.col(quote_identifier(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Return a column reference for each literal name in ``names``."""
    return [column(name) for name in names]


def is_floating(df: DataFrame, name: str) -> bool:
    """Return whether the column has a floating-point type and can therefore contain NaN."""
    return isinstance(df.schema[name].dataType, FloatType | DoubleType)


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Replace NaN with null, since Spark would otherwise sort NaN above every number."""
    value = column(name)
    return F.when(~F.isnan(value), value) if is_floating(df, name) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))


def all_not_null(names: Iterable[str]) -> Column:
    """Return a predicate that is true when all of the named columns are non-null."""
    return F.expr(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in names)
        or "true"
    )


def is_listed(value: Column, listed: Iterable[Any]) -> Column:
    """Return a null-safe ``isin`` predicate. It is never null, so it can be safely negated."""
    listed = list(listed)
    non_null = [item for item in listed if item is not None]
    matches = value.isin(non_null) if non_null else F.lit(False)
    return (
        value.isNull() | matches
        if len(non_null) < len(listed)
        else value.isNotNull() & matches
    )


def row_hash(names: Iterable[str]) -> Column:
    """Return a 64-bit hash of the named columns. Null flags distinguish (null, 1) from (1, null)."""
    hash_args = ", ".join(
        f"{quote_identifier(name)}, {quote_identifier(name)} IS NULL" for name in names
    )
    return F.expr(f"xxhash64({hash_args})")


def base_name(path: Column) -> Column:
    """Return the part of ``path`` after the last slash."""
    return F.substring_index(path, "/", -1)
