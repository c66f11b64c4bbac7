"""Row filtering driven by a declarative spec."""

from __future__ import annotations

from collections.abc import Mapping
from numbers import Number
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillhouse.errors import DataError
from tillhouse.functions.columns import all_of, is_listed, nan_to_null

_CONDITIONS = {
    "min": lambda value, bound: value >= bound,
    "max": lambda value, bound: value <= bound,
    "values": is_listed,
    "not_values": lambda value, excluded: ~is_listed(value, excluded),
    "equals": lambda value, expected: value == F.lit(expected),
}


def filter_rows(df: DataFrame, spec: Mapping[str, Any]) -> DataFrame:
    """Keep the rows that meet every condition in ``spec``; see :func:`build_filter_condition`."""
    return df.filter(build_filter_condition(df, spec))


def build_filter_condition(df: DataFrame, spec: Mapping[str, Any]) -> Column:
    """Combine a filter spec into a single predicate that Spark can push down to the scan.

    The spec maps a column to a value that it must equal, or to any of ``min`` and ``max`` (both
    inclusive), ``values`` and ``not_values``. Nulls fail bound and equality checks, and match a
    list only if it contains None. Columns missing from ``df`` are ignored, since cleaning may drop
    them.
    """
    conditions = []
    for name, column_spec in spec.items():
        criteria = (
            column_spec if isinstance(column_spec, Mapping) else {"equals": column_spec}
        )
        unknown_ops = sorted(set(criteria) - set(_CONDITIONS))
        if unknown_ops:
            raise ValueError(f"unknown conditions {unknown_ops} on {name}")
        if name not in df.columns:
            continue
        is_string = isinstance(df.schema[name].dataType, StringType)
        if is_string and any(
            isinstance(operand, Number) for operand in criteria.values()
        ):
            raise DataError(
                f"column {name} is text and cannot be compared with a number"
            )
        value = nan_to_null(df, name)
        conditions += [
            _CONDITIONS[op](value, operand) for op, operand in criteria.items()
        ]
    return all_of(conditions)
