"""Grouped aggregation driven by a spec of group keys and aggregate function names."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tillhouse.functions.columns import all_not_null, column, columns, nan_to_null
from tillhouse.operators.medians import compute_exact_medians

# Skewness below this is floating-point noise from a symmetric group.
_SKEWNESS_EPSILON = 1e-6


def _variance(value: Column) -> Column:
    variance = F.when(F.min(value) == F.max(value), 0.0).otherwise(F.var_samp(value))
    return F.when(F.count(value) >= 2, variance)


def _skewness(value: Column) -> Column:
    """Return the bias-corrected sample skewness."""
    n = F.count(value).cast("double")
    corrected = F.try_divide(F.skewness(value) * F.sqrt(n * (n - 1)), n - 2)
    is_symmetric = (F.min(value) == F.max(value)) | (
        F.abs(corrected) < _SKEWNESS_EPSILON
    )
    return F.when(n >= 3, F.when(is_symmetric, 0.0).otherwise(corrected))


# Aggregates for numeric columns. Booleans are cast to 1 (true) and 0 (false).
_NUMERIC_AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "sum": lambda value: F.coalesce(F.sum(value), F.lit(0)),
    "prod": lambda value: F.coalesce(F.product(value), F.lit(1.0)),
    "mean": lambda value: F.try_divide(F.sum(value).cast("double"), F.count(value)),
    "var": _variance,
    "std": lambda value: F.sqrt(_variance(value)),
    "sem": lambda value: F.sqrt(F.try_divide(_variance(value), F.count(value))),
    "skew": _skewness,
}
_GENERAL_AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "min": F.min,
    "max": F.max,
    "count": F.count,
    "size": lambda value: F.count("*"),
    "nunique": F.count_distinct,
    "any": lambda value: F.coalesce(F.bool_or(value.cast("boolean")), F.lit(False)),
    "all": lambda value: F.coalesce(F.bool_and(value.cast("boolean")), F.lit(True)),
}
_ORDERED_AGGREGATES = {"first": F.min, "last": F.max}
SUPPORTED_AGGREGATES = frozenset(
    {*_NUMERIC_AGGREGATES, *_GENERAL_AGGREGATES, *_ORDERED_AGGREGATES, "median"}
)


def aggregate(
    df: DataFrame,
    group_by: Sequence[str] | str,
    aggregations: Mapping[str, Sequence[str] | str],
    order_by: str | None = None,
) -> DataFrame:
    """Return one row per group, with a ``<column>_<function>`` column for each aggregation.

    Rows with a null group key are dropped. Aggregates ignore nulls, except ``size``, which counts
    all rows. ``first`` and ``last`` require ``order_by`` because DataFrames are unordered; on ties,
    ``first`` returns the smallest value and ``last`` the largest.
    """
    keys = _as_list(group_by)
    if not keys:
        raise ValueError("an aggregation needs at least one group key")
    agg_specs = {
        f"{name}_{func_name}": (name, func_name)
        for name, func_names in aggregations.items()
        for func_name in _as_list(func_names)
    }
    unsupported = {
        func_name for _, func_name in agg_specs.values()
    } - SUPPORTED_AGGREGATES
    if unsupported:
        raise ValueError(
            f"unknown measures {sorted(unsupported)}; choose from {sorted(SUPPORTED_AGGREGATES)}"
        )

    filtered_df = df.filter(all_not_null(keys))
    single_pass_exprs = [
        _build_aggregate_expr(filtered_df, name, func_name, order_by).alias(alias)
        for alias, (name, func_name) in agg_specs.items()
        if func_name != "median"
    ]
    agg_df = filtered_df.groupBy(*columns(keys)).agg(F.count("*"), *single_pass_exprs)
    for alias, (name, func_name) in agg_specs.items():
        if func_name == "median":
            agg_df = agg_df.join(
                compute_exact_medians(filtered_df, keys, name, alias), keys, "left"
            )
    return agg_df.select(*columns([*keys, *agg_specs]))


def _build_aggregate_expr(
    df: DataFrame, name: str, func_name: str, order_by: str | None
) -> Column:
    value = nan_to_null(df, name)
    if func_name in _GENERAL_AGGREGATES:
        return _GENERAL_AGGREGATES[func_name](value)
    if func_name in _NUMERIC_AGGREGATES:
        is_boolean = isinstance(df.schema[name].dataType, BooleanType)
        return _NUMERIC_AGGREGATES[func_name](
            value.cast("int") if is_boolean else value
        )
    if order_by is None:
        raise ValueError(f"the measure {func_name!r} needs an order_by column")
    sort_struct = F.struct(column(order_by).alias("place"), value.alias("value"))
    return _ORDERED_AGGREGATES[func_name](F.when(value.isNotNull(), sort_struct))[
        "value"
    ]


def _as_list(names: Sequence[str] | str) -> list[str]:
    return [names] if isinstance(names, str) else list(names)
