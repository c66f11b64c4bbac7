"""Null imputation: the median for numeric columns and the mode for string columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tillhouse.functions.columns import column, is_floating, nan_to_null
from tillhouse.functions.measures import most_frequent
from tillhouse.operators.categories import is_category
from tillhouse.operators.medians import compute_exact_medians, get_median_type
from tillhouse.operators.shaping import unpivot_columns, rows_of_aggregates
from tillhouse.operators.sketches import prepare_sketch_input

# The relative rank error of an approximate median is at most 1 / accuracy.
_MEDIAN_ACCURACY = 10_000


def impute_nulls(df: DataFrame) -> DataFrame:
    """Impute nulls in non-categorical numeric and string columns. Scans ``df`` several times."""
    count_exprs = (F.count(nan_to_null(df, name)) for name in df.columns)
    total_rows, *non_null_counts = df.agg(F.count("*"), *count_exprs).first()
    fields_to_fill = [
        field
        for field, count in zip(df.schema, non_null_counts)
        if 0 < count < total_rows
    ]
    fields_to_fill = [field for field in fields_to_fill if not is_category(field)]
    numeric_cols = [
        field.name
        for field in fields_to_fill
        if isinstance(field.dataType, NumericType)
    ]
    string_cols = [
        field.name for field in fields_to_fill if isinstance(field.dataType, StringType)
    ]
    return fill_modes(fill_medians(df, numeric_cols), string_cols)


def fill_medians(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Fill nulls with the exact median, widening types so a median like 1.5 is not truncated."""
    widened_df = df.withColumns(
        {
            name: column(name).cast(get_median_type(df.schema[name].dataType))
            for name in col_names
        }
    )
    float_cols = [name for name in col_names if is_floating(df, name)]
    non_float_cols = [name for name in col_names if name not in float_cols]
    return fill_values(
        widened_df,
        _compute_medians(df, non_float_cols) | _compute_medians(df, float_cols),
    )


def fill_modes(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Fill nulls in string columns with the mode, breaking ties by the smallest value."""
    if not col_names:
        return df
    counts_df = (
        unpivot_columns(df, col_names)
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .count()
    )
    modes_df = counts_df.groupBy("column_name").agg(
        most_frequent(F.col("value"), F.col("count"))
    )
    return fill_values(df, dict(modes_df.collect()))


def compute_approximate_medians(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return each column's exact value and null counts, and approximate median as ``fill_value``.

    Runs in a single pass without shuffling rows. The result is an actual value from the column, so
    filling with it preserves the data type.
    """
    column_stats = (
        {
            "column_name": name,
            "value_count": F.count(column(name)),
            "null_count": F.count_if(F.isnull(column(name))),
            "fill_value": F.percentile_approx(column(name), 0.5, _MEDIAN_ACCURACY),
        }
        for name in col_names
    )
    values_df = prepare_sketch_input(
        df, *(nan_to_null(df, name).alias(name) for name in col_names)
    )
    return rows_of_aggregates(values_df, column_stats)


def fill_values(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Fill nulls in each column of ``values`` with its mapped value, cast to the column's type."""
    return df.withColumns(
        {
            name: F.coalesce(
                nan_to_null(df, name), F.lit(value).cast(df.schema[name].dataType)
            )
            for name, value in values.items()
        }
    )


def _compute_medians(df: DataFrame, col_names: Sequence[str]) -> dict[str, Any]:
    """Compute the medians of all given columns at once. The columns must share a common type."""
    if not col_names:
        return {}
    unpivoted_df = df.unpivot(
        [], [column(name) for name in col_names], "column_name", "value"
    )
    return dict(
        compute_exact_medians(
            unpivoted_df, ["column_name"], "value", "median"
        ).collect()
    )
