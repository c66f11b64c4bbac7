"""Approximate aggregations using mergeable sketches. Only sketches are shuffled, never rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import column
from tillhouse.operators.shaping import union_with_label

# 2^14 registers give a standard error of 0.8%, and small sets are counted almost exactly.
_SKETCH_BITS = 14
# A frequent-items sketch tracking n values has a count error below this factor * total rows / n.
_FREQUENT_ITEMS_ERROR = 3
_MAX_PARTIAL_SKETCHES = 8192


def prepare_sketch_input(df: DataFrame, *cols: Column) -> DataFrame:
    """Select ``cols`` and cap the partition count ahead of a whole-table sketch aggregation.

    Every task sends its partial sketch to a single merge task, so the task count must be bounded.
    This also evaluates ``cols`` in whole-stage codegen, which sketch aggregates run outside of.
    """
    return df.select(*cols).coalesce(_MAX_PARTIAL_SKETCHES)


def estimate_distinct_by_period(
    df: DataFrame, date_col: str, distinct_cols: Mapping[str, str]
) -> DataFrame:
    """Return row counts and approximate distinct counts per day, per month and overall.

    ``distinct_cols`` maps each output column to the source column to count. Daily distinct counts
    are not additive, but their sketches can be merged, so the table is scanned only once.
    """
    sketches = (
        F.hll_sketch_agg(_hash_value(column(source_col)), _SKETCH_BITS).alias(
            output_col
        )
        for output_col, source_col in distinct_cols.items()
    )
    day = column(date_col).cast("date")
    daily = df.filter(day.isNotNull()).groupBy(day.alias("day"))
    daily = daily.agg(F.count("*").alias("row_count"), *sketches)

    day_str = F.col("day").cast("string")
    periods = F.create_map(
        F.lit("day"),
        day_str,
        F.lit("month"),
        F.substring_index(day_str, "-", 2),
        F.lit("all"),
        F.lit("all"),
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in distinct_cols
    )
    return (
        daily.select(F.explode(periods).alias("grain", "period"), "*")
        .groupBy("grain", "period")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def find_frequent_values(
    df: DataFrame,
    col_names: Sequence[str],
    min_share: float = 0.01,
    tolerance: float = 0.002,
) -> DataFrame:
    """Return the values that make up at least ``min_share`` of a column's non-null rows.

    There are no false negatives, no value below ``min_share - tolerance`` is reported, and the
    error in ``estimated_rows`` is less than ``tolerance`` times ``total_rows``.
    """
    if not 0 < tolerance < min_share <= 1:
        raise ValueError("the tolerance must be positive and smaller than the share")
    max_error = tolerance / 2
    k = F.lit(math.ceil(1 / (min_share - tolerance)))
    max_items_tracked = F.lit(math.ceil(_FREQUENT_ITEMS_ERROR / max_error))

    def sketch_column(name: str) -> DataFrame:
        # Filter out nulls first: the sketch would count them, which increases its error.
        values_df = prepare_sketch_input(
            df.filter(column(name).isNotNull()), column(name)
        )
        top_k = F.call_function("approx_top_k", column(name), k, max_items_tracked)
        return (
            values_df.agg(top_k.alias("top"), F.count("*").alias("total_rows"))
            .select(F.inline("top"), "total_rows")
            .filter(F.col("count") >= (min_share - max_error) * F.col("total_rows"))
            .select(
                F.col("item").cast("string").alias("value"),
                F.col("count").alias("estimated_rows"),
                "total_rows",
            )
        )

    return union_with_label(
        {name: sketch_column(name) for name in col_names}, "column_name"
    )


def _hash_value(value: Column) -> Column:
    """Hash non-null values so the sketch accepts any type and does not skip empty strings."""
    return F.when(value.isNotNull(), F.xxhash64(value))
