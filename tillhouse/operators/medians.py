"""Exact medians for groups of any size.

Spark's ``median`` holds every distinct value of a group in the memory of a single task. This module
instead buckets the values into ranges of roughly equal size. Row counts per group and range
identify the range that contains each group's median, and only that range is sorted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, IntegralType, LongType

from tillhouse.functions.columns import columns, nan_to_null
from tillhouse.operators.sketches import prepare_sketch_input
from tillhouse.session import get_shuffle_partitions

_MAX_RANGES = 4096
_MAX_DECIMAL_DIGITS = 38


def get_median_type(data_type: DataType) -> DataType:
    """Return a type that holds the mean of any two ``data_type`` values without precision loss."""
    if isinstance(data_type, IntegralType):
        return DecimalType(20 if isinstance(data_type, LongType) else 11, 1)
    if isinstance(data_type, DecimalType):
        can_widen = data_type.precision < _MAX_DECIMAL_DIGITS
        return (
            DecimalType(data_type.precision + 1, data_type.scale + 1)
            if can_widen
            else data_type
        )
    return DoubleType()


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the median of ``value_col`` per group as ``output_col``.

    Groups with a null key or no non-null values are omitted.
    """
    group_cols = columns(keys)
    result_type = get_median_type(df.schema[value_col].dataType)
    values_df = df.select(
        *group_cols, nan_to_null(df, value_col).alias("_value")
    ).filter("_value IS NOT NULL")
    counts_df = values_df.groupBy(*group_cols, "_value").agg(
        F.count("*").alias("_rows")
    )
    # A non-nullable range adds no null filters to the join, so both sides reuse the same shuffle.
    non_null_range = F.coalesce(F.col("_range").cast("int"), F.lit(0))
    counts_df = (
        _build_range_bucketizer(values_df)
        .transform(counts_df)
        .withColumn("_range", non_null_range)
    )

    group_window = Window.partitionBy(*group_cols)
    median_ranges_df = (
        counts_df.groupBy(*group_cols, "_range")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn("_total", F.sum("_rows").over(group_window))
        .withColumn("_through", F.sum("_rows").over(group_window.orderBy("_range")))
        .filter(_contains_median_row())
        .select(
            *group_cols,
            "_range",
            "_total",
            (F.col("_through") - F.col("_rows")).alias("_before"),
        )
    )
    range_window = Window.partitionBy(*group_cols, "_range").orderBy("_value")
    middle_values_df = (
        counts_df.join(median_ranges_df, [*keys, "_range"])
        .withColumn("_through", F.col("_before") + F.sum("_rows").over(range_window))
        .filter(_contains_median_row())
    )
    median = F.avg(F.col("_value").cast(result_type)).cast(result_type)
    return middle_values_df.groupBy(*group_cols).agg(median.alias(output_col))


def _build_range_bucketizer(values_df: DataFrame) -> Bucketizer:
    """Build a bucketizer whose ranges each fit in a shuffle partition.

    The split points affect only load balancing, not the results.
    """
    num_ranges = min(
        max(get_shuffle_partitions(values_df.sparkSession), 2), _MAX_RANGES
    )
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    sketch_input_df = prepare_sketch_input(values_df, F.col("_value").cast("double"))
    (quantiles,) = sketch_input_df.agg(
        F.percentile_approx("_value", probabilities, 10 * num_ranges)
    ).first()
    edges = {edge for edge in quantiles or () if math.isfinite(edge)}
    splits = [-math.inf, *sorted(edges or {0.0}), math.inf]
    return Bucketizer(splits=splits, inputCol="_value", outputCol="_range")


def _contains_median_row() -> Column:
    """Check whether the ``_rows`` rows ending at ``_through`` cover the midpoint of ``_total``."""
    return F.expr("2 * _through >= _total AND 2 * (_through - _rows) <= _total")
