"""Row count distributions by value, band and histogram bin."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import is_floating, nan_to_null
from tillhouse.functions.measures import bin_label
from tillhouse.session import create_local_df


def value_counts(df: DataFrame, name: str) -> DataFrame:
    """Return the ``row_count`` of each non-null value, with the value in ``label``."""
    values_df = df.select(nan_to_null(df, name).alias("label")).filter(
        "label IS NOT NULL"
    )
    return values_df.groupBy("label").agg(F.count("*").alias("row_count"))


def band_counts(
    df: DataFrame, name: str, edges: Sequence[float], labels: Sequence[str]
) -> DataFrame:
    """Return the ``row_count`` per ``label`` of right-closed bands, with 0 for empty bands."""
    banded_df = df.select(
        bin_label(nan_to_null(df, name), edges, labels).alias("label")
    )
    all_bands_df = create_local_df(
        df.sparkSession, ([label] for label in labels), "label string"
    )
    return _count_with_empty_groups(all_bands_df, banded_df.filter("label IS NOT NULL"))


def histogram(df: DataFrame, name: str, bins: int) -> DataFrame:
    """Return the ``row_count`` per equal-width ``bin`` between the column's minimum and maximum.

    Bins are numbered from 1 and include their ``lower_edge``; the last bin also includes its
    ``upper_edge``. Integers and decimals are binned exactly. For a constant column, the range is
    extended by 0.5 on each side.
    """
    is_float = is_floating(df, name)
    value = nan_to_null(df, name) if is_float else nan_to_null(df, name) + F.expr("0.0")
    values_df = df.select(value.alias("value")).filter("value IS NOT NULL")
    min_value, max_value = values_df.agg(F.min("value"), F.max("value")).first()
    low, high = (
        F.lit(edge).cast(values_df.schema[0].dataType)
        for edge in (min_value, max_value)
    )
    if min_value == max_value:
        low = low - F.expr("0.5")
        high = high + F.expr("0.5")

    offset = (F.col("value") - low) * bins
    span = high - low
    bin_index = (
        F.floor(offset / span) if is_float else F.call_function("div", offset, span)
    )
    binned_df = values_df.select(
        F.least(bin_index + 1, F.lit(bins)).cast("int").alias("bin")
    )
    all_bins_df = create_local_df(
        df.sparkSession, ([n + 1] for n in range(bins)), "bin int"
    )
    return _count_with_empty_groups(all_bins_df, binned_df).select(
        "bin",
        (low + span * (F.col("bin") - 1) / bins).alias("lower_edge"),
        (low + span * F.col("bin") / bins).alias("upper_edge"),
        "row_count",
    )


def _count_with_empty_groups(groups_df: DataFrame, df: DataFrame) -> DataFrame:
    """Count rows per group, using one placeholder row per group so that empty groups report 0."""
    return (
        df.union(groups_df)
        .groupBy(*groups_df.columns)
        .agg((F.count("*") - 1).alias("row_count"))
    )
