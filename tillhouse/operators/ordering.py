"""Top-N selection and distributed row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.storage.scratch import Stager, stage


def top_n_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    n: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, numbered from 1. Each task keeps only ``n``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))


def with_row_number(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    output_col: str = "position",
    stager: Stager = stage,
) -> DataFrame:
    """Number the rows of each non-null group from 1 by ``order_by``, which must have no ties.

    A window function would sort each whole group in a single task. Instead, rows are numbered
    within each partition of a distributed sort, and only the partition sizes go through a window.
    """
    id_cols = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = stager(df.orderBy(group_col, *order_by).withColumns(id_cols))
    partition_stats_df = sorted_df.groupBy(group_col, "_slice").agg(
        F.count("*").alias("_size"), F.max("_serial").alias("_last")
    )
    running_count = F.sum("_size").over(Window.partitionBy(group_col).orderBy("_slice"))
    offsets_df = partition_stats_df.select(
        group_col, "_slice", (running_count - F.col("_last")).alias("_shift")
    )
    return (
        sorted_df.join(offsets_df, [group_col, "_slice"])
        .withColumn(output_col, F.col("_serial") + F.col("_shift"))
        .drop("_slice", "_serial", "_shift")
    )
