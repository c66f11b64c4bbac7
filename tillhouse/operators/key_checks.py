"""Pre-load checks for unique key and foreign key violations.

Rows are aggregated by key before any join, so a hot key contributes only one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import LINEAGE_COLUMNS, column
from tillhouse.functions.measures import money_or_zero


def find_key_conflicts(
    stored_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Return the non-null values of ``key`` that occur more than once across both tables.

    ``batch_versions`` counts the distinct batch rows per key, ignoring lineage columns. A single
    version means the record was just resent; multiple versions need manual resolution.
    """
    key_value = column(key).alias("key_value")
    data_cols = (
        column(name) for name in batch_df.columns if name not in LINEAGE_COLUMNS
    )
    versions_df = batch_df.groupBy(*data_cols).agg(F.count("*").alias("batch_rows"))
    occurrences_df = versions_df.select(key_value, "batch_rows").unionByName(
        stored_df.select(key_value, F.lit(0).alias("batch_rows"))
    )
    return (
        occurrences_df.filter("key_value IS NOT NULL")
        .groupBy("key_value")
        .agg(
            F.count_if(F.col("batch_rows") == 0).alias("stored_rows"),
            F.sum("batch_rows").alias("batch_rows"),
            F.count_if(F.col("batch_rows") > 0).alias("batch_versions"),
        )
        .filter("stored_rows + batch_rows > 1")
        .withColumn("key_value", F.col("key_value").cast("string"))
    )


def find_orphan_keys(
    child: DataFrame,
    parent: DataFrame,
    pending_parent: DataFrame,
    key: str,
    amount_col: str,
) -> DataFrame:
    """Return non-null ``child`` keys missing from ``parent``, with row count and total amount.

    ``in_feed`` is true if the key is in ``pending_parent``, in which case loading that feed first
    would resolve the violation.
    """
    key_value = column(key).alias("missing_value")
    child_keys_df = (
        child.filter(column(key).isNotNull())
        .groupBy(key_value)
        .agg(
            F.count("*").alias("row_count"),
            money_or_zero(F.sum(column(amount_col))).alias("amount"),
        )
    )
    pending_keys_df = (
        pending_parent.select(key_value).distinct().withColumn("in_feed", F.lit(True))
    )
    return (
        child_keys_df.join(parent.select(key_value), "missing_value", "left_anti")
        .join(pending_keys_df, "missing_value", "left")
        .withColumn("missing_value", F.col("missing_value").cast("string"))
        .withColumn("in_feed", F.col("in_feed").isNotNull())
    )
