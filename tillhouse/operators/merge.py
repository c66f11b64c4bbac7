"""Upsert changed rows into a table by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import DataError
from tillhouse.functions.columns import all_not_null, column, columns, quote_identifier
from tillhouse.operators.shaping import align_to_schema

ACTION_COLUMN = "merge_action"
INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def merge(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    update_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert ``source`` into ``target`` and record each row's ``merge_action``.

    Matched rows are ``updated``: their ``update_columns`` (by default all source columns) are
    overwritten, even with nulls. Unmatched source rows are ``inserted``; null keys never match.
    Unmatched target rows are ``kept``. Duplicate keys in the source raise ``DataError``, because
    the result would depend on row order.
    """
    cols_to_update = list(update_columns or source.columns)
    missing_cols = [
        name for name in [*key, *cols_to_update] if name not in source.columns
    ]
    if missing_cols:
        raise ValueError(f"the source has no columns {missing_cols}")
    source = align_to_schema(source, target.schema)
    has_null_keys = validate_merge_keys(source, key)

    old_df = target.withColumn("_present", F.lit(True)).alias("old")
    new_df = (
        source.filter(all_not_null(key))
        .withColumn("_present", F.lit(True))
        .alias("new")
    )
    is_source_only = F.col("old._present").isNull()
    is_target_only = F.col("new._present").isNull()

    def merge_column(name: str) -> Column:
        if name in key:
            return column(name)
        use_source = ~is_target_only if name in cols_to_update else is_source_only
        old_value = F.col(f"old.{quote_identifier(name)}")
        new_value = F.col(f"new.{quote_identifier(name)}")
        return F.when(use_source, new_value).otherwise(old_value).alias(name)

    action = (
        F.when(is_source_only, INSERTED)
        .when(is_target_only, KEPT)
        .otherwise(UPDATED)
        .alias(ACTION_COLUMN)
    )
    merged_df = old_df.join(new_df, list(key), "full").select(
        *map(merge_column, target.columns), action
    )
    if not has_null_keys:
        return merged_df
    # Null-key rows bypass the join, where they would all be shuffled to the same task.
    return merged_df.unionByName(
        source.filter(~all_not_null(key)).withColumn(ACTION_COLUMN, F.lit(INSERTED))
    )


def validate_merge_keys(source: DataFrame, key: Sequence[str]) -> bool:
    """Raise if ``key`` is empty or has duplicate values, and return whether any key is null."""
    if not key:
        raise ValueError("a merge needs at least one key column")
    key_counts_df = source.groupBy(*columns(key)).agg(F.count("*").alias("_rows"))
    key_not_null = all_not_null(key)
    duplicate_key_count, null_key_count = key_counts_df.agg(
        F.count_if(key_not_null & (F.col("_rows") > 1)), F.count_if(~key_not_null)
    ).first()
    if duplicate_key_count:
        raise DataError(
            f"the source repeats {duplicate_key_count} values of the key {list(key)}"
        )
    return null_key_count > 0
