"""Remove duplicate rows, sparse columns and rows with missing values."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import DataError
from tillhouse.functions.columns import (
    LINEAGE_COLUMNS,
    all_not_null,
    column,
    columns,
    is_floating,
    nan_to_null,
    quote_identifier,
    row_hash,
)
from tillhouse.operators.filling import impute_nulls
from tillhouse.operators.shaping import rows_of_aggregates, snake_case
from tillhouse.operators.sketches import prepare_sketch_input
from tillhouse.storage.scratch import Stager, stage

logger = logging.getLogger(__name__)

DEFAULT_MISSING_THRESHOLD = 0.5

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%. 90% of the estimate is
# twelve standard errors below it, so it is treated as a lower bound on the distinct count.
_SKETCH_BITS = 14
_DISTINCT_LOWER_BOUND_RATIO = 0.9


class TableStatistics(NamedTuple):
    """A table's row count, approximate distinct row count and non-null count per column."""

    rows: int
    distinct: int
    filled: list[int]


def statistics_of(df: DataFrame) -> TableStatistics:
    """Compute table statistics in a single scan without a shuffle. NaN is treated as null."""
    df = nan_as_null(df)
    flags = (
        F.expr(f"{quote_identifier(name)} IS NOT NULL AS has_{i}")
        for i, name in enumerate(df.columns)
    )
    projected_df = prepare_sketch_input(df, row_hash(df.columns).alias("hash"), *flags)
    approx_distinct = F.hll_sketch_estimate(F.hll_sketch_agg("hash", _SKETCH_BITS))
    count_exprs = map(F.count_if, projected_df.columns[1:])
    row_count, distinct_count, *non_null_counts = projected_df.agg(
        F.count("*"), approx_distinct, *count_exprs
    ).first()
    return TableStatistics(row_count, distinct_count, non_null_counts)


def clean(
    df: DataFrame,
    remove_duplicates: bool = True,
    handle_missing: str = "drop",
    missing_threshold: float = DEFAULT_MISSING_THRESHOLD,
    required: Collection[str] = (),
    compared: Sequence[str] | None = None,
    statistics: TableStatistics | None = None,
    stager: Stager = stage,
) -> DataFrame:
    """Deduplicate rows, then handle missing values. NaN is treated as null.

    ``handle_missing`` is one of:

    - ``drop``: drop columns whose null ratio exceeds ``missing_threshold``, then drop rows that
      still contain a null. Raises ``DataError`` if a dropped column is listed in ``required``
      under its original or snake_case name.
    - ``fill``: impute numeric columns with the median and string columns with the mode.
    - ``keep``: leave nulls unchanged.

    If ``compared`` is given, deduplicate on those columns and keep the row that sorts first.
    Pass precomputed ``statistics`` for ``df`` to avoid a scan.
    """
    if handle_missing not in ("drop", "fill", "keep"):
        raise ValueError(
            f"handle_missing must be drop, fill or keep, not {handle_missing!r}"
        )
    df = nan_as_null(df)
    if remove_duplicates and compared:
        min_row = F.min(F.struct(*columns(df.columns))).alias("_row")
        df = stager(df.groupBy(*columns(compared)).agg(min_row).select("_row.*"))
        remove_duplicates = False
    deduped_df = df.distinct() if remove_duplicates else df
    if handle_missing == "keep":
        return deduped_df
    if handle_missing == "fill":
        return impute_nulls(stager(deduped_df))

    sparse_cols = find_sparse_columns(
        df, missing_threshold, remove_duplicates, statistics
    )
    sparse_required_cols = [
        name for name in sparse_cols if name in required or snake_case(name) in required
    ]
    if sparse_required_cols:
        raise DataError(
            f"needed columns {sparse_required_cols} are more than {missing_threshold:.0%} null"
        )
    if sparse_cols:
        logger.warning("dropped sparse columns %s", sparse_cols)
    retained_cols = [name for name in df.columns if name not in sparse_cols]
    return deduped_df.select(*columns(retained_cols)).filter(
        all_not_null(retained_cols)
    )


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    float_cols = (name for name in df.columns if is_floating(df, name))
    return df.withColumns({name: nan_to_null(df, name) for name in float_cols})


def find_sparse_columns(
    df: DataFrame,
    threshold: float,
    distinct_rows: bool = True,
    statistics: TableStatistics | None = None,
) -> list[str]:
    """Return the columns whose null ratio, by default over distinct rows, exceeds ``threshold``."""
    if distinct_rows:
        inferred_cols = _infer_sparse_columns_from_stats(
            df.columns, statistics or statistics_of(df), threshold
        )
        if inferred_cols is not None:
            return inferred_cols
        df = df.distinct()
    row_count, *non_null_counts = df.agg(
        F.count("*"), *map(F.count, columns(df.columns))
    ).first()
    null_ratios = (
        (row_count - count) / row_count if row_count else 0.0
        for count in non_null_counts
    )
    return [name for name, ratio in zip(df.columns, null_ratios) if ratio > threshold]


def _infer_sparse_columns_from_stats(
    names: list[str], stats: TableStatistics, threshold: float
) -> list[str] | None:
    """Infer which columns are sparse after deduplication, or return None if inconclusive.

    Deduplication can only reduce a column's null and non-null counts. Comparing those counts with a
    lower bound on the distinct row count classifies every column that is not close to the
    threshold, which avoids a shuffle just to determine the output schema.
    """
    row_count = stats.rows
    min_distinct = _DISTINCT_LOWER_BOUND_RATIO * stats.distinct
    sparse_cols = []
    for name, non_null_count in zip(names, stats.filled):
        if non_null_count < (1 - threshold) * min_distinct:
            sparse_cols.append(name)
        elif threshold < 1 and row_count - non_null_count > threshold * min_distinct:
            return None
    return sparse_cols


def build_cleaning_report(df: DataFrame, retained_cols: Sequence[str]) -> DataFrame:
    """Report per-column null counts and the rows with no nulls in ``retained_cols``, after deduplication."""
    distinct_rows = F.count("*")
    complete_rows = F.count_if(all_not_null(retained_cols))
    column_metrics = (
        {
            "column_name": name,
            "distinct_rows": distinct_rows,
            "null_count": F.count_if(F.isnull(column(name))),
            "kept": name in retained_cols,
            "rows_left": complete_rows,
        }
        for name in df.columns
    )
    return rows_of_aggregates(nan_as_null(df).distinct(), column_metrics)


def deduplicate_across_files(df: DataFrame) -> DataFrame:
    """Deduplicate rows across source files, keeping the lineage of the earliest occurrence.

    ``copies`` is the number of occurrences and ``file_count`` the number of files containing them.
    """
    data_cols = columns(name for name in df.columns if name not in LINEAGE_COLUMNS)
    per_file_df = df.groupBy(*data_cols, "source_file").agg(
        F.min("extraction_timestamp").alias("extraction_timestamp"),
        F.count("*").alias("copies"),
    )
    earliest = F.min(F.struct("extraction_timestamp", "source_file"))
    return per_file_df.groupBy(*data_cols).agg(
        *(earliest[name].alias(name) for name in LINEAGE_COLUMNS),
        F.sum("copies").alias("copies"),
        F.count("source_file").alias("file_count"),
    )
