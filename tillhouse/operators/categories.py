"""Categorical columns: sorted value domains and one-hot encoding."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillhouse.functions.columns import column, nan_to_null, quote_identifier
from tillhouse.operators.ordering import with_row_number
from tillhouse.operators.shaping import unpivot_columns
from tillhouse.storage.files import HadoopPath
from tillhouse.storage.scratch import new_scratch_path

logger = logging.getLogger(__name__)

_DOMAIN_METADATA_KEY = "categories"


def build_category_domains(
    df: DataFrame, names: Sequence[str], condition: Column | None = None
) -> DataFrame:
    """Return the domains of string columns as a DataFrame, which supports any cardinality.

    There is one row per ``column_name`` and non-null ``value``, with a zero-based ``code`` in code
    point order and the row counts before and after filtering by ``condition`` (``rows_before``,
    ``rows_after``). Values that are filtered out keep their codes.
    """
    condition = F.lit(True) if condition is None else condition
    counts_df = (
        unpivot_columns(df, names, condition.alias("selected"))
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(
            F.count("*").alias("rows_before"),
            F.count_if("selected").alias("rows_after"),
        )
    )
    code = (F.col("position") - 1).cast("int").alias("code")
    numbered_df = with_row_number(counts_df, "column_name", ["value"])
    return numbered_df.select("column_name", "value", code, "rows_before", "rows_after")


def as_category(df: DataFrame, name: str) -> DataFrame:
    """Mark a column as categorical, so encoding it after a filter still uses its current domain.

    The domain is written to shared scratch storage, whatever its size. Values are unchanged.
    """
    domain_path = new_scratch_path(df.sparkSession, "domain")
    _get_distinct_values(df, name).write.parquet(domain_path)
    metadata = df.schema[name].metadata | {_DOMAIN_METADATA_KEY: domain_path}
    return df.select(
        *(
            column(c).alias(c, metadata=metadata) if c == name else column(c)
            for c in df.columns
        )
    )


def is_category(field: StructField) -> bool:
    """Return whether the column was marked as categorical by :func:`as_category`."""
    return _DOMAIN_METADATA_KEY in field.metadata


def get_category_values(df: DataFrame, name: str) -> list[str]:
    """Return a column's saved domain, or else its current distinct values, sorted and as strings.

    This collects to the driver and is intended for values that will become columns. Use
    :func:`build_category_domains` to keep them in Spark.
    """
    spark = df.sparkSession
    domain_path = df.schema[name].metadata.get(_DOMAIN_METADATA_KEY)
    if domain_path and not HadoopPath(spark, domain_path).exists():
        logger.warning(
            "the domain of %s has expired; its present values are used", name
        )
        domain_path = None
    domain_df = (
        spark.read.parquet(domain_path)
        if domain_path
        else _get_distinct_values(df, name)
    )
    return [
        value
        for (value,) in domain_df.orderBy("value").selectExpr("string(value)").collect()
    ]


def one_hot_encode(
    df: DataFrame, name: str, prefix: str, values: Sequence[str] | None = None
) -> DataFrame:
    """Add a boolean ``<prefix>_<value>`` column per category. Nulls are encoded as all false."""
    values = get_category_values(df, name) if values is None else values
    aliases = resolve_name_collisions(df, [f"{prefix}_{value}" for value in values])
    # SQL strings let thousands of columns be built in one JVM call instead of several per column.
    indicator_exprs = (
        f"string({quote_identifier(name)}) <=> string(X'{str(value).encode().hex()}') AS {quote_identifier(alias)}"
        for value, alias in zip(values, aliases)
    )
    return df.selectExpr("*", *indicator_exprs)


def one_hot_array(value: Column, values: Sequence[str]) -> Column:
    """Return the indicators of :func:`one_hot_encode` as a single array column."""
    categories = F.from_json(F.lit(json.dumps(list(values))), "array<string>")
    return F.transform(categories, lambda category: value.eqNullSafe(category))


def resolve_name_collisions(df: DataFrame, new_names: Sequence[str]) -> list[str]:
    """Return unique names for new columns of ``df``, appending ``_2``, ``_3``, etc. on collision.

    Names that differ only in case collide unless ``spark.sql.caseSensitive`` is enabled.
    """
    case_sensitive = (
        df.sparkSession.conf.get("spark.sql.caseSensitive").lower() == "true"
    )
    normalize = str if case_sensitive else str.casefold
    used_names = set(map(normalize, df.columns))
    unique_names = []
    for name in new_names:
        candidate, suffix = name, 1
        while normalize(candidate) in used_names:
            suffix += 1
            candidate = f"{name}_{suffix}"
        used_names.add(normalize(candidate))
        unique_names.append(candidate)
    return unique_names


def _get_distinct_values(df: DataFrame, name: str) -> DataFrame:
    return (
        df.select(nan_to_null(df, name).alias("value"))
        .filter("value IS NOT NULL")
        .distinct()
    )
