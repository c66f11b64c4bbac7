"""DataFrame reshaping: column renaming, schema alignment, unions, unpivoting and flattening."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType, NumericType, StructType

from tillhouse.errors import DataError
from tillhouse.functions.columns import column
from tillhouse.functions.parsing import lossless_cast

_NON_SNAKE_CASE_CHARS = "[^a-zA-Z0-9_]"
# Spark regex character class matching the characters that ``str.strip`` removes.
_WHITESPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def snake_case(name: str) -> str:
    """Convert a name to snake case, e.g. ``Unit Price ($)`` to ``unit_price``.

    Consecutive underscores are not collapsed and camel case is not split.
    """
    return re.sub(_NON_SNAKE_CASE_CHARS, "_", name).lower().strip("_")


NAMING_CONVENTIONS = {
    "snake_case": snake_case,
    "lower": lambda name: name.lower().strip(),
    "upper": lambda name: name.upper().strip(),
}


def standardize_name(name: Column, convention: str = "snake_case") -> Column:
    """Apply a naming convention to names stored as column values, such as file headers."""
    if convention == "snake_case":
        name = F.btrim(F.regexp_replace(name, _NON_SNAKE_CASE_CHARS, "_"), F.lit("_"))
        return F.lower(name)
    convert_case = {"lower": F.lower, "upper": F.upper}[convention]
    trimmed = F.regexp_replace(name, rf"\A{_WHITESPACE}+|{_WHITESPACE}+\z", "")
    # Under the default collation, non-ASCII case conversion depends on the machine's locale.
    return F.collate(convert_case(F.collate(trimmed, "UNICODE")), "UTF8_BINARY")


def standardize_columns(df: DataFrame, convention: str = "snake_case") -> DataFrame:
    """Rename all columns using a naming convention. Raises on empty or duplicate names."""
    if convention not in NAMING_CONVENTIONS:
        raise ValueError(f"unknown naming convention {convention!r}")
    new_names = [NAMING_CONVENTIONS[convention](name) for name in df.columns]
    name_counts = Counter(new_names)
    invalid_cols = [
        old
        for old, new in zip(df.columns, new_names)
        if not new or name_counts[new] > 1
    ]
    if invalid_cols:
        raise DataError(f"columns {invalid_cols} would get empty or clashing names")
    return df.toDF(*new_names)


def select_and_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select the columns in ``column_mapping``, in order, and rename them to the mapped names."""
    return df.select(*(column(old).alias(new) for old, new in column_mapping.items()))


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, adding missing columns as nulls and raising on extra columns.

    A value that cannot be cast losslessly fails the action that reads it.
    """
    if df.schema.simpleString() == schema.simpleString():
        return df
    extra_cols = [name for name in df.columns if name not in schema.names]
    if extra_cols:
        raise DataError(f"the table has no columns {extra_cols}")

    def align_column(name: str, target_type: DataType) -> Column:
        if name not in df.columns:
            return F.lit(None).cast(target_type)
        value = column(name)
        source_type = df.schema[name].dataType
        if source_type.simpleString() == target_type.simpleString():
            return value
        message = F.lit(
            f"column {name} is {target_type.simpleString()} and cannot hold "
        )
        cast_error = F.when(
            value.isNotNull(), F.raise_error(F.concat(message, value.cast("string")))
        )
        return F.coalesce(lossless_cast(value, source_type, target_type), cast_error)

    return df.select(
        *(
            align_column(field.name, field.dataType).alias(field.name)
            for field in schema.toNullable()
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_schema_merge(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with different schemas.

    Missing columns are filled with nulls. Columns with conflicting types are cast to string, unless
    all of the types are numeric.
    """
    types_by_col: dict[str, set[DataType]] = defaultdict(set)
    for field in (field for df in dfs for field in df.schema):
        if not isinstance(field.dataType, NullType):
            types_by_col[field.name].add(field.dataType)
    conflicting_cols = [
        name
        for name, data_types in types_by_col.items()
        if len({data_type.simpleString() for data_type in data_types}) > 1
        and not all(isinstance(data_type, NumericType) for data_type in data_types)
    ]

    def cast_conflicting_columns(df: DataFrame) -> DataFrame:
        col_names = (name for name in conflicting_cols if name in df.columns)
        return df.withColumns({name: column(name).cast("string") for name in col_names})

    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(cast_conflicting_columns, dfs),
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column that holds each one's key in ``dfs``."""
    return union_all(
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def rows_of_aggregates(df: DataFrame, rows: Iterable[Mapping[str, Any]]) -> DataFrame:
    """Build a multi-row report in a single pass over ``df``.

    Each entry in ``rows`` maps output column names to aggregate expressions or constants.
    """
    structs = (F.named_struct(*map(F.lit, chain(*row.items()))) for row in rows)
    return df.agg(F.array(*structs).alias("report")).select(F.inline("report"))


def unpivot_columns(
    df: DataFrame, col_names: Sequence[str], *id_cols: Column | str
) -> DataFrame:
    """Unpivot ``col_names`` into ``column_name`` and string ``value`` rows, keeping ``id_cols``."""
    structs = (
        F.struct(
            F.lit(name).alias("column_name"), column(name).cast("string").alias("value")
        )
        for name in col_names
    )
    return df.select(F.inline(F.array(*structs)), *id_cols)


def flatten_structs(df: DataFrame) -> DataFrame:
    """Flatten nested structs into columns with dot-separated names. Arrays are left unchanged."""

    def iter_leaves(value: Column, path: str, data_type: DataType) -> Iterable[Column]:
        if not isinstance(data_type, StructType):
            yield value.alias(path)
            return
        for field in data_type:
            yield from iter_leaves(
                value.getField(field.name), f"{path}.{field.name}", field.dataType
            )

    return df.select(
        *(
            leaf
            for field in df.schema
            for leaf in iter_leaves(column(field.name), field.name, field.dataType)
        )
    )


def with_expensive_column(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column that must be evaluated only once per row, such as a parsed document.

    Spark inlines a column's expression into every filter on it, but not across a generator.
    """
    return df.withColumn(name, F.explode(F.array(expression)))
