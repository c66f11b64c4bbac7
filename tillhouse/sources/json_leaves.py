"""Flatten JSON objects with an unknown schema into dotted paths.

Flattening runs in Python, one object at a time, because the nesting depth is unknown and Spark's
parsed representation loses key order and the original number formatting.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.functions.json_unlimited import (
    JsonNumber,
    to_compact_json,
    encodable,
    loads,
)
from tillhouse.operators.categories import get_category_values, resolve_name_collisions

_LEAF_FIELDS = ("path", "kind", "value")


def leaves(df: DataFrame, key_col: str, json_col: str) -> DataFrame:
    """Flatten ``json_col`` into one row per leaf: ``key_col``, ``path``, ``kind`` and ``value``.

    A leaf is any non-object value, so arrays are not exploded. ``value`` is the unquoted text for
    strings, null for JSON nulls and compact JSON otherwise. For duplicate paths, the last leaf wins.
    """
    leaf_ddl = ", ".join(f"{name} string" for name in _LEAF_FIELDS)
    flatten_udf = F.arrow_udf(_flatten_json_batch, f"array<struct<{leaf_ddl}>>")
    return df.select(key_col, F.inline(flatten_udf(json_col)))


def pivot_leaves(leaves_df: DataFrame, key_col: str) -> DataFrame:
    """Pivot the output of :func:`leaves` to one row per key, with a string column per path."""
    paths = get_category_values(leaves_df, "path")
    values_by_path = F.to_variant_object(
        F.map_from_entries(F.collect_list(F.struct("path", "value")))
    )
    # A single expression, excluded from codegen, populates any number of columns.
    row_schema = StructType([StructField(path, StringType()) for path in paths])
    grouped_df = leaves_df.groupBy(key_col).agg(
        F.array(values_by_path).alias("_leaves")
    )
    wide_df = grouped_df.select(
        key_col, F.inline(F.transform("_leaves", lambda x: x.cast(row_schema)))
    )
    return wide_df.toDF(
        key_col, *resolve_name_collisions(leaves_df.select(key_col), paths)
    )


def _flatten_json_batch(texts: pa.Array) -> pa.Array:
    def flatten(text: str) -> list[tuple[str, str, str | None]]:
        return [
            (path, *_serialize_leaf(leaf))
            for path, leaf in dict(_iter_leaves(loads(text))).items()
        ]

    leaf_type = pa.struct([(name, pa.string()) for name in _LEAF_FIELDS])
    return pa.array(map(flatten, texts.to_pylist()), pa.list_(leaf_type))


def _iter_leaves(obj: dict[str, Any]) -> Iterator[tuple[str, Any]]:
    stack = list(reversed(obj.items()))
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += (
                (f"{path}.{name}", child) for name, child in reversed(value.items())
            )
        else:
            yield encodable(path), value


def _serialize_leaf(leaf: Any) -> tuple[str, str | None]:
    if leaf is None:
        return "null", None
    json_type = {str: "string", JsonNumber: "number", bool: "boolean", list: "list"}[
        type(leaf)
    ]
    return json_type, (
        encodable(leaf) if json_type == "string" else to_compact_json(leaf)
    )
