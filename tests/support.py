"""Shared test helpers."""

from __future__ import annotations

import math
import os
from pathlib import Path
from typing import Any

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def get_dataset_dir(name: str) -> str:
    """Return the directory of the named test dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    collected = [
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    ]
    return sorted(collected, key=_sort_key)


def values(df: DataFrame, column: str) -> list:
    """Collect the values of one column, sorted with nulls first."""
    return [value for (value,) in rows(df, column)]


def pandas_to_tuples(pdf: pd.DataFrame) -> list[tuple]:
    """Convert a pandas DataFrame to row tuples, replacing missing values with None."""
    return [
        tuple(None if pd.isna(v) else v for v in row)
        for row in pdf.itertuples(index=False)
    ]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    actual_schema, expected_schema = (
        from_arrow_schema(table.schema, True) for table in (actual, expected)
    )
    assert actual_schema.simpleString() == expected_schema.simpleString()
    assert_same_tuples(_arrow_to_tuples(actual), _arrow_to_tuples(expected))


def assert_same_tuples(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that both lists have the same rows in any order, comparing floats with a tolerance."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(
            expected_row
        ), f"found {actual_row}, expected {expected_row}"
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(value: Any) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, dict):
        value = list(value.values())
    return (
        1,
        (
            [_sort_key(item) for item in value]
            if isinstance(value, list | tuple)
            else value
        ),
    )


def _values_match(found: Any, wanted: Any) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
