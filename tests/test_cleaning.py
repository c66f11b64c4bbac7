"""Tests for cleaning, imputation, column renaming and casting, partly checked against pandas."""

import logging
import math
from datetime import datetime
from decimal import Decimal

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import assert_same_tuples, pandas_to_tuples, rows, values
from tillhouse.errors import DataError
from tillhouse.operators.casting import convert_types
from tillhouse.operators.cleaning import clean, find_sparse_columns
from tillhouse.operators.shaping import (
    align_to_schema,
    union_with_schema_merge,
    standardize_columns,
)
from tillhouse.session import to_struct_type

NUMBERS = st.sampled_from([None, math.nan, -1.0, 0.0, 1.0, 2.5])
WORDS = st.sampled_from([None, None, "a", "B", ""])
TABLES = st.lists(st.tuples(NUMBERS, WORDS, st.integers(0, 3)), min_size=1, max_size=30)
SCHEMA = "`a number` double, `a.word` string, n bigint"


def drop_duplicates_in_pandas(records):
    pdf = pd.DataFrame(records, columns=["a number", "a.word", "n"])
    return pdf.astype({"a number": float}).drop_duplicates()


@given(TABLES, st.sampled_from([0.0, 0.25, 0.5, 1.0]))
def test_drop_missing_matches_pandas(frame, records, threshold):
    expected = drop_duplicates_in_pandas(records)
    expected = expected.loc[:, expected.isna().mean() <= threshold].dropna()
    cleaned_df = clean(frame(SCHEMA, *records), missing_threshold=threshold)
    assert cleaned_df.columns == list(expected.columns)
    assert_same_tuples(rows(cleaned_df), pandas_to_tuples(expected))


@given(TABLES)
def test_fill_missing_matches_pandas(frame, records):
    expected = drop_duplicates_in_pandas(records)
    fill_values = {"a number": expected["a number"].dropna().median()}
    fill_values |= {"a.word": word for word in expected["a.word"].mode()[:1]}
    filled_df = clean(frame(SCHEMA, *records), handle_missing="fill")
    assert_same_tuples(rows(filled_df), pandas_to_tuples(expected.fillna(fill_values)))


def test_column_at_null_threshold_is_not_sparse(frame):
    half_null_df = frame("id int, x int", (1, None), (2, 5))
    assert find_sparse_columns(half_null_df, 0.5) == []
    assert find_sparse_columns(
        half_null_df.union(frame("id int, x int", (3, None))), 0.5
    ) == ["x"]


@pytest.mark.parametrize(
    ("copied", "others", "sparse"), [("NULL", "1", []), ("1", "NULL", ["x"])]
)
def test_sparse_column_detection_ignores_duplicate_rows(spark, copied, others, sparse):
    value_expr = f"if(id < 999, {others}, {copied}) AS x"
    df = spark.range(100_000).selectExpr("least(id, 999) AS id", value_expr)
    assert find_sparse_columns(df, 0.5) == sparse
    assert find_sparse_columns(df, 0.5, distinct_rows=False) != sparse


def test_null_threshold_is_exact_on_large_table(spark):
    for null_count, expected in ((100_000, []), (100_001, ["x"])):
        df = spark.range(200_000).selectExpr(
            "id", f"if(id < {null_count}, NULL, 1) AS x"
        )
        assert find_sparse_columns(df, 0.5) == expected


def test_empty_table_keeps_its_columns(frame):
    assert clean(frame("a int, b string")).columns == ["a", "b"]


def test_dropping_required_column_raises(frame):
    with pytest.raises(DataError, match="Home Town"):
        clean(frame("id int, `Home Town` string", (1, None)), required=["home_town"])


def test_nulls_and_duplicates_can_be_kept(frame):
    df = frame("a int", [None], [None])
    assert clean(df, remove_duplicates=False, handle_missing="keep").count() == 2
    with pytest.raises(ValueError, match="handle_missing"):
        clean(df, handle_missing="ignore")


def test_integer_column_is_filled_with_fractional_median(frame):
    df = frame(
        "id int, n int, flag boolean", (1, 1, True), (2, 2, True), (3, None, None)
    )
    filled_df = clean(df, handle_missing="fill")
    assert rows(filled_df)[-1] == (3, Decimal("1.5"), None)
    assert dict(filled_df.dtypes)["id"] == "int"


@pytest.mark.parametrize(
    ("convention", "expected"),
    [
        ("snake_case", ["join_date", "unit__price", "userid"]),
        ("lower", ["join date", "unit  price ($)", "userid"]),
        ("upper", ["JOIN DATE", "UNIT  PRICE ($)", "USERID"]),
    ],
)
def test_naming_conventions(frame, convention, expected):
    df = frame("` Join Date` int, `Unit  Price ($)` int, userID int")
    assert standardize_columns(df, convention).columns == expected


@pytest.mark.parametrize("schema", ["`a b` int, `a-b` int", "`#` int"])
def test_empty_or_colliding_column_names_raise(frame, schema):
    with pytest.raises(DataError):
        standardize_columns(frame(schema))


def test_union_fills_missing_columns_and_casts_type_conflicts_to_string(frame):
    left_df = frame("a int, b int", (1, 2))
    right_df = frame("c int, b string, a double", (3, "x", 0.5))
    assert rows(union_with_schema_merge([left_df, right_df])) == [
        (0.5, "x", 3),
        (1.0, "2", None),
    ]


def test_align_to_schema_rejects_extra_columns(frame):
    with pytest.raises(DataError, match="extra"):
        align_to_schema(frame("a int, extra int"), to_struct_type("a int"))


def test_invalid_value_leaves_column_unconverted_and_warns(frame, caplog):
    df = frame("good string, bad string", ("1", "1"), (None, "1.0"))
    with caplog.at_level(logging.WARNING):
        converted_df = convert_types(
            df, {"good": "int64", "bad": "Int64", "absent": "int"}
        )
    assert rows(converted_df) == [(None, "1.0"), (1, "1")]
    assert "column bad" in caplog.text
    assert values(convert_types(df, {"bad": "int"}, on_error="null"), "bad") == [
        None,
        1,
    ]
    with pytest.raises(DataError):
        convert_types(df, {"bad": "int"}, on_error="raise")


def test_integer_cast_truncates_toward_zero(frame):
    df = frame("x double", [-1.9], [127.9], [math.nan])
    assert values(convert_types(df, {"x": "int8"}), "x") == [None, -1, 127]


@pytest.mark.parametrize(
    ("text", "target", "expected"),
    [
        ("2024-03-10", "datetime", datetime(2024, 3, 10)),
        ("2024-03-10 02:30:00.25", "datetime", datetime(2024, 3, 10, 2, 30, 0, 250000)),
        ("2024-03-10T02:30", "datetime", datetime(2024, 3, 10, 2, 30)),
        (
            "10/03/2024",
            {"type": "datetime", "format": "dd/MM/yyyy"},
            datetime(2024, 3, 10),
        ),
        ("10/03/2024", "datetime", "10/03/2024"),
        ("2024-03-10 02:30 or so", "datetime", "2024-03-10 02:30 or so"),
        ("False", "bool", False),
    ],
)
def test_strings_are_parsed_by_format(frame, text, target, expected):
    assert values(convert_types(frame("x string", [text]), {"x": target}), "x") == [
        expected
    ]


def test_column_with_mixed_date_formats_remains_string(frame):
    df = frame("x string", ["2024-03-10"], ["2024-03-10 02:30"])
    assert convert_types(df, {"x": "datetime"}).dtypes == [("x", "string")]
