"""Test filters, features, aggregations, validation and the transform pipeline that runs them."""

import json
import logging
import math
from datetime import date

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import assert_same_tuples, pandas_to_tuples, rows, values
from tillhouse.errors import DataError
from tillhouse.operators import categories
from tillhouse.operators.aggregates import aggregate
from tillhouse.operators.features import add_features
from tillhouse.operators.filters import filter_rows
from tillhouse.operators.validation import find_disallowed_values, validate
from tillhouse.plans.transform import summarize_shapes, transform, transform_with_shapes


@pytest.mark.parametrize(
    ("condition", "kept"),
    [
        ({"min": 2}, [2, 3]),
        ({"min": 1, "max": 2}, [1, 2]),
        ({"values": [1, 3]}, [1, 3]),
        ({"values": [1, None]}, [1, 4, 5]),
        ({"values": []}, []),
        ({"not_values": [1]}, [2, 3, 4, 5]),
        ({"not_values": [1, None]}, [2, 3]),
        (2, [2]),
        (None, []),
    ],
)
def test_filters_treat_nan_as_null(frame, condition, kept):
    df = frame(
        "id int, x double", (1, 1.0), (2, 2.0), (3, 3.0), (4, None), (5, math.nan)
    )
    assert values(filter_rows(df, {"x": condition, "absent": 1}), "id") == kept


def test_filter_raises_on_unknown_condition_or_type_mismatch(frame):
    with pytest.raises(ValueError, match="minimum"):
        filter_rows(frame("x int"), {"x": {"minimum": 1}})
    with pytest.raises(DataError, match="text"):
        filter_rows(frame("x string"), {"x": {"min": 1}})


def test_features_apply_in_order_and_invalid_specs_are_skipped(frame, caplog):
    spec = {
        "twice": {"type": "derived", "expression": "2 * x"},
        "unparsed": {"type": "derived", "expression": "x +"},
        "unresolved": {"type": "derived", "expression": "x + cost"},
        "unknown": {"type": "polynomial"},
        "absent": {"type": "date_features", "column": "day"},
        "x": {"type": "derived", "expression": "twice + 1"},
    }
    with caplog.at_level(logging.WARNING):
        assert add_features(frame("x int", [3]), spec).first().asDict() == {
            "x": 7,
            "twice": 6,
        }
    assert caplog.text.count("is skipped") == 4


def test_date_features_index_weekdays_from_monday_and_reject_strings(frame):
    spec = {"on": {"type": "date_features", "column": "day"}}
    dates_df = frame("day date", [date(2024, 12, 30)], [date(2024, 12, 29)])
    assert rows(add_features(dates_df, spec).drop("day")) == [
        (2024, 12, 29, 6),
        (2024, 12, 30, 0),
    ]
    with pytest.raises(DataError):
        add_features(frame("day string"), spec)


def test_one_hot_suffixes_colliding_column_names_unless_case_sensitive(
    frame, configure
):
    df = frame("x string", ["card"], ["Card"], ["a.b"], [None])
    encoded_df = categories.one_hot_encode(df, "x", "pay")
    assert encoded_df.columns == ["x", "pay_Card", "pay_a.b", "pay_card_2"]
    assert rows(encoded_df)[:2] == [
        (None, False, False, False),
        ("Card", True, False, False),
    ]
    configure("spark.sql.caseSensitive", "true")
    assert categories.one_hot_encode(df, "x", "pay").columns[-1] == "pay_card"


def test_category_domain_is_preserved_after_filter(frame):
    spec = {
        "features": {"is": {"type": "categorical_encoding", "column": "size"}},
        "filters": {"size": 9},
        "type_mapping": {"size": "category"},
    }
    encoded_df = transform(frame("Size int", [10], [9]), spec)
    assert encoded_df.first().asDict() == {"size": 9, "is_9": True, "is_10": False}


def test_high_cardinality_domain_is_encoded_and_preserved_after_filter(
    spark, like_a_large_table
):
    df = spark.range(10_001).selectExpr("lpad(id, 6, '0') AS x")
    assert (
        categories.build_category_domains(df, ["x"]).where("code = int(value)").count()
        == df.count()
    )
    filtered_df = categories.as_category(df, "x").where("x = '000007'")
    domain = categories.get_category_values(filtered_df, "x")
    (flags,) = filtered_df.select(
        categories.one_hot_array(filtered_df.x, domain)
    ).first()
    assert flags == [n == 7 for n in range(10_001)]
    assert categories.one_hot_encode(filtered_df, "x", "is").columns[1:] == [
        f"is_{value}" for value in domain
    ]


AGGREGATIONS = "sum prod mean median min max count size nunique std var sem skew first last".split()
KEYS = st.sampled_from([None, "a", "b", "c"])
KEY_VALUE_ROWS = st.tuples(KEYS, st.sampled_from([None, -2.0, 0.5, 1.0, 7.0]))


@given(st.lists(KEY_VALUE_ROWS, min_size=4, max_size=25))
def test_aggregations_match_pandas(frame, records):
    pandas_df = pd.DataFrame(records, columns=["key", "x"]).astype({"x": float})
    expected = pandas_df.groupby("key")["x"].agg(AGGREGATIONS).reset_index()
    indexed_df = frame(
        "place int, key string, x double", *((n, *row) for n, row in enumerate(records))
    )
    result_df = aggregate(indexed_df, "key", {"x": AGGREGATIONS}, order_by="place")
    assert result_df.columns == [
        "key",
        *(f"x_{aggregation}" for aggregation in AGGREGATIONS),
    ]
    assert_same_tuples(rows(result_df), pandas_to_tuples(expected))


def test_boolean_aggregations_handle_all_null_groups(frame):
    df = frame("`k.1` int, flag boolean", (1, True), (1, False), (2, None))
    result_df = aggregate(df, ["k.1"], {"flag": ["sum", "any", "all"]})
    assert rows(result_df) == [(1, 1, True, False), (2, 0, False, True)]


@pytest.mark.parametrize("measure", ["mode", "first"])
def test_aggregate_raises_on_unknown_function_or_missing_order_by(frame, measure):
    with pytest.raises(ValueError, match=measure):
        aggregate(frame("k int, x int"), "k", {"x": measure})


def test_nulls_pass_range_rule_but_fail_allowed_values_rule(frame):
    df = frame("x int", [1], [5], [6], [None])
    rules = {
        "x": {"not_null": True, "range": (1, 5), "allowed_values": [1, 5, 6]},
        "absent": {"not_null": True},
    }
    assert rows(
        validate(df, rules), "rule", "passed", "failed_count", "failed_percentage"
    ) == [
        ("allowed_values", False, 1, 25.0),
        ("not_null", False, 1, 25.0),
        ("range", False, 1, 25.0),
    ]
    assert rows(find_disallowed_values(df, rules)) == [("x", None, 1)]


def test_validation_passes_on_empty_input(frame):
    empty_df = frame("x int")
    assert rows(validate(empty_df, {"x": {"not_null": True}})) == [
        ("x", "not_null", True, 0, None)
    ]
    assert rows(validate(empty_df, {"x": {"not_null": False}})) == []
    assert rows(find_disallowed_values(empty_df, {})) == []


@pytest.fixture
def staff(frame):
    # Synthetic employee records.
    return frame(
        "Name string, Age bigint, `Join Date` string",
        ("Ines", 31, "2021-04-01"),
        ("Ines", 31, "2021-04-01"),
        ("Tomo", 17, "2023-09-15"),
        (None, 52, "2015-02-02"),
    )


def test_transform_cleans_rows_and_standardizes_column_names_by_default(staff):
    assert transform(staff).columns == ["name", "age", "join_date"]
    assert transform(staff).count() == 2
    with pytest.raises(ValueError, match="filter"):
        transform(staff, {"filter": {}})


def test_shape_summary_sums_row_counts_across_steps(staff):
    _, shapes = transform_with_shapes(staff, {"filters": {"age": {"min": 18}}})
    assert summarize_shapes(shapes) == {
        "steps": 3,
        "first_shape": (4, 3),
        "last_shape": (1, 3),
        "rows_in": 8,
        "rows_out": 5,
    }


@pytest.mark.parametrize(
    ("amounts", "types", "expected"),
    [
        (
            [1.5, 1.5, 2.5, -1.0, None],
            {"id": "int64"},
            [(4, 3), (4, 3), (4, 3), (2, 4)],
        ),
        (
            [1.5, 1.5, 2.5, -1.0, None],
            {"amount": "int32"},
            [(4, 3), (4, 3), (4, 3), (2, 3)],
        ),
        ([None, math.nan], {}, [(1, 0), (1, 0), (1, 0), (0, 0)]),
        ([], {}, [(0, 0)] * 4),
    ],
)
def test_row_counts_and_control_totals_before_and_after_filter(
    frame, amounts, types, expected
):
    df = frame("id int, amount double", *((1, amount) for amount in amounts))
    spec = {
        "cleaning": {"handle_missing": "keep"},
        "type_mapping": types,
        "filters": {"amount": {"min": 0}},
    }
    _, shapes = transform_with_shapes(df, spec, control_total="amount")
    assert [(shape.output_rows, shape.output_total) for shape in shapes] == expected


@pytest.mark.parametrize("control_total", [None, "amount"])
@pytest.mark.parametrize(
    ("amounts", "counts", "kept", "unfit"),
    [
        # The malformed amounts are synthetic.
        (
            ["1", "1", "01", "-2", "1.5", "1.5", "", None],
            [6, 6, 4, 2],
            [1, 1],
            ["", "1.5"],
        ),
        (["x"], [1, 1, 0, 0], [], ["x"]),
        ([], [0, 0, 0, 0], [], []),
    ],
)
def test_cleaned_rows_are_cast_or_rejected_with_raw_values(
    frame, control_total, amounts, counts, kept, unfit
):
    df = frame("record int, amount string", *((7, text) for text in amounts))
    rejected_dfs = []
    spec = {
        "cleaning": {"handle_missing": "keep"},
        "type_mapping": {"amount": "int32"},
        "reject_unfit": True,
        "filters": {"amount": {"min": 0}},
    }
    result_df, shapes = transform_with_shapes(
        df, spec, control_total=control_total, keep_rejects=rejected_dfs.append
    )
    assert [shape.output_rows for shape in shapes] == counts
    assert rows(result_df) == [(7, amount) for amount in kept]
    assert [
        (json.loads(record), reasons) for record, reasons in rows(*rejected_dfs)
    ] == [({"record": 7, "amount": text}, ["amount:invalid"]) for text in unfit]
