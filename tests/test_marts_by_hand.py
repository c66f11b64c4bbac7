"""Test the marts and log summaries against hand-computed results on small synthetic inputs."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import rows
from tillhouse.plans import audit, marts
from tillhouse.plans.layout import DAILY_MART, PRODUCT_MART, TABLES, USER_MART
from tillhouse.plans.run_log import LOAD_SCHEMA, STEP_SCHEMA

MONDAY, TUESDAY, FRIDAY, TODAY = (date(2024, 7, day) for day in (1, 2, 5, 31))


@pytest.fixture
def products(frame):
    schema = "product_id string, name string, category string, brand string, price decimal(12,2)"
    return frame(
        schema,
        ("kettle", "Kettle", "Kitchen", "Acme", Decimal(20)),
        ("spade", "Spade", "Garden", None, None),
        ("bag", "Bag", None, None, Decimal("0.10")),
        ("unsold", "Hat", "Clothes", None, Decimal(5)),
    )


@pytest.fixture
def sales(frame):
    records = [
        (1, "kettle", "0.01", MONDAY, "Tarn"),
        (1, "spade", "0.00", MONDAY, "Alde"),
        (2, "bag", "-0.01", TUESDAY, None),
        (2, "bag", "-0.01", TUESDAY, None),
        (2, "kettle", "0.00", TUESDAY, "Alde"),
        (2, "unknown", "0.00", TUESDAY, "Tarn"),
        (3, "unknown", "7.00", FRIDAY, None),
        (9, "unknown", "2.00", FRIDAY, "Tarn"),
    ]
    schema = (
        "sale_id int, user_id bigint, product_id string, total_amount decimal(12,2), "
        "sale_date date, store_location string"
    )
    return frame(
        schema,
        *((n, u, p, Decimal(a), d, s) for n, (u, p, a, d, s) in enumerate(records)),
    )


def assert_declared_types(mart_df, table_name):
    assert mart_df.dtypes == [
        (field.name, field.data_type) for field in TABLES[table_name].fields[:-1]
    ]


def test_user_mart_aggregates_sales_by_user(frame, products, sales):
    users_df = frame(
        "user_id bigint, name string, age int, location string, registration_date date, "
        "last_active date",
        (1, "Tie", 24, "Tarn", MONDAY, MONDAY),
        (2, "Null wins", 25, None, MONDAY, date(2024, 6, 30)),
        (3, "Unknown product", None, None, MONDAY, None),
        (4, "No sales", 54, None, None, TODAY),
    )
    mart_df = marts.build_user_mart(users_df, products, sales, TODAY)
    assert_declared_types(mart_df, USER_MART)
    cent = Decimal("0.01")
    assert rows(mart_df.drop("name", "location")) == [
        (1, "18-24", 2, cent, cent, "Garden", 30, MONDAY, MONDAY, True),
        (2, "25-34", 4, -2 * cent, -cent, None, 30, TUESDAY, TUESDAY, False),
        (3, "55+", 1, 7, 7, None, None, FRIDAY, FRIDAY, False),
        (4, "45-54", 0, 0, 0, None, None, None, None, True),
    ]


def test_product_mart_aggregates_sales_by_product(products, sales):
    mart_df = marts.build_product_mart(products, sales)
    assert_declared_types(mart_df, PRODUCT_MART)
    assert rows(mart_df.drop("name", "category", "brand")) == [
        ("bag", 2, Decimal("-0.02"), Decimal("0.10"), 1, []),
        ("kettle", 2, Decimal("0.01"), 20, 2, ["Alde", "Tarn"]),
        ("spade", 1, 0, None, 1, ["Alde"]),
        ("unsold", 0, 0, 5, 0, []),
    ]


def test_daily_mart_aggregates_sales_by_date(products, sales):
    mart_df = marts.daily_mart(products, sales)
    assert_declared_types(mart_df, DAILY_MART)
    assert rows(mart_df) == [
        (MONDAY, 2, Decimal("0.01"), Decimal("0.01"), 1, 2, "Garden", "Alde"),
        (TUESDAY, 4, Decimal("-0.02"), Decimal("-0.01"), 1, 3, None, None),
        (FRIDAY, 2, 9, Decimal("4.50"), 2, 1, None, "Tarn"),
    ]


def test_run_audit_and_step_summary_aggregate_step_log(frame):
    early = datetime(2024, 7, 1, 1)
    late = datetime(2024, 7, 1, 2)
    extract_entry = (
        1,
        1,
        early,
        "night",
        "a",
        "extract_csv",
        "success",
        '{"rows_extracted": 5000000000}',
    )
    steps_df = frame(
        STEP_SCHEMA,
        extract_entry,
        extract_entry,
        (1, 2, early, "night", "a", "csv_job", "success", '{"rows_loaded": 4}'),
        (
            1,
            3,
            late,
            "night",
            "b",
            "csv_job",
            "error",
            '{"error": "gone", "rows_loaded": "9"}',
        ),
        (2, 1, late, "night", "a", "load_data", "started", '{"rows_loaded": 3'),
    )
    assert rows(audit.build_run_audit(steps_df).drop("metadata")) == [
        (1, "night", early, late, "partial_success", 2, 1, 3, 5_000_000_000, 4, "gone"),
        (2, "night", late, late, "failed", 1, 0, 1, 0, 0, None),
    ]
    assert rows(audit.summarize_steps(steps_df)) == [("night", 2, 4, 2, 1, early, late)]


def test_load_summary_row_count_excludes_reads_and_duplicates(frame):
    logged_at = datetime(2024, 7, 1)
    write_entry = (1, 1, logged_at, "load_dataframe", "b", 7, None)
    read_fields = (logged_at, "execute_query", "a", 9, None)
    loads_df = frame(
        LOAD_SCHEMA,
        write_entry,
        write_entry,
        (1, 2, *read_fields),
        (2, 1, *read_fields),
    )
    assert rows(audit.summarize_loads(loads_df)) == [
        (1, 2, 7, ["b"], ["execute_query", "load_dataframe"]),
        (2, 1, 0, [], ["execute_query"]),
    ]
