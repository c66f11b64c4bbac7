"""Test the physical plan properties that jobs need in order to scale to large tables."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import get_dataset_dir
from tillhouse.plans import marts
from tillhouse.queries import (
    api,
    checks,
    cleaning,
    files,
    lake,
    loads,
    reports,
    runs,
    transforms,
)
from tillhouse.queries import marts as mart_queries
from tillhouse.queries.inputs import SNAPSHOTS
from tillhouse.sources.tables import read_table

pytestmark = pytest.mark.usefixtures("like_a_large_table")


@pytest.fixture
def plan_of(spark, capsys):
    def explain_query(query):
        query(spark, get_dataset_dir("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def read_star_schema(spark, data_dir):
    return [read_table(spark, data_dir, name) for name in SNAPSHOTS.values()]


def user_mart(spark, data_dir):
    return marts.build_user_mart(*read_star_schema(spark, data_dir), date(2024, 7, 1))


def daily_mart(spark, data_dir):
    return marts.daily_mart(*read_star_schema(spark, data_dir)[1:])


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (transforms.filter_by_spec, 0),
        (transforms.derived_features, 0),
        (lake.lake_inventory, 0),
        (reports.first_rows_preview, 0),
        (reports.recent_sales, 1),
        (api.api_keyed_records, 0),
        (files.jsonl_files_scan, 0),
        (transforms.group_first_last, 1),
        (transforms.group_aggregate, 2),
        (cleaning.drop_resent_sales, 2),
        (checks.validate_rules, 2),
        (checks.approx_period_uniques, 2),
        (runs.load_summary, 2),
        (files.csv_files_scan, 1),
        (user_mart, 5),
        (daily_mart, 7),
    ],
)
def test_plans_limit_shuffles_and_avoid_python_udfs_and_forced_broadcasts(
    plan_of, query, shuffles
):
    operators = extract_operators(plan_of(query))
    assert operators.count("Exchange") <= shuffles
    assert not re.search("Python|Arrow|Pandas|Cartesian|Broadcast", " ".join(operators))


@pytest.mark.parametrize(
    ("query", "shuffles"), [(api.api_payload_profile, 0), (api.api_retry_outcomes, 1)]
)
def test_python_udfs_are_only_a_fallback_for_json_spark_cannot_parse(
    plan_of, query, shuffles
):
    plan = plan_of(query)
    assert extract_operators(plan).count("Exchange") == shuffles
    udf_names = re.findall(
        r"\) ArrowEvalPython\nInput.*\nArguments: \[(\w+)\(CASE WHEN", plan
    )
    assert len(udf_names) == len(
        re.findall("Python|Pandas", " ".join(extract_operators(plan)))
    )
    # These strings must match the names that json_text._parse_refused and
    # replies._outline_refused have in the plan.
    assert set(udf_names) <= {"_parse_refused", "_outline_refused"}


def test_filter_spec_is_pushed_down(plan_of):
    (pushed_filters,) = re.findall(
        "PushedFilters: .*", plan_of(transforms.filter_by_spec)
    )
    for column in ("total_amount", "payment_method", "store_location", "quantity"):
        assert column in pushed_filters


def test_prefix_filter_is_pushed_down(plan_of):
    assert "StringStartsWith(object_key,data/raw/)" in plan_of(lake.lake_inventory)


def test_marts_prune_unused_columns(plan_of):
    read_schemas = " ".join(
        re.findall("ReadSchema: .*", plan_of(user_mart) + plan_of(daily_mart))
    )
    assert not re.search("description|unit_price|source_file|email", read_schemas)


def test_exact_medians_reuse_value_count_exchange(spark, capsys):
    spread_df = transforms.group_spread(spark, get_dataset_dir("sf0.001"))
    spread_df.collect()
    spread_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out


def test_recent_sales_avoids_global_sort(plan_of):
    operators = extract_operators(plan_of(reports.recent_sales))
    assert "TakeOrderedAndProject" in operators and "Sort" not in operators


@pytest.fixture
def all_plans_of(spark, monkeypatch):
    """Return a function that captures the plan of every query action, including the final collect."""
    plans = []

    def patch_action(cls, action, get_df):
        original = getattr(cls, action)

        def wrapper(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().sparkPlan())
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, action, wrapper)

    def capture_plans(query):
        for action in ("collect", "count", "isEmpty"):
            patch_action(type(spark.range(0)), action, lambda df: df)
        patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)
        query(spark, get_dataset_dir("sf0.001")).collect()
        return "".join(plan.toString() for plan in plans)

    return capture_plans


@pytest.mark.parametrize(
    "query",
    [
        api.api_keyed_records,
        api.api_paged_scan,
        files.jsonl_files_scan,
        loads.products_api_load,
    ],
)
def test_each_json_document_is_parsed_once(all_plans_of, query):
    assert all_plans_of(query).count("parseJson") == 1


@pytest.mark.parametrize(
    ("query", "table", "scans"),
    [
        (mart_queries.sales_analytics, "wh_sales", 2),
        (runs.daily_warehouse_refresh, "wh_sales", 9),
        (loads.sales_csv_load, "sales_feed", 2),
        (files.csv_files_scan, "landing_files", 1),
        (loads.store_files_load, "landing_files", 1),
    ],
)
def test_large_table_scan_count_is_bounded(
    all_plans_of, configure, query, table, scans
):
    configure("spark.sql.maxMetadataStringLength", "2000")
    assert 0 < all_plans_of(query).count(f"/{table}.parquet") <= scans


def count_scans_per_stage(plans):
    return Counter(re.findall(r"/stage-\w{32}", plans))


def test_loads_limit_scans_of_staged_rows(all_plans_of, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")
    plans = all_plans_of(runs.daily_warehouse_refresh)
    scan_counts = count_scans_per_stage(plans)

    def get_stage_scan_count(field):
        (stage_dir,) = set(
            re.findall(rf"(/stage-\w{{32}}).*ReadSchema: .*{field}", plans)
        )
        return scan_counts[stage_dir]

    assert get_stage_scan_count("sale_date:string") == 3
    assert get_stage_scan_count("last_active:string") == 3
    # With so few products, a duplicate ID counts as a hot key, and a batch with hot keys
    # needs an extra scan to list its keys.
    assert get_stage_scan_count("created_date:string") == 4


def test_sales_history_is_parsed_once(all_plans_of, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")
    plans = all_plans_of(loads.sales_history_load)
    # The raw strings are scanned twice: once to compute metrics, once to deduplicate and parse.
    assert len(re.findall("ReadSchema: .*quantity:string", plans)) == 2
    assert (
        max(count_scans_per_stage(plans[plans.rindex("quantity:string") :]).values())
        <= 3
    )
