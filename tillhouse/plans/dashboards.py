"""Build the datasets for the web dashboard, the overview report and the detailed report.

Each feed is cleaned once and staged with only the columns that the panels require. The panels are
small aggregations that run concurrently, and each is written to a table in the ``reports`` schema.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import LINEAGE_COLUMNS
from tillhouse.functions.measures import (
    MONEY_TYPE,
    mean_rounded_to_cents,
    money_or_zero,
    percent,
)
from tillhouse.functions.parsing import parse_date
from tillhouse.operators.cleaning import clean
from tillhouse.operators.distributions import band_counts, histogram, value_counts
from tillhouse.operators.ordering import top_n_rows, with_row_number
from tillhouse.operators.shaping import (
    union_with_label,
    select_and_rename,
    rows_of_aggregates,
    union_with_schema_merge,
    union_all,
)
from tillhouse.session import run_concurrently
from tillhouse.storage.lake import write_document
from tillhouse.storage.scratch import Stager, temporary_stages
from tillhouse.storage.warehouse import Warehouse

Panels = dict[str, DataFrame]

# The dashboard's age bands have inclusive upper bounds, so they differ from the mart's age groups.
AGE_BAND_EDGES = (0, 25, 35, 45, 100)
AGE_BAND_LABELS = ("18-24", "25-34", "35-44", "45+")
AGE_BINS = 8
PRICE_BINS = 10
NUM_TOP_PRODUCTS = 5
NUM_LISTED_SALES = 10

# Maps sales columns to their dashboard display names.
SALE_LABELS = {
    "sale_id": "sale_id",
    "user_id": "user_id",
    "product_id": "product_id",
    "total_amount": "amount",
    "sale_date": "date",
    "store_location": "location",
    "payment_method": "payment_method",
}


class Feeds(NamedTuple):
    """The three input tables for the reports."""

    users: DataFrame
    products: DataFrame
    sales: DataFrame


def build_web_dashboard(warehouse: Warehouse, raw_feeds: Feeds) -> Panels:
    """Build, write and return the web dashboard panels."""
    feed_cols = (["age", "location"], ["category"], list(SALE_LABELS))
    with temporary_stages(warehouse.spark) as stager:
        users, products, sales = _clean_feeds(raw_feeds, feed_cols, stager)
        daily_totals, product_totals = _compute_subtotals(sales, stager)
        builders = {
            "metrics": partial(headline_metrics, Feeds(users, products, daily_totals)),
            "sales_timeline": partial(sales_timeline, daily_totals),
            "top_products": partial(top_products, product_totals),
            "age_groups": partial(
                band_counts, users, "age", AGE_BAND_EDGES, AGE_BAND_LABELS
            ),
            "locations": partial(value_counts, users, "location"),
            "recent_sales": partial(latest_sales, sales),
        }
        return _store(warehouse, "web", builders)


def build_overview(warehouse: Warehouse, raw_feeds: Feeds) -> Panels:
    """Build, write and return the overview report panels."""
    feed_cols = (
        ["age"],
        ["category"],
        ["product_id", "total_amount", "sale_date", "payment_method"],
    )
    with temporary_stages(warehouse.spark) as stager:
        users, products, sales = feeds = _clean_feeds(raw_feeds, feed_cols, stager)
        builders = {
            "record_counts": lambda: with_share_percent(count_records(feeds)),
            "age_histogram": lambda: with_share_percent(
                histogram(users, "age", AGE_BINS)
            ),
            "categories": lambda: with_share_percent(
                value_counts(products, "category")
            ),
            "payment_methods": lambda: with_share_percent(
                value_counts(sales, "payment_method")
            ),
            "sales_timeline": partial(sales_timeline, sales),
            "top_products": partial(top_products, sales),
        }
        return _store(warehouse, "overview", builders)


def build_detail(warehouse: Warehouse, raw_feeds: Feeds) -> Panels:
    """Build, write and return the detailed report panels."""
    feed_cols = (["location"], ["price"], ["store_location", "total_amount"])
    with temporary_stages(warehouse.spark) as stager:
        users, products, sales = _clean_feeds(raw_feeds, feed_cols, stager)
        stores = compute_store_totals(sales).withColumnRenamed(
            "store_location", "label"
        )
        builders = {
            "user_locations": partial(
                ranked, value_counts(users, "location"), "row_count", stager
            ),
            "store_revenue": partial(ranked, stores, "revenue", stager),
            "store_avg_order": partial(ranked, stores, "avg_order_value", stager),
            "price_histogram": partial(histogram, products, "price", PRICE_BINS),
        }
        return _store(warehouse, "detail", builders)


def write_web_document(panels: Panels, path: str, last_updated: datetime) -> None:
    """Write the web dashboard panels as the single JSON document that the page loads.

    The locations panel is unbounded, so it is never collected into a single task. All other
    panels have a fixed size or are bounded by the number of dates.
    """

    def collect_sorted(panel: str, sort_key: Column, *cols: str) -> DataFrame:
        entries = F.collect_list(
            F.struct(sort_key.alias("place"), F.struct(*cols).alias("entry"))
        )
        return panels[panel].agg(F.sort_array(entries)["entry"].alias(panel))

    arrays_df = union_with_schema_merge(
        [
            collect_sorted("metrics", F.col("label"), "label", "value"),
            collect_sorted("sales_timeline", F.col("date"), "date", "sales"),
            collect_sorted("top_products", -F.col("sales"), "product", "sales"),
            collect_sorted("age_groups", F.col("label"), "label", "row_count"),
            collect_sorted("recent_sales", F.col("position"), *SALE_LABELS.values()),
        ]
    )
    bounded_panels = F.struct(
        F.map_from_entries("metrics").alias("metrics"),
        "sales_timeline",
        "top_products",
        "recent_sales",
        F.lit(last_updated.isoformat()).alias("last_updated"),
        F.struct(F.map_from_entries("age_groups").alias("age_groups")).alias(
            "demographics"
        ),
    )
    merged_df = arrays_df.agg(
        *(F.any_value(name, True).alias(name) for name in arrays_df.columns)
    )
    (document,) = merged_df.select(
        F.to_json(bounded_panels, {"ignoreNullFields": "false"})
    ).first()

    json_object = F.to_json(F.create_map("label", "row_count"))
    json_member = json_object.substr(F.lit(2), F.length(json_object) - 2).alias(
        "member"
    )
    locations = (
        panels["locations"].orderBy(F.desc("row_count"), "label").select(json_member)
    )
    write_document(
        document.removesuffix("}}") + ',"locations":{', locations, "}}}\n", path
    )


def clean_feed(feed: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Clean a feed and select ``required_cols``, dropping lineage so resent rows deduplicate."""
    return clean(feed.drop(*LINEAGE_COLUMNS), required=required_cols).select(
        *required_cols
    )


def headline_metrics(feeds: Feeds) -> DataFrame:
    """Return the seven dashboard KPIs as ``label`` and ``value`` rows.

    ``total_sales`` is a monetary amount, not a count. ``feeds.sales`` must be pre-aggregated, with
    the number of sales per row in ``sale_count``.
    """
    revenue = F.sum("total_amount")
    metrics_per_table = (
        {"total_users": F.count("*"), "unique_locations": F.count_distinct("location")},
        {
            "total_products": F.count("*"),
            "product_categories": F.count_distinct("category"),
        },
        {
            "total_revenue": money_or_zero(revenue),
            "total_sales": money_or_zero(revenue),
            "avg_order_value": mean_rounded_to_cents(revenue, F.sum("sale_count")),
        },
    )
    rows_per_table = (
        [
            {"label": label, "value": metric.cast(MONEY_TYPE)}
            for label, metric in metrics.items()
        ]
        for metrics in metrics_per_table
    )
    return union_all(map(rows_of_aggregates, feeds, rows_per_table))


def count_records(feeds: Feeds) -> DataFrame:
    """Return the ``row_count`` of each table, with the table name as ``label``."""
    tables = feeds._asdict().items()
    counts = {
        name.title(): table.agg(F.count("*").alias("row_count"))
        for name, table in tables
    }
    return union_with_label(counts, "label")


def sales_timeline(sales: DataFrame) -> DataFrame:
    """Return revenue (``sales``) per ``date``, excluding sales with a null or unparseable date."""
    return _sum_revenue_by(_filter_dated_sales(sales), F.col("sale_date").alias("date"))


def top_products(sales: DataFrame, count: int = NUM_TOP_PRODUCTS) -> DataFrame:
    """Return the top ``product`` IDs by revenue (``sales``), breaking ties by ascending ID."""
    product_revenue = _sum_revenue_by(sales, F.col("product_id").alias("product"))
    return product_revenue.orderBy(F.desc("sales"), "product").limit(count)


def compute_store_totals(sales: DataFrame) -> DataFrame:
    """Return ``sale_count``, ``revenue`` and ``avg_order_value`` per ``store_location``."""
    measures = F.lit(1).cast("bigint").alias("sale_count"), F.col("total_amount").alias(
        "revenue"
    )
    return combine_store_totals(sales.select("store_location", *measures))


def combine_store_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge partial aggregates from :func:`compute_store_totals`."""
    return partial_totals.groupBy("store_location").agg(
        F.sum("sale_count").alias("sale_count"),
        money_or_zero(F.sum("revenue")).alias("revenue"),
        mean_rounded_to_cents(F.sum("revenue"), F.sum("sale_count")).alias(
            "avg_order_value"
        ),
    )


def latest_sales(sales: DataFrame, count: int = NUM_LISTED_SALES) -> DataFrame:
    """Return the most recent sales with dashboard column names and a ``position`` rank."""
    renamed_df = select_and_rename(_filter_dated_sales(sales), SALE_LABELS)
    order_by = [
        F.desc("date"),
        *(name for name in renamed_df.columns if name != "date"),
    ]
    return top_n_rows(renamed_df, order_by, count).select(
        "position", *renamed_df.columns
    )


def get_first_loaded_sales(
    sales: DataFrame, count: int = NUM_LISTED_SALES
) -> DataFrame:
    """Return the earliest loaded sales, with ``position`` ranking them by descending sale date."""
    load_order = [F.asc_nulls_last("extraction_timestamp"), "sale_id"]
    first_loaded_df = top_n_rows(sales, load_order, count, "load_position")
    ranked_df = top_n_rows(
        first_loaded_df, [F.desc("sale_date"), "load_position"], count
    )
    return select_and_rename(
        ranked_df,
        {"position": "position", **SALE_LABELS, "load_position": "load_position"},
    )


def with_share_percent(counts: DataFrame) -> DataFrame:
    """Add a ``share_percent`` column with each ``row_count`` as a percentage of the total."""
    (total,) = counts.agg(F.sum("row_count")).first()
    return counts.withColumn("share_percent", percent(F.col("row_count"), F.lit(total)))


def ranked(panel: DataFrame, measure: str, stager: Stager) -> DataFrame:
    """Rank labels by descending ``measure``, returning ``label``, ``position`` and ``value``."""
    values = panel.select(
        F.lit(measure).alias("measure"), "label", F.col(measure).alias("value")
    )
    ranked_df = with_row_number(
        values, "measure", [F.desc("value"), "label"], stager=stager
    )
    return ranked_df.select("label", "position", "value")


def _compute_subtotals(sales: DataFrame, stager: Stager) -> tuple[DataFrame, DataFrame]:
    """Aggregate sales by day and by product in a single scan."""
    subtotals = sales.groupingSets(
        [["sale_date"], ["product_id"]], "sale_date", "product_id"
    ).agg(
        F.sum("total_amount").alias("total_amount"),
        F.count("total_amount").alias("sale_count"),
        (F.grouping("product_id") == 1).alias("is_day"),
    )
    subtotals = stager(subtotals)
    return subtotals.filter("is_day"), subtotals.filter("NOT is_day")


def _filter_dated_sales(sales: DataFrame) -> DataFrame:
    parsed_date = parse_date(F.col("sale_date").cast("string"))
    return sales.withColumn("sale_date", parsed_date).filter("sale_date IS NOT NULL")


def _sum_revenue_by(sales: DataFrame, group_col: Column) -> DataFrame:
    return sales.groupBy(group_col).agg(
        money_or_zero(F.sum("total_amount")).alias("sales")
    )


def _clean_feeds(
    raw_feeds: Feeds, feed_cols: Sequence[Sequence[str]], stager: Stager
) -> Feeds:
    def clean_and_stage(feed: DataFrame, cols: Sequence[str]) -> DataFrame:
        return stager(clean_feed(feed, cols))

    actions = (
        partial(clean_and_stage, feed, cols) for feed, cols in zip(raw_feeds, feed_cols)
    )
    return Feeds(*run_concurrently(raw_feeds.sales.sparkSession, actions))


def _store(
    warehouse: Warehouse,
    report_name: str,
    builders: Mapping[str, Callable[[], DataFrame]],
) -> Panels:
    def write_panel(name: str) -> DataFrame:
        return warehouse.replace(f"reports.{report_name}_{name}", builders[name]())

    panels = run_concurrently(
        warehouse.spark, (partial(write_panel, name) for name in builders)
    )
    return dict(zip(builders, panels))
