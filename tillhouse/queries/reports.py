"""Dashboard datasets built from the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import MONEY_TYPE
from tillhouse.operators.shaping import union_with_label
from tillhouse.plans import dashboards
from tillhouse.queries.inputs import FEEDS
from tillhouse.session import utc_now
from tillhouse.sources.tables import read_table
from tillhouse.storage.warehouse import Warehouse


def web_dashboard_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the web dashboard's JSON document and return its metrics by section and label."""
    warehouse = Warehouse.sandbox(spark)
    panels = dashboards.build_web_dashboard(warehouse, _read_feeds(spark, data_dir))
    dashboards.write_web_document(panels, f"{warehouse.root}/dashboard.json", utc_now())

    def normalize_panel(panel_df: DataFrame) -> DataFrame:
        label_col, value_col = panel_df.columns
        return panel_df.select(
            F.col(label_col).cast("string").alias("label"),
            F.col(value_col).cast(MONEY_TYPE).alias("value"),
        )

    sections = ("metrics", "sales_timeline", "top_products", "age_groups", "locations")
    return union_with_label(
        {name: normalize_panel(panels[name]) for name in sections}, "section"
    )


def overview_dashboard_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the overview dashboard's panels and return their row counts and percentages."""
    panels = dashboards.build_overview(
        Warehouse.sandbox(spark), _read_feeds(spark, data_dir)
    )
    bin_label = F.col("bin").cast("string")
    panels["age_histogram"] = panels["age_histogram"].withColumn("label", bin_label)
    panel_names = ("record_counts", "age_histogram", "categories", "payment_methods")
    counts_by_panel = {
        name: panels[name].select("label", "row_count", "share_percent")
        for name in panel_names
    }
    return union_with_label(counts_by_panel, "panel")


def detail_dashboard_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the detail dashboard's panels and return their values with rank or bin position."""
    panels = dashboards.build_detail(
        Warehouse.sandbox(spark), _read_feeds(spark, data_dir)
    )
    panels["price_histogram"] = panels["price_histogram"].selectExpr(
        "string(bin) AS label", "bin AS position", "row_count AS value"
    )
    output_columns = (
        "label",
        F.col("position").cast("int"),
        F.col("value").cast(MONEY_TYPE),
    )
    return union_with_label(
        {name: panel_df.select(*output_columns) for name, panel_df in panels.items()},
        "panel",
    )


def recent_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent cleaned sales, using the dashboard's column names."""
    feed_df = read_table(spark, data_dir, "sales_feed")
    return dashboards.latest_sales(
        dashboards.clean_feed(feed_df, list(dashboards.SALE_LABELS))
    )


def first_rows_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten sales loaded, ranked by sale date descending."""
    sales_df = read_table(spark, data_dir, "wh_sales")
    return dashboards.get_first_loaded_sales(sales_df).drop("payment_method")


def _read_feeds(spark: SparkSession, data_dir: str) -> dashboards.Feeds:
    return dashboards.Feeds(
        *(read_table(spark, data_dir, name) for name in FEEDS.values())
    )
