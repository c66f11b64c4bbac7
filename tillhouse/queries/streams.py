"""Streaming jobs, each backfilled from a stored table into a new warehouse.

The table is replayed as several batches of files. For each batch, the job resumes from its
checkpoint, processes the available data and stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.columns import LINEAGE_COLUMNS
from tillhouse.plans.layout import DAILY_MART, PRODUCTS, SALES
from tillhouse.plans.standard_jobs import STORE_FILE_FEED_SCHEMA
from tillhouse.queries.inputs import create_sandbox_warehouse
from tillhouse.sources.tables import read_table
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import ingest, monitors, reports
from tillhouse.streaming.feeds import Feed, create_file_rows_feed
from tillhouse.streaming.runner import backfill


def stream_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw sales and return the sales table, with each valid sale exactly once."""
    feed_df = read_table(spark, data_dir, "sales_feed")
    return _run_backfill(ingest.ingest_sales, feed_df, Warehouse.sandbox(spark)).read(
        SALES
    )


def stream_store_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stores' CSV and JSON files and return each sale with its source file."""

    def parse_and_ingest(file_feed: Feed, warehouse: Warehouse) -> None:
        ingest.ingest_store_files(
            create_file_rows_feed(file_feed.stream, STORE_FILE_FEED_SCHEMA), warehouse
        )

    files_df = read_table(spark, data_dir, "landing_files")
    warehouse = _run_backfill(
        parse_and_ingest, files_df, Warehouse.sandbox(spark), time="modified_at"
    )
    return warehouse.read(ingest.STORE_SALES).drop(*LINEAGE_COLUMNS)


def stream_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all product versions from a stream and return the resulting catalog."""
    feed_df = read_table(spark, data_dir, "product_feed")
    return _run_backfill(
        ingest.upsert_products, feed_df, Warehouse.sandbox(spark)
    ).read(PRODUCTS)


def stream_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored sales, including late-arriving ones, and return the daily mart."""
    sales_df = read_table(spark, data_dir, "wh_sales")
    warehouse = _run_backfill(
        reports.maintain_daily_mart,
        sales_df,
        create_sandbox_warehouse(spark, data_dir, PRODUCTS),
    )
    return warehouse.read(DAILY_MART).drop("processing_date")


def stream_store_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw sales and return revenue and average order value per store."""
    feed_df = read_table(spark, data_dir, "sales_feed")
    warehouse = _run_backfill(
        reports.maintain_store_totals, feed_df, Warehouse.sandbox(spark)
    )
    return warehouse.read(reports.STORE_TOTALS)


def stream_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw sales and return data quality metrics per source file."""
    feed_df = read_table(spark, data_dir, "sales_feed")
    warehouse = _run_backfill(monitors.monitor_files, feed_df, Warehouse.sandbox(spark))
    return warehouse.read(monitors.FILE_QUALITY)


def stream_step_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the step log and return the outcome and duration of each started step."""
    step_log_df = read_table(spark, data_dir, "step_log")
    warehouse = _run_backfill(
        monitors.monitor_steps, step_log_df, Warehouse.sandbox(spark), time="logged_at"
    )
    return warehouse.read(monitors.STEP_STATUS)


def _run_backfill(
    job: Callable[[Feed, Warehouse], None],
    history_df: DataFrame,
    warehouse: Warehouse,
    time: str = "extraction_timestamp",
) -> Warehouse:
    backfill(history_df, time, lambda feed: job(feed, warehouse))
    return warehouse
