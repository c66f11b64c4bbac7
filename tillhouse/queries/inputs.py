"""Input tables and reference timestamps shared by the queries."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from tillhouse.plans.layout import PRODUCTS, SALES, USERS
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import table_path
from tillhouse.storage.warehouse import Warehouse

# The warehouse snapshots are as of SNAPSHOT_TIME; the feeds contain data up to FEEDS_END_TIME.
SNAPSHOT_TIME = datetime(2024, 7, 1)
FEEDS_END_TIME = datetime(2025, 4, 1)
BACKUP_TIME = datetime(2024, 7, 1, 2, 30)

SNAPSHOTS = {USERS: "wh_users", PRODUCTS: "wh_products", SALES: "wh_sales"}
FEEDS = {USERS: "user_feed", PRODUCTS: "product_feed", SALES: "sales_feed"}


def create_sandbox_warehouse(
    spark: SparkSession, data_dir: str, *tables: str
) -> Warehouse:
    """Create a sandbox warehouse with the given raw tables initialized from their snapshots."""
    warehouse = Warehouse.sandbox(spark)
    paths = {table: table_path(data_dir, SNAPSHOTS[table]) for table in tables}
    run_concurrently(
        spark, (partial(warehouse.attach, table, path) for table, path in paths.items())
    )
    return warehouse


def build_feed_source_spec(data_dir: str, table: str) -> dict[str, str]:
    """Build the source section of a job spec that reads the feed for a raw table."""
    return {"type": "csv", "parsed_rows": table_path(data_dir, FEEDS[table])}
