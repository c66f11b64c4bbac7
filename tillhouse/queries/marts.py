"""Data mart refreshes and star schema queries."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import timestamp_ntz_literal
from tillhouse.plans import marts
from tillhouse.plans.layout import (
    DAILY_MART,
    PRODUCT_MART,
    PRODUCTS,
    SALES,
    USER_MART,
    USERS,
    create_tables,
)
from tillhouse.plans.sql import run_query
from tillhouse.queries.inputs import SNAPSHOT_TIME, SNAPSHOTS, create_sandbox_warehouse
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import read_table
from tillhouse.storage.warehouse import Warehouse

# Pre-aggregate sales per user so the walk-in account contributes one row and can't skew the join.
SALES_BY_HOME_TOWN = """
    WITH per_user AS (
        SELECT user_id, count(*) AS sale_count, sum(total_amount) AS revenue
        FROM sales
        WHERE sale_date BETWEEN :first_day AND :last_day AND total_amount >= :min_amount
        GROUP BY user_id
    )
    SELECT location,
           contains(name, :name_text) AS name_matches,
           sum(sale_count) AS sale_count,
           count(*) AS customers,
           CAST(sum(revenue) AS DECIMAL(18, 2)) AS revenue
    FROM per_user JOIN users USING (user_id)
    GROUP BY ALL
"""

# Compare each mart's stored metrics with recomputed values and return the keys that differ.
MART_DRIFT = """
    WITH per_user AS (
        SELECT user_id, count(*) AS sold, sum(total_amount) AS revenue
        FROM raw_data.sales GROUP BY ALL
    ), per_product AS (
        SELECT product_id, count(*) AS sold, sum(total_amount) AS revenue
        FROM raw_data.sales GROUP BY ALL
    ), per_day AS (
        SELECT sale_date AS date, count(*) AS sold, sum(total_amount) AS revenue
        FROM raw_data.sales GROUP BY ALL
    ), compared (mart_name, key_value, stored_sales, stored_revenue, sold, revenue) AS (
        SELECT 'user_analytics', string(user_id), total_purchases, total_spent, sold, revenue
        FROM raw_data.users
        LEFT JOIN per_user USING (user_id)
        LEFT JOIN processed_data.user_analytics USING (user_id)
        UNION ALL
        SELECT 'product_analytics', product_id, total_sales, total_revenue, sold, revenue
        FROM raw_data.products
        LEFT JOIN per_product USING (product_id)
        LEFT JOIN processed_data.product_analytics USING (product_id)
        UNION ALL
        SELECT 'sales_analytics', string(date), total_sales, total_revenue, sold, revenue
        FROM per_day LEFT JOIN processed_data.sales_analytics USING (date)
    )
    SELECT * FROM (
        SELECT mart_name, key_value, stored_sales, stored_revenue,
               coalesce(sold, 0) AS current_sales,
               CAST(coalesce(revenue, 0) AS DECIMAL(18, 2)) AS current_revenue
        FROM compared
    )
    WHERE NOT (stored_sales <=> current_sales AND stored_revenue <=> current_revenue)
"""

_JUNE_START = datetime(2024, 6, 1)


def user_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the customer mart: purchases, favorite category and activity for each user."""
    return _refresh_snapshot_mart(
        create_sandbox_warehouse(spark, data_dir, USERS, PRODUCTS, SALES), USER_MART
    )


def product_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the product mart: sales, customers and store locations for each product."""
    return _refresh_snapshot_mart(
        create_sandbox_warehouse(spark, data_dir, PRODUCTS, SALES), PRODUCT_MART
    )


def sales_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily mart: totals and the top category and store for each day."""
    return _refresh_snapshot_mart(
        create_sandbox_warehouse(spark, data_dir, PRODUCTS, SALES), DAILY_MART
    )


def mart_refresh_after_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily mart on June 1, then again on July 1 after 2023 has been archived.

    The second refresh updates days with late-arriving sales and leaves archived days unchanged.
    """
    warehouse = Warehouse.sandbox(spark)
    create_tables(warehouse, DAILY_MART)
    sales_df = read_table(spark, data_dir, "wh_sales")
    filters_by_run_time = {
        _JUNE_START: _is_extracted_before(_JUNE_START),
        SNAPSHOT_TIME: F.col("sale_date") >= date(2024, 1, 1),
    }
    for run_time, sales_filter in filters_by_run_time.items():
        totals_df = marts.compute_daily_totals(sales_df.filter(sales_filter))
        marts.store_mart(warehouse, DAILY_MART, totals_df, run_time)
    return warehouse.read(DAILY_MART).select(
        "date", "total_sales", "total_revenue", "unique_customers", "processing_date"
    )


def mart_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the marts as of June 1, load the later sales, and return the stale keys."""
    warehouse = create_sandbox_warehouse(spark, data_dir, USERS, PRODUCTS)
    sales_df = read_table(spark, data_dir, "wh_sales")
    warehouse.append(SALES, sales_df.filter(_is_extracted_before(_JUNE_START)))
    run_concurrently(
        spark,
        (
            partial(marts.refresh_mart, warehouse, mart, _JUNE_START)
            for mart in marts.MARTS
        ),
    )
    warehouse.append(SALES, sales_df.filter(~_is_extracted_before(_JUNE_START)))
    return run_query(warehouse, MART_DRIFT)


def sales_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize sales with user and product attributes for ad hoc analysis."""
    return marts.denormalize_sales(
        *(read_table(spark, data_dir, name) for name in SNAPSHOTS.values())
    )


def parameter_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate Q1 sales of at least 20.00 by user location and whether the name contains O'."""
    parameters = {
        "first_day": date(2024, 1, 1),
        "last_day": date(2024, 3, 31),
        "min_amount": Decimal("20.00"),
        "name_text": "O'",
    }
    return run_query(
        create_sandbox_warehouse(spark, data_dir, USERS, SALES),
        SALES_BY_HOME_TOWN,
        parameters,
    )


def _is_extracted_before(cutoff: datetime) -> Column:
    extracted_at = F.col("extraction_timestamp")
    return extracted_at.isNull() | (extracted_at < timestamp_ntz_literal(cutoff))


def _refresh_snapshot_mart(warehouse: Warehouse, mart: str) -> DataFrame:
    return marts.refresh_mart(warehouse, mart, SNAPSHOT_TIME).drop("processing_date")
