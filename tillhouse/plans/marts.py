"""Build the user, product and daily marts and the denormalized sales table.

Sales are pre-aggregated before joins where possible. Joins that need a user or product row for
every sale salt hot keys to mitigate skew.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import (
    MONEY_TYPE,
    age_group,
    mean_rounded_to_cents,
    money_or_zero,
    most_frequent,
)
from tillhouse.functions.times import timestamp_ntz_literal
from tillhouse.operators.merge import ACTION_COLUMN
from tillhouse.operators.skew import find_hot_keys, join_dimension
from tillhouse.plans.layout import (
    DAILY_MART,
    PRODUCT_MART,
    PRODUCTS,
    SALES,
    TABLES,
    USER_MART,
    USERS,
)
from tillhouse.storage.maintenance import upsert
from tillhouse.storage.scratch import temporary_stages
from tillhouse.storage.warehouse import Warehouse

ACTIVE_DAYS = 30


def build_user_mart(
    users: DataFrame, products: DataFrame, sales: DataFrame, as_of: date
) -> DataFrame:
    """Return per-user purchases, spend, favorite category, age group, lifetime and activity."""
    categories = products.select(
        "product_id", "category", F.lit(True).alias("in_catalog")
    )
    purchases = sales.select(
        "sale_id", "user_id", "product_id", "total_amount", "sale_date"
    )
    category_totals = (
        join_dimension(purchases, categories, ["product_id"], salt_by=["sale_id"])
        .groupBy("user_id", "in_catalog", "category")
        .agg(
            F.count("*").alias("purchases"),
            F.sum("total_amount").alias("spent"),
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
        )
    )
    catalog_purchases = F.when(F.col("in_catalog"), F.col("purchases"))
    user_totals = category_totals.groupBy("user_id").agg(
        F.sum("purchases").alias("purchases"),
        F.sum("spent").alias("spent"),
        most_frequent(F.col("category"), catalog_purchases).alias("favorite_category"),
        F.max("last_date").alias("last_purchase_date"),
        F.min("first_date").alias("first_purchase_date"),
    )

    last_active = F.col("last_active")
    lifetime_days = F.when(
        last_active.isNotNull(), F.datediff(F.lit(as_of), "registration_date")
    )
    is_active = last_active.isNotNull() & (
        last_active >= as_of - timedelta(days=ACTIVE_DAYS)
    )
    avg_purchase_value = mean_rounded_to_cents(F.col("spent"), F.col("purchases"))
    return users.join(user_totals, "user_id", "left").select(
        "user_id",
        "name",
        age_group(F.col("age")).alias("age_group"),
        "location",
        F.coalesce("purchases", F.lit(0)).alias("total_purchases"),
        money_or_zero(F.col("spent")).alias("total_spent"),
        money_or_zero(avg_purchase_value).alias("avg_purchase_value"),
        "favorite_category",
        lifetime_days.alias("customer_lifetime_days"),
        "last_purchase_date",
        "first_purchase_date",
        is_active.alias("is_active"),
    )


def build_product_mart(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Return per-product sales count, revenue, list price, unique customers and store locations."""
    totals = sales.groupBy("product_id").agg(
        F.count("*").alias("sales"),
        F.sum("total_amount").alias("revenue"),
        F.count_distinct("user_id").alias("customers"),
    )
    # Adding collect_set above would switch the whole aggregation from hash-based to sort-based.
    stores = (
        sales.select("product_id", "store_location").distinct().groupBy("product_id")
    )
    stores = stores.agg(F.sort_array(F.collect_list("store_location")).alias("stores"))
    return (
        products.join(totals, "product_id", "left")
        .join(stores, "product_id", "left")
        .select(
            "product_id",
            "name",
            "category",
            "brand",
            F.coalesce("sales", F.lit(0)).alias("total_sales"),
            money_or_zero(F.col("revenue")).alias("total_revenue"),
            F.col("price").cast(MONEY_TYPE).alias("avg_price"),
            F.coalesce("customers", F.lit(0)).alias("unique_customers"),
            F.coalesce("stores", F.array()).alias("top_locations"),
        )
    )


def compute_daily_totals(sales: DataFrame) -> DataFrame:
    """Return sales count, revenue, average order value and unique customers per sale date."""
    revenue = F.sum("total_amount")
    return sales.groupBy(_sale_date()).agg(
        F.count("*").alias("total_sales"),
        money_or_zero(revenue).alias("total_revenue"),
        mean_rounded_to_cents(revenue, F.count("total_amount")).alias(
            "avg_order_value"
        ),
        F.count_distinct("user_id").alias("unique_customers"),
    )


def daily_mart(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Extend :func:`compute_daily_totals` with unique products, top category and top store."""
    product_keys = ["date", "product_id"]
    store_keys = ["date", "store_location"]
    sales_counts = (
        sales.select(_sale_date(), "product_id", "store_location")
        .groupingSets(
            [product_keys, store_keys], "date", "product_id", "store_location"
        )
        .agg(
            F.count("*").alias("sales"),
            (F.grouping("product_id") == 1).alias("is_store"),
        )
    )
    # Aggregation leaves one row per product per day, so best-sellers do not skew the join.
    categories = products.select(
        "product_id", "category", F.lit(True).alias("in_catalog")
    )
    is_store = F.col("is_store")
    label = F.col("label")
    sales_count = F.col("sales")
    daily_stats = (
        sales_counts.join(categories, "product_id", "left")
        .groupBy(
            "date", "is_store", F.coalesce("store_location", "category").alias("label")
        )
        .agg(
            F.count("product_id").alias("products"),
            F.sum(F.when(is_store | F.col("in_catalog"), F.col("sales"))).alias(
                "sales"
            ),
        )
        .groupBy("date")
        .agg(
            F.sum("products").alias("unique_products"),
            most_frequent(label, F.when(~is_store, sales_count)).alias("top_category"),
            most_frequent(label, F.when(is_store, sales_count)).alias("top_location"),
        )
    )
    return compute_daily_totals(sales).join(daily_stats, "date")


def denormalize_sales(
    users: DataFrame, products: DataFrame, sales: DataFrame
) -> DataFrame:
    """Enrich each sale with user and product attributes, which are null for unmatched keys."""
    fact_columns = (
        "sale_id",
        "sale_date",
        "user_id",
        "product_id",
        "total_amount",
        "store_location",
    )
    user_dim = users.select(
        "user_id",
        F.col("location").alias("user_location"),
        age_group(F.col("age")).alias("age_group"),
    )
    product_dim = products.select(
        "product_id", "category", "brand", F.col("price").alias("list_price")
    )
    hot_users, hot_products = find_hot_keys(sales, ["user_id"], ["product_id"])
    enriched_df = join_dimension(
        sales.select(*fact_columns),
        user_dim,
        ["user_id"],
        hot_users,
        salt_by=["sale_id"],
    )
    enriched_df = join_dimension(
        enriched_df, product_dim, ["product_id"], hot_products, salt_by=["sale_id"]
    )
    return enriched_df.select(
        *fact_columns, "user_location", "age_group", "category", "brand", "list_price"
    )


MARTS: dict[str, Callable[[Callable[[str], DataFrame], date], DataFrame]] = {
    USER_MART: lambda read, as_of: build_user_mart(
        read(USERS), read(PRODUCTS), read(SALES), as_of
    ),
    PRODUCT_MART: lambda read, _: build_product_mart(read(PRODUCTS), read(SALES)),
    DAILY_MART: lambda read, _: daily_mart(read(PRODUCTS), read(SALES)),
}


def refresh_mart(warehouse: Warehouse, mart: str, run_time: datetime) -> DataFrame:
    """Recompute one of ``MARTS`` from the raw tables, upsert it and return the stored table."""
    return store_mart(
        warehouse, mart, MARTS[mart](warehouse.read, run_time.date()), run_time
    )


def store_mart(
    warehouse: Warehouse,
    mart: str,
    rows: DataFrame,
    run_time: datetime,
    load_id: str | None = None,
) -> DataFrame:
    """Upsert ``rows`` with ``run_time`` as their ``processing_date``. Other keys are unchanged."""
    timestamped_df = rows.withColumn("processing_date", timestamp_ntz_literal(run_time))
    with temporary_stages(warehouse.spark) as stager:
        merged_df = upsert(
            warehouse, mart, stager(timestamped_df), TABLES[mart].key, load_id=load_id
        )
    return merged_df.drop(ACTION_COLUMN)


def _sale_date() -> Column:
    return F.col("sale_date").cast("date").alias("date")
