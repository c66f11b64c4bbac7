"""Queries for pre-load feed validation and table profiling."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import key_checks, sketches, validation
from tillhouse.operators.shaping import union_with_label
from tillhouse.plans.layout import PRODUCTS, SALES, TABLES, USERS
from tillhouse.plans.table_profiles import profile_tables, sample_rows
from tillhouse.queries.inputs import FEEDS, SNAPSHOTS
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import read_table, table_path
from tillhouse.storage.files import HadoopPath
from tillhouse.storage.warehouse import Warehouse

GENDERS = ["f", "m", "x"]
PAYMENT_METHODS = ["card", "wallet", "cash", "transfer", "voucher"]

FEED_RULES = {
    "user_feed": {
        "user_id": {"not_null": True},
        "email": {"not_null": True},
        "age": {"not_null": True, "range": (18, 100)},
        "gender": {"allowed_values": GENDERS},
    },
    "sales_feed": {
        "sale_id": {"not_null": True},
        "quantity": {"range": (1, 100)},
        "total_amount": {"not_null": True, "range": (0, 10_000)},
        "payment_method": {"allowed_values": PAYMENT_METHODS},
        "source_file": {"not_null": True},
        "currency": {"not_null": True},
    },
}
UNIQUE_COLUMNS = {
    "user_id": USERS,
    "email": USERS,
    "product_id": PRODUCTS,
    "sale_id": SALES,
}


def validate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the user and sales feeds that fail each validation rule."""
    results = {
        feed_name: validation.validate(read_table(spark, data_dir, feed_name), rules)
        for feed_name, rules in FEED_RULES.items()
    }
    return union_with_label(results, "table_name")


def disallowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each disallowed gender and payment method. Only the payment method is nullable."""
    invalid_genders_df = validation.find_disallowed_values(
        read_table(spark, data_dir, "user_feed"),
        {"gender": {"allowed_values": GENDERS}},
    )
    invalid_methods_df = validation.find_disallowed_values(
        read_table(spark, data_dir, "sales_feed"),
        {"payment_method": {"allowed_values": [*PAYMENT_METHODS, None]}},
    )
    return invalid_genders_df.unionByName(invalid_methods_df)


def unique_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IDs and emails that would be duplicated if the feeds were appended as is."""
    read = partial(read_table, spark, data_dir)
    dfs_by_table = {
        table: (read(SNAPSHOTS[table]), read(FEEDS[table])) for table in FEEDS
    }
    conflicts = {
        key_column: key_checks.find_key_conflicts(*dfs_by_table[table], key_column)
        for key_column, table in UNIQUE_COLUMNS.items()
    }
    return union_with_label(conflicts, "key_name")


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the user and product IDs in the sales feed that are missing from the warehouse."""
    read = partial(read_table, spark, data_dir)
    sales_df = read("sales_feed")
    orphan_keys = {
        key_column: key_checks.find_orphan_keys(
            sales_df,
            read(SNAPSHOTS[parent_table]),
            read(FEEDS[parent_table]),
            key_column,
            "total_amount",
        )
        for key_column, parent_table in TABLES[SALES].foreign_keys.items()
    }
    return union_with_label(orphan_keys, "column_name")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each warehouse table's columns, types and null counts, and write a sample of it."""
    warehouse = Warehouse.sandbox(spark)
    table_names = [*SNAPSHOTS.values(), "wh_returns"]

    def attach_and_sample(table_name: str) -> None:
        path = table_path(data_dir, table_name)
        if HadoopPath(spark, path).exists():
            warehouse.attach(table_name, path)
            warehouse.replace(
                f"samples.{table_name}", sample_rows(warehouse, table_name)
            )

    run_concurrently(
        spark, (partial(attach_and_sample, table_name) for table_name in table_names)
    )
    return profile_tables(warehouse, table_names)


def approx_period_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and product counts per day, per month and overall."""
    columns_by_alias = {"unique_customers": "user_id", "unique_products": "product_id"}
    estimates_df = sketches.estimate_distinct_by_period(
        read_table(spark, data_dir, "wh_sales"), "sale_date", columns_by_alias
    )
    return estimates_df.withColumnRenamed("row_count", "total_sales")


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, products and stores that appear in at least 1% of the sales feed rows."""
    sales_df = read_table(spark, data_dir, "sales_feed")
    return sketches.find_frequent_values(
        sales_df, ["user_id", "product_id", "store_location"]
    )
