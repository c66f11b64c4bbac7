"""Queries for feed cleaning: deduplication, null handling and type conversion."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.parsing import ISO_DATE_FORMAT
from tillhouse.operators import casting, cleaning, filling
from tillhouse.operators.shaping import union_with_label
from tillhouse.plans.layout import PRICE_TYPE
from tillhouse.queries.inputs import FEEDS
from tillhouse.session import run_concurrently, create_local_df
from tillhouse.sources.tables import read_table
from tillhouse.storage.scratch import temporary_stages
from tillhouse.storage.warehouse import Warehouse

_NUMERIC_COLUMNS = {
    "user_feed": ["age"],
    "product_feed": ["price"],
    "sales_feed": ["quantity", "unit_price", "total_amount"],
}


def drop_resent_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales, keeping each row's earliest lineage and adding copy and file counts."""
    return cleaning.deduplicate_across_files(read_table(spark, data_dir, "sales_feed"))


def drop_sparse_columns(
    spark: SparkSession,
    data_dir: str,
    threshold: float = cleaning.DEFAULT_MISSING_THRESHOLD,
) -> DataFrame:
    """Clean and write each feed, and return the retained columns and remaining row counts."""
    warehouse = Warehouse.sandbox(spark)

    def clean_feed(feed_name: str) -> DataFrame:
        feed_df = read_table(spark, data_dir, feed_name)
        cleaned_df = cleaning.clean(feed_df, missing_threshold=threshold)
        return cleaning.build_cleaning_report(
            feed_df, warehouse.replace(f"cleaned.{feed_name}", cleaned_df).columns
        )

    reports = run_concurrently(
        spark, (partial(clean_feed, feed_name) for feed_name in FEEDS.values())
    )
    return union_with_label(dict(zip(FEEDS.values(), reports)), "table_name")


def fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric nulls in the distinct sales with exact medians, counting the fills per row."""
    numeric_columns = _NUMERIC_COLUMNS["sales_feed"]
    output_columns = ["sale_id", "source_file", *numeric_columns]
    sales_df = (
        read_table(spark, data_dir, "sales_feed").distinct().select(*output_columns)
    )
    sales_df = Warehouse.sandbox(spark).stage(sales_df)
    null_count = sum(
        (F.col(column).isNull().cast("int") for column in numeric_columns), F.lit(0)
    )
    filled_df = filling.fill_medians(
        sales_df.withColumn("gaps_before", null_count), numeric_columns
    )
    return filled_df.select(
        *output_columns, (F.col("gaps_before") - null_count).alias("filled_count")
    )


def fill_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null strings in the distinct user rows with each column's mode."""
    users_df = read_table(spark, data_dir, "user_feed").distinct()
    return filling.fill_modes(
        users_df, [column for column, dtype in users_df.dtypes if dtype == "string"]
    )


def approx_fill_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each feed with numeric nulls imputed by approximate medians, and return the medians."""
    warehouse = Warehouse.sandbox(spark)

    def impute_feed(feed_name: str) -> list[tuple]:
        with temporary_stages(spark) as stage:
            feed_df = stage(read_table(spark, data_dir, feed_name).distinct())
            medians = filling.compute_approximate_medians(
                feed_df, _NUMERIC_COLUMNS[feed_name]
            )
            medians = medians.withColumn(
                "fill_value", F.col("fill_value").cast(PRICE_TYPE)
            ).collect()
            medians_by_column = {
                median.column_name: median.fill_value for median in medians
            }
            warehouse.replace(
                f"cleaned.{feed_name}", filling.fill_values(feed_df, medians_by_column)
            )
        return [(feed_name, *median) for median in medians]

    rows_per_feed = run_concurrently(
        spark, (partial(impute_feed, feed_name) for feed_name in _NUMERIC_COLUMNS)
    )
    schema = (
        "table_name string, column_name string, value_count bigint, null_count bigint, "
        f"fill_value {PRICE_TYPE}"
    )
    return create_local_df(
        spark, (row for rows in rows_per_feed for row in rows), schema
    )


def convert_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user date column as ``_ts`` if all its values parse, otherwise as ``_text``."""
    feed_df = read_table(spark, data_dir, "user_feed")
    date_columns = ("registration_date", "last_active", "closed_date")
    target_type = {"type": "datetime", "format": ISO_DATE_FORMAT}
    users_df = casting.convert_types(feed_df, dict.fromkeys(date_columns, target_type))
    dtypes = dict(users_df.dtypes)
    date_exprs = (
        (F.col(column) if dtypes[column] == dtype else F.lit(None).cast(dtype)).alias(
            f"{column}_{suffix}"
        )
        for column in date_columns
        if column in dtypes
        for suffix, dtype in (("ts", "timestamp_ntz"), ("text", "string"))
    )
    return users_df.select("user_id", "source_file", *date_exprs)


def convert_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast sales columns where possible, write the result, and return a per-column report."""
    type_mapping = {
        "total_amount": "bigint",
        "unit_price": "int",
        "quantity": "smallint",
        "user_id": "string",
        "product_id": "bigint",
        "discount": "double",
    }
    feed_df = read_table(spark, data_dir, "sales_feed")
    conversions = casting.plan_conversions(feed_df, type_mapping)
    converted_df = casting.apply_conversions(feed_df, conversions)
    Warehouse.sandbox(spark).replace("cleaned.sales_feed", converted_df)
    return casting.build_conversion_report(feed_df, conversions)
