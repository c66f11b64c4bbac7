"""Queries for data lake exports, backups, inventory and archival."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.profiling import value_profile
from tillhouse.operators.shaping import union_with_label
from tillhouse.plans import lake_archive
from tillhouse.plans.findings import write_summary
from tillhouse.queries.inputs import BACKUP_TIME, FEEDS_END_TIME, SNAPSHOTS
from tillhouse.session import run_concurrently
from tillhouse.sources.json_text import read_lines
from tillhouse.sources.listing import build_inventory
from tillhouse.sources.tables import read_table
from tillhouse.storage import lake
from tillhouse.storage.scratch import new_scratch_path
from tillhouse.storage.warehouse import Warehouse


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the products as CSV, overwriting a previous export, and read them back."""
    products_df = read_table(spark, data_dir, "wh_products")
    return lake.read_dataset(
        spark, _publish_twice(products_df, "csv"), "csv", products_df.schema
    )


def parquet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw sales as Parquet, overwriting a previous export, and read them back."""
    sales_df = read_table(spark, data_dir, "sales_feed")
    return lake.read_dataset(spark, _publish_twice(sales_df, "parquet"), "parquet")


def jsonl_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the users as JSON Lines, and return each line's parsed values and key count."""
    users_df = read_table(spark, data_dir, "wh_users")
    location = new_scratch_path(spark, "lake") + "/users"
    lake.write_dataset(users_df, location, "json")
    exported_df = read_lines(spark, [location]).select(
        F.from_json("line", lake.timestamps_to_epoch_millis(users_df).schema).alias(
            "user"
        ),
        F.size(F.json_object_keys("line")).alias("key_count"),
    )
    return exported_df.select("user.*", "key_count")


def lake_dated_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the three warehouse tables as dated CSV, and profile the restored data."""
    lake_root = new_scratch_path(spark, "lake")

    def back_up_and_profile(table_name: str) -> DataFrame:
        df = read_table(spark, data_dir, table_name)
        backup_key = lake.write_backup(df, lake_root, table_name, BACKUP_TIME)
        profile_df = value_profile(
            lake.read_backup(spark, lake_root, backup_key, df.schema)
        )
        return profile_df.select(
            "column_name",
            F.lit(backup_key).alias("backup_key"),
            *profile_df.columns[1:],
        )

    profiles = run_concurrently(
        spark,
        (partial(back_up_and_profile, table_name) for table_name in SNAPSHOTS.values()),
    )
    return union_with_label(dict(zip(SNAPSHOTS.values(), profiles)), "table_name")


def lake_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lake's raw objects with their size, last-modified time, ETag and storage class."""
    return build_inventory(
        read_table(spark, data_dir, "lake_objects"), lake_archive.RAW_PREFIX
    )


def lake_archive_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the archive plan for old raw objects, and write the resulting listing."""
    warehouse = Warehouse.sandbox(spark)
    listing_df = read_table(spark, data_dir, "lake_objects")
    moves_df = warehouse.replace(
        "lake.moves", lake_archive.plan_archive_moves(listing_df, FEEDS_END_TIME)
    )
    warehouse.replace(
        "lake.listing",
        lake_archive.apply_moves_to_listing(listing_df, moves_df, FEEDS_END_TIME),
    )
    write_summary(warehouse, "lake_archive", {"archived_objects": moves_df.count()})
    return moves_df.select(
        "object_key", "archive_key", "action", "size_bytes", "last_modified"
    )


def _publish_twice(df: DataFrame, file_format: str) -> str:
    """Write twice to the same new location to simulate two nightly runs, and return its path."""
    location = new_scratch_path(df.sparkSession, "lake") + "/export"
    for _ in range(2):
        lake.write_dataset(df, location, file_format)
    return location
