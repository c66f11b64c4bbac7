"""Standalone jobs that load or upsert one source into one table."""

from __future__ import annotations

import dataclasses
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import LINEAGE_COLUMNS
from tillhouse.functions.measures import money_or_zero
from tillhouse.functions.parsing import ISO_TIMESTAMP_FORMAT
from tillhouse.operators import constraints
from tillhouse.operators.merge import ACTION_COLUMN
from tillhouse.plans import standard_jobs
from tillhouse.plans.admission import LoadValidator
from tillhouse.plans.findings import report
from tillhouse.plans.jobs import PipelineRun, Spec
from tillhouse.plans.layout import (
    PRODUCTS,
    SALES,
    TABLES,
    USERS,
    create_tables,
    get_rejects_table,
)
from tillhouse.plans.transform import transform
from tillhouse.queries.inputs import build_feed_source_spec, create_sandbox_warehouse
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import read_table, table_path
from tillhouse.storage.warehouse import Warehouse

_API_PRODUCTS_SCHEMA = (
    "call_id bigint, product_id string, name string, category string, price decimal(12,2), "
    "description string, brand string, created_date date, updated_date date, "
    "source_endpoint string, extraction_timestamp timestamp_ntz"
)


def users_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the users table from the user exports, and return it."""
    spec = standard_jobs.users_job(build_feed_source_spec(data_dir, USERS))
    return _run_job(Warehouse.sandbox(spark), "users_etl", spec)


def users_unique_email_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the users table, deduplicating by ID and email and preferring the latest records.

    Only columns in the table schema are read. Returns every distinct valid row with its
    ``outcome``: ``loaded``, or the unique key violation that caused it to be rejected.
    """
    warehouse = Warehouse.sandbox(spark)
    rules = TABLES[USERS]
    spec = standard_jobs.users_job(
        build_feed_source_spec(data_dir, USERS) | {"columns": rules.names}
    )
    loaded_df = _run_job(
        warehouse, "users_etl", spec | {"constraints": {"unique": [["email"]]}}
    )
    rejects_df = warehouse.read(get_rejects_table(USERS)).select(
        F.from_json(constraints.RECORD_COLUMN, rules.schema).alias("user"),
        F.col(constraints.REASONS_COLUMN)[0].alias("outcome"),
    )
    duplicates_df = rejects_df.filter(F.col("outcome").endswith(":repeated")).select(
        "user.*", "outcome"
    )
    return loaded_df.withColumn("outcome", F.lit("loaded")).unionByName(duplicates_df)


def products_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new products from the catalog files, and return the full products table."""
    warehouse = create_sandbox_warehouse(spark, data_dir, PRODUCTS)
    _run_job(
        warehouse,
        "products_etl",
        standard_jobs.products_job(build_feed_source_spec(data_dir, PRODUCTS)),
    )
    return warehouse.read(PRODUCTS)


def sales_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new, valid sales from the sales files, and return the appended rows."""
    warehouse = create_sandbox_warehouse(spark, data_dir, USERS, PRODUCTS, SALES)
    return _run_job(
        warehouse,
        "sales_etl",
        standard_jobs.sales_job(build_feed_source_spec(data_dir, SALES)),
    )


def sales_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the sales load, and return the row count and total amount per rejection reason."""
    warehouse = create_sandbox_warehouse(spark, data_dir, USERS, PRODUCTS, SALES)
    rules = TABLES[SALES]
    feed_df = read_table(spark, data_dir, "sales_feed")
    sales_df = transform(
        feed_df, {"filters": standard_jobs.EXCLUDE_REFUNDS_FILTER}, rules.names
    )
    validator = LoadValidator(warehouse, SALES, rules, new_keys_only=True)
    validated_df = validator.screen(warehouse.stage(sales_df))
    by_reason = validated_df.withColumn(
        "reason", F.explode(constraints.REASONS_COLUMN)
    ).groupBy("reason")
    amount = money_or_zero(F.sum("total_amount"))
    return by_reason.agg(F.count("*").alias("row_count"), amount.alias("amount"))


def store_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stores' landing CSV files, skipping unreadable ones, and return the loaded sales."""
    spec = {
        "type": "csv",
        "file_table": table_path(data_dir, "landing_files"),
        "table_name": SALES,
        # Skip key checks: tills assign sale IDs independently, and customers may not be loaded yet.
        "constraints": {"key": [], "foreign_keys": {}, "minimums": {"total_amount": 0}},
    }
    return _run_job(Warehouse.sandbox(spark), "store_files_etl", spec).drop(
        "extraction_timestamp"
    )


def sales_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the sales history from the large CSV exports, normalizing sale timestamps to UTC.

    Rows are deduplicated on their raw text values. Refunds are excluded, and keys are not checked.
    """
    type_mapping = {
        field.name: field.data_type
        for field in TABLES[SALES].fields[: -len(LINEAGE_COLUMNS)]
    }
    type_mapping["sold_at"] = {"type": "datetime", "format": ISO_TIMESTAMP_FORMAT}
    spec = {
        "block_table": table_path(data_dir, "export_blocks"),
        "schema": ", ".join(f"{column} string" for column in type_mapping),
        "exact_headers": True,
        "transformations": {
            "cleaning": standard_jobs.KEEP_ALL_COLUMNS,
            "type_mapping": type_mapping,
            "reject_unfit": True,
            "filters": standard_jobs.EXCLUDE_REFUNDS_FILTER,
        },
        "table_name": "raw_data.sales_history",
        "load_strategy": "replace",
    }
    return _run_job(Warehouse.sandbox(spark), "sales_history", spec).drop(
        "extraction_timestamp"
    )


def products_api_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete product records from all stored API calls, and return them."""
    spec = {
        **standard_jobs.build_products_api_source(
            table_path(data_dir, "api_responses")
        ),
        "transformations": {"cleaning": standard_jobs.KEEP_ALL_COLUMNS},
        "table_name": "raw_data.api_products",
        "constraints": {"columns": _API_PRODUCTS_SCHEMA},
    }
    return _run_job(Warehouse.sandbox(spark), "products_api_etl", spec)


def products_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest product changes, and return the table with each row's ``action``."""
    return _merge_changes(
        create_sandbox_warehouse(spark, data_dir, PRODUCTS), data_dir, PRODUCTS
    )


def users_partial_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new users, and update only ``location`` and ``last_active`` for existing users."""
    warehouse = create_sandbox_warehouse(spark, data_dir, USERS)
    return _merge_changes(warehouse, data_dir, USERS, ["location", "last_active"])


def sales_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, resent and corrected sales, rewriting only the affected monthly partitions."""
    warehouse = Warehouse.sandbox(spark)
    create_tables(warehouse, SALES)
    warehouse.append(SALES, read_table(spark, data_dir, "wh_sales"))
    return _merge_changes(warehouse, data_dir, SALES)


def conform_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw sales against the schema and size limits, writing accepted and rejected rows."""
    warehouse = Warehouse.sandbox(spark)
    rules = dataclasses.replace(TABLES[SALES], check_sizes=True)
    conformed_df = constraints.conform_to_schema(
        read_table(spark, data_dir, "sales_feed"), rules
    )
    write_tasks = (
        partial(
            warehouse.append, SALES, constraints.get_accepted_rows(conformed_df, rules)
        ),
        partial(
            report,
            warehouse,
            get_rejects_table(SALES),
            constraints.get_rejected_rows(conformed_df, rules),
        ),
    )
    run_concurrently(spark, write_tasks)
    is_accepted = constraints.is_accepted().alias("accepted")
    return conformed_df.select(
        "sale_id", "source_file", "sale_date", is_accepted, constraints.REASONS_COLUMN
    )


def _run_job(warehouse: Warehouse, job_name: str, spec: Spec) -> DataFrame:
    return PipelineRun(warehouse, job_name).job(job_name, spec).checked().written


def _merge_changes(
    warehouse: Warehouse,
    data_dir: str,
    table: str,
    update_columns: list[str] | None = None,
) -> DataFrame:
    spec = standard_jobs.build_upsert_job(
        build_feed_source_spec(data_dir, table), table, update_columns
    )
    return _run_job(warehouse, "merge_changes", spec).withColumnRenamed(
        ACTION_COLUMN, "action"
    )
