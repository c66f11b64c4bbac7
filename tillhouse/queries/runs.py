"""Multi-job pipeline runs, the data quality gate and run audits."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import MONEY_TYPE, money_or_zero
from tillhouse.operators.shaping import union_with_label
from tillhouse.plans import audit, quality, standard_jobs
from tillhouse.plans.jobs import Spec, run_jobs
from tillhouse.plans.layout import (
    DAILY_MART,
    PRODUCT_MART,
    PRODUCTS,
    SALES,
    TABLES,
    USER_MART,
    USERS,
)
from tillhouse.plans.refresh import refresh_warehouse
from tillhouse.plans.standard_jobs import build_date_conversion_spec
from tillhouse.queries.inputs import (
    FEEDS,
    FEEDS_END_TIME,
    build_feed_source_spec,
    create_sandbox_warehouse,
)
from tillhouse.session import to_struct_type, create_local_df
from tillhouse.sources.tables import read_table, table_path
from tillhouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

_JOB_NAMES = {USERS: "users_etl", PRODUCTS: "products_etl", SALES: "sales_etl"}
_RELOAD_TRANSFORMS = {
    USERS: {
        **build_date_conversion_spec("registration_date", "last_active"),
        "filters": standard_jobs.ADULT_AGE_FILTER,
    },
    PRODUCTS: build_date_conversion_spec("created_date", "updated_date"),
    SALES: {
        **build_date_conversion_spec("sale_date"),
        "filters": standard_jobs.EXCLUDE_REFUNDS_FILTER,
    },
}
# SQL expressions summed to get each table's sale count and revenue.
_CONTROL_TOTALS = {
    SALES: ("1", "total_amount"),
    USER_MART: ("total_purchases", "total_spent"),
    PRODUCT_MART: ("total_sales", "total_revenue"),
    DAILY_MART: ("total_sales", "total_revenue"),
}


def full_reload_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite all three raw tables with their cleaned feeds and summarize each job.

    Table constraints are not enforced.
    """
    jobs = {
        name: _build_reload_spec(data_dir, table) for table, name in _JOB_NAMES.items()
    }
    results = run_jobs(Warehouse.sandbox(spark), jobs, "full_reload").jobs
    summaries = {}
    for position, (table, result) in enumerate(zip(_JOB_NAMES, results), start=1):
        written_df, (key,) = result.checked().written, TABLES[table].key
        distinct_ids = F.count_distinct(
            key if key in written_df.columns else F.lit(None)
        )
        summaries[result.name] = written_df.agg(
            distinct_ids.alias("distinct_ids")
        ).select(
            F.lit(position).alias("position"),
            F.lit(True).alias("succeeded"),
            F.lit(result.rows_extracted).cast("bigint").alias("rows_extracted"),
            F.lit(result.rows_loaded).cast("bigint").alias("rows_loaded"),
            F.lit(len(written_df.columns)).alias("columns_loaded"),
            "distinct_ids",
        )
    return union_with_label(summaries, "job_name")


def csv_and_api_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite users from files, append products from the API, and return the row counts."""
    products_spec = {
        **standard_jobs.build_products_api_source(
            table_path(data_dir, "api_responses")
        ),
        "transformations": {
            "cleaning": standard_jobs.KEEP_ALL_COLUMNS,
            **_RELOAD_TRANSFORMS[PRODUCTS],
        },
        "table_name": PRODUCTS,
    }
    jobs = {
        "users_job": _build_reload_spec(data_dir, USERS),
        "products_job": products_spec,
    }
    run = run_jobs(Warehouse.sandbox(spark), jobs, "users_and_products")
    rows = [
        (j.name, j.rows_extracted, j.rows_loaded, j.checked().outcome) for j in run.jobs
    ]
    total_extracted = sum(job.rows_extracted for job in run.jobs)
    total_loaded = sum(job.rows_loaded for job in run.jobs)
    schema = "job_name string, rows_extracted bigint, rows_loaded bigint, status string"
    return create_local_df(
        spark, [*rows, ("total", total_extracted, total_loaded, run.status)], schema
    )


def sales_channels_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new sales from all three channels and return row counts and amounts per step."""
    warehouse = create_sandbox_warehouse(spark, data_dir, USERS, PRODUCTS, SALES)
    run = run_jobs(warehouse, sales_channel_jobs(data_dir), "sales_channels")
    reported_steps = (
        "extract",
        "clean_data",
        "convert_data_types",
        "filter_data",
        "load_data",
    )
    rows = (
        (
            job.name,
            step.operation,
            step.input_rows,
            step.output_rows,
            round(step.output_total, 2),
        )
        for job in run.jobs
        for step in job.checked().shapes
        if step.operation in reported_steps
    )
    metrics_schema = "input_rows bigint, output_rows bigint, amount decimal(22,2)"
    return create_local_df(
        spark, rows, f"job_name string, step string, {metrics_schema}"
    )


def sales_channel_jobs(data_dir: str) -> dict[str, Spec]:
    """Build job specs, in run order, for the store CSV, JSON Lines and paginated API sources."""
    file_source = {"file_table": table_path(data_dir, "landing_files")}
    api_source = {
        "endpoint": "sales",
        "paged": True,
        "replies": table_path(data_dir, "api_responses"),
    }
    dedup_columns = to_struct_type(standard_jobs.SALE_RECORD_SCHEMA).names

    def build_job_spec(source: Spec, **extra_transforms: Spec) -> Spec:
        return {
            **source,
            "schema": standard_jobs.SALE_RECORD_SCHEMA,
            "transformations": {
                "cleaning": {
                    **standard_jobs.KEEP_ALL_COLUMNS,
                    "compared": dedup_columns,
                },
                "type_mapping": {"sale_date": "date"},
                "reject_unfit": True,
                "filters": standard_jobs.EXCLUDE_REFUNDS_FILTER,
                **extra_transforms,
            },
            "table_name": SALES,
            "constraints": {"version": None},
            "control_total": "total_amount",
        }

    source_file_feature = {
        "source_file": {"type": "derived", "expression": "source_endpoint"}
    }
    return {
        "store_csv": build_job_spec({"type": "csv", **file_source}),
        "store_json": build_job_spec({"type": "json", **file_source}),
        "sales_api": build_job_spec(
            {"type": "api", **api_source}, features=source_file_feature
        ),
    }


def job_list_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an idempotent restart: fail on a misconfigured job, fix it, and resume the run."""
    warehouse = Warehouse.sandbox(spark)
    jobs = {
        name: {**build_feed_source_spec(data_dir, table), "table_name": table}
        for table, name in _JOB_NAMES.items()
    }
    misconfigured_jobs = jobs | {"products_etl": jobs["products_etl"] | {"type": "ftp"}}
    rows = []
    for attempt, specs in enumerate((misconfigured_jobs, jobs), start=1):
        run = run_jobs(warehouse, specs, "restart_drill", run_key="restart_drill")
        for job in run.jobs:
            table = specs[job.name]["table_name"]
            table_rows = warehouse.read(table).count() if warehouse.exists(table) else 0
            rows.append(
                (
                    attempt,
                    job.name,
                    job.outcome,
                    job.rows_loaded,
                    table_rows,
                    run.status,
                )
            )
    schema = (
        "attempt int, job_name string, outcome string, rows_loaded bigint, table_rows bigint, "
        "run_status string"
    )
    return create_local_df(spark, rows, schema)


def daily_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh and return control totals for the raw tables and marts."""
    warehouse = create_sandbox_warehouse(spark, data_dir, USERS, PRODUCTS, SALES)
    sources = {
        _unqualified_name(table): build_feed_source_spec(data_dir, table)
        for table in FEEDS
    }
    refresh_result = refresh_warehouse(
        warehouse, FEEDS_END_TIME.date(), sources, retry_delay=0
    )
    if not refresh_result.failed_checks:
        for task in refresh_result.tasks:
            task.checked()

    def compute_control_totals(table: str) -> DataFrame:
        sale_count, revenue = F.lit(None), F.lit(None)
        if table in _CONTROL_TOTALS:
            sale_count, revenue = (
                F.sum(F.expr(expr)) for expr in _CONTROL_TOTALS[table]
            )
            sale_count = F.coalesce(sale_count, F.lit(0))
            revenue = money_or_zero(revenue)
        return warehouse.read(table).agg(
            F.count("*").alias("row_count"),
            sale_count.cast("bigint").alias("sale_count"),
            revenue.cast(MONEY_TYPE).alias("revenue"),
        )

    tables = (USERS, PRODUCTS, *_CONTROL_TOTALS)
    return union_with_label(
        {_unqualified_name(table): compute_control_totals(table) for table in tables},
        "table_name",
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record and return the standard quality metrics. Failed checks are logged as an error."""
    try:
        metrics_df = quality.enforce(
            create_sandbox_warehouse(spark, data_dir, USERS, PRODUCTS, SALES)
        )
    except quality.QualityError as exc:
        logger.error("%s", exc)
        metrics_df = exc.metrics
    return metrics_df.select(
        "metric_name", "table_name", "metric_value", "threshold_value", "status"
    )


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the job log from the step log and return each run's status, times and row counts."""
    warehouse = Warehouse.sandbox(spark)
    runs_df = warehouse.stage(
        audit.build_run_audit(read_table(spark, data_dir, "step_log"))
    )
    audit.append_audit_log(warehouse, runs_df, "job_list")
    return runs_df.drop("error_message", "metadata")


def run_step_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return step, success and error counts and the time range for each run name."""
    return audit.summarize_steps(read_table(spark, data_dir, "step_log"))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded row count, target tables and operation types for each run."""
    return audit.summarize_loads(read_table(spark, data_dir, "load_log"))


def _build_reload_spec(data_dir: str, table: str) -> Spec:
    target = {"table_name": table, "load_strategy": "replace"}
    return {
        **build_feed_source_spec(data_dir, table),
        "transformations": _RELOAD_TRANSFORMS[table],
        **target,
    }


def _unqualified_name(table: str) -> str:
    return table.rpartition(".")[2]
