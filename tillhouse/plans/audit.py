"""Run log aggregations. Log entries are deduplicated so each (``run_id``, ``entry_no``) counts once."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tillhouse.functions.json_values import get_field, cast_variant
from tillhouse.functions.times import to_epoch_micros, timestamp_ntz_literal
from tillhouse.plans.layout import JOB_LOGS, create_tables
from tillhouse.session import utc_now
from tillhouse.sources.json_text import with_parsed_json
from tillhouse.storage.warehouse import Warehouse

FINAL_STEPS = ("csv_job", "api_job")
READ_OPERATION = "execute_query"

_ENTRY_KEY = ("run_id", "entry_no")


def build_run_audit(
    step_log: DataFrame, final_steps: Collection[str] = FINAL_STEPS
) -> DataFrame:
    """Return one row per run with its times, status, counts, last error and JSON ``metadata``.

    A job passes if any of its ``final_steps`` succeeded. The run status is ``success`` if all jobs
    passed, ``partial_success`` if some passed, and ``failed`` otherwise.
    """
    details = F.col("parsed")
    # The details payload can be large, so project only the required fields before the shuffle.
    entries = with_parsed_json(step_log, "details", "parsed").select(
        *_ENTRY_KEY,
        "run_name",
        "job_name",
        "logged_at",
        (F.col("step").isin(*final_steps) & (F.col("status") == "success")).alias(
            "passed"
        ),
        cast_variant(get_field(details, "rows_extracted"), LongType()).alias(
            "records_processed"
        ),
        cast_variant(get_field(details, "rows_loaded"), LongType()).alias(
            "records_loaded"
        ),
        cast_variant(get_field(details, "error"), StringType()).alias("error"),
    )
    error_entry = F.when(F.col("error").isNotNull(), F.struct("entry_no", "error"))
    job_stats = (
        entries.distinct()
        .groupBy("run_id", "job_name")
        .agg(
            F.min(F.struct("entry_no", "run_name")).alias("first_entry"),
            F.max(error_entry).alias("last_error"),
            F.min("logged_at").alias("start_time"),
            F.max("logged_at").alias("end_time"),
            F.bool_or("passed").alias("passed"),
            F.count("*").alias("total_steps"),
            _sum_or_zero("records_processed"),
            _sum_or_zero("records_loaded"),
        )
    )
    status = F.when(F.bool_and("passed"), "success").when(
        F.bool_or("passed"), "partial_success"
    )
    job_results = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("job_name", "passed")))
    )
    duration_micros = to_epoch_micros(F.max("end_time")) - to_epoch_micros(
        F.min("start_time")
    )
    metadata = F.struct(
        job_results.alias("job_results"),
        (duration_micros / 1e6).alias("duration_seconds"),
        F.sum("total_steps").alias("total_steps"),
    )
    return job_stats.groupBy("run_id").agg(
        F.min("first_entry")["run_name"].alias("run_name"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        status.otherwise("failed").alias("status"),
        F.count("*").alias("total_jobs"),
        F.count_if("passed").alias("passed_jobs"),
        *map(_sum_or_zero, ("total_steps", "records_processed", "records_loaded")),
        F.max(F.when(~F.col("passed"), F.col("last_error")))["error"].alias(
            "error_message"
        ),
        F.to_json(metadata).alias("metadata"),
    )


def append_audit_log(
    warehouse: Warehouse, run_audit: DataFrame, job_type: str
) -> DataFrame:
    """Append :func:`build_run_audit` output to the job log table and return the written rows."""
    create_tables(warehouse, JOB_LOGS)
    audit_df = run_audit.select(
        "run_id",
        F.col("run_name").alias("job_name"),
        F.lit(job_type).alias("job_type"),
        "start_time",
        "end_time",
        "status",
        "records_processed",
        "records_loaded",
        "error_message",
        "metadata",
        timestamp_ntz_literal(utc_now()).alias("created_at"),
    )
    return warehouse.append(JOB_LOGS, audit_df)


def summarize_steps(step_log: DataFrame) -> DataFrame:
    """Return the run, step, success and error counts and the time range for each ``run_name``."""
    entries = step_log.select(*_ENTRY_KEY, "run_name", "status", "logged_at").distinct()
    return entries.groupBy("run_name").agg(
        F.count_distinct("run_id").alias("run_count"),
        F.count("*").alias("total_steps"),
        F.count_if(F.col("status") == "success").alias("successful_steps"),
        F.count_if(F.col("status") == "error").alias("failed_steps"),
        F.min("logged_at").alias("start_time"),
        F.max("logged_at").alias("end_time"),
    )


def summarize_loads(load_log: DataFrame) -> DataFrame:
    """Return the entry count, operations, rows written and tables written for each run."""
    entries = load_log.select(
        *_ENTRY_KEY, "operation", "table_name", "rows_count"
    ).distinct()
    is_write = F.col("operation") != READ_OPERATION
    return entries.groupBy("run_id").agg(
        F.count("*").alias("total_loads"),
        F.sum(F.when(is_write, F.col("rows_count")).otherwise(0)).alias(
            "total_rows_loaded"
        ),
        F.sort_array(F.collect_set(F.when(is_write, F.col("table_name")))).alias(
            "tables_loaded"
        ),
        F.sort_array(F.collect_set("operation")).alias("operations"),
    )


def _sum_or_zero(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).alias(name)
