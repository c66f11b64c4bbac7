"""Streaming jobs that monitor incoming file quality and job step status.

They accept arbitrarily late data, so a state store would grow without bound. Instead, each batch is
aggregated independently and merged into only the partitions that contain its files or runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_not_null
from tillhouse.functions.parsing import parse_date
from tillhouse.functions.times import to_epoch_micros
from tillhouse.plans.run_log import STEP_SCHEMA
from tillhouse.session import create_local_df
from tillhouse.storage.maintenance import merge_into_partitions
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.feeds import Feed
from tillhouse.streaming.runner import process_available

FILE_QUALITY = "analytics.file_quality"
STEP_STATUS = "analytics.step_status"
# All start and end events, including end events whose start has not arrived yet.
STEP_EVENTS = "analytics.step_events"

_FILE_COUNT_COLUMNS = ("row_count", "invalid_amounts", "missing_keys", "invalid_dates")
_STEP_KEY_COLUMNS = ("run_id", "start_no", "job_name", "step")


def compute_file_quality(feed: DataFrame) -> DataFrame:
    """Count total and invalid rows per sales file. A file with any invalid amount fails."""
    amount = F.col("total_amount")
    conditions = (
        F.lit(True),
        amount.isNull() | (amount <= 0),
        ~all_not_null(["sale_id", "user_id", "product_id"]),
        parse_date(F.col("sale_date")).isNull(),
    )
    count_cols = (
        condition.cast("bigint").alias(name)
        for condition, name in zip(conditions, _FILE_COUNT_COLUMNS)
    )
    return _aggregate_file_counts(feed.select("source_file", *count_cols))


def extract_step_events(steps: DataFrame) -> DataFrame:
    """Extract start and end events from log entries, pairing them where both are present.

    A step ends with the next entry in its run, if that entry has the same job and step. An end
    event is keyed by the entry number of its expected start, so the pairing is independent of
    arrival order and unaffected by duplicates.
    """
    is_start = F.col("status") == "started"
    is_end = F.col("status").isin("success", "error")
    event_cols = {
        "start_no": F.col("entry_no").cast("bigint") - is_end.cast("int"),
        "started_at": F.when(is_start, F.col("logged_at")),
        "ended_at": F.when(is_end, F.col("logged_at")),
        "failed": F.col("status") == "error",
    }
    return _pair_step_events(steps.filter(is_start | is_end).withColumns(event_cols))


def compute_step_status(events: DataFrame) -> DataFrame:
    """Return the ``outcome`` and duration of each started step from :func:`extract_step_events`.

    Steps without an end event have the outcome ``open``.
    """
    outcome = F.when(F.col("ended_at").isNull(), "open").when(F.col("failed"), "error")
    return events.filter("started_at IS NOT NULL").select(
        "run_id",
        F.col("start_no").cast("int").alias("entry_no"),
        "job_name",
        "step",
        "started_at",
        "ended_at",
        outcome.otherwise("success").alias("outcome"),
        (
            to_epoch_micros(F.col("ended_at")) - to_epoch_micros(F.col("started_at"))
        ).alias("duration_us"),
    )


def monitor_files(feed: Feed, warehouse: Warehouse) -> None:
    """Update ``FILE_QUALITY`` from a stream of sales rows using :func:`compute_file_quality`."""
    count_fields = ", ".join(f"{name} bigint" for name in _FILE_COUNT_COLUMNS)
    schema = f"source_file string, {count_fields}, status string"
    warehouse.create(FILE_QUALITY, schema, hash_of="source_file")

    def merge_batch(batch: DataFrame, load_id: str) -> None:
        merge_into_partitions(
            warehouse,
            FILE_QUALITY,
            compute_file_quality(batch),
            _aggregate_file_counts,
            load_id,
        )

    process_available(feed, warehouse, "file_quality", merge_batch)


def monitor_steps(steps: Feed, warehouse: Warehouse) -> None:
    """Update ``STEP_STATUS`` from a stream of log entries using :func:`compute_step_status`."""
    empty_events = extract_step_events(
        create_local_df(warehouse.spark, [], STEP_SCHEMA)
    )
    warehouse.create(STEP_EVENTS, empty_events.schema, hash_of="run_id")
    warehouse.create(
        STEP_STATUS, compute_step_status(empty_events).schema, hash_of="run_id"
    )

    def merge_batch(batch: DataFrame, load_id: str) -> None:
        merged_events = merge_into_partitions(
            warehouse,
            STEP_EVENTS,
            extract_step_events(batch),
            _pair_step_events,
            load_id,
        )
        partitions = warehouse.parts(STEP_STATUS, merged_events)
        unchanged_rows = warehouse.read(STEP_STATUS, partitions).join(
            merged_events, "run_id", "left_anti"
        )
        warehouse.rewrite(
            STEP_STATUS,
            unchanged_rows.unionByName(compute_step_status(merged_events)),
            partitions,
            load_id,
        )

    process_available(steps, warehouse, "step_status", merge_batch)


def _aggregate_file_counts(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("source_file").agg(
        *(F.sum(name).alias(name) for name in _FILE_COUNT_COLUMNS)
    )
    status = F.when(F.col("invalid_amounts") == 0, "pass").otherwise("fail")
    return totals.withColumn("status", status)


def _pair_step_events(events: DataFrame) -> DataFrame:
    agg_exprs = (
        F.max(name).alias(name) for name in ("started_at", "ended_at", "failed")
    )
    return events.groupBy(*_STEP_KEY_COLUMNS).agg(*agg_exprs)
