"""Queries that parse stored responses from the retailer's REST API."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.findings import report
from tillhouse.plans.standard_jobs import SALE_RECORD_SCHEMA
from tillhouse.session import to_struct_type
from tillhouse.sources import json_leaves, paging, replies
from tillhouse.sources.json_text import extract_record_fields
from tillhouse.sources.tables import read_table
from tillhouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

API_USER_SCHEMA = (
    "user_id bigint, name string, email string, age int, "
    "address struct<town: string, zone: struct<code: int, rural: boolean>>, tags array<string>"
)
_LINEAGE_COLUMNS = ("source_endpoint", "extraction_timestamp")


def api_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's final response under the retry policy and the backoff before it."""
    return replies.summarize_retries(read_table(spark, data_dir, "api_responses"))


def api_payload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, size and payload structure of each response."""
    return replies.profile_payloads(read_table(spark, data_dir, "api_responses"))


def api_paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract sales from all paginated calls and report incomplete or empty calls."""
    responses_df = read_table(spark, data_dir, "api_responses").filter(
        "endpoint = 'sales'"
    )
    warehouse = Warehouse.sandbox(spark)
    pages_df = warehouse.stage(paging.parse_pages(responses_df))
    status_df = warehouse.stage(paging.get_pagination_status(pages_df))
    report(
        warehouse, "reports.troubled_calls", paging.get_failed_paged_calls(status_df)
    )
    sale_schema = to_struct_type(SALE_RECORD_SCHEMA)
    sales_df = extract_record_fields(
        paging.extract_paged_records(pages_df, status_df), sale_schema
    )
    return sales_df.select(
        "call_id", "page", "position", "complete", *sale_schema.names
    )


def api_call_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paginated call's last page and whether it is complete or must resume there."""
    status_df = paging.get_pagination_status(
        paging.parse_pages(read_table(spark, data_dir, "api_responses"))
    )
    return status_df.select("call_id", "last_page", "complete")


def api_keyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract users from all responses, keeping nested fields. Report calls with no payload."""
    responses_df = read_table(spark, data_dir, "api_responses")
    warehouse = Warehouse.sandbox(spark)
    calls_df = warehouse.stage(
        replies.parse_unpaged_calls(responses_df, "users", data_key="users")
    )
    report(warehouse, "reports.failed_calls", replies.get_failed_calls(calls_df))
    return extract_record_fields(
        replies.explode_records(calls_df), to_struct_type(API_USER_SCHEMA)
    ).drop(*_LINEAGE_COLUMNS)


def api_object_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten user profiles to JSON leaf values. Also store a pivot with one column per path."""
    profiles_df = replies.get_object_bodies(
        read_table(spark, data_dir, "api_responses"), "profile"
    )
    warehouse = Warehouse.sandbox(spark)
    leaves_df = json_leaves.leaves(profiles_df, "call_id", "body")
    leaves_df = warehouse.replace("raw_data.profile_leaves", leaves_df)
    try:
        warehouse.replace(
            "raw_data.profiles", json_leaves.pivot_leaves(leaves_df, "call_id")
        )
    except (PySparkException, Py4JJavaError):
        # Profile settings are free-form, so the number of paths may exceed the column limit.
        logger.exception(
            "the profiles are stored only as leaves, without a column for each path"
        )
    return leaves_df
