"""Queries that read and profile the raw store files in the landing zone."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.findings import report
from tillhouse.plans.standard_jobs import SALE_RECORD_SCHEMA
from tillhouse.session import to_struct_type, run_concurrently
from tillhouse.sources import csv_drops, csv_profiles, json_text, landing
from tillhouse.sources.tables import read_table, repartition_small_scan
from tillhouse.storage.warehouse import Warehouse


def csv_files_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all readable CSV files into one typed DataFrame, and report the skipped files."""
    warehouse = Warehouse.sandbox(spark)
    inspected_df = warehouse.stage(_load_inspected_files(spark, data_dir))
    csv_drops.require_readable(inspected_df, "landing_files")
    report(
        warehouse, "reports.skipped_files", csv_drops.get_unreadable_files(inspected_df)
    )
    return csv_drops.read_records(
        inspected_df, to_struct_type(f"{SALE_RECORD_SCHEMA}, till_note string")
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer one type per column across all CSV files, and identify files with type conflicts."""
    return csv_profiles.infer_column_types(
        Warehouse.sandbox(spark).stage(_load_inspected_files(spark, data_dir))
    )


def csv_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each CSV file's size, shape and column types. The saved report also has a sample."""
    profiles_df = csv_profiles.profile_files(_load_inspected_files(spark, data_dir))
    return (
        Warehouse.sandbox(spark)
        .replace("reports.file_profiles", profiles_df)
        .drop("sample")
    )


def standardize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header's standardized names and the number of files where they would collide."""
    return csv_profiles.profile_headers(_load_inspected_files(spark, data_dir))


def jsonl_files_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of all JSON files as sales. Corrupt lines and unknown formats are reported."""
    warehouse = Warehouse.sandbox(spark)
    files_df = read_table(spark, data_dir, "landing_files")
    json_files_df = repartition_small_scan(
        landing.filter_by_format(files_df, "json"), "file_path"
    )
    lines_df = json_text.parse_lines(
        json_text.split_into_lines(json_files_df), warehouse.stage
    )
    findings = {
        "reports.corrupt_lines": lines_df.filter("is_corrupt").select(
            "file_path", "line_no", "line"
        ),
        "reports.unsupported_files": landing.get_unsupported_files(files_df),
    }
    run_concurrently(
        spark, (partial(report, warehouse, *finding) for finding in findings.items())
    )
    return json_text.extract_record_fields(
        lines_df.drop("line"), to_struct_type(SALE_RECORD_SCHEMA)
    )


def _load_inspected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    files_df = landing.filter_by_format(
        read_table(spark, data_dir, "landing_files"), "csv"
    )
    return csv_drops.inspect_files(repartition_small_scan(files_df, "file_path"))
