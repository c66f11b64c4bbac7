"""The extract step of a job: read the source defined in the job spec and add lineage columns.

``"type": "csv"`` takes one of:

- ``file_paths``: files, directories or glob patterns, with ``sep`` and ``encoding`` as ``options``.
- ``file_table``: a Parquet table with one row per fetched file.
- ``block_table``: a Parquet table of large files split into numbered blocks.
- ``parsed_rows``: a Parquet table of previously parsed CSV rows, optionally projected to the given
  ``columns``.

Each file is validated in full, and unreadable files are reported. A ``schema`` selects columns by
their snake-case names, or by their original headers with ``"exact_headers": true``. Without a
schema, types are inferred, except that values remain strings if they are read from a table or the
spec sets ``"as_text": true``.

``"type": "api"`` takes an ``endpoint``, an optional ``schema``, and either stored responses
(``replies``) or a live ``service`` (the fields of :class:`RestService`, with ``token_variable``
naming the environment variable that holds the token). Additional keys are ``params``, ``data_key``,
``flatten``, ``paged`` and ``max_pages``.

``"type": "json"`` and ``"type": "parquet"`` take ``file_paths``. JSON sources also accept a
``file_table`` in place of the paths, and an optional ``schema``.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import DataError
from tillhouse.functions.columns import base_name, columns
from tillhouse.functions.times import timestamp_ntz_literal
from tillhouse.operators.shaping import flatten_structs
from tillhouse.session import to_struct_type, create_local_df
from tillhouse.sources import (
    csv_blocks,
    csv_drops,
    json_text,
    landing,
    paging,
    replies,
    rest,
)
from tillhouse.sources.csv_files import csv_to_dataframe, open_csv_files
from tillhouse.sources.tables import repartition_small_scan
from tillhouse.storage.scratch import Stager

Spec = Mapping[str, Any]


@dataclass(frozen=True)
class ExtractResult:
    """Extracted rows, skipped input by category, and whether rows are schemaless named values."""

    rows: DataFrame
    findings: Mapping[str, DataFrame] = field(default_factory=dict)
    has_named_values: bool = False


def extract(
    spark: SparkSession, spec: Spec, run_time: datetime, stager: Stager
) -> ExtractResult:
    """Read a job's source, adding ``run_time`` as ``extraction_timestamp`` if it has none.

    Text formats are parsed once and staged, because downstream steps scan their input repeatedly.
    """
    source_type = spec.get("type", "csv")
    if source_type not in _EXTRACTORS:
        raise ValueError(
            f"unknown source type {source_type!r}; choose from {list(_EXTRACTORS)}"
        )
    result = _EXTRACTORS[source_type](spark, spec, stager)
    if "extraction_timestamp" in result.rows.columns:
        return result
    timestamped_df = result.rows.withColumn(
        "extraction_timestamp", timestamp_ntz_literal(run_time)
    )
    return ExtractResult(timestamped_df, result.findings, result.has_named_values)


def _extract_csv(spark: SparkSession, spec: Spec, stager: Stager) -> ExtractResult:
    if "parsed_rows" in spec:
        df = spark.read.parquet(spec["parsed_rows"])
        return ExtractResult(
            df.select(*columns(spec["columns"])) if "columns" in spec else df
        )
    if source := spec.get("file_table"):
        csv = csv_drops.stage_csv_files(
            landing.filter_by_format(spark.read.parquet(source), "csv"), stager
        )
    elif source := spec.get("block_table"):
        csv = csv_blocks.parse_chunks(
            csv_blocks.merge_blocks_into_chunks(spark.read.parquet(source)), stager
        )
    else:
        source = list(map(str, spec["file_paths"]))
        csv = open_csv_files(spark, source, stager, **spec.get("options", {}))
    csv_drops.require_readable(csv.files, source)

    findings = {"skipped_files": csv_drops.get_unreadable_files(csv.files)}
    if "schema" not in spec and spec.get("as_text", "file_paths" not in spec):
        return ExtractResult(
            stager(csv_drops.read_schemaless_records(csv)),
            findings,
            has_named_values=True,
        )
    return ExtractResult(
        stager(
            csv_to_dataframe(csv, _get_schema(spec), spec.get("exact_headers", False))
        ),
        findings,
    )


def _extract_api(spark: SparkSession, spec: Spec, stager: Stager) -> ExtractResult:
    is_live = "replies" not in spec
    responses = (
        _fetch_api_responses(spark, spec, stager)
        if is_live
        else spark.read.parquet(spec["replies"])
    )
    if spec.get("paged"):
        pages = stager(
            paging.parse_pages(responses.filter(F.col("endpoint") == spec["endpoint"]))
        )
        pagination_status = stager(
            paging.get_pagination_status(pages, spec.get("max_pages"))
        )
        records = paging.extract_paged_records(pages, pagination_status).drop(
            "page", "complete"
        )
        failed_calls = paging.get_failed_paged_calls(pagination_status).select(
            "call_id", "problem"
        )
    else:
        calls = stager(
            replies.parse_unpaged_calls(
                responses, spec["endpoint"], spec.get("data_key")
            )
        )
        records = replies.explode_records(calls)
        failed_calls = replies.get_failed_calls(calls)
    if is_live:
        if failure := failed_calls.first():
            raise DataError(f"the call to {spec['endpoint']} failed: {failure.problem}")
        records = records.drop("call_id")
    df = json_text.extract_record_fields(records.drop("position"), _get_schema(spec))
    df = stager(flatten_structs(df) if spec.get("flatten") else df)
    return ExtractResult(df, {} if is_live else {"failed_calls": failed_calls})


def _fetch_api_responses(spark: SparkSession, spec: Spec, stager: Stager) -> DataFrame:
    service_config = dict(spec["service"])
    if "token_variable" in service_config:
        service_config["token"] = os.environ[service_config.pop("token_variable")]
    service = rest.RestService(**service_config)
    params = [(name, str(value)) for name, value in spec.get("params", {}).items()]
    schema = "call_id bigint, endpoint string, params map<string,string>"
    request_df = create_local_df(spark, [(1, spec["endpoint"], params)], schema)
    if spec.get("paged"):
        return rest.fetch_pages(request_df, service, spec.get("max_pages"), stager)
    return rest.fetch(request_df, service, stager)


def _extract_json(spark: SparkSession, spec: Spec, stager: Stager) -> ExtractResult:
    if "file_table" in spec:
        files = landing.filter_by_format(spark.read.parquet(spec["file_table"]), "json")
        lines = json_text.split_into_lines(repartition_small_scan(files, "file_path"))
    else:
        lines = json_text.read_lines(spark, spec["file_paths"])
    lines = json_text.parse_lines(lines, stager)
    source_file = base_name(F.col("file_path")).alias("source_file")
    records = lines.filter("NOT is_corrupt").select(source_file, "record")
    corrupt_lines = lines.filter("is_corrupt").select("file_path", "line")
    return ExtractResult(
        stager(json_text.extract_record_fields(records, _get_schema(spec))),
        {"corrupt": corrupt_lines},
    )


def _extract_parquet(spark: SparkSession, spec: Spec, _stager: Stager) -> ExtractResult:
    df = spark.read.options(**spec.get("options", {})).parquet(*spec["file_paths"])
    has_lineage = "source_file" in df.columns
    return ExtractResult(
        df if has_lineage else df.withColumn("source_file", landing.source_file_name())
    )


def _get_schema(spec: Spec):
    return to_struct_type(spec["schema"]) if "schema" in spec else None


_EXTRACTORS = {
    "csv": _extract_csv,
    "api": _extract_api,
    "json": _extract_json,
    "parquet": _extract_parquet,
}
