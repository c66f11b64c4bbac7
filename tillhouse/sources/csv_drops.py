"""Strict parsing of many CSV files with differing headers, from a DataFrame with one row per file.

A file is *unreadable*, and skipped entirely, if it has no content, no header, a duplicate header
name, an improperly terminated quoted field, or a record with more fields than its header. Shorter
records are padded with nulls, empty lines are skipped, and whitespace is not trimmed.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.errors import DataError
from tillhouse.functions import csv_text
from tillhouse.functions.columns import all_not_null, base_name, column
from tillhouse.functions.parsing import parse_text
from tillhouse.operators.cleaning import DEFAULT_MISSING_THRESHOLD, clean
from tillhouse.operators.shaping import (
    snake_case,
    standardize_name,
    with_expensive_column,
)
from tillhouse.sources.tables import repartition_small_scan
from tillhouse.storage.scratch import Stager, stage

LARGE_FILE_BYTES = 1 << 20

NO_CONTENT, NO_HEADER = "no content", "no header"


class CsvFiles(NamedTuple):
    """Files with their ``header`` and ``problem``, plus a record reader like :func:`records`."""

    files: DataFrame
    records: Callable[..., DataFrame]


def stage_csv_files(files_df: DataFrame, stager: Stager = stage) -> CsvFiles:
    """Inspect the files once and stage the result for reuse by downstream queries."""
    return CsvFiles(
        stager(inspect_files(repartition_small_scan(files_df, "file_path"))), records
    )


def inspect_files(files_df: DataFrame) -> DataFrame:
    """Add each file's ``header``, ``is_large`` flag and ``problem`` (null if it is readable)."""
    content = F.col("content")
    header = F.col("header")
    first_record = F.nullif(csv_text.extract_header(content), F.lit(""))
    files_df = with_expensive_column(
        files_df, "header", csv_text.split_fields(first_record)
    )
    problem = detect_file_problem(
        content.isNull(), header, csv_text.is_well_formed(content, F.size(header))
    )
    files_df = with_expensive_column(files_df, "problem", problem)
    return files_df.withColumn("is_large", F.octet_length(content) > LARGE_FILE_BYTES)


def detect_file_problem(
    is_content_null: Column, header: Column, is_well_formed: Column
) -> Column:
    """Return a file's first validation error, or null if it is readable."""
    return (
        F.when(is_content_null, NO_CONTENT)
        .when(header.isNull(), NO_HEADER)
        .when(F.size(F.array_distinct(header)) < F.size(header), "repeated header name")
        .when(~is_well_formed, "broken quote or overlong record")
    )


def require_readable(inspected: DataFrame, source: object) -> None:
    """Raise a ``DataError`` naming ``source`` if none of the files is readable."""
    if filter_readable(inspected).isEmpty():
        raise DataError(f"there is no readable CSV file in {source}")


def filter_readable(inspected: DataFrame) -> DataFrame:
    """Return the inspected files that passed validation."""
    return inspected.filter("problem IS NULL")


def get_unreadable_files(inspected: DataFrame) -> DataFrame:
    """Return the ``file_path`` and ``problem`` of each file that failed validation."""
    return inspected.filter("problem IS NOT NULL").select("file_path", "problem")


def records(
    inspected: DataFrame, *carried: str, with_header: bool = False
) -> DataFrame:
    """Explode the readable files into one row per record, with ``record_no`` and ``fields``.

    Data records are numbered from 1, and the header is record 0. Records from large files are
    repartitioned before being split into fields; records from small files need no shuffle.
    """
    exploded_records = F.posexplode(csv_text.split_records(F.col("content"))).alias(
        "record_no", "text"
    )
    is_large = F.col("is_large")
    small_files_df, large_files_df = (
        filter_readable(inspected)
        .filter(size_filter)
        .select(*carried, exploded_records)
        for size_filter in (~is_large, is_large)
    )
    records_df = small_files_df.union(large_files_df.repartition("record_no", "text"))
    records_df = records_df if with_header else records_df.filter("record_no > 0")
    return with_expensive_column(
        records_df, "fields", csv_text.split_fields(F.col("text"))
    ).drop("text")


def select_string_columns(
    csv_files: CsvFiles,
    col_names: Sequence[str],
    exact: bool = False,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return all data records with the ``carried`` file columns and one string column per name.

    Headers are matched by snake-case name, or verbatim if ``exact`` is set, and the leftmost match
    is used. Missing columns and missing-value tokens become null, except that a missing
    ``source_file`` column defaults to the file name.
    """
    return _select_string_columns(csv_files, col_names, exact, carried, carried)


def read_records(inspected: DataFrame, schema: StructType) -> DataFrame:
    """Parse all records to ``schema``, prepending ``file_path``, ``record_no`` and ``source_file``.

    Columns are matched as in :func:`select_string_columns`. Unparseable values become null.
    """
    passthrough_cols = ("file_path", "record_no")
    raw_df = _select_string_columns(
        CsvFiles(inspected, records), schema.names, False, (), passthrough_cols
    )
    typed_cols = (
        parse_text(column(field.name), field.dataType).alias(field.name)
        for field in schema
    )
    return raw_df.select(
        *passthrough_cols,
        base_name(F.col("file_path")).alias("source_file"),
        *typed_cols,
    )


def read_schemaless_records(csv_files: CsvFiles) -> DataFrame:
    """Return each record as ``cells``, its non-missing name/value pairs, and ``source_file``.

    The cells are sorted by exact header name, so identical records compare equal regardless of the
    column order in their files. A file without a header line contributes names that no other file
    has, so the set of all names can be far too large for a schema. See :func:`clean_named_values`.
    """
    cells = F.arrays_zip(F.col("header").alias("name"), F.col("fields").alias("value"))
    non_null_cells = F.filter(
        cells, lambda cell: csv_text.null_if_missing(cell["value"]).isNotNull()
    )
    return csv_files.records(csv_files.files, "file_path", "header").select(
        F.sort_array(non_null_cells).alias("cells"),
        base_name(F.col("file_path")).alias("source_file"),
    )


def clean_named_values(
    rows: DataFrame,
    remove_duplicates: bool = True,
    handle_missing: str = "drop",
    missing_threshold: float = DEFAULT_MISSING_THRESHOLD,
    required: Collection[str] = (),
    stager: Stager = stage,
    report_dropped: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Clean rows from :func:`read_schemaless_records` like :func:`tillhouse.operators.cleaning.clean`.

    Only the header names retained by cleaning become columns. ``required`` lists snake-case names
    that must be retained. ``report_dropped`` is called with the dropped names, as a DataFrame of
    ``column_name`` and ``value_count``.
    """
    rows = stager(rows.distinct() if remove_duplicates else rows)
    row_count = rows.count()
    value_counts = rows.select(F.explode("cells.name").alias("column_name")).groupBy(
        "column_name"
    )
    value_counts = stager(value_counts.agg(F.count("*").alias("value_count")))
    null_ratio = (row_count - F.col("value_count")) / max(row_count, 1)
    is_sparse = null_ratio > (missing_threshold if handle_missing == "drop" else 1.0)
    if report_dropped:
        report_dropped(value_counts.filter(is_sparse))
    retained_cols = sorted(
        name for name, _ in value_counts.filter(~is_sparse).collect()
    )
    standardized_names = [
        snake_case(name) for name in [*retained_cols, *rows.drop("cells").columns]
    ]
    if len(set(standardized_names)) < len(standardized_names):
        raise DataError(f"columns among {retained_cols} would get clashing names")
    missing_cols = [name for name in required if name not in standardized_names]
    if missing_cols and row_count:
        raise DataError(
            f"needed columns {missing_cols} are absent or over {missing_threshold:.0%} null"
        )

    wide_df = cells_to_columns(rows, retained_cols + missing_cols)
    if handle_missing == "drop":
        return wide_df.filter(all_not_null(retained_cols))
    return clean(
        wide_df, remove_duplicates=False, handle_missing=handle_missing, stager=stager
    )


def cells_to_columns(rows: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Expand the ``cells`` with the given header names into string columns."""
    cell_map_df = with_expensive_column(rows, "cells", F.map_from_entries("cells"))
    other_cols = (name for name in rows.columns if name != "cells")
    return cell_map_df.select(
        *(F.col("cells")[name].alias(name) for name in col_names), *other_cols
    )


def _select_string_columns(
    csv_files: CsvFiles,
    col_names: Sequence[str],
    exact: bool,
    carried: Sequence[str],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    header_names = (
        F.col("header")
        if exact
        else F.transform("header", lambda name: standardize_name(name))
    )
    lookup_names = col_names if exact else map(snake_case, col_names)
    positions = F.array(
        *(F.array_position("known_as", name).cast("int") - 1 for name in lookup_names)
    )
    indexed_files_df = csv_files.files.withColumn("known_as", header_names).withColumn(
        "places", positions
    )

    def extract_field(name: str, position: Column) -> Column:
        value = csv_text.null_if_missing(F.get("fields", position))
        if name == "source_file":
            value = F.when(position < 0, base_name(F.col("file_path"))).otherwise(value)
        return value.alias(name)

    string_cols = (
        extract_field(name, F.col("places")[index])
        for index, name in enumerate(col_names)
    )
    file_cols = dict.fromkeys(["file_path", "places", *carried])
    # Use the `inline` generator so each value is evaluated once, not in every branch that parses it.
    return csv_files.records(indexed_files_df, *file_cols).select(
        *passthrough_cols, F.inline(F.array(F.struct(*string_cols)))
    )
