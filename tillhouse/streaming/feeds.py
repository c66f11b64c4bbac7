"""Streaming sources that parse incoming files into rows.

Text files are parsed per micro-batch with the same code as batch jobs. Columns are therefore
matched by name, and malformed files or lines are quarantined without failing the stream or
affecting other records.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.columns import LINEAGE_COLUMNS, base_name, column, columns
from tillhouse.functions.parsing import parse_text
from tillhouse.functions.times import from_epoch_micros
from tillhouse.operators.shaping import union_all
from tillhouse.session import to_struct_type
from tillhouse.sources import csv_drops, csv_files, json_text, landing
from tillhouse.sources.csv_drops import CsvFiles
from tillhouse.storage.lake import validate_format
from tillhouse.storage.scratch import Stager

MIXED_FORMAT = "mixed"

# By default, Spark ignores new files that are over a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"
_TEXT_FORMATS = ("csv", "json")
_FILE_COLUMNS = ("file_path", "modified_at")


class ParsedBatch(NamedTuple):
    """The parsed rows of a micro-batch, and its rejected files and lines keyed by category."""

    rows: DataFrame
    findings: Mapping[str, DataFrame]


class Feed(NamedTuple):
    """A streaming DataFrame and the function that parses each of its micro-batches."""

    stream: DataFrame
    parse: Callable[[DataFrame, Stager], ParsedBatch] = lambda batch_df, _: ParsedBatch(
        batch_df, {}
    )


def create_directory_feed(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> Feed:
    """Create a feed of the files arriving in ``source_dir``. Missing or invalid values become null.

    With the ``mixed`` format, each file is parsed as CSV or JSON Lines based on its extension. For
    text files, the schema's ``file_path`` and lineage columns come from the file's path and
    modification time, not its contents. Empty files and names that start with a dot or an
    underscore are treated as not yet delivered.
    """
    schema, reader = to_struct_type(schema), spark.readStream.option(
        "maxFileAge", _MAX_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if (
        file_format != MIXED_FORMAT
        and (file_format := validate_format(file_format)) == "parquet"
    ):
        return Feed(reader.schema(schema).parquet(source_dir))

    def parse(lines: DataFrame, stager: Stager) -> ParsedBatch:
        def parse_csv(csv_lines: DataFrame) -> ParsedBatch:
            return _parse_csv_batch(
                csv_files.parse_scanned_lines(csv_lines, stager), schema
            )

        def parse_json(json_lines: DataFrame) -> ParsedBatch:
            modified_at = from_epoch_micros(F.col("micros")).alias("modified_at")
            line = F.make_valid_utf8(F.col("line").cast("string")).alias("line")
            return _parse_json_batch(
                json_lines.select(file_path, modified_at, line), schema, stager
            )

        file_path = landing.decode_path(F.col("uri")).alias("file_path")
        parsers = {"csv": parse_csv, "json": parse_json}
        if file_format in parsers:
            return parsers[file_format](lines)
        extension = F.lower(F.substring_index("uri", ".", -1))
        unsupported_files = (
            lines.filter(~extension.isin(*parsers)).select(file_path).distinct()
        )
        return _union_batches(
            *(
                parser(lines.filter(extension == fmt))
                for fmt, parser in parsers.items()
            ),
            unsupported_files,
        )

    return Feed(
        csv_files.with_file_metadata(reader.text(source_dir, lineSep="\n")), parse
    )


def create_file_rows_feed(files: DataFrame, schema: StructType | str) -> Feed:
    """Create a feed from a stream with one row per file; see :mod:`tillhouse.sources.landing`."""
    schema = to_struct_type(schema)

    def parse(batch_df: DataFrame, stager: Stager) -> ParsedBatch:
        staged_csv = csv_drops.stage_csv_files(
            landing.filter_by_format(batch_df, "csv"), stager
        )
        json_lines = json_text.split_into_lines(
            landing.filter_by_format(batch_df, "json"), "modified_at"
        )
        unsupported_files = batch_df.filter(
            ~F.lower("file_format").isin(*_TEXT_FORMATS)
        ).select("file_path")
        return _union_batches(
            _parse_csv_batch(staged_csv, schema),
            _parse_json_batch(json_lines, schema, stager),
            unsupported_files,
        )

    return Feed(files, parse)


def _parse_csv_batch(staged_csv: CsvFiles, schema: StructType) -> ParsedBatch:
    record_schema = _record_schema(schema)
    raw_df = csv_drops.select_string_columns(
        staged_csv, record_schema.names, carried=_FILE_COLUMNS
    )
    parsed_df = raw_df.withColumns(
        {f.name: parse_text(column(f.name), f.dataType) for f in record_schema}
    )
    return ParsedBatch(
        _with_lineage(parsed_df, schema),
        {"skipped_files": csv_drops.get_unreadable_files(staged_csv.files)},
    )


def _parse_json_batch(
    lines: DataFrame, schema: StructType, stager: Stager
) -> ParsedBatch:
    lines = json_text.parse_lines(lines, stager)
    valid_df = lines.filter("NOT is_corrupt").select(*_FILE_COLUMNS, "record")
    parsed_df = _with_lineage(
        json_text.extract_record_fields(valid_df, _record_schema(schema)), schema
    )
    return ParsedBatch(
        parsed_df,
        {"corrupt_lines": lines.filter("is_corrupt").select("file_path", "line")},
    )


def _union_batches(
    csv_batch: ParsedBatch, json_batch: ParsedBatch, unsupported_files: DataFrame
) -> ParsedBatch:
    unknown_format_df = unsupported_files.withColumn("problem", F.lit("unknown format"))
    skipped_files = union_all([csv_batch.findings["skipped_files"], unknown_format_df])
    return ParsedBatch(
        union_all([csv_batch.rows, json_batch.rows]),
        {"skipped_files": skipped_files, **json_batch.findings},
    )


def _record_schema(schema: StructType) -> StructType:
    return StructType(
        [field for field in schema if field.name not in ("file_path", *LINEAGE_COLUMNS)]
    )


def _with_lineage(df: DataFrame, schema: StructType) -> DataFrame:
    lineage = dict(
        zip(LINEAGE_COLUMNS, (base_name(F.col("file_path")), F.col("modified_at")))
    )
    return df.withColumns(lineage).select(*columns(schema.names))
