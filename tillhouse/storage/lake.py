"""Read and write data lake datasets: CSV, JSON Lines or Parquet directories at any Hadoop URI."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillhouse.functions.columns import column
from tillhouse.functions.csv_text import MISSING_TOKENS, null_if_missing
from tillhouse.functions.times import epoch_millis
from tillhouse.storage.files import HadoopPath, TempDirectory
from tillhouse.storage.maintenance import BACKUP_TIME_FORMAT

FORMATS = ("csv", "json", "parquet")

# Options for standard, lossless CSV. By default Spark escapes with backslashes, treats NUL as an
# escape character, trims values, alters embedded line breaks and drops microseconds.
CSV_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
_CSV_OPTIONS = CSV_DIALECT | {
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_WRITE_OPTIONS = {
    # Multiline CSV is not splittable, so cap the size of each file.
    "csv": _CSV_OPTIONS | {"maxRecordsPerFile": 1_000_000},
    "json": {"ignoreNullFields": False},
    "parquet": {},
}
_READ_OPTIONS = {
    "csv": _CSV_OPTIONS
    | {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"},
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}


def write_dataset(df: DataFrame, location: str, file_format: str = "csv") -> None:
    """Write ``df`` to ``location``, replacing any existing dataset.

    The new files are fully written before they are swapped in, so a failed write leaves the
    previous dataset readable. The previous version is retained in the hidden sibling directory
    ``_editions``. JSON Lines output has explicit nulls, and encodes dates and timestamps as epoch
    milliseconds.
    """
    file_format = validate_format(file_format)
    options = _WRITE_OPTIONS[file_format]
    if file_format == "json":
        df = timestamps_to_epoch_millis(df)
    if file_format == "csv" and len(df.columns) == 1:
        # Without quoting, a null in a single-column file is an empty line, which readers skip.
        options = options | {"quoteAll": True}
    target = HadoopPath(df.sparkSession, location)
    staging_path = _new_version_path(target, "draft")
    df.write.save(str(staging_path), file_format, **options)
    _swap_into_place(staging_path, target)


def write_document(header: str, entries: DataFrame, footer: str, path: str) -> None:
    """Write a single file of ``header``, the comma-separated ``entries`` in order, and ``footer``.

    Spark writes the entries in parallel, and the part files are then concatenated. An existing
    file is replaced in the same way as in :func:`write_dataset`.
    """
    target = HadoopPath(entries.sparkSession, path)
    staging_dir = TempDirectory(
        entries.sparkSession, str(target.parent / "_editions"), target.name
    )
    try:
        entries.select(F.concat(F.lit(","), *entries.columns)).write.text(
            str(staging_dir), "none"
        )
        part_names = [name for name in staging_dir.names() if name.startswith("part-")]
        part_files = (
            staging_dir / name
            for name in sorted(part_names, key=lambda name: int(name.split("-")[1]))
        )
        (staging_dir / "whole").write_joined(header, part_files, footer)
        _swap_into_place(staging_dir / "whole", target)
    finally:
        staging_dir.remove()


def read_dataset(
    spark: SparkSession,
    location: str,
    file_format: str = "csv",
    schema: StructType | str | None = None,
    missing_tokens: Collection[str] = MISSING_TOKENS,
    **options,
) -> DataFrame:
    """Read :func:`write_dataset` output. For CSV, strings in ``missing_tokens`` become null."""
    file_format = validate_format(file_format)
    inference_options = (
        {"inferSchema": True} if file_format == "csv" and schema is None else {}
    )
    options = _READ_OPTIONS[file_format] | inference_options | options
    df = spark.read.load(location, file_format, schema, **options)
    if file_format != "csv":
        return df
    string_columns = (
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    )
    return df.withColumns(
        {name: null_if_missing(column(name), missing_tokens) for name in string_columns}
    )


def validate_format(file_format: str) -> str:
    """Return the lowercase format name, or raise ``ValueError`` if it is unsupported."""
    if file_format.lower() not in FORMATS:
        raise ValueError(f"unknown file format {file_format!r}; choose from {FORMATS}")
    return file_format.lower()


def backup_key(table: str, timestamp: datetime) -> str:
    """Return the path, relative to the lake root, of the backup of ``table`` at ``timestamp``."""
    return f"backups/{table}/{timestamp:%Y/%m/%d}/{table}_{timestamp:{BACKUP_TIME_FORMAT}}.csv"


def write_backup(df: DataFrame, lake_root: str, table: str, timestamp: datetime) -> str:
    """Snapshot a table as CSV and return its key. Only replaces a backup of the same timestamp."""
    key = backup_key(table, timestamp)
    write_dataset(df, f"{lake_root}/{key}", "csv")
    return key


def read_backup(
    spark: SparkSession, lake_root: str, key: str, schema: StructType
) -> DataFrame:
    """Read a backup. Only empty fields become null; strings such as ``NA`` are preserved."""
    return read_dataset(spark, f"{lake_root}/{key}", "csv", schema, missing_tokens=[""])


def timestamps_to_epoch_millis(df: DataFrame) -> DataFrame:
    """Convert date and timestamp columns to epoch milliseconds, as in JSON Lines output."""
    converters = {
        DateType: epoch_millis,
        TimestampNTZType: epoch_millis,
        TimestampType: F.unix_millis,
    }
    temporal_fields = (
        field for field in df.schema if type(field.dataType) in converters
    )
    return df.withColumns(
        {f.name: converters[type(f.dataType)](column(f.name)) for f in temporal_fields}
    )


def _new_version_path(target: HadoopPath, state: str) -> HadoopPath:
    return target.parent / f"_editions/{target.name}-{uuid.uuid4().hex}-{state}"


def _swap_into_place(staging_path: HadoopPath, target: HadoopPath) -> None:
    if target.exists():
        target.move_to(_new_version_path(target, "replaced"))
    staging_path.move_to(target)
