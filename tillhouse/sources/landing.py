"""Load landed files as rows of ``file_path``, ``file_format``, ``content`` and ``modified_at``.

Stores deliver large numbers of small files. One row per file lets Spark validate whole files in
parallel, whether they come from a table of fetched files or directly from storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import base_name
from tillhouse.functions.times import from_epoch_micros
from tillhouse.session import create_local_df
from tillhouse.storage.files import HadoopPath
from tillhouse.storage.lake import FORMATS

_FILES_SCHEMA = (
    "file_path string, file_format string, content string, modified_at timestamp_ntz"
)


def decode_path(uri: Column) -> Column:
    """Decode a percent-encoded path, as reported by Spark file scans."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def file_path() -> Column:
    """Return the source file path of each row in a file scan."""
    return decode_path(F.col("_metadata.file_path"))


def source_file_name() -> Column:
    """Return the source file name of each row in a file scan."""
    return base_name(file_path())


def split_existing_and_missing(
    spark: SparkSession, paths: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Split ``paths`` (files, directories or globs) into those with data and those without."""
    has_data = {str(path): HadoopPath(spark, path).holds_data() for path in paths}
    return [p for p in has_data if has_data[p]], [
        p for p in has_data if not has_data[p]
    ]


def read_files(
    spark: SparkSession, paths: Sequence[str], file_format: str | None = None
) -> DataFrame:
    """Read files, directories or globs, one row per file. Each file must fit in a task's memory.

    ``file_format`` defaults to the file extension. Missing or empty paths and non-UTF-8 files get a
    row with null content, so that they are reported as unreadable.
    """
    existing_paths, missing_paths = split_existing_and_missing(spark, paths)
    files_df = create_local_df(
        spark, ([path, None, None, None] for path in missing_paths), _FILES_SCHEMA
    )
    if existing_paths:
        binary_df = spark.read.load(
            existing_paths, "binaryFile", recursiveFileLookup=True
        )
        files_df = files_df.union(
            binary_df.select(
                "path",
                F.lit(None),
                F.try_validate_utf8(F.col("content").cast("string")),
                from_epoch_micros(F.unix_micros("modificationTime")),
            )
        )
    extension = F.substring_index("file_path", ".", -1)
    return files_df.withColumn(
        "file_format", F.lit(file_format) if file_format else extension
    )


def filter_by_format(files_df: DataFrame, file_format: str) -> DataFrame:
    """Return the files whose lowercased format equals ``file_format``."""
    return files_df.filter(F.lower("file_format") == file_format)


def get_unsupported_files(files_df: DataFrame) -> DataFrame:
    """Return the path and format of each file whose format is not supported."""
    return files_df.filter(~F.lower("file_format").isin(*FORMATS)).select(
        "file_path", "file_format"
    )
