"""Profile CSV files: row and column counts, inferred types and header names.

All functions take the output of :func:`tillhouse.sources.csv_drops.inspect_files`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import csv_text
from tillhouse.functions.parsing import (
    STRING_TYPE_RANK,
    type_name_from_rank,
    infer_type_rank,
)
from tillhouse.operators.shaping import standardize_name, with_expensive_column
from tillhouse.sources.csv_drops import filter_readable, records

SAMPLE_RECORDS = 5


def profile_files(inspected_df: DataFrame) -> DataFrame:
    """Return each file's size, shape, column names, a ``sample`` and the types inferred from it."""
    is_readable = F.col("problem").isNull()
    raw_records = F.when(is_readable, csv_text.split_records(F.col("content")))
    files_df = with_expensive_column(inspected_df, "records", raw_records)
    sample = F.transform(F.slice("records", 2, SAMPLE_RECORDS), csv_text.split_fields)
    files_df = with_expensive_column(files_df, "sample", sample)

    def infer_sample_type(_name: Column, index: Column) -> Column:
        type_ranks = F.transform("sample", lambda fields: _type_rank_at(fields, index))
        return type_name_from_rank(F.array_max(type_ranks))

    column_names = F.when(is_readable, F.col("header"))
    return files_df.select(
        "file_path",
        F.octet_length("content").cast("bigint").alias("file_size"),
        is_readable.alias("readable"),
        (F.array_size("records") - 1).cast("bigint").alias("total_rows"),
        F.array_size(column_names).alias("total_columns"),
        column_names.alias("column_names"),
        F.transform(column_names, infer_sample_type).alias("column_types"),
        "sample",
    )


def infer_column_types(inspected_df: DataFrame) -> DataFrame:
    """Return one row per header name, with the common type of its values across readable files.

    ``text_file_count`` is the number of files in which the column has non-numeric values.
    """
    # Keep the header row, with a null rank, so header-only files still count toward their columns.
    records_df = records(inspected_df, "file_path", "header", with_header=True)
    cells_df = records_df.select(
        "*", F.posexplode("header").alias("index", "column_name")
    )
    type_rank = F.when(
        F.col("record_no") > 0, _type_rank_at(F.col("fields"), F.col("index"))
    )
    file_stats_df = (
        cells_df.select(
            "file_path", "column_name", "record_no", type_rank.alias("rank")
        )
        .groupBy("file_path", "column_name")
        .agg(
            F.max("record_no").alias("records"),
            F.count("rank").alias("values"),
            F.max("rank").alias("rank"),
        )
    )
    return file_stats_df.groupBy("column_name").agg(
        F.count("*").alias("file_count"),
        F.sum("values").alias("value_count"),
        F.sum(F.col("records") - F.col("values")).alias("null_count"),
        type_name_from_rank(F.max("rank")).alias("inferred_type"),
        F.count_if(F.col("rank") == STRING_TYPE_RANK).alias("text_file_count"),
    )


def profile_headers(inspected_df: DataFrame) -> DataFrame:
    """Return one row per header name, with its standardized forms and file count.

    ``clash_count`` is the number of files in which its snake_case name is empty or duplicated.
    """
    standardized_names = F.transform("header", lambda name: standardize_name(name))
    headers_df = (
        filter_readable(inspected_df).groupBy("header").agg(F.count("*").alias("files"))
    )
    names_df = headers_df.withColumn("standard", standardized_names).select(
        "files", "standard", F.posexplode("header").alias("index", "header_name")
    )
    snake_name = F.col("standard")[F.col("index")]
    occurrences = F.size("standard") - F.size(F.array_remove("standard", snake_name))
    collision_count = F.when(
        (snake_name == "") | (occurrences > 1), F.col("files")
    ).otherwise(0)
    header_name = F.col("header_name")
    return (
        names_df.groupBy(header_name)
        .agg(
            F.sum("files").alias("file_count"),
            F.sum(collision_count).alias("clash_count"),
        )
        .select(
            header_name,
            standardize_name(header_name).alias("snake_name"),
            standardize_name(header_name, "lower").alias("lower_name"),
            standardize_name(header_name, "upper").alias("upper_name"),
            "file_count",
            "clash_count",
        )
    )


def _type_rank_at(fields: Column, index: Column) -> Column:
    return infer_type_rank(csv_text.null_if_missing(F.get(fields, index)))
