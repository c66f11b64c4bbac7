"""Strict parsing of CSV files of any size, from chunks split at arbitrary offsets.

Whether a line feed terminates a record depends on every preceding quote, so each chunk is first
scanned once per possible initial parser state. Chaining these small state transitions in file order
gives the record boundaries of every chunk, and only records that span chunks are shuffled. No task
holds an entire file in memory, even if its values contain line breaks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import csv_text
from tillhouse.operators.shaping import union_all, with_expensive_column
from tillhouse.sources.csv_drops import CsvFiles, detect_file_problem, filter_readable
from tillhouse.storage.scratch import Stager

BLOCKS_PER_CHUNK = 32

# A chunk begins at the start of a field, inside quotes, inside an unquoted field, after a closing
# quote or at the start of its file. Each prefix puts the parser into the corresponding state.
_STATE_PREFIXES = ("", '"', "x", '""', "")
_AT_FIELD, _IN_QUOTES, _IN_FIELD, _AFTER_QUOTE, _AT_FILE = range(len(_STATE_PREFIXES))

_RECORD_BODY_PATTERN = r'(?:[^"\n]++|(?<=[^,\n])"|"(?:[^"]++|"")*+")*+'
_MIN_CHUNK_NO = -(2**63)
_BOUNDARIES_SCHEMA = (
    "file_path string, chunk_no bigint, state int, head int, whole int, seam bigint"
)


def merge_blocks_into_chunks(blocks_df: DataFrame) -> DataFrame:
    """Concatenate adjacent blocks into chunks, ordered by ``block_no`` and ``block_id``."""
    chunk_no = F.expr(f"block_no DIV {BLOCKS_PER_CHUNK}").alias("chunk_no")
    content = _concat_ordered("content", "block_no", "block_id").alias("content")
    return blocks_df.groupBy("file_path", chunk_no).agg(content)


def parse_chunks(chunks_df: DataFrame, stager: Stager, sep: str = ",") -> CsvFiles:
    """Parse and validate CSV files from chunks of ``content`` ordered by ``chunk_no``.

    Columns other than those two and ``file_path`` are preserved as file metadata. A chunk with null
    content makes its file unreadable.
    """
    file_cols = [
        name for name in chunks_df.columns if name not in ("chunk_no", "content")
    ]

    def swap_delimiter(text: Column) -> Column:
        """Swap a custom delimiter with the comma for parsing. A second call restores the text."""
        return text if sep == "," else F.translate(text, f"{sep},", f",{sep}")

    chunks_df = chunks_df.withColumn("content", swap_delimiter(F.col("content")))
    parts_df = _align_to_record_boundaries(
        stager(chunks_df.withColumn("endings", _find_record_boundaries())), file_cols
    )
    # Prepend a line feed so that a mid-file byte order mark is not treated as the start of a file.
    text = F.concat(F.lit("\n"), "text")
    parts_df = with_expensive_column(
        parts_df, "is_sound", csv_text.is_well_formed(text, F.lit(2**31 - 1))
    )
    exploded_records = F.posexplode_outer(csv_text.split_records(text)).alias(
        "record_no", "record"
    )
    fields = csv_text.split_fields(F.col("record"))
    records_df = stager(
        parts_df.select("*", exploded_records).select(
            *file_cols,
            "is_sound",
            F.struct("part_no", "is_seam", "record_no").alias("place"),
            (fields if sep == "," else F.transform(fields, swap_delimiter)).alias(
                "fields"
            ),
        )
    )

    header = F.min_by("fields", "place")
    is_well_formed = F.bool_and("is_sound") & (F.max("most_fields") <= F.size(header))
    problem = detect_file_problem(
        F.bool_or(F.isnull("is_sound")), header, is_well_formed
    )
    files_df = (
        _summarize_records(records_df, file_cols)
        .groupBy(*file_cols)
        .agg(
            header.alias("header"),
            F.min("place").alias("header_place"),
            problem.alias("problem"),
        )
    )

    def get_data_records(inspected: DataFrame, *carried: str) -> DataFrame:
        non_null_df = records_df.filter("fields IS NOT NULL").select(
            "file_path", "place", "fields"
        )
        joined_df = non_null_df.join(filter_readable(inspected), "file_path")
        return joined_df.filter("place > header_place").select(*carried, "fields")

    return CsvFiles(stager(files_df), get_data_records)


def _find_record_boundaries() -> Column:
    """Return a chunk's first and last record end offsets and final state, per initial state."""
    content = F.coalesce("content", F.lit(""))

    def has_closed_quotes(text: Column) -> Column:
        return text.rlike(rf"\A{_RECORD_BODY_PATTERN}\z")

    def scan_from_state(state: int) -> Column:
        prefix = _STATE_PREFIXES[state]
        text = (
            _replace_bom(content)
            if state == _AT_FILE
            else F.concat(F.lit(prefix), content)
        )
        first_record_end = F.length(
            F.regexp_extract(text, rf"\A{_RECORD_BODY_PATTERN}\n", 0)
        )

        def build_scan_result(remainder: Column) -> Column:
            final_state = (
                F.when(content == "", state)
                .when(~has_closed_quotes(remainder), _IN_QUOTES)
                .when((remainder == "") | remainder.endswith(","), _AT_FIELD)
                .when(has_closed_quotes(F.concat(remainder, F.lit('"'))), _IN_FIELD)
                .otherwise(_AFTER_QUOTE)
            )
            end_offsets = (
                first_record_end - len(prefix),
                F.length(content) - F.length(remainder),
            )
            return F.array(
                *(F.when(first_record_end > 0, offset) for offset in end_offsets),
                final_state,
            )

        remainder = F.regexp_extract(
            text, rf"(?s)\A(?:{_RECORD_BODY_PATTERN}\n)*+(.*)", 1
        )
        return F.transform(F.array(remainder), build_scan_result)[0]

    # Outside quotes, the state matters only if the chunk is empty or starts with a quote or BOM.
    is_state_sensitive = F.left(content, F.lit(1)).isin("", '"', "\ufeff")
    base_scans = F.array(scan_from_state(_AT_FIELD), scan_from_state(_IN_QUOTES))
    extra_scans = F.array(*map(scan_from_state, (_IN_FIELD, _AFTER_QUOTE, _AT_FILE)))
    return F.concat(
        base_scans, F.when(is_state_sensitive, extra_scans).otherwise(F.array())
    )


def _resolve_chunk_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Resolve each chunk's actual initial state and record boundaries.

    ``head`` and ``whole`` are the offsets at which its first and last complete records end.
    ``seam`` is the number of the last preceding chunk in which a record ends.
    """
    current_path = state = boundary_chunk_no = None
    for batch in batches:
        boundaries = []
        for path, chunk_no, scan_results in zip(*batch.to_pydict().values()):
            if path != current_path:
                current_path = path
                state = _AT_FILE
                boundary_chunk_no = _MIN_CHUNK_NO
            first_end, last_end, final_state = scan_results[
                state if state < len(scan_results) else _AT_FIELD
            ]
            boundaries.append((state, first_end, last_end, boundary_chunk_no))
            state = final_state
            boundary_chunk_no = boundary_chunk_no if first_end is None else chunk_no
        columns = map(pa.array, zip(*boundaries), [pa.int32()] * 3 + [pa.int64()])
        names = ["file_path", "chunk_no", "state", "head", "whole", "seam"]
        yield pa.record_batch([*batch.columns[:2], *columns], names)


def _align_to_record_boundaries(
    chunks_df: DataFrame, file_cols: list[str]
) -> DataFrame:
    """Regroup chunks into parts that end on a record boundary.

    A part is either the text between a chunk's first and last record boundaries, or a record
    reassembled across chunk boundaries (``is_seam``).
    """
    scans_df = chunks_df.select("file_path", "chunk_no", "endings").repartition(
        "file_path"
    )
    boundaries_df = scans_df.sortWithinPartitions("file_path", "chunk_no").mapInArrow(
        _resolve_chunk_states, _BOUNDARIES_SCHEMA
    )
    content = F.col("content")
    first_end = F.col("head")
    last_end = F.col("whole")
    resolved_df = chunks_df.join(boundaries_df, ["file_path", "chunk_no"]).withColumn(
        "content",
        F.when(F.col("state") == _AT_FILE, _replace_bom(content)).otherwise(content),
    )

    def build_fragment(part_no_col: str, text: Column) -> Column:
        return F.struct(F.col(part_no_col).alias("part_no"), text.alias("text"))

    leading_fragment = build_fragment(
        "seam", F.coalesce(F.left(content, first_end), content)
    )
    trailing_fragment = build_fragment("chunk_no", F.substr(content, last_end + 1))
    cross_chunk_df = (
        resolved_df.select(
            *file_cols,
            "chunk_no",
            F.inline(F.array(leading_fragment, trailing_fragment)),
        )
        .groupBy(*file_cols, "part_no")
        .agg(
            _concat_ordered("text", "chunk_no").alias("text"),
            F.lit(True).alias("is_seam"),
        )
    )
    interior_text = F.coalesce(
        content.substr(first_end + 1, last_end - first_end), F.left(content, F.lit(0))
    )
    interior_df = resolved_df.select(
        *file_cols, F.inline(F.array(build_fragment("chunk_no", interior_text)))
    )
    return union_all([interior_df.withColumn("is_seam", F.lit(False)), cross_chunk_df])


def _summarize_records(records_df: DataFrame, file_cols: list[str]) -> DataFrame:
    """Keep each part's first record and pre-aggregate the rest to ``is_sound`` and ``most_fields``.

    Picking an array from a group makes Spark sort all rows that a task reads. Only the first record
    of a part can be a header, so ``place`` and ``fields`` are set to null in the other records,
    which lets them be aggregated per file.
    """
    is_first_record = F.col("place.record_no") == 0
    first_record_cols = (
        F.when(is_first_record, F.col(name)).alias(name) for name in ("place", "fields")
    )
    field_counts_df = records_df.select(
        *file_cols,
        "is_sound",
        *first_record_cols,
        F.array_size("fields").alias("n_fields"),
    )
    grouped = field_counts_df.groupBy(*file_cols, "is_sound", "place", "fields")
    return grouped.agg(F.max("n_fields").alias("most_fields"))


def _replace_bom(content: Column) -> Column:
    """Replace a leading byte order mark with an empty line, which is skipped but keeps offsets."""
    return F.regexp_replace(content, "\\A\ufeff", "\n")


def _concat_ordered(text_col: str, *order_by: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*order_by, text_col)))[text_col], ""
    )
