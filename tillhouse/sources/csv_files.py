"""Read CSV files of any size from storage, using the rules of :mod:`tillhouse.sources.csv_drops`.

Spark's CSV reader tolerates malformed quoting and matches columns by position, so the files are
read once as plain text lines and parsed by :mod:`tillhouse.sources.csv_blocks`.
"""

from __future__ import annotations

import io
import logging
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.columns import column, quote_identifier
from tillhouse.functions.parsing import parse_text, type_name_from_rank, infer_type_rank
from tillhouse.functions.times import from_epoch_micros
from tillhouse.operators.categories import resolve_name_collisions
from tillhouse.operators.shaping import union_with_schema_merge, union_all
from tillhouse.session import to_struct_type, create_local_df
from tillhouse.sources import csv_drops
from tillhouse.sources.csv_blocks import parse_chunks
from tillhouse.sources.csv_drops import CsvFiles
from tillhouse.sources.landing import decode_path, split_existing_and_missing
from tillhouse.storage.files import HadoopPath
from tillhouse.storage.scratch import Stager, stage

logger = logging.getLogger(__name__)

CHUNK_BYTES = 1 << 17

_CHUNK_SCHEMA = "uri string, chunk_no bigint, micros bigint, content binary"
_CHUNK_ARROW_SCHEMA = pa.schema(
    {
        "uri": pa.string(),
        "chunk_no": pa.int64(),
        "micros": pa.int64(),
        "content": pa.binary(),
    }
)


def open_csv_files(
    spark: SparkSession,
    paths: Sequence[str],
    stager: Stager = stage,
    sep: str = ",",
    encoding: str = "UTF-8",
) -> CsvFiles:
    """Parse CSV files, directories or globs. Missing paths and empty files are marked unreadable.

    ``sep`` must be a single character, and ``encoding`` must encode a line feed as a single byte.
    """
    if len(sep) != 1:
        raise ValueError(f"the separator must be one character, not {sep!r}")
    existing_paths, missing_paths = split_existing_and_missing(spark, paths)
    ignored_file_sizes = {
        file: size
        for path in existing_paths
        for file, size in HadoopPath(spark, path).overlooked_files()
    }
    chunk_dfs = [create_local_df(spark, [], _CHUNK_SCHEMA)]
    if existing_paths:
        lines_df = spark.read.text(
            existing_paths, lineSep="\n", recursiveFileLookup=True
        )
        chunk_dfs.append(
            with_file_metadata(lines_df).mapInArrow(
                _group_lines_into_chunks, _CHUNK_SCHEMA
            )
        )
    if hidden_uris := [
        [quote(file, safe=":/@")] for file, size in ignored_file_sizes.items() if size
    ]:
        chunk_dfs.append(
            create_local_df(spark, hidden_uris, "uri string").mapInArrow(
                _fetch_chunks, _CHUNK_SCHEMA
            )
        )

    parsed = parse_chunks(_decode_chunks(union_all(chunk_dfs), encoding), stager, sep)
    errors = [(path, csv_drops.NO_CONTENT) for path in missing_paths]
    errors += [
        (file, csv_drops.NO_HEADER)
        for file, size in ignored_file_sizes.items()
        if not size
    ]
    unreadable_df = create_local_df(spark, errors, "file_path string, problem string")
    return parsed._replace(files=union_with_schema_merge([parsed.files, unreadable_df]))


def read_csv_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | str | None = None,
    **options,
) -> DataFrame:
    """Read CSV files into a DataFrame, logging a warning for each skipped file.

    Combines :func:`open_csv_files` and :func:`csv_to_dataframe`.
    """
    csv = open_csv_files(spark, paths, **options)
    for path, error in csv_drops.get_unreadable_files(csv.files).toLocalIterator():
        logger.warning("skipped %s: %s", path, error)
    csv_drops.require_readable(csv.files, list(paths))
    return csv_to_dataframe(csv, schema and to_struct_type(schema))


def csv_to_dataframe(
    csv: CsvFiles, schema: StructType | None = None, exact: bool = False
) -> DataFrame:
    """Return the records of all readable files as one DataFrame with a ``source_file`` column.

    ``schema`` is applied as in :func:`tillhouse.sources.csv_drops.select_string_columns`. Without
    a schema, each header name becomes a column, and an extra pass infers its type as bigint, double
    or string. A file's own ``source_file`` column is preserved.
    """
    headers = schema.names if schema else _collect_header_names(csv.files)
    column_names = (
        headers
        if schema
        else resolve_name_collisions(
            csv.files.select(), [h or "unnamed" for h in headers]
        )
    )
    lineage_cols = [] if "source_file" in column_names else ["source_file"]
    raw_df = csv_drops.select_string_columns(
        csv, [*headers, *lineage_cols], exact or not schema
    )
    raw_df = raw_df.toDF(*column_names, *lineage_cols)
    schema = schema or _infer_schema(raw_df.drop(*lineage_cols))
    typed_cols = (
        parse_text(column(field.name), field.dataType).alias(field.name)
        for field in schema
    )
    return raw_df.select(*typed_cols, *lineage_cols)


def with_file_metadata(lines_df: DataFrame) -> DataFrame:
    """Return each ``line`` of a batch or streaming text scan with its file and split metadata."""
    return lines_df.select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("split"),
        F.unix_micros("_metadata.file_modification_time").alias("micros"),
        F.col("value").cast("binary").alias("line"),
    )


def parse_scanned_lines(lines_df: DataFrame, stager: Stager) -> CsvFiles:
    """Parse the output of :func:`with_file_metadata` as CSV. Lines must still be in scan order."""
    return parse_chunks(
        _decode_chunks(
            lines_df.mapInArrow(_group_lines_into_chunks, _CHUNK_SCHEMA), "UTF-8"
        ),
        stager,
    )


def _decode_chunks(chunks_df: DataFrame, encoding: str) -> DataFrame:
    utf8_content = F.try_validate_utf8(F.col("content").cast("string"))
    content = (
        utf8_content if encoding.upper() == "UTF-8" else F.decode("content", encoding)
    )
    return chunks_df.select(
        decode_path(F.col("uri")).alias("file_path"),
        from_epoch_micros(F.col("micros")).alias("modified_at"),
        "chunk_no",
        content.alias("content"),
    )


def _group_lines_into_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Group lines into chunks, numbered from their split's byte offset to preserve file order."""
    current_split = chunk_no = None
    for batch in batches:
        uris, split_offsets, modified_times, lines = batch.columns
        chunk_indices = np.cumsum(pc.binary_length(lines).to_numpy() + 1) // CHUNK_BYTES
        group_keys = np.stack(
            [uris.dictionary_encode().indices, split_offsets, chunk_indices]
        )
        boundaries = [
            0,
            *(np.flatnonzero(np.diff(group_keys).any(axis=0)) + 1).tolist(),
            len(batch),
        ]
        chunk_contents = pc.binary_join(
            pa.ListArray.from_arrays(boundaries, lines), pa.scalar(b"\n", lines.type)
        )
        chunks = []
        for start, content in zip(boundaries, chunk_contents.to_pylist()):
            split = uris[start].as_py(), split_offsets[start].as_py()
            current_split, chunk_no = split, (
                chunk_no + 1 if split == current_split else split[1]
            )
            chunks.append(
                (split[0], chunk_no, modified_times[start].as_py(), content + b"\n")
            )
        yield pa.record_batch(list(zip(*chunks)), schema=_CHUNK_ARROW_SCHEMA)


def _fetch_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream files in chunks with PyArrow, since Spark skips names starting with an underscore."""
    for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        filesystem, path = pyarrow.fs.FileSystem.from_uri(uri)
        modified_micros = (filesystem.get_file_info(path).mtime_ns or 0) // 1000
        with io.BufferedReader(filesystem.open_input_stream(path)) as file:
            for chunk_no, lines in enumerate(
                iter(lambda: file.readlines(CHUNK_BYTES), [])
            ):
                columns = [[uri], [chunk_no], [modified_micros], [b"".join(lines)]]
                yield pa.record_batch(columns, schema=_CHUNK_ARROW_SCHEMA)


def _collect_header_names(files: DataFrame) -> list[str]:
    """Return the distinct header names of the readable files, in order of first appearance."""
    names_df = csv_drops.filter_readable(files).select(
        "file_path", F.posexplode("header").alias("at", "name")
    )
    first_occurrences = (
        names_df.groupBy("name").agg(F.min(F.struct("file_path", "at"))).collect()
    )
    return [name for name, _ in sorted(first_occurrences, key=lambda row: row[1])]


def _infer_schema(raw_df: DataFrame) -> StructType:
    types_df = raw_df.agg(
        *(
            type_name_from_rank(F.max(infer_type_rank(column(name))))
            for name in raw_df.columns
        )
    )
    column_types = zip(raw_df.columns, types_df.first())
    return to_struct_type(
        ", ".join(
            f"{quote_identifier(name)} {type_name}" for name, type_name in column_types
        )
    )
