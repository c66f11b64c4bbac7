"""Parse JSON string columns and JSON Lines files."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NullType,
    StringType,
    StructType,
    VariantType,
)

from tillhouse.functions import json_unlimited, json_values
from tillhouse.functions.columns import column
from tillhouse.operators.shaping import with_expensive_column
from tillhouse.sources.landing import file_path
from tillhouse.storage.scratch import Stager

_BLANK_LINE_PATTERN = r"\A[ \t\r]*+\z"

# Spark's parser rejects numbers over 1,000 digits, nesting over 1,000 levels, and very long keys
# and strings. Input with fewer bytes than this cannot hit any of those limits.
MIN_LENGTH_OVER_PARSER_LIMITS = 1000
_MAX_PARSE_DEPTH = 100


def with_parsed_json(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse ``input_col`` into the new variant column ``output_col``, null for invalid JSON.

    Valid input is a single standard JSON value with optional surrounding whitespace. For duplicate
    keys the last value wins. Spark requires a session config for that, which this function enables.

    Long strings that Spark rejects fall back to a Python parser, so size alone never makes input
    invalid. In the fallback, values nested more than 100 levels deep are kept as JSON strings.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark ignores trailing content and would parse `404 Not Found` as a number. To detect this,
    # wrap the input in an array followed by a sentinel, and require that as the second element.
    text = column(input_col)
    sentinel = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    is_fully_parsed = F.try_variant_get(output_col, "$[1]", "bigint") == sentinel
    parsed_df = with_expensive_column(df, output_col, F.try_parse_json(wrapped_json))
    value = F.when(is_fully_parsed, F.try_variant_get(output_col, "$[0]", "variant"))
    parsed_df = with_expensive_column(parsed_df, output_col, value)
    needs_fallback = column(output_col).isNull() & (
        F.octet_length(text) >= MIN_LENGTH_OVER_PARSER_LIMITS
    )
    fallback_value = F.arrow_udf(_parse_refused, VariantType())(
        F.when(needs_fallback, text)
    )
    return with_expensive_column(
        parsed_df, output_col, F.coalesce(column(output_col), fallback_value)
    )


def split_into_lines(files_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode file content into one row per line: ``file_path``, 1-based ``line_no``, ``line``."""
    lines_df = files_df.select(
        "*", F.posexplode(F.split("content", "\n")).alias("index", "line")
    )
    return lines_df.select(
        "file_path", *passthrough_cols, (F.col("index") + 1).alias("line_no"), "line"
    )


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files of any size as ``file_path`` and ``line`` rows. Spark splits them across tasks."""
    lines_df = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)
    return lines_df.select(file_path().alias("file_path"), F.col("value").alias("line"))


def parse_lines(lines_df: DataFrame, stager: Stager | None = None) -> DataFrame:
    """Parse each non-blank ``line`` into ``record``, flagging non-objects with ``is_corrupt``.

    Only corrupt lines retain their raw text. Pass a ``stager`` to materialize the result so that it
    can be reused without parsing again.
    """
    parsed_df = with_parsed_json(
        lines_df.where(~F.col("line").rlike(_BLANK_LINE_PATTERN)), "line", "record"
    )
    parsed_df = parsed_df.withColumn(
        "is_corrupt", ~json_values.is_object(F.col("record"))
    )
    parsed_df = parsed_df.withColumn("line", F.when(F.col("is_corrupt"), F.col("line")))
    if stager is None:
        return parsed_df
    # Wrap the variant in an array so Parquet stores it as is, without coercing numbers to one type.
    staged_df = stager(parsed_df.withColumn("record", F.array("record")))
    return staged_df.withColumn("record", F.col("record")[0])


def extract_record_fields(df: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Expand the parsed ``record`` into top-level columns, replacing any with the same names.

    With a schema, missing fields and type mismatches become null. Without one, the schema is
    inferred in a pass over all records, and fields with mixed types become strings.
    """
    record = F.col("record")
    if schema is not None:
        df = df.withColumn("record", json_values.get_fields(record, schema.names))
        field_cols = json_values.fields(record, schema)
    else:
        schema = _infer_schema(df)
        df = df.withColumn("record", record.try_cast(schema))
        field_cols = [record.getField(name).alias(name) for name in schema.names]
    passthrough_cols = (
        name for name in df.columns if name != "record" and name not in schema.names
    )
    return df.select(*map(column, passthrough_cols), *field_cols)


def _parse_refused(texts: pa.Array) -> pa.Array:
    def parse_variant(text: bytes) -> dict[str, bytes] | None:
        try:
            value = json_unlimited.loads(text.decode())
        except ValueError:
            return None
        return json_unlimited.to_variant(value, _MAX_PARSE_DEPTH)

    variants = [
        text and parse_variant(text) for text in texts.cast(pa.binary()).to_pylist()
    ]
    return pa.array(variants, to_arrow_type(VariantType()))


def _infer_schema(df: DataFrame) -> StructType:
    objects_df = df.where(json_values.is_object(F.col("record")))
    (schema_ddl,) = objects_df.agg(F.schema_of_variant_agg("record")).first()
    inferred_type = DataType.fromDDL(schema_ddl.replace("OBJECT<", "STRUCT<"))
    return (
        _default_unresolved_types(inferred_type)
        if isinstance(inferred_type, StructType)
        else StructType()
    )


def _default_unresolved_types(data_type: DataType) -> DataType:
    """Replace null, variant and nested empty struct types with string, so any format can store them."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_default_unresolved_types(data_type.elementType))
    if not isinstance(data_type, StructType):
        return (
            StringType() if isinstance(data_type, NullType | VariantType) else data_type
        )
    struct = StructType()
    for field in data_type:
        field_type = _default_unresolved_types(field.dataType)
        struct.add(
            field.name, StringType() if field_type == StructType() else field_type
        )
    return struct
