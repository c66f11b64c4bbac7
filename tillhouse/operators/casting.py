"""Cast columns according to a type mapping, all-or-nothing per column by default."""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType, TimestampNTZType

from tillhouse.errors import DataError
from tillhouse.functions.columns import all_of, column, columns, nan_to_null
from tillhouse.functions.parsing import (
    ISO_DATE_FORMAT,
    ISO_TIMESTAMP_FORMAT,
    parse_text,
    parse_timestamp,
)
from tillhouse.operators.categories import as_category
from tillhouse.operators.constraints import (
    REASONS_COLUMN,
    RECORD_COLUMN,
    to_json_record,
)
from tillhouse.operators.shaping import rows_of_aggregates
from tillhouse.storage.scratch import Stager

logger = logging.getLogger(__name__)

# A target is a type name, or {"type": "datetime", "format": <Spark datetime pattern>}.
TypeMapping = Mapping[str, str | Mapping[str, str]]

CATEGORY = "category"

# NumPy and pandas dtype aliases. Any other name is parsed as a Spark SQL type.
TYPE_NAMES = {
    "int8": "tinyint",
    "int16": "smallint",
    "int32": "int",
    "int64": "bigint",
    "float": "double",
    "float32": "float",
    "float64": "double",
    "bool": "boolean",
    "str": "string",
    "object": "string",
    "datetime": "timestamp_ntz",
    "datetime64[ns]": "timestamp_ntz",
}

# If no format is specified, all values in a string column must match the same one of these.
DATETIME_FORMATS = (
    ISO_DATE_FORMAT,
    "yyyy-MM-dd HH:mm[:ss[.SSSSSS]]",
    "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSS]]",
    ISO_TIMESTAMP_FORMAT,
)


@dataclass(frozen=True)
class Conversion:
    """A type conversion for one column. ``value`` is null where the cast fails."""

    name: str
    target: str
    data_type: DataType
    value: Column
    fails: Column
    all_fit: bool = False


def convert_types(
    df: DataFrame, mapping: TypeMapping, on_error: str = "keep"
) -> DataFrame:
    """Cast the mapped columns present in ``df``. Nulls are preserved; integer casts truncate.

    ``on_error`` controls what happens when a value cannot be cast: ``keep`` logs a warning and
    leaves the whole column unchanged, ``null`` casts the column and sets the value to null, and
    ``raise`` raises a ``DataError``.
    """
    return _mark_categories(
        apply_conversions(df, plan_conversions(df, mapping), on_error), mapping
    )


def split_invalid_rows(
    df: DataFrame, mapping: TypeMapping, stager: Stager | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into successfully cast rows and rejected rows with their rejection reasons.

    With a ``stager``, ``df`` is read and parsed only once, however often the results are used.
    """
    cast_exprs = {
        name: F.coalesce(
            *(
                candidate.value
                for candidate in _build_candidate_conversions(df, name, target)
            )
        )
        for name, target in mapping.items()
        if name in df.columns and target != CATEGORY
    }
    temp_names = {name: f"_parsed_{i}" for i, name in enumerate(cast_exprs)}
    checks = {
        name: nan_to_null(df, name).isNull() | F.isnotnull(temp_names[name])
        for name in cast_exprs
    }
    reasons = F.array(
        *(F.when(~is_valid, f"{name}:invalid") for name, is_valid in checks.items())
    )
    all_valid = all_of(checks.values())
    validated_df = df.withColumns(
        {temp_names[name]: expr for name, expr in cast_exprs.items()}
    ).select(
        *(column(temp_names.get(name, name)).alias(name) for name in df.columns),
        all_valid.alias("_fits"),
        F.when(~all_valid, to_json_record(df.columns)).alias("_record"),
        F.when(~all_valid, F.array_compact(reasons.cast("array<string>"))).alias(
            "_reasons"
        ),
    )
    validated_df = stager(validated_df) if stager else validated_df
    valid_df = validated_df.where("_fits").select(*columns(df.columns))
    rejected_df = (
        validated_df.where("NOT _fits")
        .select("_record", "_reasons")
        .toDF(RECORD_COLUMN, REASONS_COLUMN)
    )
    return _mark_categories(valid_df, mapping), rejected_df


def plan_conversions(df: DataFrame, mapping: TypeMapping) -> list[Conversion]:
    """Determine in a single pass which mapped columns can be cast without failures."""
    candidates = [
        candidate
        for name, target in mapping.items()
        if name in df.columns and target != CATEGORY
        for candidate in _build_candidate_conversions(df, name, target)
    ]
    if not candidates:
        return []
    # Duplicate rows do not affect max(), so Spark optimizes away an upstream deduplication here.
    failure_flags = df.agg(
        *(F.max(candidate.fails) for candidate in candidates)
    ).first()
    conversions: dict[str, Conversion] = {}
    for candidate, any_failed in zip(candidates, failure_flags):
        if not any_failed or candidate.name not in conversions:
            conversions[candidate.name] = dataclasses.replace(
                candidate, all_fit=not any_failed
            )
    return list(conversions.values())


def apply_conversions(
    df: DataFrame, conversions: Sequence[Conversion], on_error: str = "keep"
) -> DataFrame:
    """Apply the conversions returned by :func:`plan_conversions` to ``df``."""
    if on_error not in ("keep", "null", "raise"):
        raise ValueError(f"on_error must be keep, null or raise, not {on_error!r}")
    cast_exprs = {}
    for conversion in conversions:
        message = (
            f"column {conversion.name} has values that do not fit {conversion.target}"
        )
        if conversion.all_fit or on_error == "null":
            cast_exprs[conversion.name] = conversion.value
        elif on_error == "raise":
            raise DataError(message)
        else:
            logger.warning("%s and is left unconverted", message)
    return df.withColumns(cast_exprs)


def build_conversion_report(
    df: DataFrame, conversions: Sequence[Conversion]
) -> DataFrame:
    """Return one row per conversion with its failure count and the output's control totals."""

    def build_metrics(conversion: Conversion) -> dict:
        result = conversion.value if conversion.all_fit else column(conversion.name)
        is_summable = conversion.all_fit and isinstance(
            conversion.data_type, IntegralType
        )
        return {
            "column_name": conversion.name,
            "target_type": conversion.target,
            "failed_values": F.count_if(conversion.fails),
            "converted": conversion.all_fit,
            "distinct_values": F.count_distinct(result),
            "value_sum": F.sum(
                (result if is_summable else F.lit(None)).cast("decimal(38,0)")
            ),
        }

    return rows_of_aggregates(df, map(build_metrics, conversions))


def _mark_categories(df: DataFrame, mapping: TypeMapping) -> DataFrame:
    for name, target in mapping.items():
        if target == CATEGORY and name in df.columns:
            df = as_category(df, name)
    return df


def _build_candidate_conversions(
    df: DataFrame, name: str, target: str | Mapping[str, str]
) -> list[Conversion]:
    target = {"type": target} if isinstance(target, str) else target
    type_name = target["type"]
    data_type = DataType.fromDDL(TYPE_NAMES.get(type_name.lower(), type_name))
    original = nan_to_null(df, name)
    if not isinstance(df.schema[name].dataType, StringType):
        cast_exprs = [original.try_cast(data_type)]
    elif isinstance(data_type, TimestampNTZType):
        patterns = [target["format"]] if "format" in target else DATETIME_FORMATS
        cast_exprs = [parse_timestamp(original, pattern) for pattern in patterns]
    else:
        cast_exprs = [parse_text(original, data_type)]
    return [
        Conversion(
            name, type_name, data_type, expr, original.isNotNull() & expr.isNull()
        )
        for expr in cast_exprs
    ]
