"""Feature engineering driven by a declarative spec."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from tillhouse.errors import DataError
from tillhouse.functions.columns import column
from tillhouse.operators.categories import one_hot_encode

logger = logging.getLogger(__name__)

_DATE_PARTS = {
    "year": F.year,
    "month": F.month,
    "day": F.dayofmonth,
    "weekday": F.weekday,
}


def add_features(df: DataFrame, spec: Mapping[str, Mapping[str, Any]]) -> DataFrame:
    """Add features in ``spec`` order, so that later features can reference earlier ones.

    Each feature name maps to one of:

    - ``{"type": "derived", "expression": <Spark SQL>}``
    - ``{"type": "date_features", "column": ...}``
    - ``{"type": "categorical_encoding", "column": ...}``, optionally with its ``values``

    Features with an unknown type, missing column or invalid expression are skipped with a warning.
    """
    for name, feature in spec.items():
        feature_type = feature.get("type")
        source_col = feature.get("column")
        if feature_type == "derived":
            df = _add_derived_feature(df, name, feature.get("expression", ""))
        elif feature_type == "date_features" and source_col in df.columns:
            df = add_date_parts(df, source_col, name)
        elif feature_type == "categorical_encoding" and source_col in df.columns:
            df = one_hot_encode(df, source_col, name, feature.get("values"))
        else:
            logger.warning("feature %s is skipped: unknown type or absent column", name)
    return df


def add_date_parts(df: DataFrame, source_col: str, prefix: str) -> DataFrame:
    """Add ``<prefix>_year``, ``_month``, ``_day`` and ``_weekday``, where Monday is 0."""
    data_type = df.schema[source_col].dataType
    if not isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        raise DataError(
            f"column {source_col} is {data_type.simpleString()}, not a date or timestamp"
        )
    date = column(source_col).cast("date")
    return df.withColumns(
        {f"{prefix}_{part}": extract(date) for part, extract in _DATE_PARTS.items()}
    )


def _add_derived_feature(df: DataFrame, name: str, expression: str) -> DataFrame:
    try:
        return df.withColumn(name, F.expr(expression))
    except AnalysisException as error:
        logger.warning(
            "feature %s is skipped: %s", name, str(error).strip().splitlines()[0]
        )
        return df
