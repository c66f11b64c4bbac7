"""Rule-based data quality checks. Validation reports violations but never drops rows.

Rules map a column to any of ``"not_null": True``, ``"range": (low, high)`` and
``"allowed_values": [...]``. Range bounds are inclusive. Nulls pass a range check, but pass
``allowed_values`` only if the list contains None. Columns missing from the table are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import is_listed, nan_to_null
from tillhouse.operators.shaping import rows_of_aggregates
from tillhouse.session import create_local_df

ValidationRules = Mapping[str, Mapping[str, Any]]

_VIOLATION_PREDICATES = {
    "not_null": lambda value, _: value.isNull(),
    "range": lambda value, bounds: ~value.between(*bounds),
    "allowed_values": lambda value, allowed: ~is_listed(value, allowed),
}
_REPORT_SCHEMA = "column_name string, rule string, passed boolean, failed_count bigint, failed_percentage double"
_DISALLOWED_VALUES_SCHEMA = "column_name string, value string, row_count bigint"


def validate(df: DataFrame, rules: ValidationRules) -> DataFrame:
    """Return the count and percentage of failing rows per column and rule, in a single scan."""
    results = [
        {
            "column_name": name,
            "rule": rule,
            "passed": F.count_if(is_violation) == 0,
            "failed_count": F.count_if(is_violation),
            "failed_percentage": F.try_divide(
                100.0 * F.count_if(is_violation), F.count("*")
            ),
        }
        for name, rule, is_violation in _iter_rule_checks(df, rules)
    ]
    if not results:
        return create_local_df(df.sparkSession, [], _REPORT_SCHEMA)
    return rows_of_aggregates(df, results)


def find_disallowed_values(df: DataFrame, rules: ValidationRules) -> DataFrame:
    """Return each value that violates an ``allowed_values`` rule, as a string, with row counts."""
    check_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            nan_to_null(df, name).cast("string").alias("value"),
            is_violation.alias("offends"),
        )
        for name, rule, is_violation in _iter_rule_checks(df, rules)
        if rule == "allowed_values"
    ]
    if not check_structs:
        return create_local_df(df.sparkSession, [], _DISALLOWED_VALUES_SCHEMA)
    violations_df = df.select(F.inline(F.array(*check_structs))).filter("offends")
    return violations_df.groupBy("column_name", "value").agg(
        F.count("*").alias("row_count")
    )


def _iter_rule_checks(
    df: DataFrame, rules: ValidationRules
) -> Iterator[tuple[str, str, Column]]:
    for name, column_rules in rules.items():
        for rule, operand in column_rules.items():
            if rule not in _VIOLATION_PREDICATES:
                raise ValueError(f"unknown rule {rule!r} on {name}")
            if name in df.columns and operand is not False:
                yield name, rule, _VIOLATION_PREDICATES[rule](
                    nan_to_null(df, name), operand
                )
