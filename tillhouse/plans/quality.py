"""Data quality checks. All metrics are computed and recorded before any failure is raised."""

from __future__ import annotations

import json
import operator
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import DataError
from tillhouse.functions.times import timestamp_ntz_literal
from tillhouse.operators.shaping import union_with_label, rows_of_aggregates
from tillhouse.plans.layout import (
    METRIC_TYPE,
    PRODUCTS,
    QUALITY_METRICS,
    SALES,
    USERS,
    create_tables,
)
from tillhouse.session import utc_now
from tillhouse.storage.warehouse import Warehouse

_COMPARISONS = {
    ">=": operator.ge,
    ">": operator.gt,
    "<=": operator.le,
    "<": operator.lt,
    "==": operator.eq,
}


@dataclass(frozen=True)
class QualityCheck:
    """A Spark SQL aggregate over one table and the threshold it must meet to pass."""

    metric_name: str
    table: str
    measure: str
    comparison: str
    threshold: float

    def __post_init__(self):
        if self.comparison not in _COMPARISONS:
            raise ValueError(
                f"unknown comparison {self.comparison!r} in {self.metric_name}"
            )


_INVALID_AMOUNT_COUNT_EXPR = "count_if(total_amount IS NULL OR total_amount <= 0)"
STANDARD_CHECKS = (
    QualityCheck("total_users", USERS, "count(*)", ">=", 1),
    QualityCheck("total_products", PRODUCTS, "count(*)", ">=", 1),
    QualityCheck("total_sales", SALES, "count(*)", ">=", 1),
    QualityCheck("invalid_sale_amounts", SALES, _INVALID_AMOUNT_COUNT_EXPR, "<=", 0),
)


class QualityError(DataError):
    """Raised when any check fails. ``metrics`` holds all results, which are already recorded."""

    def __init__(self, failed: list[str], metrics: DataFrame):
        super().__init__(f"failed quality checks: {', '.join(failed)}")
        self.failed = failed
        self.metrics = metrics


def measure(
    read: Callable[[str], DataFrame], checks: Sequence[QualityCheck]
) -> DataFrame:
    """Return one result row per check, scanning each table once. A null metric fails its check."""
    if not checks:
        raise ValueError("there are no checks to measure")
    row_specs_by_table = defaultdict(list)
    for check in checks:
        row_specs_by_table[check.table].append(_build_result_columns(check))
    results = {
        table: rows_of_aggregates(read(table), specs)
        for table, specs in row_specs_by_table.items()
    }
    return union_with_label(results, "table_name")


def enforce(
    warehouse: Warehouse,
    checks: Sequence[QualityCheck] = STANDARD_CHECKS,
    measured_at: datetime | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Record the metrics, then return them or raise :class:`QualityError` if any check failed.

    Rerunning with the same ``load_id``, e.g. after a data fix, overwrites the earlier metrics.
    """
    create_tables(warehouse, QUALITY_METRICS)
    results = measure(warehouse.read, checks)
    timestamped_df = results.withColumn(
        "measured_at", timestamp_ntz_literal(measured_at or utc_now())
    )
    metrics = warehouse.replace_load(QUALITY_METRICS, timestamped_df, load_id)
    failed_rows = metrics.filter("status = 'fail'").select("metric_name").collect()
    if failed_rows:
        raise QualityError(sorted(name for (name,) in failed_rows), metrics)
    return metrics


def _build_result_columns(check: QualityCheck) -> dict:
    value = F.expr(check.measure).cast(METRIC_TYPE)
    threshold = F.lit(check.threshold).cast(METRIC_TYPE)
    meets_threshold = _COMPARISONS[check.comparison](value, threshold)
    return {
        "metric_name": check.metric_name,
        "metric_value": value,
        "threshold_value": threshold,
        "status": F.when(meets_threshold, "pass").otherwise("fail"),
        "details": json.dumps(
            {"measure": check.measure, "comparison": check.comparison}
        ),
    }
