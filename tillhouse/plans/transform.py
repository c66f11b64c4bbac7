"""Spec-driven transformation pipeline with a fixed step order.

Cleaning and column name standardization always run first, followed by the optional
``type_mapping``, ``filters``, ``features`` and ``aggregation`` steps, regardless of their order in
the spec. The spec therefore uses standardized column names throughout, and filters cannot
reference features::

    {
        "cleaning": {"handle_missing": "drop", "missing_threshold": 0.5},
        "type_mapping": {"sale_date": "datetime"},
        "filters": {"total_amount": {"min": 0}},
        "features": {"sold": {"type": "date_features", "column": "sale_date"}},
        "aggregation": {"group_by": ["sold_month"], "aggregations": {"total_amount": ["sum"]}},
    }

If any value fails to cast, its whole column is left unconverted. With ``"reject_unfit": true``, a
job rejects the invalid row instead.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from decimal import Decimal
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import column
from tillhouse.operators.aggregates import aggregate
from tillhouse.operators.casting import convert_types, split_invalid_rows
from tillhouse.operators.cleaning import clean
from tillhouse.operators.features import add_features
from tillhouse.operators.filters import filter_rows, build_filter_condition
from tillhouse.operators.shaping import (
    rows_of_aggregates,
    snake_case,
    standardize_columns,
    union_all,
)
from tillhouse.storage.scratch import Stager, stage

Spec = Mapping[str, Any]

_SHUFFLE_STEPS = ("clean_data", "aggregate_data")


class _Step(NamedTuple):
    operation: str
    apply: Callable[[DataFrame], DataFrame]
    changes_row_count: bool


class StepShape(NamedTuple):
    """A step's input and output row and column counts, and its output control total."""

    step_no: int
    operation: str
    input_rows: int
    input_columns: int
    output_rows: int
    output_columns: int
    output_total: Decimal | None = None


def transform(
    df: DataFrame,
    spec: Spec | None = None,
    required_columns: Collection[str] = (),
    cleaner: Callable[..., DataFrame] = clean,
) -> DataFrame:
    """Apply a transform spec. Raise an error if cleaning drops any of ``required_columns``."""
    for step in _steps(spec or {}, required_columns, cleaner, lambda _rejects: None):
        df = step.apply(df)
    return df


def transform_with_shapes(
    df: DataFrame,
    spec: Spec | None = None,
    required_columns: Collection[str] = (),
    stager: Stager = stage,
    cleaner: Callable[..., DataFrame] = clean,
    input_rows: int | None = None,
    control_total: str | None = None,
    keep_rejects: Callable[[DataFrame], int | None] = lambda _rejects: None,
) -> tuple[DataFrame, list[StepShape]]:
    """Apply a spec like :func:`transform` and also return each step's input and output shape.

    Steps that shuffle are staged, and a single job computes all counts from the staged files.
    Accumulators would be cheaper, but they double-count when a task is retried.

    When invalid rows are rejected, staging of the cleaned rows is deferred until after parsing,
    unless ``control_total`` needs the unparsed values. ``keep_rejects`` can return the number of
    rejected rows to avoid an extra scan.
    """
    spec, dfs, reject_counts = spec or {}, [df], []

    def save_and_count_rejects(rejects_df: DataFrame) -> None:
        count = keep_rejects(rejects_df)
        reject_counts.append(count if isinstance(count, int) else rejects_df.count())

    if spec.get("reject_unfit") and "type_mapping" in spec and not control_total:
        steps = _steps(spec, required_columns, cleaner, save_and_count_rejects, stager)
        deferred_operation = "clean_data"
    else:
        steps = _steps(spec, required_columns, cleaner, keep_rejects)
        deferred_operation = None
    for step in steps:
        result_df = step.apply(dfs[-1])
        should_stage = (
            step.operation in _SHUFFLE_STEPS and step.operation != deferred_operation
        )
        dfs.append(stager(result_df) if should_stage else result_df)

    dfs_to_count, conditions = [], {}
    for step, input_df, output_df in zip(steps, dfs, dfs[1:]):
        if step.operation == "filter_data" and control_total not in spec.get(
            "type_mapping", {}
        ):
            # The filter's input has the same count and total as the last DataFrame to be counted,
            # so one scan can compute the metrics both before and after filtering.
            dfs_to_count[-1] = input_df
            conditions[len(dfs_to_count) - 1] = build_filter_condition(
                input_df, spec["filters"]
            )
        elif step.changes_row_count and step.operation != deferred_operation:
            dfs_to_count.append(output_df)
    metrics = compute_counts_and_totals(dfs_to_count, control_total, conditions)
    if deferred_operation:
        # Every cleaned row was either converted or rejected, so the cleaned count is their sum.
        converted_count, _ = metrics[0]
        metrics.insert(0, (converted_count + sum(reject_counts), None))
    metrics_iter = iter(metrics)

    shapes = []
    row_count = df.count() if input_rows is None else input_rows
    total = None
    for step_no, (step, input_df, output_df) in enumerate(
        zip(steps, dfs, dfs[1:]), start=1
    ):
        input_shape = (row_count, len(input_df.columns))
        row_count, total = (
            next(metrics_iter) if step.changes_row_count else (row_count, total)
        )
        shapes.append(
            StepShape(
                step_no,
                step.operation,
                *input_shape,
                row_count,
                len(output_df.columns),
                total,
            )
        )
    return dfs[-1], shapes


def compute_counts_and_totals(
    dfs: Sequence[DataFrame],
    sum_column: str | None,
    conditions: Mapping[int, Column] | None = None,
) -> list[tuple[int, Decimal | None]]:
    """Return each DataFrame's row count and the sum of ``sum_column`` (a standardized name).

    If ``conditions`` has an entry for a DataFrame's index, the same scan also aggregates the rows
    matching that condition. Their count and sum directly follow the unfiltered ones in the result.
    """

    def build_aggregates(df: DataFrame, condition: Column) -> dict[str, Column]:
        amount_columns = [
            column(name) for name in df.columns if snake_case(name) == sum_column
        ]
        amount = F.coalesce(*amount_columns, F.lit(None)).try_cast("decimal(28,6)")
        total = F.coalesce(
            F.sum(F.when(condition, amount)), F.lit(0 if amount_columns else None)
        )
        return {"rows": F.count_if(condition), "total": total}

    def compute_metrics(index: int, df: DataFrame) -> DataFrame:
        row_specs = [
            {"number": index, "is_part": False, **build_aggregates(df, F.lit(True))}
        ]
        if conditions and index in conditions:
            row_specs.append(
                {
                    "number": index,
                    "is_part": True,
                    **build_aggregates(df, conditions[index]),
                }
            )
        return rows_of_aggregates(df, row_specs)

    metric_rows = union_all(
        compute_metrics(*indexed_df) for indexed_df in enumerate(dfs)
    ).collect()
    return [(row_count, total) for *_, row_count, total in sorted(metric_rows)]


def summarize_shapes(shapes: list[StepShape]) -> dict[str, Any]:
    """Return the step count, initial and final shapes, and rows in and out summed over all steps."""
    return {
        "steps": len(shapes),
        "first_shape": (shapes[0].input_rows, shapes[0].input_columns),
        "last_shape": (shapes[-1].output_rows, shapes[-1].output_columns),
        "rows_in": sum(shape.input_rows for shape in shapes),
        "rows_out": sum(shape.output_rows for shape in shapes),
    }


def _steps(
    spec: Spec,
    required_columns: Collection[str],
    cleaner: Callable[..., DataFrame],
    keep_rejects: Callable[[DataFrame], object],
    stage_parsed: Stager | None = None,
) -> list[_Step]:
    cleaning_options = {"required": required_columns, **spec.get("cleaning", {})}
    reject_invalid = spec.get("reject_unfit", False)

    def cast_columns(df: DataFrame) -> DataFrame:
        if not reject_invalid:
            return convert_types(df, spec["type_mapping"])
        converted_df, rejects_df = split_invalid_rows(
            df, spec["type_mapping"], stage_parsed
        )
        keep_rejects(rejects_df)
        return converted_df

    optional_steps = {
        "type_mapping": _Step("convert_data_types", cast_columns, reject_invalid),
        "filters": _Step(
            "filter_data", lambda df: filter_rows(df, spec["filters"]), True
        ),
        "features": _Step(
            "create_features", lambda df: add_features(df, spec["features"]), False
        ),
        "aggregation": _Step(
            "aggregate_data", lambda df: aggregate(df, **spec["aggregation"]), True
        ),
    }
    unknown_sections = sorted(set(spec) - {"cleaning", "reject_unfit", *optional_steps})
    if unknown_sections:
        raise ValueError(f"unknown sections {unknown_sections} in the transform spec")
    return [
        _Step("clean_data", lambda df: cleaner(df, **cleaning_options), True),
        _Step("standardize_columns", standardize_columns, False),
        *(step for section, step in optional_steps.items() if section in spec),
    ]
