"""Config-driven ETL jobs. Job specs are plain data, so they can be stored in a JSON file.

A job spec contains:

- the source definition: see :mod:`tillhouse.plans.extract`
- ``transformations``: see :mod:`tillhouse.plans.transform`
- ``table_name`` and a ``load_strategy``: ``append`` (the default), ``replace``, ``fail`` or
  ``upsert``, the last with optional ``update_columns``
- optional ``constraints``, to validate rows against :class:`TableConstraints` and quarantine the
  rejects. For a built-in warehouse table, ``{}`` applies its declared constraints and each key
  overrides one of them. For any other table, ``columns`` defines the schema as a DDL string.
- optional ``validation``: rules (:mod:`tillhouse.operators.validation`) that are evaluated on the
  loaded rows, with results written to ``<table>_validation``
- optional ``control_total``: a column whose sum is logged after each step, along with the step's
  input and output row and column counts
"""

from __future__ import annotations

import dataclasses
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.cleaning import clean, statistics_of
from tillhouse.operators.constraints import Field, TableConstraints
from tillhouse.operators.validation import validate
from tillhouse.plans.admission import LoadValidator
from tillhouse.plans.extract import extract
from tillhouse.plans.findings import report
from tillhouse.plans.layout import JOB_LOGS, TABLES, get_rejects_table
from tillhouse.plans.run_log import RunLog, format_error
from tillhouse.plans.transform import (
    StepShape,
    compute_counts_and_totals,
    transform_with_shapes,
)
from tillhouse.session import to_struct_type, run_concurrently, create_local_df, utc_now
from tillhouse.sources.csv_drops import clean_named_values
from tillhouse.storage import maintenance
from tillhouse.storage.scratch import Stager, temporary_stages
from tillhouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

Spec = Mapping[str, Any]

LOAD_STRATEGIES = (*maintenance.LOAD_MODES, "upsert")
SUCCESS = "success"
FAILED = "failed"
SKIPPED = "skipped"


@dataclass(frozen=True)
class JobResult:
    """A job's outcome. ``written`` holds the loaded rows, or the merged table after an upsert."""

    name: str
    outcome: str
    rows_extracted: int = 0
    rows_loaded: int = 0
    written: DataFrame | None = None
    error: Exception | None = None
    shapes: Sequence[StepShape] = ()

    def checked(self) -> JobResult:
        """Raise the job's error if it failed; otherwise return this result."""
        if self.error is not None:
            raise self.error
        return self


@dataclass(frozen=True)
class RunResult:
    """The results of the jobs attempted in a run, and the status recorded in its audit row."""

    jobs: list[JobResult]
    status: str


class PipelineRun:
    """A single logged attempt to run a set of jobs against a warehouse.

    ``run_key`` is an idempotency key: a job is skipped if an earlier attempt with the same key
    already loaded its rows. The load ID is committed together with the rows, so this holds
    regardless of where the earlier process stopped.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        run_key: str | None = None,
        run_time: datetime | None = None,
    ):
        self.warehouse = warehouse
        self.log = RunLog(warehouse, name)
        self.run_time = run_time or utc_now()
        self._run_key = run_key
        self._start_time = utc_now()
        self._results: dict[str, JobResult] = {}

    def load_id(self, job_name: str) -> str | None:
        """Return the ID that identifies a job's writes across retries."""
        return self._run_key and f"{self._run_key}/{job_name}"

    def job(self, name: str, spec: Spec) -> JobResult:
        """Run one job. Failures are logged and returned rather than raised."""

        def execute() -> JobResult:
            if self._run_key and self.warehouse.has_load(
                spec["table_name"], self.load_id(name)
            ):
                return JobResult(name, SKIPPED)
            with temporary_stages(self.warehouse.spark) as stager:
                return _Job(self, name, spec, stager).run()

        return self._attempt(name, f"{spec.get('type', 'csv')}_job", execute)

    def task(self, name: str, action: Callable[[], Any]) -> JobResult:
        """Run a non-load task, such as a mart refresh, with a job's logging and error handling."""

        def execute() -> JobResult:
            with self.log.step(name, "run_task"):
                action()
            return JobResult(name, SUCCESS)

        return self._attempt(name, "task", execute)

    def finish(self, job_type: str) -> str:
        """Append this attempt's audit row and return its status. A retried job counts once."""
        results = self._results.values()
        errors = [
            f"{job.name}: {format_error(job.error)}" for job in results if job.error
        ]
        any_succeeded = len(errors) < len(results)
        status = (
            SUCCESS if not errors else "partial_success" if any_succeeded else FAILED
        )
        end_time = utc_now()
        metadata = {
            "job_results": {job.name: job.error is None for job in results},
            "duration_seconds": (end_time - self._start_time).total_seconds(),
            "total_steps": self.log.step_count,
        }
        audit_row = {
            "run_id": self.log.run_id,
            "job_name": self.log.run_name,
            "job_type": job_type,
            "start_time": self._start_time,
            "end_time": end_time,
            "status": status,
            "records_processed": sum(job.rows_extracted for job in results),
            "records_loaded": sum(job.rows_loaded for job in results),
            "error_message": "; ".join(errors) or None,
            "metadata": json.dumps(metadata),
            "created_at": end_time,
        }
        table_def = TABLES[JOB_LOGS]
        values = [audit_row[name] for name in table_def.names]
        self.warehouse.append(
            JOB_LOGS, create_local_df(self.warehouse.spark, [values], table_def.schema)
        )
        return status

    def _attempt(
        self, name: str, final_step: str, execute: Callable[[], JobResult]
    ) -> JobResult:
        try:
            result = execute()
        except Exception as error:
            is_expected = isinstance(error, ValueError)
            logger.error(
                "%s failed: %s", name, format_error(error), exc_info=not is_expected
            )
            result = JobResult(name, FAILED, error=error)
            self.log.note(name, final_step, "error", error=format_error(error))
        else:
            self.log.note(name, final_step, SUCCESS, outcome=result.outcome)
        self._results[name] = result
        return result


def run_jobs(
    warehouse: Warehouse,
    jobs: Mapping[str, Spec],
    run_name: str = "etl",
    run_key: str | None = None,
    run_time: datetime | None = None,
) -> RunResult:
    """Run jobs in order, stopping at the first failure, and always append an audit row.

    Completed loads are not rolled back. Rerunning with the same ``run_key`` runs only the
    unfinished jobs.
    """
    run = PipelineRun(warehouse, run_name, run_key, run_time)
    results = []
    for name, spec in jobs.items():
        results.append(run.job(name, spec))
        if results[-1].outcome == FAILED:
            break
    return RunResult(results, run.finish("job_list"))


class _Job:
    """Runs the extract, transform and load steps of a single job."""

    def __init__(self, run: PipelineRun, name: str, spec: Spec, stager: Stager):
        self.warehouse = run.warehouse
        self.log = run.log
        self.run_time = run.run_time
        self.name = name
        self.spec = spec
        self.stager = stager
        self.spark = run.warehouse.spark
        self.load_id = run.load_id(name)
        self.table = spec["table_name"]
        self.strategy = spec.get("load_strategy", "append")
        self.rules = (
            _build_constraints(self.table, spec["constraints"])
            if "constraints" in spec
            else None
        )
        self.shapes: list[StepShape] = []
        if self.strategy not in LOAD_STRATEGIES:
            raise ValueError(f"unknown load strategy {self.strategy!r}")
        if self.strategy == "upsert" and not (self.rules and self.rules.key):
            raise ValueError("an upsert needs constraints with a key")
        if self.strategy == "upsert" and self.rules.unique:
            raise ValueError("an upsert cannot enforce further unique keys")

    def run(self) -> JobResult:
        written_df = self._load(*self._transform(*self._extract()))
        if "validation" in self.spec:
            self._validate(written_df)
        rows_extracted = self.shapes[0].output_rows
        rows_loaded = self.shapes[-1].output_rows
        return JobResult(
            self.name,
            SUCCESS,
            rows_extracted,
            rows_loaded,
            written_df,
            shapes=self.shapes,
        )

    def _extract(self) -> tuple[DataFrame, Callable[..., DataFrame]]:
        """Return the source DataFrame and the function that cleans it."""
        step = f"extract_{self.spec.get('type', 'csv')}"
        with self.log.step(self.name, step, table=self.table) as step_details:
            result = extract(self.spark, self.spec, self.run_time, self.stager)
            df, findings = result.rows, result.findings
            report_actions = (
                partial(self._report, *finding) for finding in findings.items()
            )
            statistics, *counts = run_concurrently(
                self.spark, [partial(statistics_of, df), *report_actions]
            )
            step_details.update(zip(findings, counts), rows_extracted=statistics.rows)
            control_total = self._control_total(df)
            self.shapes = [
                StepShape(
                    0, "extract", *(statistics.rows, len(df.columns)) * 2, control_total
                )
            ]
        if result.has_named_values:
            report_dropped = partial(self._report, "dropped_columns")
            return df, partial(
                clean_named_values, stager=self.stager, report_dropped=report_dropped
            )
        return df, partial(clean, stager=self.stager, statistics=statistics)

    def _transform(
        self, df: DataFrame, clean_fn: Callable[..., DataFrame]
    ) -> tuple[DataFrame, StepShape]:
        """Return the DataFrame to load and the :class:`StepShape` of the load step."""
        reject_counts = []

        def quarantine_rejects(rejects: DataFrame) -> int:
            load_id = self.load_id and f"{self.load_id}/unfit"
            reject_counts.append(
                report(self.warehouse, get_rejects_table(self.table), rejects, load_id)
            )
            return reject_counts[-1]

        with self.log.step(
            self.name, "transform_data", table=self.table
        ) as step_details:
            rows_before = self.shapes[0].output_rows
            df, shapes = transform_with_shapes(
                df,
                self.spec.get("transformations"),
                self.rules.names if self.rules else (),
                self.stager,
                clean_fn,
                rows_before,
                self.spec.get("control_total"),
                quarantine_rejects,
            )
            self.shapes += shapes
            *_, rows_after, num_columns, control_total = shapes[-1]
            input_metrics = (rows_after, num_columns)
            if self.rules:
                validator = LoadValidator(
                    self.warehouse, self.table, self.rules, self.strategy == "append"
                )
                df, num_rejected = validator.admit(df, self.stager, self.load_id)
                reject_counts.append(num_rejected)
                rows_after -= num_rejected
                control_total = self._control_total(df)
            step_details.update(
                rows_before=rows_before,
                rows_dropped=rows_before - sum(reject_counts) - rows_after,
                rows_rejected=sum(reject_counts),
                rows_after=rows_after,
                columns_after=df.columns,
                steps=[shape._asdict() for shape in self.shapes],
            )
        output_metrics = (rows_after, len(df.columns), control_total)
        return df, StepShape(
            len(self.shapes), "load_data", *input_metrics, *output_metrics
        )

    def _load(self, df: DataFrame, shape: StepShape) -> DataFrame:
        load_args = (self.warehouse, self.table, df)
        with self.log.step(self.name, "load_data", table=self.table) as step_details:
            if self.strategy == "upsert":
                operation, update_cols = "upsert_dataframe", self.spec.get(
                    "update_columns"
                )
                written_df = maintenance.upsert(
                    *load_args, self.rules.key, update_cols, self.load_id
                )
            else:
                operation = "load_dataframe"
                written_df = maintenance.load(*load_args, self.strategy, self.load_id)
            step_details.update(rows_loaded=shape.output_rows, steps=[shape._asdict()])
        self.shapes.append(shape)
        self.log.table_use(operation, self.table, shape.output_rows, self.strategy)
        return written_df

    def _control_total(self, df: DataFrame) -> Decimal | None:
        total_col = self.spec.get("control_total")
        return compute_counts_and_totals([df], total_col)[0][1] if total_col else None

    def _report(self, category: str, findings_df: DataFrame) -> int:
        return report(
            self.warehouse, f"{self.table}_{category}", findings_df, self.load_id
        )

    def _validate(self, written_df: DataFrame) -> None:
        results = validate(written_df, self.spec["validation"])
        results_with_run_id = results.withColumn("run_id", F.lit(self.log.run_id))
        self.warehouse.append(
            f"{self.table}_validation", results_with_run_id, self.load_id
        )


def _build_constraints(table: str, constraints: Spec) -> TableConstraints:
    overrides = dict(constraints)
    if "columns" not in overrides:
        if table not in TABLES:
            raise ValueError(f"the constraints for {table} must give its columns")
        return dataclasses.replace(TABLES[table], **overrides)
    key_cols = overrides.get("key", ())
    fields = [
        Field(
            field.name,
            field.dataType.simpleString(),
            field.name in key_cols or not field.nullable,
        )
        for field in to_struct_type(overrides.pop("columns"))
    ]
    return TableConstraints(fields, **overrides)
