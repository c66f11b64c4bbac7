"""Run the daily refresh as a single Spark application that any scheduler can submit."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial
from typing import Any

from tillhouse.plans import quality, standard_jobs
from tillhouse.plans.jobs import FAILED, JobResult, PipelineRun
from tillhouse.plans.layout import create_tables
from tillhouse.plans.marts import MARTS, refresh_mart
from tillhouse.session import run_concurrently
from tillhouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

RETRY_DELAY_SECONDS = 300


@dataclass(frozen=True)
class RefreshResult:
    """The results of the tasks that ran and the status recorded in the audit row."""

    tasks: list[JobResult]
    status: str

    @property
    def failed_checks(self) -> list[str]:
        last_error = self.tasks[-1].error
        return last_error.failed if isinstance(last_error, quality.QualityError) else []


def refresh_warehouse(
    warehouse: Warehouse,
    run_date: date,
    sources: Mapping[str, Mapping[str, Any]],
    checks: Sequence[quality.QualityCheck] = quality.STANDARD_CHECKS,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> RefreshResult:
    """Load the day's feeds, refresh the marts, run quality checks and append an audit row.

    ``sources`` maps ``users``, ``products`` and ``sales`` to the source section of their job specs.
    A failed task is retried once; if it fails again, downstream tasks are skipped. Rerunning for
    the same date skips loads that already completed.
    """
    run_time = datetime.combine(run_date, datetime.min.time())
    run = PipelineRun(warehouse, "daily_refresh", f"daily_refresh/{run_date}", run_time)
    create_tables(warehouse)

    def build_load_task(name: str, build_spec: Callable) -> Callable[[], JobResult]:
        return partial(run.job, f"{name}_etl", build_spec(sources[name]))

    def build_mart_task(mart: str) -> Callable[[], JobResult]:
        return partial(run.task, mart, partial(refresh_mart, warehouse, mart, run_time))

    check_quality = partial(
        quality.enforce, warehouse, checks, load_id=run.load_id("quality")
    )
    phases = (
        [
            build_load_task("users", standard_jobs.users_job),
            build_load_task("products", standard_jobs.products_job),
        ],
        [build_load_task("sales", standard_jobs.sales_job)],
        [build_mart_task(mart) for mart in MARTS],
        [partial(run.task, "quality", check_quality)],
    )
    results: list[JobResult] = []
    for phase in phases:
        tasks_with_retry = (
            partial(_with_one_retry, task, retry_delay) for task in phase
        )
        results += run_concurrently(warehouse.spark, tasks_with_retry)
        if any(result.outcome == FAILED for result in results):
            break
    return RefreshResult(results, run.finish("daily_refresh"))


def _with_one_retry(work: Callable[[], JobResult], delay: float) -> JobResult:
    result = work()
    # Quality failures are caused by the data, so a retry would give the same result.
    if result.outcome != FAILED or isinstance(result.error, quality.QualityError):
        return result
    logger.warning("trying %s again in %s seconds", result.name, delay)
    time.sleep(delay)
    return work()
