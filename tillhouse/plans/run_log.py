"""Structured event logging for pipeline runs.

Each entry is written immediately as a small JSON file in the warehouse's ``logs`` directory, so it
survives a process crash and a streaming query can tail the directory.
"""

from __future__ import annotations

import itertools
import json
import logging
import secrets
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame

from tillhouse.session import utc_now
from tillhouse.storage.files import HadoopPath
from tillhouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

STEP_SCHEMA = (
    "run_id bigint, entry_no int, logged_at timestamp_ntz, run_name string, job_name string, "
    "step string, status string, details string"
)
LOAD_SCHEMA = (
    "run_id bigint, entry_no int, logged_at timestamp_ntz, operation string, table_name string, "
    "rows_count bigint, details string"
)


def get_step_log_path(warehouse: Warehouse) -> str:
    """Return the directory containing the step log entries of all runs."""
    return f"{warehouse.root}/logs/steps"


def get_load_log_path(warehouse: Warehouse) -> str:
    """Return the directory containing the log entries for table reads and writes."""
    return f"{warehouse.root}/logs/loads"


def read_steps(warehouse: Warehouse) -> DataFrame:
    """Read the step log entries of all runs."""
    return warehouse.spark.read.json(get_step_log_path(warehouse), STEP_SCHEMA)


def read_loads(warehouse: Warehouse) -> DataFrame:
    """Read the load log entries of all runs."""
    return warehouse.spark.read.json(get_load_log_path(warehouse), LOAD_SCHEMA)


def format_error(error: BaseException) -> str:
    """Return the exception type and first message line, since Spark errors can be very long."""
    return f"{type(error).__name__}: {str(error).strip().partition(chr(10))[0]}"


class RunLog:
    """Event log for a single run. Can be shared by concurrent jobs."""

    def __init__(self, warehouse: Warehouse, run_name: str):
        self.run_id = secrets.randbits(63)
        self.run_name = run_name
        self._warehouse = warehouse
        self._steps: list[dict[str, Any]] = []
        # Reserve two entry numbers per step so its end entry sorts directly after its start entry.
        self._step_numbers = itertools.count(1, 2)
        self._load_numbers = itertools.count(1)

    @contextmanager
    def step(
        self, job_name: str, step: str, **details: Any
    ) -> Iterator[dict[str, Any]]:
        """Log a step's start and outcome. Values added to the yielded dict are logged on success."""
        entry_no = next(self._step_numbers)
        self._add_step(entry_no, job_name, step, "started", details)
        result_details: dict[str, Any] = {}
        try:
            yield result_details
        except Exception as error:
            self._add_step(
                entry_no + 1, job_name, step, "error", {"error": format_error(error)}
            )
            raise
        self._add_step(entry_no + 1, job_name, step, "success", result_details)

    def note(self, job_name: str, step: str, status: str, **details: Any) -> None:
        """Log a standalone event with no start entry, such as job completion."""
        self._add_step(next(self._step_numbers), job_name, step, status, details)

    def table_use(
        self, operation: str, table: str, row_count: int, details: str = ""
    ) -> None:
        """Log a table read or write with its row count."""
        entry = self._entry(next(self._load_numbers))
        entry.update(
            operation=operation, table_name=table, rows_count=row_count, details=details
        )
        self._store(get_load_log_path(self._warehouse), entry)
        logger.info("%s on %s: %d rows %s", operation, table, row_count, details)

    @property
    def step_count(self) -> int:
        """The number of step entries logged so far."""
        return len(self._steps)

    def _add_step(
        self, entry_no: int, job_name: str, step: str, status: str, details: dict
    ) -> None:
        entry = self._entry(entry_no) | {
            "run_name": self.run_name,
            "job_name": job_name,
        }
        entry |= {
            "step": step,
            "status": status,
            "details": json.dumps(details, default=str),
        }
        self._steps.append(entry)
        self._store(get_step_log_path(self._warehouse), entry)
        logger.info("%s %s %s %s", job_name, step, status, entry["details"])

    def _entry(self, entry_no: int) -> dict[str, Any]:
        return {"run_id": self.run_id, "entry_no": entry_no, "logged_at": utc_now()}

    def _store(self, log_dir: str, entry: dict[str, Any]) -> None:
        file_name = f"{entry['run_id']}-{entry['entry_no']:06d}.json"
        HadoopPath(self._warehouse.spark, f"{log_dir}/{file_name}").write_json(entry)
