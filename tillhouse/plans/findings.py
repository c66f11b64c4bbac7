"""Persist a job's data quality findings and summary metrics for later review."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame

from tillhouse.session import utc_now
from tillhouse.storage.files import HadoopPath
from tillhouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def report(
    warehouse: Warehouse, table: str, rows: DataFrame, load_id: str | None = None
) -> int:
    """Append findings, such as skipped files or rejected rows, to a table and return their count.

    Logs a warning if there are any. Retrying a load, possibly with corrected input, replaces the
    findings previously written under the same ``load_id``.
    """
    count = warehouse.replace_load(table, rows, load_id).count()
    if count:
        logger.warning("%d new entries in %s under %s", count, table, warehouse.root)
    return count


def write_summary(warehouse: Warehouse, name: str, summary: Any) -> None:
    """Log summary metrics, such as model evaluation scores, and write them to a JSON file."""
    path = f"{warehouse.root}/logs/summaries/{name}-{utc_now():%Y%m%dT%H%M%S%f}.json"
    HadoopPath(warehouse.spark, path).write_json(summary)
    logger.info("%s: %s", name, summary)
