"""Validate a batch against a table's constraints before writing to the table."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.operators.constraints import (
    TableConstraints,
    get_accepted_rows,
    get_rejected_rows,
    screen,
)
from tillhouse.plans.findings import report
from tillhouse.plans.layout import get_rejects_table
from tillhouse.storage.scratch import Stager, stage
from tillhouse.storage.warehouse import Warehouse


class ValidatedBatch(NamedTuple):
    """The staged rows that passed validation and the number of rejected rows."""

    accepted: DataFrame
    rejected_count: int


@dataclass(frozen=True)
class LoadValidator:
    """Validates incoming rows for a table. With ``new_keys_only``, existing keys are rejected."""

    warehouse: Warehouse
    table: str
    rules: TableConstraints
    new_keys_only: bool = False

    def screen(self, df: DataFrame, stager: Stager = stage) -> DataFrame:
        """Return all rows annotated with their rejection reasons, without modifying the warehouse.

        ``df`` is read several times, so stage it first if it is expensive to compute.
        """
        read_table = self.warehouse.read
        parent_dfs = {
            parent: read_table(parent) for parent in self.rules.foreign_keys.values()
        }
        check_existing_keys = self.new_keys_only and self.warehouse.exists(self.table)
        return screen(
            df,
            self.rules,
            parent_dfs,
            read_table(self.table) if check_existing_keys else None,
            stager,
        )

    def admit(
        self, df: DataFrame, stager: Stager, load_id: str | None
    ) -> ValidatedBatch:
        """Validate ``df`` and write the rejected rows, with their reasons, to the rejects table."""
        validated_df = stager(self.screen(df, stager))
        rejected_df = get_rejected_rows(validated_df, self.rules)
        rejected_count = report(
            self.warehouse, get_rejects_table(self.table), rejected_df, load_id
        )
        return ValidatedBatch(
            get_accepted_rows(validated_df, self.rules), rejected_count
        )
