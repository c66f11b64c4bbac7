"""Load, merge, back up and archive warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import DataError, TableExistsError
from tillhouse.functions.columns import column, columns, row_hash
from tillhouse.functions.times import timestamp_ntz_literal
from tillhouse.operators.merge import ACTION_COLUMN, KEPT, merge
from tillhouse.operators.shaping import align_to_schema
from tillhouse.session import utc_now
from tillhouse.storage.warehouse import Warehouse

BACKUP_TIME_FORMAT = "%Y%m%d_%H%M%S"
LOAD_MODES = ("append", "replace", "fail")


def validate_load_mode(
    if_exists: str, table: str, table_exists: Callable[[str], bool]
) -> None:
    """Raise if the load mode is unknown, or if it is ``fail`` and the table exists."""
    if if_exists not in LOAD_MODES:
        raise ValueError(f"if_exists must be one of {LOAD_MODES}, not {if_exists!r}")
    if if_exists == "fail" and table_exists(table):
        raise TableExistsError(f"table {table} exists already")


def load(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    if_exists: str = "append",
    load_id: str | None = None,
) -> DataFrame:
    """Write ``rows`` and return them. If the table exists, append, replace or fail as requested."""
    validate_load_mode(if_exists, table, warehouse.exists)
    write = warehouse.append if if_exists == "append" else warehouse.replace
    return write(table, rows, load_id)


def upsert(
    warehouse: Warehouse,
    table: str,
    source: DataFrame,
    key: Sequence[str],
    update_columns: Sequence[str] | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Merge ``source`` into a table, and return the table with each row's ``merge_action``.

    The table is created if it does not exist. For a partitioned table, only affected partitions
    are rewritten. ``source`` is evaluated more than once, so stage it if it is expensive.
    """
    if not key:
        raise ValueError("an upsert needs at least one key column")
    warehouse.create(table, source.schema)
    partitions = None
    if warehouse.part_column(table):
        partitions = warehouse.parts(
            table, align_to_schema(source, warehouse.read(table).schema)
        )
        # An update can move a row between partitions. Those receiving rows are rewritten anyway,
        # so only scan the others for matching keys.
        if other_partitions := warehouse.stored_parts(table) - partitions:
            source_keys = source.select(*columns(key))
            matched_df = warehouse.read(table, other_partitions).join(
                source_keys, list(key), "left_semi"
            )
            partitions |= warehouse.parts(table, matched_df)

    merged_df = merge(warehouse.read(table, partitions), source, key, update_columns)
    rewritten_df = warehouse.rewrite(table, merged_df, partitions, load_id)
    if partitions is None:
        return rewritten_df
    unchanged_df = warehouse.read(table, warehouse.stored_parts(table) - partitions)
    return rewritten_df.unionByName(unchanged_df.withColumn(ACTION_COLUMN, F.lit(KEPT)))


def merge_into_partitions(
    warehouse: Warehouse,
    table: str,
    changes: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    load_id: str | None = None,
) -> DataFrame:
    """Rewrite the partitions affected by ``changes`` and return their new rows.

    ``merge_fn`` computes the new rows from the union of the existing rows and ``changes``.
    ``changes`` is evaluated twice, so stage it if it is expensive.
    """
    partitions = warehouse.parts(table, changes)
    combined_df = warehouse.read(table, partitions).unionByName(changes)
    return warehouse.rewrite(table, merge_fn(combined_df), partitions, load_id)


def compact(warehouse: Warehouse, table: str) -> None:
    """Compact the small files left by repeated appends into evenly sized files."""
    df = warehouse.read(table)
    warehouse.rewrite(
        table, df if warehouse.part_column(table) else df.hint("rebalance")
    )


def back_up(warehouse: Warehouse, table: str, suffix: str | None = None) -> str:
    """Copy a table to ``<table>_backup_<suffix>``, which must not exist, and return that name."""
    backup_table = f"{table}_backup_{suffix or utc_now().strftime(BACKUP_TIME_FORMAT)}"
    load(warehouse, backup_table, warehouse.read(table), if_exists="fail")
    return backup_table


def archive_rows(
    warehouse: Warehouse,
    table: str,
    archive_table: str,
    key: Sequence[str],
    time_column: str,
    cutoff: datetime,
) -> int:
    """Move rows with ``time_column`` before ``cutoff`` to ``archive_table``; return their count.

    Rows are deleted from ``table`` only after all of them are verified in the archive. If a run
    fails between the two writes, the next run completes it, copying only the missing rows.
    """
    source_df = warehouse.read(table)
    is_expired = column(time_column) < timestamp_ntz_literal(cutoff)
    expired_df = source_df.filter(is_expired)
    expired_count = expired_df.count()
    warehouse.create(archive_table, source_df.schema, warehouse.month_column(table))
    if not expired_count:
        return 0

    def get_unarchived_rows() -> DataFrame:
        join_keys = [*key, "_content"]
        archived_df = warehouse.read(archive_table).withColumn(
            "_content", row_hash(source_df.columns)
        )
        candidates_df = expired_df.withColumn("_content", row_hash(source_df.columns))
        return candidates_df.join(archived_df, join_keys, "left_anti").drop("_content")

    warehouse.append(archive_table, get_unarchived_rows())
    if not get_unarchived_rows().isEmpty():
        raise DataError(
            f"{archive_table} lacks rows that were copied to it; {table} is left as it was"
        )
    partitions = warehouse.parts(table, expired_df)
    retained_df = warehouse.read(table, partitions).filter(
        ~is_expired | column(time_column).isNull()
    )
    warehouse.rewrite(table, retained_df, partitions)
    return expired_count
