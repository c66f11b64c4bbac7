"""Run Spark SQL with named parameters against warehouse tables."""

from __future__ import annotations

import re
import threading
from collections.abc import Mapping
from contextlib import ExitStack
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import TableExistsError
from tillhouse.functions.columns import quote_identifier
from tillhouse.plans.audit import READ_OPERATION
from tillhouse.plans.run_log import RunLog
from tillhouse.storage.scratch import Stager, new_scratch_path
from tillhouse.storage.warehouse import Warehouse

_VIEW_COMMENT = "Tillhouse table"
# Views are shared across the session, so only one statement may resolve its tables at a time.
_VIEW_BINDING_LOCK = threading.Lock()


def run_query(
    warehouse: Warehouse,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
    ordered: bool = False,
    stager: Stager | None = None,
) -> DataFrame:
    """Execute a SQL statement once, log its row count and return the materialized result.

    Reference tables as ``schema.table``, or unqualified if the name is unambiguous. The statement
    sees their latest writes. Parameters use ``:name`` markers and are bound as values, preventing
    SQL injection; a missing parameter raises an error. Set ``ordered`` to preserve row order.
    Without a ``stager``, the result is staged in the warehouse.
    """
    spark = warehouse.spark
    tables = warehouse.tables()
    unqualified_names = [table.rpartition(".")[2] for table in tables]
    with _VIEW_BINDING_LOCK, ExitStack() as view_cleanup:
        for table, name in zip(tables, unqualified_names):
            # Reading a table triggers a file listing, so only read those the statement may use.
            if re.search(
                rf"\b{table.replace('.', r'[`\s]*\.[`\s]*')}\b", statement, re.I
            ):
                was_published = spark.catalog.tableExists(table)
                _publish_view(warehouse, table)
                if not was_published:
                    view_cleanup.callback(spark.sql, f"DROP VIEW {table}")
            if unqualified_names.count(name) == 1 and re.search(
                rf"(?<![\w.]){name}\b", statement, re.I
            ):
                warehouse.read(table).createTempView(name)
                view_cleanup.callback(spark.catalog.dropTempView, name)
        result_df = spark.sql(statement, args=dict(parameters or {}))

    # Rename columns by position: a result may have duplicate names, which cannot be written out.
    renamed_df = result_df.toDF(
        *(f"column_{index}" for index in range(len(result_df.columns)))
    )
    order_columns = {"place": F.monotonically_increasing_id()} if ordered else {}
    staged_df = (stager or warehouse.stage)(renamed_df.withColumns(order_columns))
    RunLog(warehouse, "query").table_use(
        READ_OPERATION, "query", staged_df.count(), statement
    )
    return (
        staged_df.orderBy(*order_columns).drop(*order_columns) if ordered else staged_df
    ).toDF(*result_df.columns)


def publish_views(warehouse: Warehouse) -> None:
    """Publish each table's current snapshot as a ``schema.table`` view for other SQL clients."""
    for table in warehouse.tables():
        _publish_view(warehouse, table)


def _publish_view(warehouse: Warehouse, table: str) -> None:
    spark = warehouse.spark
    catalog = warehouse.spark.catalog
    if (
        catalog.tableExists(table)
        and catalog.getTable(table).description != _VIEW_COMMENT
    ):
        raise TableExistsError(
            f"Spark's catalog has a {table} that is not this warehouse's"
        )
    column_types = {
        quote_identifier(name): dtype
        for name, dtype in warehouse.read(table, parts=()).dtypes
    }
    # The empty first SELECT defines the view's schema even if the table has no data directory yet.
    null_columns = ", ".join(
        f"NULL::{dtype} AS {name}" for name, dtype in column_types.items()
    )
    selects = [f"SELECT {null_columns} WHERE false"]
    for data_dir in warehouse.folders(table):
        selects.append(
            f"SELECT {', '.join(column_types)} FROM parquet.{quote_identifier(data_dir)}"
        )
    database_location = new_scratch_path(spark, "views").replace("'", r"\'")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {table.partition('.')[0]} LOCATION '{database_location}'"
    )
    union_sql = " UNION ALL ".join(selects)
    spark.sql(
        f"CREATE OR REPLACE VIEW {table} COMMENT '{_VIEW_COMMENT}' AS {union_sql}"
    )
