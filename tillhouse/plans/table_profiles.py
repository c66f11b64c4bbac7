"""Profile and sample warehouse tables by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.profiling import column_profile
from tillhouse.operators.shaping import align_to_schema, union_with_label
from tillhouse.session import to_struct_type, create_local_df
from tillhouse.storage.warehouse import Warehouse

SAMPLE_ROWS = 5

_PROFILE_SCHEMA = (
    "position int, table_exists boolean, column_name string, data_type string, "
    "null_count bigint, row_count bigint, column_count int"
)


def profile_tables(warehouse: Warehouse, tables: Sequence[str]) -> DataFrame:
    """Return one profile row per table and column. A missing table gets one row at position 0."""

    def profile_table(table: str) -> DataFrame:
        if warehouse.exists(table):
            return column_profile(warehouse.read(table)).withColumn(
                "table_exists", F.lit(True)
            )
        return create_local_df(
            warehouse.spark, [(0, False)], "position int, table_exists boolean"
        )

    schema = to_struct_type(_PROFILE_SCHEMA)
    return union_with_label(
        {table: align_to_schema(profile_table(table), schema) for table in tables},
        "table_name",
    )


def sample_rows(
    warehouse: Warehouse, table: str, num_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows, collected eagerly to avoid one task per file."""
    df = warehouse.read(table)
    return warehouse.spark.createDataFrame(df.limit(num_rows).toArrow(), df.schema)
