"""Read Parquet tables stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def repartition_small_scan(df: DataFrame, key_col: str) -> DataFrame:
    """Repartition a scan with too few partitions so that downstream parsing uses all cores.

    Text compresses so well that one small file can take minutes to parse. A scan with enough
    partitions is returned unchanged. ``key_col`` should have unique values.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key_col)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
