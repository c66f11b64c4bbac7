"""Data lake object listings, with at least ``object_key``, ``size_bytes`` and ``last_modified``."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import from_epoch_micros
from tillhouse.operators.shaping import union_all
from tillhouse.session import create_local_df
from tillhouse.storage.scratch import stage

DEFAULT_STORAGE_CLASS = "STANDARD"


def build_inventory(
    listing_df: DataFrame, prefix: str = "", key: str | None = None
) -> DataFrame:
    """Return the objects matching a literal ``prefix`` or an exact ``key``; empty if none match.

    Strips the quotes that object stores put around ETags, and fills null storage classes with the
    default.
    """
    object_key = F.col("object_key")
    return listing_df.filter(
        object_key.startswith(prefix) if key is None else object_key == key
    ).select(
        "object_key",
        "size_bytes",
        "last_modified",
        F.btrim("etag", F.lit('"')).alias("etag"),
        F.coalesce("storage_class", F.lit(DEFAULT_STORAGE_CLASS)).alias(
            "storage_class"
        ),
    )


def list_files_recursively(spark: SparkSession, root: str) -> DataFrame:
    """List all files under ``root``, with keys relative to it. A missing root returns no rows.

    Directories are listed breadth-first on the executors using PyArrow filesystems, because Spark's
    own listing skips empty files and names that start with an underscore.
    """
    level_dfs = []
    folders_df = create_local_df(spark, [[""]], "object_key string")
    entry_schema = (
        "object_key string, size_bytes bigint, micros bigint, is_folder boolean"
    )
    while not level_dfs or not folders_df.isEmpty():
        repartitioned_df = folders_df.repartition(
            spark.sparkContext.defaultParallelism, "object_key"
        )
        level_dfs.append(
            stage(
                repartitioned_df.mapInArrow(
                    lambda batches: _list_folders(root, batches), entry_schema
                )
            )
        )
        folders_df = level_dfs[-1].filter("is_folder").select("object_key")
    last_modified = from_epoch_micros(F.col("micros")).alias("last_modified")
    return (
        union_all(level_dfs)
        .filter("NOT is_folder")
        .select("object_key", "size_bytes", last_modified)
    )


def _list_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = pyarrow.fs.FileSystem.from_uri(root)
    base_path = base_path.rstrip("/") + "/"
    for folder in (key for batch in batches for key in batch["object_key"].to_pylist()):
        entries = filesystem.get_file_info(
            pyarrow.fs.FileSelector(base_path + folder, allow_not_found=True)
        )
        yield pa.record_batch(
            {
                "object_key": pa.array(
                    (e.path.removeprefix(base_path) for e in entries), pa.string()
                ),
                "size_bytes": pa.array((e.size for e in entries), pa.int64()),
                "micros": pa.array(
                    ((e.mtime_ns or 0) // 1000 for e in entries), pa.int64()
                ),
                "is_folder": pa.array((not e.is_file for e in entries), pa.bool_()),
            }
        )
