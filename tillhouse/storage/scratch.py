"""Materialize intermediate results in a scratch directory shared by all cluster nodes."""

from __future__ import annotations

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.files import TempDirectory

Stager = Callable[[DataFrame], DataFrame]


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may lack it."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_scratch_root()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def stage(df: DataFrame, parent: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet and return a DataFrame that reads it back.

    Unlike caching, this survives executor loss, truncates the lineage, gives the planner accurate
    size statistics and allows column pruning. As with ``checkpoint()``, the files are not cleaned
    up; use :func:`temporary_stages` if no result depends on them afterwards.
    """
    spark = df.sparkSession
    staging_path = f"{parent or get_scratch_root(spark)}/stage-{uuid.uuid4().hex}"
    df.write.parquet(staging_path)
    return spark.read.schema(df.schema).parquet(staging_path)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[Stager]:
    """Yield a :func:`stage` function whose files are deleted when the context exits."""
    temp_dir = TempDirectory(spark, get_scratch_root(spark), "stages")
    try:
        yield functools.partial(stage, parent=str(temp_dir))
    finally:
        temp_dir.remove()


@functools.cache
def _local_scratch_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tillhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"
