"""Run streaming jobs over the currently available data.

Spark may replay a batch after a restart. To keep writes idempotent, every batch has a ``load_id``
that is stable across replays, and the warehouse skips writes whose ID it has already recorded.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import column
from tillhouse.functions.times import to_epoch_micros
from tillhouse.operators.sketches import prepare_sketch_input
from tillhouse.plans.findings import report
from tillhouse.storage.files import HadoopPath, TempDirectory
from tillhouse.storage.scratch import get_scratch_root, temporary_stages
from tillhouse.storage.warehouse import BATCH_ID_SEPARATOR, Warehouse
from tillhouse.streaming.feeds import Feed, create_directory_feed


def process_available(
    feed: Feed,
    warehouse: Warehouse,
    stream_name: str,
    handle_batch: Callable[[DataFrame, str], None],
) -> None:
    """Call ``handle_batch`` with each available micro-batch and its ``load_id``, then stop.

    The checkpoint is stored in the warehouse under ``stream_name``, so the next call resumes from
    it. Unreadable input is recorded in ``streams.<stream_name>_skipped_files`` and
    ``streams.<stream_name>_corrupt_lines``.
    """
    checkpoint = HadoopPath(
        warehouse.spark, f"{warehouse.root}/checkpoints/{stream_name}"
    )
    # Batch IDs reset with a new checkpoint, so a per-checkpoint token keeps load IDs unique.
    token_file = checkpoint / "token.json"
    if not token_file.exists():
        token_file.write_json(uuid.uuid4().hex)
    token = token_file.read_json()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        load_id = f"{stream_name}/{token}{BATCH_ID_SEPARATOR}{batch_id}"
        with temporary_stages(warehouse.spark) as stager:
            rows, findings = feed.parse(batch, stager)
            for kind, findings_df in findings.items():
                if not findings_df.isEmpty():
                    report(
                        warehouse, f"streams.{stream_name}_{kind}", findings_df, load_id
                    )
            handle_batch(rows, load_id)

    query = (
        feed.stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", str(checkpoint / "progress"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def backfill(
    history: DataFrame, time_col: str, job: Callable[[Feed], None], num_chunks: int = 3
) -> None:
    """Replay a stored table through a new streaming ``job`` in ``time_col`` order.

    The rows are written as files in ``num_chunks`` chunks of roughly equal size, and the job runs
    once per chunk. Rows with equal timestamps share a chunk, and null timestamps go in the first.
    """
    spark = history.sparkSession
    micros = to_epoch_micros(column(time_col))
    quantiles = [i / num_chunks for i in range(1, num_chunks + 1)]
    timestamps = prepare_sketch_input(history, micros.alias("micros"))
    (upper_bounds,) = timestamps.agg(
        F.percentile_approx("micros", quantiles, 100)
    ).first()
    above_bound_flags = (
        F.when(micros > bound, 1).otherwise(0) for bound in (upper_bounds or [])[:-1]
    )

    temp_dir = TempDirectory(spark, get_scratch_root(spark), "backfill")
    try:
        chunked = history.withColumn("waiting", sum(above_bound_flags, F.lit(0)))
        chunked.write.partitionBy("waiting").parquet(str(temp_dir))
        for i in range(num_chunks):
            if (chunk_dir := temp_dir / f"waiting={i}").exists():
                chunk_dir.move_to(temp_dir / f"arrived-{i}")
            job(create_directory_feed(spark, f"{temp_dir}/arrived-*", history.schema))
    finally:
        temp_dir.remove()
