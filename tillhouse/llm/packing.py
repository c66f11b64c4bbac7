"""Best-fit packing of documents into training sequences of a fixed capacity.

Spark computes a histogram of piece lengths, :mod:`tillhouse.llm.packing_plan` builds a plan from
it, and each piece is assigned a position from its rank among pieces of the same length. The plan is
global, so packing efficiency does not depend on the cluster size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import columns
from tillhouse.llm.batches import to_binary_array, lengths_to_offsets, split_batches
from tillhouse.llm.corpus import texts
from tillhouse.llm.packing_plan import PackingPattern, plan_sequences
from tillhouse.llm.pretokens import Vocabulary, append_end_token
from tillhouse.session import create_local_df, get_shuffle_partitions
from tillhouse.storage.scratch import stage

DEFAULT_CAPACITY = 2048

# Slices are hash-partitioned, so each partition needs many of them to avoid skew.
_SLICES_PER_PARTITION = 16
_SLICES_PER_BLOCK = 128
_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_RUNS_SCHEMA = "length long, low long, high long, copies long, first_sequence long, first_offset long"


def chunk_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split only documents longer than ``capacity``.

    The first piece holds the remainder and all later pieces are full. Returns ``doc_id``, ``piece``
    (0-based), ``start`` (token offset within the document), ``length`` and ``ids``.

    A null or empty text produces one piece containing ``end_id``. Rows with null or duplicate ids
    are also processed. Other columns are ignored, and empty input produces no pieces.
    """
    vocabulary = Vocabulary(docs.sparkSession, tokenizer)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids, offsets = append_end_token(
                *vocabulary.library_encoder().texts(batch["text"]), end_id
            )
            piece_counts = -(-np.diff(offsets) // capacity)
            doc_index = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_index = (
                np.arange(len(doc_index)) - lengths_to_offsets(piece_counts)[doc_index]
            )
            bounds = np.append(
                0,
                offsets[doc_index + 1]
                - (piece_counts[doc_index] - 1 - piece_index) * capacity,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": bounds[:-1] - offsets[doc_index],
                    "length": np.diff(bounds),
                    "ids": to_binary_array(ids, bounds),
                }
            )

    return texts(docs).mapInArrow(chunk_batches, _PIECES_SCHEMA)


def pack(pieces: DataFrame, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    ``pieces`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns
    are preserved, but existing ``sequence_id`` and ``offset`` columns are overwritten. Placement of
    equal-length pieces is determined by their ids, and duplicate rows get distinct positions.
    """
    spark = pieces.sparkSession
    pieces = stage(pieces.drop("sequence_id", "offset"))
    patterns = plan_sequences(
        dict(pieces.groupBy("length").count().collect()), capacity
    )
    runs = create_local_df(spark, _patterns_to_runs(patterns), _RUNS_SCHEMA)

    # Full-length pieces can dominate the table, so salt each length into slices to avoid skew.
    n_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(spark)
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_slices))
    row = F.struct(*columns(pieces.columns))
    salted = pieces.select("length", salt.alias("slice"), row.alias("row"))
    slice_offsets = _compute_slice_offsets(salted.groupBy("length", "slice").count())
    slice_window = Window.partitionBy("length", "slice").orderBy(
        "row.doc_id", "row.piece"
    )
    ranked = salted.join(slice_offsets, ["length", "slice"]).withColumn(
        "rank", F.col("base") + F.row_number().over(slice_window) - 1
    )
    # Safe to broadcast: the capacity bounds the number of runs, regardless of the number of pieces.
    assigned = ranked.join(F.broadcast(runs), "length").filter(
        "rank >= low AND rank < high"
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - low) DIV copies AS sequence_id",
        "first_offset + (rank - low) % copies * length AS offset",
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: ``doc_ids``, ``offsets`` and ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def _compute_slice_offsets(counts: DataFrame) -> DataFrame:
    """Count the same-length pieces that precede each slice, using a two-level prefix sum."""

    def exclusive_prefix_sum(order_col: str, *partition_cols: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col("count")

    counts = counts.withColumn("block", F.expr(f"slice DIV {_SLICES_PER_BLOCK}"))
    blocks = counts.groupBy("length", "block").agg(F.sum("count").alias("count"))
    blocks = blocks.select(
        "length",
        "block",
        exclusive_prefix_sum("block", "length").alias("in_earlier_blocks"),
    )
    local_offsets = counts.withColumn(
        "in_own_block", exclusive_prefix_sum("slice", "length", "block")
    )
    joined = local_offsets.join(blocks, ["length", "block"])
    return joined.selectExpr(
        "length", "slice", "in_earlier_blocks + in_own_block AS base"
    )


def _patterns_to_runs(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and its starting sequence and offset for each length in each pattern."""
    next_rank, first_sequence = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.pieces.items():
            low = next_rank[length]
            next_rank[length] += copies * pattern.sequences
            yield length, low, next_rank[length], copies, first_sequence, offset
            offset += copies * length
        first_sequence += pattern.sequences
