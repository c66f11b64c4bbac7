"""DataFrame transformations shared by several operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.overlaps import find_component_roots
from tillhouse.operators.components import EDGES_IN_MEMORY, connected_components
from tillhouse.storage.scratch import Stager

# Broadcast threshold, in pairs of 64-bit values. Keeps the hash table under 100 MB.
MAX_BROADCAST_ITEMS = 2_000_000


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by "" and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and :func:`sanitized_text`, avoiding clashes with output columns."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), sanitized_text().alias("text")
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it.

    A plain column expression would be inlined at each reference, and re-evaluated for every array
    element inside a lambda.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def broadcast_if_small(df: DataFrame, n_items: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if ``n_items`` is small enough. Otherwise it is shuffled."""
    return F.broadcast(df) if n_items <= MAX_BROADCAST_ITEMS else df


def filter_by_doc_ids(
    docs: DataFrame, filter_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the documents whose id is in ``filter_df``, or drop them if ``how`` is ``left_anti``.

    ``filter_df`` should already be materialized.
    """
    ids_df = broadcast_if_small(filter_df.select("doc_id"), filter_df.count())
    return docs.join(ids_df, docs["doc_id"] == ids_df["doc_id"], how)


def components(edges: DataFrame, stager: Stager) -> DataFrame:
    """Return each ``node`` with the smallest node of its connected component as its ``label``.

    ``edges`` should already be materialized. If they fit in one task, no graph contraction is
    needed. Larger graphs are contracted in as few tasks as the in-memory edge limit allows.
    """

    def label_in_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = np.concatenate(
            [np.zeros((0, 2), np.int64), *map(np.asarray, batches)]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        labels = nodes[find_component_roots(len(nodes), *node_indices.reshape(-1, 2).T)]
        yield pa.record_batch({"node": nodes, "label": labels})

    n_partitions = math.ceil(edges.count() / EDGES_IN_MEMORY)
    if n_partitions <= 1:
        return stager(
            edges.coalesce(1).mapInArrow(label_in_memory, "node bigint, label bigint")
        )
    labels_df = connected_components(
        edges.coalesce(n_partitions), stager, EDGES_IN_MEMORY
    )
    min_nodes_df = stager(
        labels_df.groupBy("label").agg(F.min("node").alias("smallest"))
    )
    return stager(
        labels_df.join(min_nodes_df, "label").select(
            "node", F.col("smallest").alias("label")
        )
    )
