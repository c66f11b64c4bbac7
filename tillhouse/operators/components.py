"""Connected components using randomized graph contraction.

Each iteration assigns the nodes a new pseudo-random rank, labels every node with the lowest-ranked
of itself and its neighbors, and rewrites the edges to connect labels. This eliminates a constant
fraction of the nodes, so even a long chain takes a logarithmic number of iterations (Bögeholz, Brand
and Todor, "In-database connected component analysis", 2020). Each task also resolves the components
of its local edges, similar to a map-side combine before a shuffle.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import find_hot_keys, join_dimension
from tillhouse.storage.scratch import Stager, stage

EDGES_IN_MEMORY = 1_000_000


def connected_components(
    edges: DataFrame, stager: Stager = stage, edges_in_memory: int = EDGES_IN_MEMORY
) -> DataFrame:
    """Return each ``node`` that has an edge, with a ``label`` identifying its component.

    ``edges`` must have two integer columns. A task holds at most ``edges_in_memory`` edges at once.
    """
    left, right = (edges[name].cast("bigint") for name in edges.columns)
    edges = stager(edges.select(left.alias("left"), right.alias("right")))
    label_history = []
    for iteration in itertools.count():
        labels_df = stager(_compute_min_rank_labels(edges, iteration, edges_in_memory))
        label_history.append(labels_df)
        edges = stager(_contract_edges(edges, labels_df))
        if edges.isEmpty():
            break

    components_df = label_history.pop()
    for labels_df in reversed(label_history):
        joined_df = join_dimension(
            labels_df, components_df.toDF("label", "later"), ["label"]
        )
        components_df = stager(
            joined_df.select("node", F.coalesce("later", "label").alias("label"))
        )
    return components_df


def _compute_min_rank_labels(
    edges: DataFrame, iteration: int, edges_in_memory: int
) -> DataFrame:
    def label_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_label_chunk, _iter_chunks(batches, edges_in_memory))

    ranks = {
        f"{side}_rank": F.xxhash64(F.lit(iteration), side) for side in ("left", "right")
    }
    candidates_df = edges.withColumns(ranks).mapInArrow(
        label_chunks, "node long, label long, rank long"
    )
    return candidates_df.groupBy("node").agg(F.min_by("label", "rank").alias("label"))


def _contract_edges(edges: DataFrame, labels_df: DataFrame) -> DataFrame:
    for side, hot_keys in zip(
        ("left", "right"), find_hot_keys(edges, ["left"], ["right"])
    ):
        edges = join_dimension(
            edges, labels_df.toDF(side, f"{side}_label"), [side], hot_keys
        )
    label_cols = ("left_label", "right_label")
    contracted_df = edges.select(
        F.least(*label_cols).alias("left"), F.greatest(*label_cols).alias("right")
    )
    return contracted_df.filter(F.col("left") != F.col("right")).distinct()


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            batch_slice = batch.slice(start, chunk_size)
            if num_rows + len(batch_slice) > chunk_size:
                yield pa.Table.from_batches(buffer)
                buffer, num_rows = [], 0
            buffer.append(batch_slice)
            num_rows += len(batch_slice)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _label_chunk(edges: pa.Table) -> pa.RecordBatch:
    """Label each node with the lowest-ranked node reachable through this chunk's edges."""
    endpoints = np.concatenate([edges["left"].to_numpy(), edges["right"].to_numpy()])
    endpoint_ranks = np.concatenate(
        [edges["left_rank"].to_numpy(), edges["right_rank"].to_numpy()]
    )
    nodes, first_indices, inverse_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    rank_order = np.argsort(endpoint_ranks[first_indices])
    nodes = nodes[rank_order]
    ranks = endpoint_ranks[first_indices][rank_order]
    left, right = np.split(np.argsort(rank_order)[inverse_indices], 2)

    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        low, high = np.sort([root[left], root[right]], axis=0)
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]
    return pa.record_batch({"node": nodes, "label": nodes[root], "rank": ranks[root]})
