"""Approximate nearest neighbours by Euclidean distance, using a kd-tree of stable projections.

The top levels of the tree are fitted on a bounded sample and partition the projected space into
cells. Every row is indexed by its cell, and each task builds the subtree for the cell it searches.
A query searches its home cell first. The resulting distances determine which other cells must be
probed, using the chi-square test in :mod:`tillhouse.llm.projected_search`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import flatten_lists, to_list_array
from tillhouse.llm.projected_search import (
    KdTree,
    Points,
    chi_square_quantile,
    search,
    compute_stopping_radii,
)
from tillhouse.storage.scratch import Stager, stage, temporary_stages

# Approximate number of rows and queries compared per task. Larger cells are split evenly.
CELL_ROWS = 4096
BLOCK_QUERIES = 4096

_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, squared double"


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    dimensions: int = 10,
    confidence: float = 0.98,
    max_sample_rows: int = 200_000,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``score``. Expected recall is roughly ``confidence`` or better. Scores are exact
    distances, and ties go to the smaller id. Vectors are projected to ``dimensions`` dimensions,
    and the cells are fitted on at most ``max_sample_rows`` of them.

    Rows are dropped if their id is null, or their vector is null, empty, all zeros or contains a
    null or non-finite value. Vectors are compared only if they have the same length and different
    ids. A query with fewer than ``k`` candidates returns all of them. Duplicate rows count as
    separate candidates, but queries are deduplicated by id, keeping the smallest vector. Other
    columns are ignored, and empty input produces an empty result.
    """
    quantile = chi_square_quantile(dimensions, confidence)
    with temporary_stages(vectors.sparkSession) as stager:
        projected = stager(
            _project_vectors(_filter_valid_vectors(vectors), dimensions, seed)
        )
        tree = _fit_kd_tree(projected, dimensions, max_sample_rows)
        index = stager(projected.withColumn("cell", _assign_cell(tree, dimensions)))
        unique_queries = (
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
        )
        home_probes = stager(
            _project_vectors(unique_queries, dimensions, seed).withColumn(
                "cell", _assign_cell(tree, dimensions)
            )
        )

        unbounded = F.lit(float("inf"))
        home_matches = _search_cells(
            index, home_probes.withColumn("bound", unbounded), k, quantile, stager
        )
        home_matches = stager(_select_top_k(home_matches, k))
        bounds = home_matches.filter(F.col("rank") == k).select("query_id", "squared")
        bounded_queries = home_probes.join(
            bounds.toDF("vec_id", "bound"), "vec_id", "left"
        )
        bounded_queries = stager(
            bounded_queries.withColumn("bound", F.coalesce("bound", unbounded))
        )
        other_probes = bounded_queries.withColumn(
            "cell", F.explode(_neighbouring_cells(tree, dimensions, quantile))
        )
        other_matches = _search_cells(index, other_probes, k, quantile, stager)

        top_k = _select_top_k(home_matches.drop("rank").unionByName(other_matches), k)
        return stage(
            top_k.select("query_id", "rank", "vec_id", F.sqrt("squared").alias("score"))
        )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return rows.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    ).select(F.col("vec_id").cast("bigint").alias("vec_id"), vector.alias("vector"))


def _project_vectors(rows: DataFrame, dimensions: int, seed: int) -> DataFrame:
    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        values, offsets = flatten_lists(vectors)
        widths = np.diff(offsets)
        projections = np.zeros((len(vectors), dimensions))
        for width in np.unique(widths).tolist():
            gaussian = np.random.RandomState(seed).standard_normal((width, dimensions))
            indices = offsets[:-1][widths == width, None] + np.arange(width)
            projections[widths == width] = values[indices] @ gaussian
        return to_list_array(
            projections.ravel(), np.arange(len(vectors) + 1) * dimensions
        )

    return rows.withColumns(
        {"width": F.size("vector"), "projection": project("vector")}
    )


def _fit_kd_tree(projected: DataFrame, dimensions: int, max_sample_rows: int) -> KdTree:
    fraction = min(1.0, max_sample_rows / max(projected.count(), 1))
    sample = (
        projected.select("projection")
        .sample(fraction, seed=0)
        .limit(max_sample_rows)
        .toArrow()
    )
    tree = KdTree(
        _to_matrix(sample["projection"], dimensions), max(8, fraction * CELL_ROWS)
    )
    # Drop the sampled rows' leaf assignments so that only the splits are serialized with tasks.
    tree.leaves.clear()
    return tree


def _assign_cell(tree: KdTree, dimensions: int) -> Column:
    @F.arrow_udf("bigint")
    def find_home_cell(projections: pa.Array) -> pa.Array:
        return pa.array(tree.homes(_to_matrix(projections, dimensions)))

    return find_home_cell("projection")


def _neighbouring_cells(tree: KdTree, dimensions: int, quantile: float) -> Column:
    @F.arrow_udf("array<bigint>")
    def find_cells_in_radius(projections: pa.Array, bounds: pa.Array) -> pa.Array:
        centres = _to_matrix(projections, dimensions)
        cells_by_query = [[] for _ in range(len(bounds))]
        radii = compute_stopping_radii(bounds.to_numpy(), centres, quantile)
        for cell, query_indices in tree.within(centres, radii):
            for query_index in query_indices.tolist():
                cells_by_query[query_index].append(cell)
        return pa.array(cells_by_query, pa.list_(pa.int64()))

    return F.array_remove(find_cells_in_radius("projection", "bound"), F.col("cell"))


def _search_cells(
    index: DataFrame, probes: DataFrame, k: int, quantile: float, stager: Stager
) -> DataFrame:
    """Search each probed cell, pairing every part of its rows with every block of its queries."""

    def search_part(rows: pa.Table, queries: pa.Table) -> pa.Table:
        matches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(rows) and len(queries):
            matches += search(
                _points(rows),
                _points(queries),
                queries["bound"].to_numpy(),
                k,
                quantile,
            )
        columns = list(map(np.concatenate, zip(*matches)))
        return pa.table(columns, ["query_id", "vec_id", "squared"])

    def count_splits(rows: DataFrame, split_size: int, alias: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count("*") / split_size).alias(alias))

    def salt_and_group(rows: DataFrame, salt_col: str, replica_col: str):
        # Safe to broadcast: the grid has one row per cell, and the sample bounds the cell count.
        return (
            rows.join(F.broadcast(grid), "cell")
            .withColumn(salt_col, F.pmod(F.xxhash64("vec_id"), f"{salt_col}s"))
            .withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)),
            )
            .drop("parts", "blocks")
            .groupBy("cell", "width", "part", "block")
        )

    part_counts = count_splits(index, CELL_ROWS, "parts")
    block_counts = count_splits(probes, BLOCK_QUERIES, "blocks")
    grid = stager(part_counts.join(block_counts, "cell"))
    cogrouped = salt_and_group(index, "part", "block").cogroup(
        salt_and_group(probes, "block", "part")
    )
    return cogrouped.applyInArrow(search_part, _CANDIDATE_SCHEMA)


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    distance_window = Window.partitionBy("query_id").orderBy(
        F.sqrt("squared"), "vec_id"
    )
    return candidates.withColumn("rank", F.row_number().over(distance_window)).filter(
        F.col("rank") <= k
    )


def _points(rows: pa.Table) -> Points:
    width = len(rows["vector"][0])
    dimensions = len(rows["projection"][0])
    vectors = _to_matrix(rows["vector"], width)
    projections = _to_matrix(rows["projection"], dimensions)
    return Points(rows["vec_id"].to_numpy(), vectors, projections)


def _to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return flatten_lists(column)[0].reshape(-1, width)
