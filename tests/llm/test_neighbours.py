"""Test approximate nearest neighbour search against brute force."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_tuples, get_dataset_dir, rows
from tillhouse.llm import neighbours, queries
from tillhouse.llm.projected_search import KdTree, chi_square_quantile

SCHEMA = "vec_id bigint, embedding array<float>, cell string, rank string"


def recall(results, vectors, query_ids):
    """Verify the score and order of each result, then return recall@10."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        true_neighbours = [
            n for n in np.argsort(distances, kind="stable") if n != query_id
        ][:10]
        retrieved = [
            (score, vec_id)
            for row_query_id, _, vec_id, score in results
            if row_query_id == query_id
        ]
        assert len(retrieved) == 10 and retrieved == sorted(retrieved)
        assert [score for score, _ in retrieved] == pytest.approx(
            [distances[n] for _, n in retrieved], 1e-12
        )
        hits += len({vec_id for _, vec_id in retrieved} & set(true_neighbours))
    return hits / (10 * len(query_ids))


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(1, 0.95) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(10, 0.99) == pytest.approx(23.209, abs=1e-3)


def test_kd_tree_radius_search_covers_all_matches_and_visits_few_leaves():
    points = np.random.default_rng(0).random((2000, 3))
    tree = KdTree(points, 10)
    visited_leaves = [leaf for leaf, _ in tree.within(points[:1], np.array([0.02]))]
    in_radius = np.flatnonzero(np.square(points - points[0]).sum(axis=1) <= 0.02)
    assert (
        set(tree.homes(points[in_radius])) <= set(visited_leaves)
        and len(visited_leaves) < len(tree.leaves) / 8
    )


def test_high_recall_with_many_cells_and_heavily_duplicated_vector(
    frame, like_a_large_table, monkeypatch
):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 100)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 8)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(20, 32))[np.arange(1500) % 20] + rng.normal(
        0, 0.3, (1500, 32)
    )
    vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32).astype(float)
    vectors_df = frame(
        SCHEMA, *((n, vector.tolist(), "x", "y") for n, vector in enumerate(vectors))
    )
    results = rows(
        neighbours.find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 37 = 0")
        )
    )
    assert recall(results, vectors, range(0, 1500, 37)) >= 0.95
    assert recall(results, vectors, range(0, 1500, 111)) == 1


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(frame):
    valid_rows = [
        (1, [1, 0]),
        (2, [1, 3]),
        (3, [1, -3]),
        (3, [1, -3]),
        (4, [9000, 0]),
        (5, [1, 2, 3]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    input_rows = [*valid_rows, *enumerate(invalid_vectors, 6), (None, [1, 1])]
    vectors_df = frame(SCHEMA, *((*row, None, None) for row in input_rows))
    result_df = neighbours.find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id > 4")
    )
    assert_same_tuples(
        rows(result_df), [(1, 1, 2, 3), (1, 2, 3, 3), (1, 3, 3, 3), (1, 4, 4, 8999)]
    )
    assert rows(neighbours.find_nearest_neighbours(frame(SCHEMA), vectors_df)) == []


def test_high_recall_on_embeddings_table(spark):
    table = pq.read_table(f"{get_dataset_dir('sf0.1')}/embeddings.parquet").sort_by(
        "vec_id"
    )
    vectors = np.array(table["embedding"].to_pylist())
    result_df = queries.nearest_embeddings(spark, get_dataset_dir("sf0.1"))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert recall(rows(result_df), vectors, range(0, len(vectors), 100)) >= 0.95
