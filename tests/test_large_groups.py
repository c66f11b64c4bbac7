"""Tests that operators return exact results and keep partitions balanced under data skew."""

import random
import statistics
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import rows
from tillhouse.operators import unique_keys
from tillhouse.operators.components import connected_components
from tillhouse.operators.constraints import Field, TableConstraints, screen
from tillhouse.operators.medians import compute_exact_medians
from tillhouse.operators.ordering import with_row_number
from tillhouse.operators.skew import find_hot_keys, join_dimension, flag_first_per_key

pytestmark = pytest.mark.usefixtures("like_a_large_table")

NUM_ROWS = 30_000


def max_partition_fraction(df):
    return (
        max(n for _, n in df.groupBy(F.spark_partition_id()).count().collect())
        / NUM_ROWS
    )


@pytest.fixture(params=["7", "NULL"])
def skewed(spark, request):
    return spark.range(NUM_ROWS).selectExpr(
        "id", f"if(id < {NUM_ROWS // 2}, {request.param}, id) AS key"
    )


def test_join_dimension_matches_left_join_without_partition_skew(spark, skewed):
    dim_df = spark.range(0, NUM_ROWS, 7).selectExpr("int(id) AS key", "-id AS value")
    baseline_df = skewed.join(dim_df, "key", "left")
    balanced_df = join_dimension(skewed, dim_df, ["key"])
    assert rows(balanced_df) == rows(baseline_df)
    assert max_partition_fraction(baseline_df) > 0.5
    assert max_partition_fraction(balanced_df) < 0.25


def test_flags_exactly_one_first_row_per_hot_key(skewed):
    (hot_keys,) = find_hot_keys(skewed, ["key"])
    flagged_df = flag_first_per_key(
        skewed, ["key"], [F.desc("id")], hot_keys, "is_first"
    )
    assert len(hot_keys) == 1
    assert rows(flagged_df.filter("is_first"), "key", "id") == rows(
        skewed.groupBy("key").max("id")
    )
    assert max_partition_fraction(flagged_df.filter("is_first OR id >= 0")) < 0.25


def test_finds_no_hot_keys_in_uniform_or_empty_table(spark):
    assert find_hot_keys(spark.range(NUM_ROWS), ["id"]) == [[]]
    assert find_hot_keys(spark.range(0), ["id"]) == [[]]


def test_medians_are_exact_for_large_and_small_groups(frame):
    rng, groups = random.Random(3), defaultdict(list)
    for _ in range(6000):
        key = rng.choice([0, 1, rng.randrange(900)])
        cents = rng.randrange(-3, 4) if key == 1 else rng.randrange(10**9)
        groups[key].append(Decimal(cents) / 100)
    df = frame(
        "k int, x decimal(12,2)", *((k, x) for k in groups for x in [*groups[k], None])
    )
    expected = sorted(
        (key, statistics.median(amounts)) for key, amounts in groups.items()
    )
    assert rows(compute_exact_medians(df, ["k"], "x", "median")) == expected


def test_median_of_large_integers_preserves_precision(frame):
    df = frame("k int, x bigint", (1, 2**63 - 1), (1, 2**63 - 2))
    assert rows(compute_exact_medians(df, ["k"], "x", "m")) == [
        (1, Decimal(2**63) - Decimal("1.5"))
    ]


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(NUM_ROWS).selectExpr(
        "if(id < 20000, 'large', 'small') AS kind", "id"
    )
    numbered_df = with_row_number(df.repartition(5, "id"), "kind", [F.desc("id")])
    assert (
        numbered_df.filter(f"position = if(id < 20000, 20000, {NUM_ROWS}) - id").count()
        == NUM_ROWS
    )


def reference_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in components.values()}


@pytest.mark.parametrize("edges_in_memory", [16, 10_000])
def test_connected_components_on_path_star_and_random_graphs(frame, edges_in_memory):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(400)] + [(-1, -n) for n in range(1, 400)]
    edges += [
        (rng.randrange(1000, 1500), rng.randrange(1000, 1500)) for _ in range(300)
    ]
    rng.shuffle(edges)
    labels_df = connected_components(
        frame("a int, b int", *edges), edges_in_memory=edges_in_memory
    )
    components = labels_df.groupBy("label").agg(F.collect_list("node")).collect()
    assert {frozenset(nodes) for _, nodes in components} == reference_components(edges)
    assert labels_df.count() == len({node for edge in edges for node in edge})


def test_null_keys_are_distributed_and_partition_sized_keys_are_hot(spark, configure):
    configure("spark.sql.shuffle.partitions", "300")
    key_expr = "CASE id % 200 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id END AS key"
    constraints = TableConstraints(
        [Field("key", "bigint", required=True), Field("id", "bigint")], key=["key"]
    )
    validated_df = screen(
        spark.range(NUM_ROWS, numPartitions=2).selectExpr("id", key_expr), constraints
    )
    partition_ids = defaultdict(list)
    reasons = defaultdict(list)
    for row in validated_df.withColumn("task", F.spark_partition_id()).collect():
        partition_ids[row.key].append(row.task)
        reasons[row.key] += row.reasons
    assert (reasons[None], reasons[-1]) == (
        ["key:missing"] * 150,
        ["key:repeated"] * 149,
    )
    assert len(set(partition_ids[None])) > 100
    (hot_keys,) = find_hot_keys(spark.range(NUM_ROWS).selectExpr(key_expr), ["key"])
    assert len(hot_keys) == 2


@pytest.mark.parametrize("claims_in_memory", [60, 10_000])
def test_multiple_unique_constraints_match_sequential_inserts(
    frame, monkeypatch, claims_in_memory
):
    monkeypatch.setattr(unique_keys, "CLAIMS_IN_MEMORY", claims_in_memory)
    rng = random.Random(1)
    pairs = [
        (rng.randrange(150), rng.choice([None, 0, rng.randrange(150)]))
        for _ in range(600)
    ]
    pairs += [(1000 + n // 2, 1000 + (n + 1) // 2) for n in range(30)]
    seen_ids, seen_emails, expected = {1}, {2}, []
    for user_id, email in pairs:
        existing = ["id:already_stored"] * (user_id == 1) + ["email:already_stored"] * (
            email == 2
        )
        duplicates = ["id:repeated"] * (user_id in seen_ids) or ["email:repeated"] * (
            email in seen_emails
        )
        expected.append(existing or duplicates)
        if not expected[-1]:
            seen_ids.add(user_id)
            seen_emails |= {email} - {None}
    fields = [Field(name, "int") for name in ("place", "id", "email")]
    df = frame(
        "place int, id int, email int", *((n, *pair) for n, pair in enumerate(pairs))
    )
    constraints = TableConstraints(fields, ["id"], unique=[["email"]])
    existing = frame("id int, email int", (1, 2))
    validated_df = screen(df, constraints, stored=existing)
    assert rows(validated_df, "place", "reasons") == list(enumerate(expected))


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
@pytest.mark.parametrize(
    "expected",
    [
        [],
        [(None, [])],
        [(None, []), (1, []), (2, ["id:already_stored"]), (4, [])],
        [
            (1, []),
            (1, ["id:repeated"]),
            (2, ["id:already_stored"]),
            (2, ["id:already_stored"]),
        ],
    ],
)
def test_rejects_existing_keys_in_any_batch(
    frame, configure, broadcast_limit, expected
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    batch_df = frame("id int", *([key] for key, _ in expected))
    constraints = TableConstraints([Field("id", "int")], ["id"])
    for schema in ("id int", "id bigint"):
        existing_df = frame(schema, [None], [2], [3], [3], [9])
        assert (
            rows(screen(batch_df, constraints, stored=existing_df), "id", "reasons")
            == expected
        )


@pytest.mark.parametrize(
    ("broadcast_limit", "semi_joins"), [("-1", 0), ("1k", 0), ("10m", 1)]
)
def test_uses_semi_join_only_when_batch_fits_broadcast_threshold(
    spark, configure, capsys, broadcast_limit, semi_joins
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    constraints = TableConstraints([Field("id", "bigint")], ["id"])
    screen(
        spark.range(NUM_ROWS), constraints, stored=spark.range(10 * NUM_ROWS)
    ).explain()
    assert capsys.readouterr().out.count("LeftSemi") == semi_joins
