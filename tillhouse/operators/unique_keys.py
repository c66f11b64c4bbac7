"""Conflict resolution across multiple unique keys.

Rows are accepted in order, unless they share a key with an earlier accepted row. Rejected rows do
not block later ones, so the problem is inherently sequential. However, a row that ranks first for
all of its keys is always accepted, and every row that shares a key with it is rejected. Repeating
this step quickly shrinks the unresolved set (Blelloch, Fineman and Shun, "Greedy sequential maximal
independent set and matching are parallel on average", 2012), and a single task resolves the
remainder once it is small enough.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_not_null, columns
from tillhouse.operators.ordering import with_row_number
from tillhouse.operators.shaping import union_all
from tillhouse.storage.scratch import Stager

CLAIMS_IN_MEMORY = 1_000_000


def flag_unique_key_conflicts(
    rows: DataFrame,
    keys: Sequence[Sequence[str]],
    order_by: Sequence[Column],
    is_eligible: Column,
    name: str,
    stager: Stager,
) -> DataFrame:
    """Add the column ``name`` with the index of the first unique key the row violates, or null.

    Rows where ``is_eligible`` is false, and keys containing a null, are excluded from the check.
    """
    ranked_df = stager(
        with_row_number(
            rows.withColumn("_all", F.lit(0)), "_all", order_by, "_rank", stager
        )
    )

    def build_claim(key_index: int, key: Sequence[str]) -> Column:
        value = F.array(*(col.cast("string") for col in columns(key)))
        return F.when(
            all_not_null(key),
            F.struct(F.lit(key_index).alias("key"), value.alias("value")),
        )

    row_claims = F.array_compact(
        F.array(*(build_claim(*indexed_key) for indexed_key in enumerate(keys)))
    )
    claims_df = ranked_df.filter(is_eligible).select(
        "_rank",
        F.size(row_claims).alias("needed"),
        F.explode(row_claims).alias("claim"),
    )
    accepted_claims_df = claims_df.join(
        _resolve_key_conflicts(claims_df, stager), "_rank"
    ).selectExpr("claim", "_rank AS holder")
    conflicts_df = claims_df.join(accepted_claims_df, "claim").filter("holder < _rank")
    rejected_df = conflicts_df.groupBy("_rank").agg(F.min("claim.key").alias(name))
    return ranked_df.join(rejected_df, "_rank", "left").drop("_all", "_rank")


def _resolve_key_conflicts(claims_df: DataFrame, stager: Stager) -> DataFrame:
    accepted_dfs = []
    while not accepted_dfs or claims_df.count() > CLAIMS_IN_MEMORY:
        first_per_claim_df = claims_df.groupBy("claim").agg(
            F.min(F.struct("_rank", "needed")).alias("first")
        )
        accepted_df = (
            first_per_claim_df.groupBy("first._rank", "first.needed")
            .count()
            .filter("count = needed")
        )
        accepted_dfs.append(stager(accepted_df.select("_rank")))
        accepted_claims_df = claims_df.join(accepted_dfs[-1], "_rank").select("claim")
        resolved_df = claims_df.join(accepted_claims_df, "claim").select("_rank")
        claims_df = stager(claims_df.join(resolved_df, "_rank", "left_anti"))
    unresolved_df = claims_df.groupBy("_rank").agg(F.collect_list(F.to_json("claim")))
    sorted_df = unresolved_df.repartition(1).sortWithinPartitions("_rank")
    return union_all(
        [
            *accepted_dfs,
            sorted_df.mapInArrow(_resolve_conflicts_sequentially, "_rank bigint"),
        ]
    )


def _resolve_conflicts_sequentially(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    accepted_claims = set()
    for batch in batches:
        accepted_ranks = []
        for rank, claims in zip(*batch.to_pydict().values()):
            if accepted_claims.isdisjoint(claims):
                accepted_claims.update(claims)
                accepted_ranks.append(rank)
        yield pa.record_batch({"_rank": pa.array(accepted_ranks, pa.int64())})
