"""Split candidate buckets into bounded-size tiles for pairwise comparison, even under heavy skew.

A members DataFrame has the columns ``bucket``, ``id``, ``weight`` and ``member``. Each bucket is
hash-partitioned into segments of roughly equal weight. A tile holds the sorted members of one
segment in ``left`` and those of another in ``right``, which is empty when a segment is paired with
itself.

Pairing all segments would be quadratic in the size of a large duplicate group. To find connected
components, it is enough to first pair each segment with one hub segment, which connects most of
such a group. Only the members still outside the bucket's main component then need to be compared
with all the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.storage.scratch import Stager

# Buckets with more segments than this are treated as hot (skewed). Does not affect results.
CROWDED_SEGMENTS = 32

_HOT_BUCKET_SPLIT_FACTOR = 8
_HASH_SLOTS = 1 << 30
_HASH_SLOT_EXPR = f"pmod(xxhash64(id), {_HASH_SLOTS})"


def build_initial_tiles(
    members: DataFrame, segment_weight: int, stager: Stager, all_pairs: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the tiles and the hot buckets. The tiles cover every pair in all other buckets.

    If ``all_pairs`` is set, no bucket is treated as hot.
    """
    weight, n_rows = F.sum("weight"), F.count("*")
    n_segments = _segment_count(weight, n_rows, segment_weight)
    is_hot = F.lit(not all_pairs) & (n_segments > CROWDED_SEGMENTS)
    n_hot_segments = _segment_count(
        weight * _HOT_BUCKET_SPLIT_FACTOR, n_rows, segment_weight
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.when(is_hot, n_hot_segments).otherwise(n_segments).alias("segments"),
        F.when(is_hot, 1).otherwise(n_segments).alias("hubs"),
        F.min(F.expr(_HASH_SLOT_EXPR)).alias("lowest"),
        n_rows.alias("rows"),
    )
    bucket_stats = stager(bucket_stats.filter("rows > 1").drop("rows"))
    # Pin the lowest hash slot to segment 0 so the hub is never empty, however small the segments.
    segment_id = F.when(F.expr(_HASH_SLOT_EXPR) == F.col("lowest"), 0).otherwise(
        _assign_segment("segments")
    )
    return _build_tiles(members, bucket_stats, segment_id), bucket_stats.filter(
        "hubs < segments"
    ).select("bucket")


def build_remaining_tiles(
    members: DataFrame, segment_weight: int, stager: Stager
) -> DataFrame:
    """Return tiles covering every pair, unless both have their bucket's heaviest ``label``."""
    label_stats = members.groupBy("bucket", "label").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("rows")
    )
    main_component = F.max(
        F.when(F.col("label").isNotNull(), F.struct("weight", "rows", "label"))
    )
    main_weight, main_rows = (
        F.coalesce(main_component[name], F.lit(0)) for name in ("weight", "rows")
    )
    n_hubs = _segment_count(
        F.sum("weight") - main_weight, F.sum("rows") - main_rows, segment_weight
    )
    bucket_stats = label_stats.groupBy("bucket").agg(
        main_component["label"].alias("main"),
        n_hubs.alias("hubs"),
        (n_hubs + _segment_count(main_weight, main_rows, segment_weight)).alias(
            "segments"
        ),
    )
    main_segment_id = F.col("hubs") + _assign_segment("segments - hubs")
    segment_id = F.when(F.col("label") == F.col("main"), main_segment_id).otherwise(
        _assign_segment("hubs")
    )
    return _build_tiles(members, stager(bucket_stats.filter("hubs > 0")), segment_id)


def _segment_count(weight: Column, n_rows: Column, segment_weight: int) -> Column:
    return F.least(F.ceil(weight / segment_weight), n_rows)


def _assign_segment(n_segments_expr: str) -> Column:
    """Assign each id to a segment by hash range.

    Ids keep the same neighbours regardless of bucket size, so similar buckets yield the same pairs.
    """
    return F.expr(f"{_HASH_SLOT_EXPR} * ({n_segments_expr}) DIV {_HASH_SLOTS}")


def _build_tiles(
    members: DataFrame, bucket_stats: DataFrame, segment_id: Column
) -> DataFrame:
    """Pair each of a bucket's segments with itself and with the first ``hubs`` segments."""
    own, other = F.col("own"), F.col("other")
    all_segments, hub_segments = (
        F.sequence(F.lit(0), F.col(count_col) - 1) for count_col in ("segments", "hubs")
    )
    paired_segments = F.when(own < F.col("hubs"), all_segments).otherwise(
        F.array_append(hub_segments, own)
    )

    def collect_members(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.col("member"))))

    return (
        members.join(bucket_stats, "bucket")
        .withColumn("own", segment_id)
        .withColumn("other", F.explode(paired_segments))
        .groupBy("bucket", F.least(own, other), F.greatest(own, other))
        .agg(
            collect_members(own <= other).alias("left"),
            collect_members(own > other).alias("right"),
        )
        .select("left", "right")
        .filter(F.size("left") > 0)
    )
