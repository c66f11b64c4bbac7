"""Skew-resistant joins and window functions.

Retail data always has hot keys, such as the walk-in account, the carrier bag or a placeholder
email. They are detected with a single sketch, and only their rows are salted. Salts are row hashes
rather than random numbers, so a retried task sends every row to the same partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import column, columns, row_hash
from tillhouse.operators.sketches import prepare_sketch_input
from tillhouse.session import get_shuffle_partitions

# A key is hot if it would fill a shuffle partition by itself. The partition count is clamped to
# this range, which bounds the sketch size.
_LEAST_SHARES, _MOST_SHARES = 100, 20_000
MAX_SALTS = 1024
_SALT_COLUMN = "_salt"
_RANK_COLUMN = "_place"

HotKeys = Sequence[int]


def find_hot_keys(
    df: DataFrame, *keys: Sequence[str], also: Sequence[Column] = ()
) -> list:
    """Return the hashes of each key's hot values, using a single scan for all keys.

    Extra aggregates in ``also`` are computed in the same scan and appended to the returned list.
    """
    num_partitions = min(
        max(get_shuffle_partitions(df.sparkSession), _LEAST_SHARES), _MOST_SHARES
    )
    sketch_args = (F.lit(num_partitions), F.lit(2000 + 10 * num_partitions))
    hash_cols = {f"_key_{i}": _hash_key(columns(key)) for i, key in enumerate(keys)}
    sketch_input_df = prepare_sketch_input(df.withColumns(hash_cols), F.col("*"))
    sketches = (
        F.call_function("approx_top_k", key, *sketch_args) for key in columns(hash_cols)
    )
    total_rows, *results = sketch_input_df.agg(F.count("*"), *sketches, *also).first()
    threshold = max(2, total_rows / num_partitions)
    top_k_per_key = results[: len(keys)]
    extras = results[len(keys) :]
    return [
        [key_hash for key_hash, count in top_k if count >= threshold]
        for top_k in top_k_per_key
    ] + extras


def join_dimension(
    df: DataFrame,
    dim_df: DataFrame,
    key: Sequence[str],
    hot: HotKeys | None = None,
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Left-join ``df`` to a dimension table that has at most one row per key.

    Spark broadcasts the dimension if it is known to be small. Otherwise, hot keys are salted across
    many tasks and their dimension rows are replicated for each salt. Rows with equal ``salt_by``
    values (by default all columns) get the same salt, so collapse duplicates first. Passing ``hot``
    skips the hot key detection scan and never changes the result.
    """
    if hot is None:
        (hot,) = find_hot_keys(df, key)
    if not hot:
        return df.join(dim_df, list(key), "left")
    cast_key_cols = [column(name).try_cast(df.schema[name].dataType) for name in key]
    max_salt = F.when(
        _hash_key(cast_key_cols).isin(*hot), _salt_count(df) - 1
    ).otherwise(0)
    salted_dim_df = dim_df.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), max_salt))
    )
    return (
        _salt_hot_keys(df, key, hot, salt_by)
        .join(salted_dim_df, [*key, _SALT_COLUMN], "left")
        .drop(_SALT_COLUMN)
    )


def flag_first_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
    hot: HotKeys,
    flag: str,
    is_eligible: Column | None = None,
) -> DataFrame:
    """Add the boolean column ``flag``, true only for the first row per key by ``order_by``.

    Hot keys are ranked in two stages: first within each salt, then across the top row of each salt
    in a single task. Rows where ``is_eligible`` is false are never grouped by key alone, and their
    flag is null.
    """
    is_eligible = F.lit(True) if is_eligible is None else is_eligible
    partition_cols = [*columns(key), F.when(~is_eligible, row_hash(df.columns))]

    def rank_within(*extra_cols: Column | str) -> Column:
        return F.row_number().over(
            Window.partitionBy(*partition_cols, *extra_cols).orderBy(*order_by)
        )

    if not hot:
        return df.withColumn(flag, F.when(is_eligible, rank_within() == 1))
    ranked_df = _salt_hot_keys(df, key, hot).withColumn(
        _RANK_COLUMN, rank_within(_SALT_COLUMN)
    )
    is_first_in_salt = F.col(_RANK_COLUMN) == 1
    final_rank = rank_within(F.when(~is_first_in_salt, F.col(_SALT_COLUMN)))
    return ranked_df.withColumn(
        flag, F.when(is_eligible, is_first_in_salt & (final_rank == 1))
    ).drop(_SALT_COLUMN, _RANK_COLUMN)


def _hash_key(key_cols: Sequence[Column]) -> Column:
    return F.xxhash64(*(col.cast("string") for col in key_cols))


def _salt_count(df: DataFrame) -> int:
    return min(4 * get_shuffle_partitions(df.sparkSession), MAX_SALTS)


def _salt_hot_keys(
    df: DataFrame,
    key: Sequence[str],
    hot: HotKeys,
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    salt = F.pmod(row_hash(salt_by or df.columns), F.lit(_salt_count(df))).cast("int")
    return df.withColumn(
        _SALT_COLUMN, F.when(_hash_key(columns(key)).isin(*hot), salt).otherwise(0)
    )
