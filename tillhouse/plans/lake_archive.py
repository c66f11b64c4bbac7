"""Plan data lake archival from an object listing.

The plan is a manifest of moves for the object store's bulk copy and delete operations. This module
does not modify any objects.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import timestamp_ntz_literal

RAW_PREFIX = "data/raw/"
ARCHIVE_PREFIX = "archive/"
RETENTION_DAYS = 30


def plan_archive_moves(
    listing: DataFrame,
    run_time: datetime,
    retention_days: int = RETENTION_DAYS,
    source_prefix: str = RAW_PREFIX,
    archive_prefix: str = ARCHIVE_PREFIX,
) -> DataFrame:
    """Return an ``action`` for each object under ``source_prefix`` older than ``retention_days``.

    The action is ``move`` if the ``archive_key`` does not exist yet, ``delete`` if an earlier run
    copied the object but did not remove the source, and ``overwrite`` if the archive has different
    content under that key.

    Multiple objects can collide on one archive key. Those with the preferred ETag use it as their
    ``destination``, and at most one of them has ``is_copied`` set. Each remaining object is copied
    to the archive key plus a unique hash suffix.
    """
    key = F.col("object_key")
    is_expired = F.col("last_modified") < timestamp_ntz_literal(
        run_time - timedelta(days=retention_days)
    )
    expired_df = listing.filter(key.startswith(source_prefix) & is_expired).withColumn(
        "archive_key", F.replace(key, F.lit(source_prefix), F.lit(archive_prefix))
    )
    archived_df = listing.filter(key.startswith(archive_prefix)).select(
        key.alias("archive_key"), F.col("etag").alias("archived_etag")
    )
    action = (
        F.when(F.col("archived_etag").isNull(), "move")
        .when(F.col("archived_etag") == F.col("etag"), "delete")
        .otherwise("overwrite")
    )
    # Keys that collide on an archive key differ only in where they repeat the two prefixes.
    priority = F.struct(action == "delete", "last_modified", "object_key")
    preferred = F.max_by(F.struct("object_key", "etag"), priority)
    preferred = preferred.over(Window.partitionBy("archive_key"))
    uses_archive_key = preferred["etag"] == F.col("etag")
    hash_suffix = F.md5(
        F.to_json(F.struct("object_key", "etag", F.lit(run_time.isoformat())))
    )
    return expired_df.join(archived_df, "archive_key", "left").select(
        *listing.columns,
        "archive_key",
        action.alias("action"),
        F.concat_ws("~", "archive_key", F.when(~uses_archive_key, hash_suffix)).alias(
            "destination"
        ),
        (
            ~uses_archive_key | (preferred["object_key"] == key) & (action != "delete")
        ).alias("is_copied"),
    )


def apply_moves_to_listing(
    listing: DataFrame, moves: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the listing that results from applying the planned ``moves`` at ``run_time``."""
    copies_df = moves.filter("is_copied").withColumns(
        {
            "object_key": F.col("destination"),
            "last_modified": timestamp_ntz_literal(run_time),
        }
    )
    deleted_or_overwritten_df = moves.unionByName(copies_df)
    unchanged_df = listing.join(deleted_or_overwritten_df, "object_key", "left_anti")
    return unchanged_df.unionByName(copies_df.select(*listing.columns))
