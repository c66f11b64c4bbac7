"""Identity resolution: group accounts linked directly or transitively by shared emails."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import EDGES_IN_MEMORY, connected_components
from tillhouse.operators.skew import join_dimension
from tillhouse.storage.scratch import stage, temporary_stages


def resolve_identities(
    accounts: DataFrame, edges_in_memory: int = EDGES_IN_MEMORY
) -> DataFrame:
    """Return ``group_id``, ``group_size`` and ``email_count`` for each ``user_id``.

    ``group_id`` is the smallest user ID in the group. ``accounts`` may contain multiple versions
    of a user. Emails are trimmed and ASCII-lowercased before matching; blank emails never match.
    """
    normalized_email = F.translate(
        F.trim("email"), string.ascii_uppercase, string.ascii_lowercase
    )
    accounts = accounts.filter("user_id IS NOT NULL").select(
        "user_id", normalized_email.alias("email")
    )
    user_emails = accounts.filter("email <> ''").distinct()

    with temporary_stages(accounts.sparkSession) as stager:
        # Link each user to the email's owner (lowest user ID): one edge per user, not per pair.
        owners = stager(
            user_emails.groupBy("email").agg(F.min("user_id").alias("owner"))
        )
        edges = join_dimension(stager(user_emails), owners, ["email"]).filter(
            "user_id <> owner"
        )
        labels = connected_components(
            edges.select("user_id", "owner"), stager, edges_in_memory
        )

        # Each email has exactly one owner, so summing owned emails gives a group's distinct count.
        owned_emails = owners.select(
            F.col("owner").alias("user_id"), F.lit(1).alias("emails")
        )
        users = accounts.select("user_id", F.lit(0).alias("emails")).union(owned_emails)
        users = users.groupBy("user_id").agg(F.sum("emails").alias("emails"))
        users = stage(users.join(labels.toDF("user_id", "label"), "user_id", "left"))

    singletons = users.filter("label IS NULL").select(
        "user_id",
        F.col("user_id").alias("group_id"),
        F.lit(1).cast("bigint").alias("group_size"),
        F.col("emails").alias("email_count"),
    )
    linked_users = users.filter("label IS NOT NULL")
    groups = linked_users.groupBy("label").agg(
        F.min("user_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("emails").alias("email_count"),
    )
    return singletons.unionByName(
        join_dimension(linked_users.drop("emails"), groups, ["label"]).drop("label")
    )
