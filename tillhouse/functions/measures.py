"""Monetary, percentage and binning expressions shared by the marts and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"

# Age groups of the customer mart, as (label, exclusive upper bound).
AGE_GROUPS = (("18-24", 25), ("25-34", 35), ("35-44", 45), ("45-54", 55))
OLDEST_AGE_GROUP = "55+"


def money_or_zero(amount: Column) -> Column:
    """Cast ``amount`` to ``MONEY_TYPE``, treating null (such as the sum of no sales) as 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TYPE)


def mean_rounded_to_cents(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded to cents, half away from zero, or null if ``count`` is 0.

    ``avg`` keeps only six decimal places, too few to correctly round a mean over many rows that is
    close to a half cent.
    """
    return F.try_divide(total.cast("decimal(22,2)"), count).cast(MONEY_TYPE)


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` rounded half up to one decimal, or null if ``total`` is 0."""
    percentage = F.try_divide(
        part.cast("decimal(18,0)") * 100, total.cast("decimal(18,0)")
    )
    return percentage.cast("decimal(4,1)")


def age_group(age: Column) -> Column:
    """Return the mart's age group. Minors map to the youngest group and null ages to the oldest."""
    cases = (F.when(age < upper_bound, label) for label, upper_bound in AGE_GROUPS)
    return F.coalesce(*cases, F.lit(OLDEST_AGE_GROUP))


def bin_label(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the right-inclusive bin containing ``value``, or null if out of range."""
    bins = zip(edges[:-1], edges[1:], labels, strict=True)
    return F.coalesce(
        *(F.when((value > low) & (value <= high), label) for low, high, label in bins)
    )


def most_frequent(value: Column, row_count: Column) -> Column:
    """Aggregate pre-counted values, returning the one with the highest ``row_count``.

    Ties resolve to the smallest value, nulls last. Unlike in ``mode``, null can be the most
    frequent value. Rows with a null ``row_count`` are ignored.
    """
    sort_key = F.when(
        row_count.isNotNull(), F.struct(-row_count, value.isNull(), value)
    )
    return F.min_by(value, sort_key)
