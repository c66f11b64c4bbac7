"""Forecast the daily number of sales for each store.

Daily sales are modeled as Poisson counts whose mean is a store level times a chain-wide weekday
factor. Given the factors, the maximum likelihood estimate of the level is the store's sales divided
by the sum of the factors, both taken over non-outlier days and weighted by exponential decay. A
single aggregation therefore fits all stores, however many there are.
"""

from __future__ import annotations

import math
from datetime import date, timedelta
from statistics import fmean, median
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import is_listed
from tillhouse.storage.scratch import stage

HALF_LIFE_DAYS = 42
# Outlier detection compares each day with the same weekday up to this many weeks before and after.
_NEIGHBOR_WEEKS = 3


class ForecastMetrics(NamedTuple):
    """Sum of squared errors for the model and for the baseline (each store's daily mean)."""

    model: float
    baseline: float


def forecast_store_sales(
    sales_df: DataFrame, start_date: date, horizon_days: int
) -> DataFrame:
    """Forecast ``horizon_days`` days from ``start_date``, training only on earlier sales.

    Returns one row per ``date`` and store with sales history, containing ``predicted_sales``,
    ``baseline_sales`` (the store's daily mean) and the ``actual_sales`` recorded for that day.
    """
    date_col = F.col("date")
    daily_df = sales_df.groupBy("store_location", F.col("sale_date").alias("date"))
    daily_df = stage(daily_df.agg(F.count("*").alias("sales")))
    history_df = daily_df.filter(date_col < start_date)

    # Safe to collect: one row per calendar day, regardless of the number of sales or stores.
    chain_sales = dict(history_df.groupBy("date").agg(F.sum("sales")).collect())
    history_days = (start_date - min(chain_sales)).days if chain_sales else 1
    history_dates = (
        start_date - timedelta(days=age) for age in range(1, history_days + 1)
    )
    inlier_sales = _exclude_outlier_days(
        {day: chain_sales.get(day, 0) for day in history_dates}
    )
    factors = _compute_weekday_factors(inlier_sales)
    exposure = sum(
        factors[day.weekday()] * _decay_weight((start_date - day).days)
        for day in inlier_sales
    )

    weight = _decay_weight(F.datediff(F.lit(start_date), date_col))
    is_outlier = is_listed(date_col, chain_sales.keys() - inlier_sales.keys())
    weighted_sales = F.when(is_outlier, 0.0).otherwise(F.col("sales") * weight)
    store_levels_df = (
        history_df.filter("store_location IS NOT NULL")
        .groupBy("store_location")
        .agg(
            (F.sum(weighted_sales) / exposure).alias("level"),
            (F.sum("sales") / history_days).alias("baseline_sales"),
        )
    )
    forecast_dates = F.sequence(
        F.lit(start_date), F.lit(start_date + timedelta(days=horizon_days - 1))
    )
    return (
        store_levels_df.withColumn("date", F.explode(forecast_dates))
        .join(
            daily_df.filter(date_col >= start_date), ["store_location", "date"], "left"
        )
        .select(
            "store_location",
            "date",
            F.coalesce("sales", F.lit(0)).alias("actual_sales"),
            (F.col("level") * F.lit(factors)[F.weekday(date_col)]).alias(
                "predicted_sales"
            ),
            "baseline_sales",
        )
    )


def evaluate_forecast(forecast_df: DataFrame) -> ForecastMetrics:
    """Compute model and baseline errors for a forecast period whose actual sales are known."""
    sse_exprs = (
        F.coalesce(F.sum(F.pow(F.col(name) - F.col("actual_sales"), 2)), F.lit(0.0))
        for name in ("predicted_sales", "baseline_sales")
    )
    return ForecastMetrics(*forecast_df.agg(*sse_exprs).first())


def _decay_weight(age_in_days: int | Column) -> float | Column:
    return 0.5 ** (age_in_days / HALF_LIFE_DAYS)


def _exclude_outlier_days(chain_sales: dict[date, int]) -> dict[date, int]:
    """Drop outlier days such as peaks and closures, which are poor predictors of future sales.

    A day is an outlier if it deviates from the median of the same weekday in neighboring weeks by
    more than half that median plus four Poisson standard deviations.
    """
    offsets = [timedelta(weeks=n) for n in range(-_NEIGHBOR_WEEKS, _NEIGHBOR_WEEKS + 1)]
    first, last = min(chain_sales), max(chain_sales)

    def is_inlier(day: date) -> bool:
        expected = median(
            chain_sales[day + offset]
            for offset in offsets
            if first - day <= offset <= last - day
        )
        return abs(chain_sales[day] - expected) <= expected / 2 + 4 * math.sqrt(
            expected + 1
        )

    return {
        day: count for day, count in chain_sales.items() if is_inlier(day)
    } or chain_sales


def _compute_weekday_factors(chain_sales: dict[date, int]) -> list[float]:
    """Return mean chain-wide sales per weekday (Monday first), plus one to avoid zero factors."""
    counts_by_weekday = (
        [count for day, count in chain_sales.items() if day.weekday() == weekday]
        for weekday in range(7)
    )
    return [1 + fmean(counts or chain_sales.values()) for counts in counts_by_weekday]
