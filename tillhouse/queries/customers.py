"""Queries for identity resolution, activity scoring, segmentation and store sales forecasting."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import activity, forecast, segments
from tillhouse.operators.shaping import union_all
from tillhouse.plans.findings import write_summary
from tillhouse.plans.identity import resolve_identities
from tillhouse.queries.inputs import SNAPSHOT_TIME
from tillhouse.sources.tables import read_table
from tillhouse.storage.warehouse import Warehouse

HOLDOUT_DAYS = 28


def user_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group existing and incoming user accounts that are linked by shared emails."""
    user_dfs = (
        read_table(spark, data_dir, table_name)
        for table_name in ("wh_users", "user_feed")
    )
    return resolve_identities(
        union_all(df.select("user_id", "email") for df in user_dfs)
    )


def user_activity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's probability of being active, and write the model's holdout metrics."""
    users_df, sales_df = (
        read_table(spark, data_dir, table_name)
        for table_name in ("wh_users", "wh_sales")
    )
    scored_df = activity.score_activity(users_df, sales_df, SNAPSHOT_TIME.date())
    if metrics := activity.evaluate_activity(scored_df):
        write_summary(Warehouse.sandbox(spark), "activity_model", metrics._asdict())
    return scored_df.select("user_id", "label", "score")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers by recency, frequency and spend (RFM), and write a segment summary."""
    sales_df = read_table(spark, data_dir, "wh_sales")
    segmented_df = segments.segment_customers(sales_df, SNAPSHOT_TIME.date())
    segment_stats = sorted(segments.describe_segments(segmented_df).collect())
    write_summary(
        Warehouse.sandbox(spark),
        "segments",
        [segment.asDict() for segment in segment_stats],
    )
    return segmented_df.drop("point")


def store_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual store sales for the last four weeks, and write error metrics."""
    holdout_start = SNAPSHOT_TIME.date() - timedelta(days=HOLDOUT_DAYS)
    sales_df = read_table(spark, data_dir, "wh_sales")
    forecast_df = forecast.forecast_store_sales(sales_df, holdout_start, HOLDOUT_DAYS)
    metrics = forecast.evaluate_forecast(forecast_df)
    write_summary(Warehouse.sandbox(spark), "forecast_squared_error", metrics._asdict())
    return forecast_df.drop("baseline_sales")
