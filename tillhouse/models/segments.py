"""Customer segmentation using k-means on recency, frequency and spend (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import money_or_zero
from tillhouse.storage.scratch import stage

NUM_SEGMENTS = 5
_SEED = 7
# Convergence tolerance in standard deviations. Smaller centroid shifts rarely change assignments.
_TOLERANCE = 0.005
_MAX_ITERATIONS = 100
_RFM_FEATURES = ("recency", "frequency", "spend")


def segment_customers(
    sales_df: DataFrame, as_of: date, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each customer's RFM metrics, standardized features (``point``) and ``segment``.

    Purchase count and spend are log-transformed so that the walk-in account does not dominate the
    scale. Segments are numbered from 1 in ascending order of mean spend.
    """
    rfm_df = stage(
        sales_df.groupBy("user_id").agg(
            F.datediff(F.lit(as_of), F.max("sale_date")).alias("recency_days"),
            F.count("*").alias("total_purchases"),
            money_or_zero(F.sum("total_amount")).alias("total_spent"),
        )
    )
    scaled_df = rfm_df.withColumn("point", _standardize_features(rfm_df))
    if scaled_df.isEmpty():
        return scaled_df.withColumn("segment", F.lit(None).cast("int"))

    features_df = scaled_df.withColumn("features", array_to_vector(F.col("point")))
    # The default solver fails if there are fewer distinct points than segments.
    kmeans = KMeans(
        k=num_segments,
        seed=_SEED,
        tol=_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
        solver="row",
    )
    clustered_df = kmeans.fit(features_df).transform(features_df)
    mean_spend = (
        clustered_df.groupBy("prediction")
        .agg(F.avg("total_spent").alias("mean"))
        .collect()
    )
    clusters_by_spend = [
        cluster
        for _, cluster in sorted((mean, cluster) for cluster, mean in mean_spend)
    ]
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")).cast(
        "int"
    )
    return clustered_df.select(*scaled_df.columns, segment.alias("segment"))


def describe_segments(segmented_df: DataFrame) -> DataFrame:
    """Return the customer count, mean spend and centroid of each segment."""
    means = (
        F.avg(F.col("point")[i]).alias(f"mean_{feature}")
        for i, feature in enumerate(_RFM_FEATURES)
    )
    return segmented_df.groupBy("segment").agg(
        F.count("*").alias("customers"),
        F.avg("total_spent").alias("mean_total_spent"),
        *means,
    )


def _standardize_features(rfm_df: DataFrame) -> Column:
    features = (
        F.col("recency_days").cast("double"),
        F.log1p("total_purchases"),
        F.log1p(F.greatest("total_spent", F.lit(0))),
    )
    stddevs = (
        F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature))
        for feature in features
    )
    moments = rfm_df.agg(
        *(F.array(F.avg(f), s) for f, s in zip(features, stddevs))
    ).first()
    return F.array(
        *(
            (feature - mean) / stddev if stddev else F.lit(0.0)
            for feature, (mean, stddev) in zip(features, moments)
        )
    )
