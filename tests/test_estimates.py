"""Tests comparing sketch estimates with exact results, and models with their baselines."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.odd_tables import write_edge_case_tables
from tests.support import assert_same_tuples, get_dataset_dir, rows, values
from tillhouse.models import activity, forecast, segments
from tillhouse.operators.sketches import find_frequent_values
from tillhouse.queries import checks, cleaning, customers
from tillhouse.sources.tables import read_table

AS_OF = date(2024, 7, 1)
SALES_SCHEMA = "user_id bigint, sale_date date, total_amount decimal(12,2)"


@pytest.fixture(scope="module", params=["usual", "odd"])
def data_dir(request, tmp_path_factory):
    if request.param == "usual":
        return get_dataset_dir("sf0.1")
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


def read_pandas_table(data_dir, table_name):
    return pd.read_parquet(
        f"{data_dir}/{table_name}.parquet", dtype_backend="numpy_nullable"
    )


def test_approx_distinct_counts_are_within_tolerance_for_every_period(spark, data_dir):
    sales = read_pandas_table(data_dir, "wh_sales")
    day = sales.sale_date.astype(str)
    exact = pd.concat(
        sales.groupby(period).agg(
            dict(sale_id="size", user_id="nunique", product_id="nunique")
        )
        for period in (day, day.str[:7], day.map(lambda _: "all"))
    )
    approx = (
        checks.approx_period_uniques(spark, data_dir).toPandas().set_index("period")
    )
    assert sorted(approx.index) == sorted(exact.index)
    assert (approx.total_sales[exact.index] == exact.sale_id).all()
    expected = exact[["user_id", "product_id"]].to_numpy(float)
    errors = abs(
        approx.loc[exact.index, ["unique_customers", "unique_products"]].to_numpy()
        - expected
    )
    assert (errors <= np.maximum(0.03 * expected, 1)).all()


def test_all_frequent_values_are_reported_with_counts_within_tolerance(spark, data_dir):
    sales = read_pandas_table(data_dir, "sales_feed")
    approx = checks.approx_frequent_values(spark, data_dir).toPandas()
    for column in ("user_id", "product_id", "store_location"):
        exact = sales[column].dropna().astype(str).value_counts()
        reported = approx[approx.column_name == column].set_index("value")
        total = exact.sum()
        assert (reported.total_rows == total).all()
        assert set(exact[exact >= 0.01 * total].index) <= set(reported.index)
        assert (exact[reported.index] >= 0.008 * total).all()
        assert (
            abs(exact[reported.index] - reported.estimated_rows) <= 0.002 * total
        ).all()


def test_finds_value_at_frequency_threshold_in_high_cardinality_column(spark):
    value_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 130 = 1 THEN -2 ELSE id END AS x"
    )
    df = (
        spark.range(400_000)
        .selectExpr(value_expr)
        .union(spark.range(10**6).selectExpr("NULL"))
    )
    assert rows(find_frequent_values(df, ["x"]), "value", "total_rows") == [
        ("-1", 400_000)
    ]
    assert find_frequent_values(df.where("x IS NULL"), ["x"]).isEmpty()


def test_approx_medians_are_observed_values_within_rank_tolerance(spark, data_dir):
    medians = cleaning.approx_fill_medians(spark, data_dir).collect()
    assert len(medians) == 5
    for table, column_name, value_count, null_count, fill_value in medians:
        column = read_pandas_table(data_dir, table).drop_duplicates()[column_name]
        non_null = column.dropna().astype(float)
        assert (value_count, null_count) == (len(non_null), len(column) - len(non_null))
        assert (non_null == float(fill_value)).any()
        assert (
            max(
                (non_null < float(fill_value)).mean(),
                (non_null > float(fill_value)).mean(),
            )
            <= 0.501
        )


def area_under_curve(scores, labels):
    num_positives = labels.sum()
    rank_sum = scores.rank(na_option="top")[labels].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_held_out_activity_scores_meet_recency_and_constant_baselines(spark, size):
    users, sales = (
        read_table(spark, get_dataset_dir(size), name)
        for name in ("wh_users", "wh_sales")
    )
    scored_df = activity.score_activity(users, sales, AS_OF)
    scores = scored_df.toPandas().set_index("user_id")
    assert len(scores) == users.count() and scores.score.between(0, 1).all()

    labeled = scores.dropna(subset="label")
    labels = labeled.label.astype(bool)
    sales_by_user = read_pandas_table(get_dataset_dir(size), "wh_sales").groupby(
        "user_id"
    )
    last_sale_date = pd.to_datetime(sales_by_user.sale_date.max())
    model_auc = area_under_curve(labeled.score, labels)
    recency_auc = area_under_curve(last_sale_date.reindex(labeled.index), labels)
    model_brier = ((labeled.score - labels) ** 2).mean()
    constant_brier = labels.var(ddof=0)
    assert model_auc >= recency_auc - 0.02
    assert model_brier < constant_brier
    expected = (len(labeled), model_auc, recency_auc, model_brier, constant_brier)
    assert activity.evaluate_activity(scored_df) == pytest.approx(expected, abs=1e-3)


def test_user_label_does_not_leak_into_own_score(spark):
    users, sales = (
        read_table(spark, get_dataset_dir("sf0.001"), n)
        for n in ("wh_users", "wh_sales")
    )

    def score_with_last_active(day):
        last_active = F.when(F.col("user_id") == 7, day).otherwise(F.col("last_active"))
        scored_df = activity.score_activity(
            users.withColumn("last_active", last_active), sales, AS_OF
        )
        return scored_df.where("user_id = 7").first().score

    assert score_with_last_active(AS_OF) == pytest.approx(
        score_with_last_active(date(2020, 1, 1))
    )


def test_users_are_scored_without_training_labels(frame):
    users = frame("user_id bigint, last_active date", (1, None), (2, None))
    scored_df = activity.score_activity(users, frame(SALES_SCHEMA), AS_OF)
    assert values(scored_df, "score") == [0.5, 0.5]
    assert activity.evaluate_activity(scored_df) is None


def test_every_user_gets_a_score(spark, data_dir):
    scores = customers.user_activity_model(spark, data_dir).toPandas()
    assert sorted(scores.user_id) == sorted(
        read_pandas_table(data_dir, "wh_users").user_id
    )
    assert scores.score.between(0, 1).all()


def test_segments_are_compact_and_numbered_by_spend(spark, data_dir):
    result = customers.customer_segments(spark, data_dir).toPandas()
    spend = result.total_spent.astype(float)
    features = (
        result.recency_days,
        np.log1p(result.total_purchases),
        np.log1p(spend.clip(lower=0)),
    )
    points = pd.DataFrame(dict(enumerate(features)))
    points = (points - points.mean()) / points.std(ddof=0)

    def compute_inertia(labels):
        return ((points - points.groupby(labels).transform("mean")) ** 2).sum().sum()

    centroids = points.groupby(result.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert len(result) == read_pandas_table(data_dir, "wh_sales").user_id.nunique()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert spend.groupby(result.segment).mean().is_monotonic_increasing
    assert (distances.argmin(axis=1) + 1 == result.segment).mean() >= 0.95
    assert compute_inertia(result.segment) <= compute_inertia(
        pd.qcut(spend.rank(method="first"), 5, labels=False)
    )


@pytest.mark.parametrize(
    ("amounts", "expected"), [([], []), ([5], [1]), ([9, 5, 5], [1, 1, 2])]
)
def test_segment_count_is_capped_by_distinct_feature_vectors(frame, amounts, expected):
    sales = frame(
        SALES_SCHEMA, *((n, AS_OF, Decimal(amount)) for n, amount in enumerate(amounts))
    )
    segmented_df = segments.segment_customers(sales, AS_OF)
    assert [
        segment for _, segment in rows(segmented_df, "total_spent", "segment")
    ] == expected


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_store_mean_baseline(spark, size):
    sales = read_pandas_table(get_dataset_dir(size), "wh_sales")
    start_date = date(2024, 6, 3)
    result = customers.store_sales_forecast(spark, get_dataset_dir(size)).toPandas()
    training = sales[sales.sale_date < start_date]
    store_means = (
        training.store_location.value_counts()
        / (start_date - sales.sale_date.min()).days
    )
    daily_sales = sales.groupby(["store_location", "sale_date"]).size().to_dict()
    assert len(result) == 28 * len(store_means)
    store_days = zip(result.store_location, result.date)
    assert list(result.actual_sales) == [
        daily_sales.get(store_day, 0) for store_day in store_days
    ]
    baseline_sse = (
        (result.store_location.map(store_means) - result.actual_sales) ** 2
    ).sum()
    assert ((result.predicted_sales - result.actual_sales) ** 2).sum() < baseline_sse


def test_forecast_does_not_leak_future_data(spark, data_dir):
    sales = read_table(spark, data_dir, "wh_sales")
    start_date = date(2024, 5, 20)
    with_future, without_future = (
        rows(
            forecast.forecast_store_sales(input_df, start_date, 28).drop("actual_sales")
        )
        for input_df in (sales, sales.where(F.col("sale_date") < start_date))
    )
    assert_same_tuples(with_future, without_future)
    assert all(0 <= predicted < np.inf for *_, predicted in with_future)


def test_forecast_is_constant_with_single_day_of_history(frame):
    sales = frame(
        "store_location string, sale_date date", *[("Tarn", AS_OF - timedelta(1))] * 3
    )
    predicted = values(
        forecast.forecast_store_sales(sales, AS_OF, 2), "predicted_sales"
    )
    assert predicted == pytest.approx([3, 3])
    assert forecast.forecast_store_sales(sales.limit(0), AS_OF, 2).isEmpty()


def test_forecast_is_robust_to_recent_spike(frame):
    baseline_rows = [
        ("Tarn", AS_OF - timedelta(days_ago)) for days_ago in range(1, 57)
    ] * 10
    spike_rows = [("Tarn", AS_OF - timedelta(3))] * 300
    sales = frame("store_location string, sale_date date", *baseline_rows, *spike_rows)
    predicted = values(
        forecast.forecast_store_sales(sales, AS_OF, 7), "predicted_sales"
    )
    assert predicted == pytest.approx([10] * 7)
