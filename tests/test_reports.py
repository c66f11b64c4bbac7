"""Test dashboards, distributions and monetary rounding."""

import json
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import get_dataset_dir, rows, values
from tillhouse.errors import DataError
from tillhouse.functions.measures import mean_rounded_to_cents, percent
from tillhouse.operators.distributions import band_counts, histogram
from tillhouse.plans import dashboards
from tillhouse.queries.inputs import FEEDS
from tillhouse.sources.tables import read_table


def get_bin_counts(histogram_df):
    return [count for _, count in rows(histogram_df, "bin", "row_count")]


@pytest.mark.parametrize("kind", ["int", "double"])
@given(st.lists(st.integers(-40, 40), min_size=1, max_size=30))
def test_histogram_matches_numpy(frame, kind, numbers):
    histogram_df = histogram(
        frame(f"x {kind}", [None], *([n] for n in numbers)), "x", 8
    )
    expected_counts, expected_edges = np.histogram(numbers, 8)
    assert get_bin_counts(histogram_df) == list(expected_counts)
    assert list(map(float, values(histogram_df, "lower_edge"))) == pytest.approx(
        expected_edges[:-1]
    )


def test_histogram_assigns_boundary_values_to_upper_bin(frame):
    prices_df = frame("x decimal(12,2)", *([Decimal(n) / 10] for n in range(11)))
    assert get_bin_counts(histogram(prices_df, "x", 10)) == [1] * 9 + [2]


def test_histogram_handles_extreme_values_and_empty_input(frame):
    assert get_bin_counts(
        histogram(frame("x bigint", [-(2**63)], [2**63 - 1]), "x", 2)
    ) == [1, 1]
    assert get_bin_counts(histogram(frame("x int"), "x", 3)) == [0, 0, 0]


def test_band_counts_include_upper_bound_and_empty_bands(frame):
    ages_df = frame("age int", [0], [25], [26], [100], [101], [None])
    bands_df = band_counts(
        ages_df, "age", dashboards.AGE_BAND_EDGES, dashboards.AGE_BAND_LABELS
    )
    assert rows(bands_df) == [("18-24", 1), ("25-34", 1), ("35-44", 0), ("45+", 1)]


@pytest.mark.parametrize(
    ("total", "count", "mean"),
    [("0.01", 2, "0.01"), ("-0.01", 2, "-0.01"), ("4999999999.99", 10**12, "0.00")],
)
def test_mean_rounds_to_nearest_cent_for_any_row_count(frame, total, count, mean):
    totals_df = frame("total decimal(38,2), n bigint", (Decimal(total), count))
    assert totals_df.select(mean_rounded_to_cents(F.col("total"), F.col("n"))).first()[
        0
    ] == Decimal(mean)


def test_percent_rounds_half_up(frame):
    df = frame("part bigint, whole bigint", (1, 16), (5, 5), (0, 0))
    result_df = df.select(percent(F.col("part"), F.col("whole")).alias("share"))
    assert values(result_df, "share") == [None, Decimal("6.3"), 100]


def test_clean_feed_raises_when_required_column_is_dropped(frame):
    with pytest.raises(DataError, match="age"):
        dashboards.clean_feed(frame("id int, age int", (1, None)), ["age"])


def test_web_document_is_single_ordered_json_object(spark, warehouse, tmp_path):
    feeds = (
        read_table(spark, get_dataset_dir("sf0.001"), name) for name in FEEDS.values()
    )
    panels = dashboards.build_web_dashboard(warehouse, dashboards.Feeds(*feeds))
    dashboards.write_web_document(
        panels, str(tmp_path / "page"), datetime(2025, 4, 1, 6)
    )
    document = json.loads((tmp_path / "page").read_text())

    assert document["last_updated"] == "2025-04-01T06:00:00"
    assert len(document["metrics"]) == 7
    dates = [entry["date"] for entry in document["sales_timeline"]]
    assert dates == [
        day.isoformat() for day in values(panels["sales_timeline"], "date")
    ]
    revenues = [entry["sales"] for entry in document["top_products"]]
    assert revenues == sorted(revenues, reverse=True) and len(revenues) == 5
    location_counts = list(document["demographics"]["locations"].values())
    assert location_counts == values(panels["locations"], "row_count")[::-1]
    assert tuple(document["demographics"]["age_groups"]) == dashboards.AGE_BAND_LABELS
    recent_sale_ids = [
        sale_id for _, sale_id in rows(panels["recent_sales"], "position", "sale_id")
    ]
    assert [sale["sale_id"] for sale in document["recent_sales"]] == recent_sale_ids
