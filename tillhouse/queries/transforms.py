"""Spec-driven filters, features and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import categories
from tillhouse.operators.aggregates import aggregate
from tillhouse.operators.features import add_features
from tillhouse.operators.filters import filter_rows, build_filter_condition
from tillhouse.plans.findings import write_summary
from tillhouse.plans.standard_jobs import (
    ADULT_AGE_FILTER,
    EXCLUDE_REFUNDS_FILTER,
    build_date_conversion_spec,
)
from tillhouse.plans.transform import summarize_shapes, transform, transform_with_shapes
from tillhouse.session import create_local_df
from tillhouse.sources.tables import read_table
from tillhouse.storage.scratch import temporary_stages
from tillhouse.storage.warehouse import Warehouse


def filter_by_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return single-item sales of 10 to 500 paid by card, wallet or an unknown method.

    Webshop and training till sales are excluded.
    """
    spec = {
        "total_amount": {"min": 10, "max": 500},
        "payment_method": {"values": ["card", "wallet", None]},
        "store_location": {"not_values": ["Webshop", "Training till"]},
        "quantity": 1,
        "channel": "web",
    }
    return filter_rows(read_table(spark, data_dir, "sales_feed"), spec)


def category_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store and payment method codes, with counts of all sales and those of 500 or more."""
    sales_df = read_table(spark, data_dir, "sales_feed")
    is_large_sale = build_filter_condition(sales_df, {"total_amount": {"min": 500}})
    return categories.build_category_domains(
        sales_df, ["store_location", "payment_method"], is_large_sale
    )


def derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive features that reconcile each sale's total with its quantity and unit price.

    ``margin`` is skipped as long as the feed has no ``cost`` column.
    """
    expressions = {
        "gross": "quantity * unit_price",
        "gap": "total_amount - gross",
        "margin": "total_amount - cost",
        "paid_per_unit": "CAST(try_divide(total_amount, quantity) AS DECIMAL(12, 2))",
        "needs_review": "(gap <> 0 OR quantity >= 20) IS TRUE",
    }
    spec = {
        name: _derived_feature_spec(expression)
        for name, expression in expressions.items()
    }
    sales_df = add_features(read_table(spark, data_dir, "sales_feed"), spec)
    return sales_df.select(
        "sale_id", "source_file", *(name for name in spec if name in sales_df.columns)
    )


def date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, month, day and weekday of each sale date and extraction timestamp."""
    sales_df = read_table(spark, data_dir, "wh_sales")
    spec = {
        "sold": _date_features_spec("sale_date"),
        "extracted": _date_features_spec("extraction_timestamp"),
    }
    return add_features(sales_df, spec).drop(
        *(name for name in sales_df.columns if name != "sale_id")
    )


def one_hot_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each sale's payment method as an array, and also store it as named columns."""
    sales_df = read_table(spark, data_dir, "wh_sales")
    payment_methods = categories.get_category_values(sales_df, "payment_method")

    # Only a case-sensitive session can store both `pay_card` and `pay_Card`.
    case_sensitive_spark = spark.newSession()
    case_sensitive_spark.conf.set("spark.sql.caseSensitive", "true")
    case_sensitive_df = read_table(case_sensitive_spark, data_dir, "wh_sales")
    encoded_df = categories.one_hot_encode(
        case_sensitive_df, "payment_method", "pay", payment_methods
    )
    warehouse = Warehouse(case_sensitive_spark, Warehouse.sandbox(spark).root)
    warehouse.replace("features.encoded_sales", encoded_df)

    method_col = F.col("payment_method")
    return sales_df.select(
        "sale_id",
        method_col,
        categories.one_hot_array(method_col, payment_methods).alias("indicators"),
        F.concat(F.lit("pay_"), method_col).alias("true_indicator"),
    )


def group_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate amounts, units and distinct customers by store and payment method."""
    aggregations = {
        "total_amount": ["sum", "mean", "min", "max", "count", "size"],
        "quantity": "sum",
        "user_id": "nunique",
    }
    sales_df = read_table(spark, data_dir, "sales_feed")
    return aggregate(sales_df, ["store_location", "payment_method"], aggregations)


def group_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-customer sale amount statistics, including exact median, variance and skewness."""
    aggregations = {"total_amount": ["count", "median", "var", "std", "sem", "skew"]}
    return aggregate(read_table(spark, data_dir, "sales_feed"), "user_id", aggregations)


def group_first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first and last non-null location and email, and any/all adult flags."""
    adult_spec = {"adult": _derived_feature_spec("(age >= 18) IS TRUE")}
    user_versions_df = add_features(
        read_table(spark, data_dir, "user_feed"), adult_spec
    )
    aggregations = {
        "location": ["first", "last"],
        "email": ["first", "last"],
        "adult": ["any", "all"],
    }
    return aggregate(
        user_versions_df, "user_id", aggregations, order_by="extraction_timestamp"
    )


def transform_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned sales by store and load month, using every section of a transform spec."""
    spec = {
        "type_mapping": {"quantity": "int64"},
        "filters": {
            **EXCLUDE_REFUNDS_FILTER,
            "promo_code": "STAFF",
            "gross": {"min": 100},
        },
        "features": {
            "gross": _derived_feature_spec("quantity * unit_price"),
            "loaded": _date_features_spec("extraction_timestamp"),
        },
        "aggregation": {
            "group_by": ["store_location", "loaded_year", "loaded_month"],
            "aggregations": {
                "sale_id": "count",
                "quantity": "sum",
                "gross": "sum",
                "total_amount": "sum",
                "user_id": "nunique",
            },
        },
    }
    required_cols = [
        "sale_id",
        "user_id",
        "quantity",
        "unit_price",
        "total_amount",
        "store_location",
    ]
    return transform(read_table(spark, data_dir, "sales_feed"), spec, required_cols)


def transform_step_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the mean age per location and return each transform step's row and column counts."""
    spec = {
        **build_date_conversion_spec("registration_date", "last_active"),
        "filters": ADULT_AGE_FILTER,
        "features": {"loaded": _date_features_spec("extraction_timestamp")},
        "aggregation": {
            "group_by": ["location"],
            "aggregations": {"age": ["mean", "count"]},
        },
    }
    warehouse = Warehouse.sandbox(spark)
    feed_df = read_table(spark, data_dir, "user_feed")
    with temporary_stages(spark) as stager:
        age_by_town_df, shapes = transform_with_shapes(
            feed_df, spec, ["age", "location"], stager
        )
        warehouse.replace("reports.age_by_town", age_by_town_df)
    write_summary(warehouse, "transform_shapes", summarize_shapes(shapes))
    schema = (
        "step_no int, operation string, input_rows bigint, input_columns int, "
        "output_rows bigint, output_columns int"
    )
    return create_local_df(spark, (shape[:-1] for shape in shapes), schema)


def _derived_feature_spec(expression: str) -> dict[str, str]:
    return {"type": "derived", "expression": expression}


def _date_features_spec(col_name: str) -> dict[str, str]:
    return {"type": "date_features", "column": col_name}
