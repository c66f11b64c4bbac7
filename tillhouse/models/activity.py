"""Predict the probability that each user is active from their purchase history.

Only users with a recorded last visit have a label. Users are hashed into folds, and each fold is
scored by a logistic regression trained on the other folds. Every score is therefore out-of-fold, so
the same scores can be used both as predictions and for model evaluation.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.marts import ACTIVE_DAYS
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import stage

NUM_FOLDS = 3
# Enough to keep the coefficients finite when a feature is constant or separates the labels.
_REGULARIZATION = 1e-3


class ActivityMetrics(NamedTuple):
    """Out-of-fold metrics for the model and two baselines: recency ranking and the base rate."""

    labelled_users: int
    model_auc: float
    recency_auc: float
    model_squared_error: float
    constant_squared_error: float


def score_activity(
    users: DataFrame, sales: DataFrame, as_of: date, n_folds: int = NUM_FOLDS
) -> DataFrame:
    """Return each user's ``label`` (null if unknown), ``score`` from 0 to 1, and ``idle_days``."""
    examples = stage(_build_examples(users, sales, as_of, n_folds))
    labelled = examples.filter("label IS NOT NULL")
    label_counts = labelled.groupBy("fold", "label").count().collect()

    def build_fold_score(fold: int) -> Column:
        train_counts = [row for row in label_counts if row.fold != fold]
        n_total = sum(row["count"] for row in train_counts)
        n_active = sum(row["count"] for row in train_counts if row.label)
        if n_active in (0, n_total):
            return F.lit((n_active + 1) / (n_total + 2))
        return _fit_model(labelled.filter(F.col("fold") != fold))

    fold_scores = run_concurrently(
        users.sparkSession, (partial(build_fold_score, fold) for fold in range(n_folds))
    )
    score = F.coalesce(
        *(F.when(F.col("fold") == fold, s) for fold, s in enumerate(fold_scores))
    )
    return examples.select("user_id", "label", score.alias("score"), "idle_days")


def evaluate_activity(scored: DataFrame) -> ActivityMetrics | None:
    """Evaluate the output of :func:`score_activity`. Return None unless both classes occur."""
    label = F.col("label").cast("double")
    recency = F.coalesce(-F.col("idle_days").cast("double"), F.lit(float("-inf")))
    labelled = scored.filter("label IS NOT NULL").withColumns(
        {"label": label, "recency": recency}
    )
    mse_expr = F.avg(F.pow(F.col("score") - F.col("label"), 2))
    count, mse, variance = labelled.agg(
        F.count("*"), mse_expr, F.var_pop("label")
    ).first()
    if not variance:
        return None
    evaluators = (
        BinaryClassificationEvaluator(rawPredictionCol=col_name)
        for col_name in ("score", "recency")
    )
    aucs = run_concurrently(
        scored.sparkSession, (partial(e.evaluate, labelled) for e in evaluators)
    )
    return ActivityMetrics(count, *aucs, mse, variance)


def _build_examples(
    users: DataFrame, sales: DataFrame, as_of: date, n_folds: int
) -> DataFrame:
    days_ago = F.datediff(F.lit(as_of), "sale_date")
    history = sales.groupBy("user_id").agg(
        F.min(days_ago).alias("idle_days"),
        F.count("*").alias("purchases"),
        F.count_if(days_ago <= ACTIVE_DAYS).alias("recent_purchases"),
    )
    idle_years = F.when(F.col("idle_days") > 0, F.col("idle_days") / 365)
    features = (
        F.col("purchases").isNull().cast("double"),
        (F.col("recent_purchases") > 0).cast("double"),
        F.log1p(idle_years),
        F.log1p(12 * idle_years),
        F.log1p("purchases"),
        F.log1p("recent_purchases"),
    )
    return users.join(history, "user_id", "left").select(
        "user_id",
        (F.col("last_active") >= as_of - timedelta(days=ACTIVE_DAYS)).alias("label"),
        F.pmod(F.xxhash64("user_id"), F.lit(n_folds)).alias("fold"),
        F.array(*(F.coalesce(feature, F.lit(0.0)) for feature in features)).alias(
            "features"
        ),
        "idle_days",
    )


def _fit_model(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    The solver uses Newton steps, which need few passes and converge to a unique optimum.
    """
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=_REGULARIZATION, tol=1e-4
    )
    model = regression.fit(
        train_df.select(
            F.col("label").cast("double"),
            array_to_vector(F.col("features")).alias("features"),
        )
    )
    terms = (
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
