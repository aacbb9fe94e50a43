"""Predict a delivery attempt's cancellation probability from features known at assignment time.

The log-odds are an intercept plus additive effects for the order hour, runner and customer.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, hour, log

from crustline.functions.terms import is_delivered
from crustline.models.additive import AdditiveModel
from crustline.models.holdout import split_at_cutoff
from crustline.operators.joins import hot_id_join
from crustline.sources.scratch import materialize

# Pseudo-counts at the base rate, added to each factor level to smooth estimates from sparse data.
PRIOR_ATTEMPTS = {"hour": 100, "runner_id": 25, "customer_id": 20}


def build_labeled_attempts(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each attempt with its order's customer, time and hour, and a ``cancelled`` label."""
    attempts = deliveries.select(
        "order_id", "runner_id", (~is_delivered()).alias("cancelled")
    )
    order_features = orders.select("order_id", "customer_id", "order_time")
    return hot_id_join(attempts, order_features, "order_id").withColumn(
        "hour", hour("order_time")
    )


def fit_risk(attempts: DataFrame) -> AdditiveModel:
    """Fit the log-odds of cancellation on the output of `build_labeled_attempts`."""
    cancelled_count, total_count = attempts.agg(
        count_if("cancelled"), count("*")
    ).first()
    base_rate = (cancelled_count + 1) / (total_count + 2)

    def smoothed_log_odds(positives: Column, prior: float) -> Column:
        negatives = count("*") - positives
        return log(
            (positives + prior * base_rate) / (negatives + prior * (1 - base_rate))
        )

    observed = count_if("cancelled")
    expected = F.sum(_probability())
    estimators = {
        factor: smoothed_log_odds(observed, prior) - smoothed_log_odds(expected, prior)
        for factor, prior in PRIOR_ATTEMPTS.items()
    }
    return AdditiveModel.fit(
        attempts, math.log(base_rate / (1 - base_rate)), estimators
    )


def predict_risk(model: AdditiveModel, attempts: DataFrame) -> DataFrame:
    """Add a ``risk`` column with the cancellation probability, from 0 to 1."""
    return model.score(attempts).select(*attempts.columns, _probability().alias("risk"))


def backtest_risk(orders: DataFrame, deliveries: DataFrame, cutoff: date) -> DataFrame:
    """Train on attempts for orders placed before the cutoff and score the later ones."""
    attempts = materialize(build_labeled_attempts(orders, deliveries), "attempts")
    train_df, test_df = split_at_cutoff(attempts, "order_time", cutoff)
    scored = predict_risk(fit_risk(train_df), test_df)
    return scored.select("order_id", "runner_id", "cancelled", "risk")


def _probability() -> Column:
    return 1 / (1 + exp(-col("score")))
