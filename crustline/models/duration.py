"""Predict trip duration in minutes.

Duration is distance times pace (minutes per km), with multiplicative effects on the pace for the
distance band, hour and runner. Effects are means of clipped residuals, which limits the influence
of data entry errors.
"""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    floor,
    greatest,
    hour,
    isnotnull,
    least,
    lit,
    log,
    log2,
)

from crustline.functions.terms import is_delivered, has_valid_speed
from crustline.models.additive import AdditiveModel
from crustline.models.holdout import split_at_cutoff
from crustline.operators.cleaning import filter_without_pushdown
from crustline.sources.scratch import materialize

# Shrinkage pseudo-counts: a factor level with this many trips gets half its observed effect.
PRIOR_TRIPS = {"distance_band": 1, "hour": 10, "runner_id": 1}
# Clip residuals at ten times slower or faster than expected.
MAX_LOG_DEVIATION = math.log(10)


def fit_durations(trips: DataFrame) -> AdditiveModel:
    """Fit a model of log pace. Trips must have a positive distance and duration."""
    log_pace = log(col("duration_min") / col("distance_km"))
    limit = lit(MAX_LOG_DEVIATION)
    clipped_residual = greatest(-limit, least(log_pace - col("score"), limit))
    estimators = {
        factor: F.sum(clipped_residual) / (count("*") + prior)
        for factor, prior in PRIOR_TRIPS.items()
    }
    mean_log_pace = trips.agg(avg(log_pace)).first()[0]
    return AdditiveModel.fit(_with_features(trips), mean_log_pace, estimators)


def predict_durations(model: AdditiveModel, trips: DataFrame) -> DataFrame:
    """Add ``predicted_minutes`` from each trip's distance, pickup time and runner."""
    minutes = col("distance_km") * exp("score")
    return model.score(_with_features(trips)).select(
        *trips.columns, minutes.alias("predicted_minutes")
    )


def backtest_durations(deliveries: DataFrame, cutoff: date) -> DataFrame:
    """Train on successful trips before the cutoff and predict the later ones."""
    is_valid = has_valid_speed() & isnotnull("pickup_time")
    trips = filter_without_pushdown(deliveries.filter(is_delivered()), is_valid).drop(
        "cancellation"
    )
    train_df, test_df = split_at_cutoff(
        materialize(trips, "trips"), "pickup_time", cutoff
    )
    return predict_durations(fit_durations(train_df), test_df).drop("pickup_time")


def _with_features(trips: DataFrame) -> DataFrame:
    """Add the pickup hour and a log-scale distance band (two bands per doubling)."""
    band = floor(log2("distance_km") * 2)
    return trips.withColumns({"distance_band": band, "hour": hour("pickup_time")})
