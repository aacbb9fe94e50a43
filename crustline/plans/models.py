"""Jobs that fit a model to the raw tables and apply it.

Jobs with a ``cutoff`` train only on data from before that date.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crustline.models import recommendations, segments, speed_effects
from crustline.models.cancellation_risk import backtest_risk
from crustline.models.demand import backtest_demand
from crustline.models.duration import backtest_durations
from crustline.models.holdout import DEFAULT_CUTOFF, split_at_cutoff
from crustline.models.kitchen import backtest_prep_times
from crustline.plans.inputs import Inputs
from crustline.reports.operations import aggregate_placed_orders


def prep_time_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict preparation time for holdout orders from features available at order time."""
    return backtest_prep_times(Inputs(spark, data_dir).order_facts(), cutoff)


def delivery_duration_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the duration of holdout deliveries from distance, runner and pickup time."""
    return backtest_durations(Inputs(spark, data_dir).deliveries(), cutoff)


def cancellation_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Score the cancellation risk of holdout delivery attempts."""
    inputs = Inputs(spark, data_dir)
    return backtest_risk(
        aggregate_placed_orders(inputs.lossless_items()), inputs.deliveries(), cutoff
    )


def daily_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF, days: int = 28
) -> DataFrame:
    """Forecast daily demand per product over a horizon of ``days``, alongside the actuals."""
    return backtest_demand(Inputs(spark, data_dir).raw("customer_orders"), cutoff, days)


def pizza_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    suggestions: int = 3,
) -> DataFrame:
    """Recommend pizzas that each customer has not yet ordered, based on purchase history."""
    inputs = Inputs(spark, data_dir)
    train_orders, _ = split_at_cutoff(
        inputs.raw("customer_orders"), "order_time", cutoff
    )
    purchases = recommendations.build_customer_purchases(
        train_orders, inputs.raw("pizza_names")
    )
    return recommendations.recommend(purchases, suggestions)


def customer_segments(spark: SparkSession, data_dir: str, count: int = 6) -> DataFrame:
    """Cluster customers into ``count`` segments by order size, topping changes and time of day."""
    return segments.segment_customers(Inputs(spark, data_dir).lossless_items(), count)


def runner_customer_speed_effects(
    spark: SparkSession, data_dir: str, sweeps: int = 10
) -> DataFrame:
    """Decompose delivery speed into runner and customer effects."""
    inputs = Inputs(spark, data_dir)
    return speed_effects.runner_customer_speed_effects(
        inputs.raw("customer_orders"), inputs.deliveries(), sweeps
    )
