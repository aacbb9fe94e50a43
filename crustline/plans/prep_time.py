"""Preparation time (order to pickup) reports, run from the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from crustline.models import robust_line
from crustline.operators.pickup_waits import aggregate_pickup_waits
from crustline.plans.inputs import Inputs
from crustline.reports import prep_time
from crustline.sources.scratch import materialize_as_view

PREP_FEATURES_VIEW = "order_prep_features"


def avg_pickup_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each runner's minutes from order to pickup, weighted by pizza count."""
    return prep_time.avg_pickup_minutes(
        aggregate_pickup_waits(*_load_orders_and_deliveries(spark, data_dir))
    )


def avg_pickup_minutes_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each runner's minutes from order to pickup, weighting all orders equally."""
    return prep_time.avg_pickup_minutes_per_order(
        *_load_orders_and_deliveries(spark, data_dir)
    )


def order_prep_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preparation time and pizza count of each picked-up order."""
    return prep_time.order_prep_features(
        aggregate_pickup_waits(*_load_orders_and_deliveries(spark, data_dir))
    )


def prep_time_by_order_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean preparation time for each order size."""
    return prep_time.prep_time_by_order_size(order_prep_features(spark, data_dir))


def prep_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means of preparation time and order size, and the product of their deviations."""
    return prep_time.prep_moments(order_prep_features(spark, data_dir))


def prep_size_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate preparation time with order size, using moments rounded to two decimal places.

    Also registers the per-order rows as the view ``order_prep_features`` for later SQL queries.
    """
    features = materialize_as_view(
        order_prep_features(spark, data_dir), PREP_FEATURES_VIEW
    )
    return prep_time.prep_size_correlation(features)


def prep_size_correlation_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded correlation and linear regression of preparation time on order size."""
    orders = prep_time.compute_order_prep_times(
        *_load_orders_and_deliveries(spark, data_dir)
    )
    return prep_time.prep_size_correlation_exact(orders)


def robust_prep_time_fit(
    spark: SparkSession, data_dir: str, threshold: float = 3.0
) -> DataFrame:
    """Regress preparation time on order size, robust to outliers (stuck orders, clock errors)."""
    orders = prep_time.compute_order_prep_times(
        *_load_orders_and_deliveries(spark, data_dir)
    )
    return robust_line.robust_prep_time_fit(orders, threshold)


def _load_orders_and_deliveries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs.raw("customer_orders"), inputs.deliveries()
