"""Trip aggregates that join runners' deliveries to customers on the order id."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, count, isnotnull, lit, when

from crustline.functions.terms import is_delivered, prep_minutes, speed_kmh
from crustline.operators.crowding import (
    SKEW_ATTEMPTS_THRESHOLD,
    combine_with_skew_handling,
)
from crustline.operators.joins import hot_id_join, disable_broadcast
from crustline.operators.pickup_waits import waits_by_rank
from crustline.operators.profiling import union_all
from crustline.sources.scratch import materialize


class TripAggregates(NamedTuple):
    """Substitutes for `aggregate_pickup_waits`, `customer_distances`, `compute_customer_speeds`."""

    waits: DataFrame
    distances: DataFrame
    speeds: DataFrame


def customer_distances(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return partial aggregates over each customer's (pizza, delivery attempt) pairs.

    ``km`` is the total distance and ``trips`` is the number of non-null distances.
    """
    distances = deliveries.groupBy("order_id").agg(*_distance_aggregates())
    return hot_id_join(items, distances, "order_id").select(
        "customer_id", "km", "trips"
    )


def compute_customer_speeds(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the mean ``speed`` per delivered order, runner and customer."""
    return combine_with_skew_handling(
        items, deliveries, _aggregate_speeds_after_join, _aggregate_speeds_before_join
    )


def compute_trip_aggregates(
    items: DataFrame,
    deliveries: DataFrame,
    skew_threshold: int = SKEW_ATTEMPTS_THRESHOLD,
) -> TripAggregates:
    """Compute waits, distances and speeds with one shared join, for jobs that need all three."""
    aggregates = combine_with_skew_handling(
        items,
        deliveries,
        _aggregate_with_single_join,
        _aggregate_separately,
        skew_threshold,
    )
    aggregates = materialize(aggregates, "trip-sums")
    return TripAggregates(
        *(aggregates.filter(f"in_{field}") for field in TripAggregates._fields)
    )


def _aggregate_speeds_after_join(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Join, then average. Each side is shuffled once; the mean reuses the join's partitioning."""
    joined = items.join(
        disable_broadcast(deliveries.filter(is_delivered())), "order_id"
    )
    return joined.groupBy("order_id", "customer_id", "runner_id").agg(_mean_speed())


def _aggregate_speeds_before_join(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Average, then join. The mean is the same because all items of an order share its trips."""
    speeds = (
        deliveries.filter(is_delivered())
        .groupBy("order_id", "runner_id")
        .agg(_mean_speed())
    )
    order_customers = items.select("order_id", "customer_id").distinct()
    return order_customers.join(disable_broadcast(speeds), "order_id")


def _aggregate_with_single_join(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    picked_up_pizzas = when(isnotnull("pickup_time"), isnotnull("pizza_id").cast("int"))
    return (
        items.join(disable_broadcast(deliveries), "order_id")
        .groupBy("order_id", "runner_id", "customer_id")
        .agg(
            F.sum(picked_up_pizzas).alias("pizzas"),
            count(prep_minutes()).alias("waits"),
            F.sum(prep_minutes().cast("double")).alias("minutes"),
            *_distance_aggregates(),
            _mean_speed(),
            bool_or(is_delivered()).alias("in_speeds"),
        )
        .withColumns({"in_waits": lit(True), "in_distances": lit(True)})
    )


def _aggregate_separately(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    aggregators = (waits_by_rank, customer_distances, _aggregate_speeds_before_join)
    aggregates = [
        aggregator(items, deliveries).withColumn(f"in_{field}", lit(True))
        for field, aggregator in zip(TripAggregates._fields, aggregators)
    ]
    return union_all(aggregates, fill_missing=True).drop("pickup_time")


def _distance_aggregates() -> list[Column]:
    return [
        F.sum("distance_km").cast("double").alias("km"),
        count("distance_km").alias("trips"),
    ]


def _mean_speed() -> Column:
    return avg(when(is_delivered(), speed_kmh())).alias("speed")
