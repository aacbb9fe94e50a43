"""Reports on prep time (from order to pickup) and its relationship to order size.

``waits`` come from `crustline.operators.pickup_waits` and weight each (pizza, attempt) pair
equally. Reports built on `compute_order_prep_times` weight each order equally instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    isnotnull,
    regr_intercept,
    regr_slope,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from crustline.functions.rounding import round_float, round_ratio
from crustline.functions.terms import prep_minutes
from crustline.operators.joins import hot_id_join, disable_broadcast, global_aggregate


def avg_pickup_minutes(waits: DataFrame) -> DataFrame:
    """Compute each runner's mean time to pickup per pizza, giving large orders more weight."""
    avg_minutes = round_ratio(F.sum("minutes"), F.sum("waits"))
    return waits.groupBy("runner_id").agg(avg_minutes.alias("avg_time_to_pickup"))


def order_prep_features(waits: DataFrame) -> DataFrame:
    """Compute each picked-up order's mean prep time and size, counting pizzas once per pickup."""
    return (
        waits.groupBy("order_id")
        .agg(
            try_divide(F.sum("minutes"), F.sum("waits")).alias("order_prep_time"),
            F.sum("pizzas").alias("pizza_count"),
        )
        .filter(isnotnull("pizza_count"))
        .select("order_prep_time", "pizza_count", "order_id")
    )


def prep_time_by_order_size(features: DataFrame) -> DataFrame:
    """Compute the mean order prep time for each order size."""
    return features.groupBy(col("pizza_count").alias("pizzas_in_order")).agg(
        round_float(avg("order_prep_time")).alias("minute_diff")
    )


def prep_moments(features: DataFrame) -> DataFrame:
    """Compute mean prep time, mean size and the product of their sample standard deviations.

    All three values are rounded.
    """
    return features.agg(*_rounded_moments())


def prep_size_correlation(features: DataFrame) -> DataFrame:
    """Compute Pearson's r between prep time and order size from the rounded `prep_moments`."""
    moments = global_aggregate(features, struct(*_rounded_moments()))
    centred_time = col("order_prep_time") - col("moments.avg_prep_tim")
    centred_size = col("pizza_count") - col("moments.avg_pizzas_ordered")
    denominator = (count("order_prep_time") - 1) * F.max("moments.stdev")
    return features.withColumn("moments", moments).agg(
        round_float(try_divide(F.sum(centred_time * centred_size), denominator)).alias(
            "pearson_r"
        )
    )


def avg_pickup_minutes_per_order(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute each runner's mean time from an order's earliest item to their first pickup of it."""
    order_times = items.groupBy("order_id").agg(F.min("order_time").alias("order_time"))
    pickups = deliveries.filter(isnotnull("runner_id"))
    avg_minutes = round_ratio(F.sum("minutes"), count("*"))
    return (
        hot_id_join(pickups, order_times, "order_id")
        .groupBy("order_id", "runner_id")
        .agg(F.min(prep_minutes()).alias("minutes"))
        .filter(isnotnull("minutes"))
        .groupBy("runner_id")
        .agg(count("*").alias("orders"), avg_minutes.alias("avg_time_to_pickup"))
    )


def compute_order_prep_times(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each order's ``size`` and the ``minutes`` from earliest order time to first pickup."""
    orders = items.groupBy("order_id").agg(
        F.min("order_time").alias("order_time"), count("pizza_id").alias("size")
    )
    pickups = deliveries.groupBy("order_id").agg(
        F.min("pickup_time").alias("pickup_time")
    )
    return (
        orders.join(disable_broadcast(pickups), "order_id")
        .filter(isnotnull("order_time") & isnotnull("pickup_time"))
        .select("order_id", "size", prep_minutes().alias("minutes"))
    )


def prep_size_correlation_exact(orders: DataFrame) -> DataFrame:
    """Compute the unrounded correlation and least-squares regression of prep minutes on size.

    ``orders`` is the output of `compute_order_prep_times`.
    """
    # Comparing min and max is exact, whereas floating-point error can give a constant column a
    # variance slightly above 0.
    sizes_vary = F.min("size") < F.max("size")
    minutes_vary = F.min("minutes") < F.max("minutes")
    stddev_product = stddev_pop("size") * stddev_pop("minutes")
    correlation = try_divide(covar_pop("size", "minutes"), stddev_product)
    return orders.agg(
        count("*").alias("orders"),
        when(sizes_vary & minutes_vary, correlation).alias("pearson_r"),
        when(sizes_vary, regr_slope("minutes", "size")).alias("minutes_per_pizza"),
        when(sizes_vary, regr_intercept("minutes", "size")).alias("base_minutes"),
    )


def _rounded_moments() -> list[Column]:
    stddev_product = stddev_samp("order_prep_time") * stddev_samp("pizza_count")
    return [
        round_float(avg("order_prep_time")).alias("avg_prep_tim"),
        round_ratio(F.sum("pizza_count"), count("*")).alias("avg_pizzas_ordered"),
        round_float(stddev_product).alias("stdev"),
    ]
