"""Trip reports: distance, duration and speed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    hour,
    isnotnull,
    percentile_approx,
    regr_slope,
    unix_date,
    when,
)

from crustline.functions.rounding import ratio_in_hundredths, round_float, round_ratio
from crustline.functions.terms import (
    is_delivered,
    has_valid_speed,
    speed_fraction,
    speed_kmh,
)
from crustline.operators.cleaning import filter_without_pushdown
from crustline.operators.joins import hot_id_join, skew_join
from crustline.operators.ordered import median_from_histogram
from crustline.sources.scratch import materialize

DURATION_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def filter_timed_trips(deliveries: DataFrame) -> DataFrame:
    """Keep successful attempts with a pickup time and a positive duration."""
    has_valid_timing = isnotnull("pickup_time") & (col("duration_min") > 0)
    return filter_without_pushdown(deliveries.filter(is_delivered()), has_valid_timing)


def avg_distance_per_customer(distances: DataFrame) -> DataFrame:
    """Average the whole kilometres in `customer_distances` per customer, weighted by order size."""
    avg_distance = round_ratio(F.sum("km"), F.sum("trips"))
    return distances.groupBy("customer_id").agg(avg_distance.alias("avg_distance"))


def avg_distance_per_trip(items: DataFrame, exact_deliveries: DataFrame) -> DataFrame:
    """Average the unrounded kilometres of each customer's trips, regardless of order size."""
    order_customers = items.filter(isnotnull("customer_id")).select(
        "order_id", "customer_id"
    )
    distances = (
        exact_deliveries.groupBy("order_id")
        .agg(F.sum("exact_km").alias("km"), count("exact_km").alias("trips"))
        .filter("trips > 0")
    )
    avg_distance = round_ratio(F.sum("km"), F.sum("trips"))
    return (
        hot_id_join(order_customers, distances, "order_id")
        .distinct()
        .groupBy("customer_id")
        .agg(F.sum("trips").alias("trips"), avg_distance.alias("avg_distance"))
    )


def duration_range(deliveries: DataFrame) -> DataFrame:
    """Return the difference between the maximum and minimum duration."""
    max_duration = F.max("duration_min").cast("bigint")
    return deliveries.agg((max_duration - F.min("duration_min")).alias("diff"))


def approx_duration_percentiles(
    deliveries: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate duration percentiles per pickup hour, to within ``rank_error`` of the true rank."""
    probabilities = list(DURATION_QUANTILES.values())
    estimates = percentile_approx("duration_min", probabilities, round(1 / rank_error))
    quantiles = [
        estimates[index].alias(name) for index, name in enumerate(DURATION_QUANTILES)
    ]
    return (
        filter_timed_trips(deliveries)
        .groupBy(hour("pickup_time").alias("hour_of_day"))
        .agg(count("*").alias("deliveries"), *quantiles)
    )


def delivery_speed(deliveries: DataFrame) -> DataFrame:
    """Compute the speed in km/h of each successful attempt from whole kilometres and minutes."""
    speed = round_ratio(*speed_fraction()).alias("speed")
    return deliveries.filter(is_delivered()).select("runner_id", "order_id", speed)


def delivery_speed_exact_distance(exact_deliveries: DataFrame) -> DataFrame:
    """Compute speeds like `delivery_speed`, but from the unrounded distance."""
    return exact_deliveries.filter(is_delivered()).select(
        "runner_id",
        "order_id",
        col("exact_km").cast("double"),
        round_ratio(col("exact_km") * 60, col("duration_min")).alias("speed"),
    )


def delivery_speed_by_customer(speeds: DataFrame) -> DataFrame:
    """Round the output of `compute_customer_speeds` to two decimal places and sort by runner.

    The secondary sort keys spread a skewed runner id across partitions.
    """
    keys = ["runner_id", "order_id", "customer_id"]
    return speeds.select(*keys, round_float(col("speed")).alias("speed")).orderBy(keys)


def runner_speed_trend(deliveries: DataFrame) -> DataFrame:
    """Compute each runner's average speed and its least-squares slope per day."""
    delivered = deliveries.filter(is_delivered() & isnotnull("runner_id"))
    trips = filter_without_pushdown(
        delivered, has_valid_speed() & isnotnull("pickup_time")
    ).select(
        "runner_id",
        speed_kmh().alias("speed"),
        unix_date(col("pickup_time").cast("date")).alias("day"),
    )
    slope = when(F.min("day") < F.max("day"), regr_slope("speed", "day"))
    return trips.groupBy("runner_id").agg(
        count("*").alias("deliveries"),
        avg("speed").alias("avg_speed"),
        slope.alias("speed_change_per_day"),
    )


def speed_outliers(deliveries: DataFrame, factor: float = 3) -> DataFrame:
    """Find deliveries more than ``factor`` times faster or slower than their runner's median.

    Speeds are compared as integer hundredths, so a trip exactly at the threshold is never flagged.
    """
    delivered = deliveries.filter(is_delivered() & isnotnull("runner_id"))
    trips = filter_without_pushdown(delivered, has_valid_speed()).select(
        "runner_id",
        "order_id",
        ratio_in_hundredths(*speed_fraction()).alias("hundredths"),
    )
    trips = materialize(trips, "speeds")
    histogram = trips.groupBy("runner_id", "hundredths").count()
    medians = median_from_histogram(histogram, ["runner_id"], "hundredths", "count")
    speed = col("hundredths")
    median = col("median")
    direction = when(speed > median * factor, "fast").when(
        speed * factor < median, "slow"
    )
    return (
        skew_join(trips, medians, "runner_id")
        .select(
            "runner_id",
            "order_id",
            (speed / 100).alias("speed"),
            (median / 100).alias("median_speed"),
            direction.alias("direction"),
        )
        .filter(isnotnull("direction"))
    )
