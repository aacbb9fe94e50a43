"""Runner reports: signups, delivery volume and success rates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    when,
)

from crustline.functions.rounding import percentage
from crustline.functions.terms import is_delivered, has_valid_speed
from crustline.functions.times import month_start, week_start
from crustline.operators.cleaning import filter_without_pushdown
from crustline.operators.ordered import median_from_histogram, with_count_rank
from crustline.sources.scratch import materialize


def weekly_signups(runners: DataFrame, anchor: date | None = None) -> DataFrame:
    """Count distinct runners per signup week. Weeks start on Monday or align to ``anchor``."""
    week = week_start(col("registration_date"), anchor).cast("string").alias("week")
    return runners.groupBy(week).agg(count_distinct("runner_id").alias("signup_count"))


def assigned_per_runner(deliveries: DataFrame) -> DataFrame:
    """Count attempts with a non-null order id per runner, including cancellations."""
    return deliveries.groupBy("runner_id").agg(
        count("order_id").alias("total_orders_assigned")
    )


def delivered_per_runner(deliveries: DataFrame) -> DataFrame:
    """Count successful attempts with an order id per runner, omitting runners with no success."""
    delivered = deliveries.filter(is_delivered())
    return delivered.groupBy("runner_id").agg(
        count("order_id").alias("total_orders_delivered")
    )


def runner_success_rate(deliveries: DataFrame) -> DataFrame:
    """Compute the percentage of assigned orders delivered, per non-null runner with a success."""
    delivered_count = count_if(is_delivered() & isnotnull("order_id"))
    return (
        deliveries.filter(isnotnull("runner_id"))
        .groupBy("runner_id")
        .agg(
            percentage(delivered_count, count("order_id")).alias(
                "successful_delivery_perc"
            ),
            bool_or(is_delivered()).alias("has_delivered"),
        )
        .filter("has_delivered")
        .drop("has_delivered")
    )


def runner_totals(deliveries: DataFrame) -> DataFrame:
    """Count assigned and delivered attempts per runner, ignoring null ids. Supports streaming."""
    return (
        deliveries.filter(isnotnull("runner_id") & isnotnull("order_id"))
        .groupBy("runner_id")
        .agg(
            count("*").alias("total_orders_assigned"),
            count_if(is_delivered()).alias("total_orders_delivered"),
        )
    )


def with_success_rate(totals: DataFrame) -> DataFrame:
    """Add the percentage of delivered orders to the output of `runner_totals`."""
    rate = percentage(col("total_orders_delivered"), col("total_orders_assigned"))
    return totals.withColumn("successful_delivery_perc", rate)


def runner_success_rate_all(deliveries: DataFrame, runners: DataFrame) -> DataFrame:
    """Compute the success rate of every runner in either table.

    The rate is 0 for runners with only cancellations, and null for those with no assigned orders.
    """
    has_order = isnotnull("order_id")
    return (
        deliveries.unionByName(runners, allowMissingColumns=True)
        .filter(isnotnull("runner_id"))
        .groupBy("runner_id")
        .agg(
            F.min("registration_date").alias("registration_date"),
            count_if(has_order).alias("total_orders_assigned"),
            count_if(has_order & is_delivered()).alias("total_orders_delivered"),
        )
        .transform(with_success_rate)
    )


def runner_cohort_activity(runners: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count monthly active runners and deliveries per cohort, defined by first signup week."""
    runner_cohorts = (
        runners.filter(isnotnull("runner_id") & isnotnull("registration_date"))
        .groupBy("runner_id")
        .agg(week_start(F.min("registration_date")).cast("string").alias("cohort_week"))
    )
    cohort_sizes = runner_cohorts.groupBy("cohort_week").agg(
        count("*").alias("cohort_size")
    )
    activity = (
        _filter_dated_deliveries(deliveries)
        .groupBy("runner_id", "pickup_month")
        .count()
        .join(runner_cohorts, "runner_id")
        .groupBy("cohort_week", "pickup_month")
        .agg(count("*").alias("active_runners"), F.sum("count").alias("deliveries"))
    )
    return activity.join(cohort_sizes, "cohort_week").select(
        "cohort_week", "pickup_month", "cohort_size", "active_runners", "deliveries"
    )


def monthly_runner_scorecard(deliveries: DataFrame) -> DataFrame:
    """Compute each runner's monthly deliveries, distance, speed, median duration and rank."""
    keys = ["runner_id", "pickup_month"]
    duration_histogram = (
        _filter_dated_deliveries(deliveries)
        .groupBy(*keys, "duration_min")
        .agg(
            count("*").alias("trips"),
            F.sum("distance_km").alias("km"),
            F.sum(when(has_valid_speed(), col("distance_km"))).alias("measured_km"),
            F.sum(when(has_valid_speed(), col("duration_min"))).alias(
                "measured_minutes"
            ),
        )
    )
    scorecard = median_from_histogram(
        duration_histogram,
        keys,
        "duration_min",
        "trips",
        F.sum("trips").alias("deliveries"),
        F.sum("km").alias("total_km"),
        (F.sum("measured_km") * 60.0 / F.sum("measured_minutes")).alias("avg_speed"),
    ).select(
        *keys,
        "deliveries",
        "total_km",
        "avg_speed",
        col("median").alias("median_duration")
    )
    scorecard = materialize(scorecard, "scorecard")
    return with_count_rank(scorecard, "month_rank", "deliveries", by="pickup_month")


def _filter_dated_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep successful attempts with a runner id and pickup time, and add ``pickup_month``."""
    delivered = deliveries.filter(is_delivered() & isnotnull("runner_id"))
    dated = filter_without_pushdown(delivered, isnotnull("pickup_time"))
    return dated.withColumn("pickup_month", month_start(col("pickup_time")))
