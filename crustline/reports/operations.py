"""The order fact table (one row per order) and the operations reports built on it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hour,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from crustline.functions.rounding import percentage
from crustline.functions.terms import is_changed, is_delivered, prep_minutes
from crustline.operators.joins import disable_broadcast
from crustline.operators.ordered import median_from_histogram, with_rolling_sum

# An order's best attempt is chosen by preferring delivered attempts, then by these columns descending.
ATTEMPT_SORT_COLUMNS = ("pickup_time", "runner_id", "distance_km", "duration_min")


def aggregate_placed_orders(items: DataFrame) -> DataFrame:
    """Aggregate items to one row per order, taking the minimum where their values conflict."""
    return (
        items.filter(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("order_time").alias("order_time"),
            F.min("order_time").cast("date").alias("order_date"),
            count("pizza_id").alias("pizza_count"),
            count_if(is_changed()).alias("changed_count"),
        )
    )


def order_facts(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Enrich `aggregate_placed_orders` with each order's attempt count and best attempt."""
    best_attempt = F.max(
        struct(is_delivered().alias("delivered"), *ATTEMPT_SORT_COLUMNS)
    )
    # Same values as in best_attempt, computed separately so reports using only these avoid a sort.
    any_delivered = bool_or(is_delivered())
    delivered_pickup_time = F.max(when(is_delivered(), col("pickup_time")))
    outcomes = deliveries.groupBy("order_id").agg(
        count("*").alias("attempts"),
        any_delivered.alias("delivered"),
        when(any_delivered, delivered_pickup_time)
        .otherwise(F.max("pickup_time"))
        .alias("pickup_time"),
        best_attempt.alias("best"),
    )
    orders = aggregate_placed_orders(items)
    facts = orders.join(disable_broadcast(outcomes), "order_id", "left").select(
        *orders.columns,
        zeroifnull("attempts").alias("attempts"),
        coalesce("delivered", lit(False)).alias("delivered"),
        "best.runner_id",
        "pickup_time",
        "best.distance_km",
        "best.duration_min",
    )
    return facts.withColumn("prep_minutes", prep_minutes())


def daily_operations_summary(facts: DataFrame) -> DataFrame:
    """Summarise daily demand, outcomes and mean prep time, with a rolling seven-day order count."""
    daily_metrics = (
        facts.filter(isnotnull("order_date"))
        .groupBy("order_date")
        .agg(
            count("*").alias("orders"),
            F.sum("pizza_count").alias("pizzas"),
            count_distinct("customer_id").alias("customers"),
            count_if("delivered").alias("delivered_orders"),
            count_if(~col("delivered") & (col("attempts") > 0)).alias(
                "cancelled_orders"
            ),
            count_if(col("attempts") == 0).alias("unassigned_orders"),
            avg("prep_minutes").alias("avg_prep_minutes"),
        )
    )
    return with_rolling_sum(
        daily_metrics, "orders_last_7_days", "orders", "order_date", span=7
    )


def door_time_by_hour(facts: DataFrame, promised_minutes: int) -> DataFrame:
    """Compute the median order-to-delivery minutes and the on-time percentage per order hour.

    Only delivered orders with a non-negative prep time and a positive trip duration are included.
    """
    is_valid_delivery = (
        col("delivered") & (col("prep_minutes") >= 0) & (col("duration_min") > 0)
    )
    total_minutes = (col("prep_minutes") + col("duration_min")).alias("minutes")
    order_hour = hour("order_time").alias("hour_of_day")
    on_time_count = F.sum(
        when(col("minutes") <= promised_minutes, col("count")).otherwise(0)
    )
    return median_from_histogram(
        facts.filter(is_valid_delivery).groupBy(order_hour, total_minutes).count(),
        ["hour_of_day"],
        "minutes",
        "count",
        F.sum("count").alias("orders"),
        percentage(on_time_count, F.sum("count")).alias("on_time_perc"),
    ).withColumnRenamed("median", "median_minutes")
