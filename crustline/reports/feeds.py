"""Reports on order feed data quality and the impact of the delivery update feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    isnull,
    lead,
    lit,
    sequence,
    when,
)

from crustline.functions.terms import is_delivered
from crustline.functions.times import minutes_between, month_start
from crustline.operators.cleaning import clean_deliveries
from crustline.operators.feeds import (
    MESSAGE_PARSERS,
    get_latest_updates,
    validate_messages,
)
from crustline.operators.joins import disable_broadcast


def order_feed_health(order_feed: DataFrame, late_minutes: int) -> DataFrame:
    """Count distinct, duplicate, rejected and late messages per day.

    A message is late if it passed validation and was received more than ``late_minutes`` whole
    minutes after its order time. Days without messages between the first and last date get zero
    counts.
    """
    messages = order_feed.groupBy("message_id", "received_at", *MESSAGE_PARSERS).count()
    delay = minutes_between(col("typed_order_time"), col("received_at"))
    daily_metrics = (
        validate_messages(messages)
        .withColumn("delay", when(isnull("failing_column"), delay))
        .groupBy(col("received_at").cast("date").alias("received_date"))
        .agg(
            count("*").alias("messages"),
            F.sum(col("count") - 1).alias("copies"),
            count("failing_column").alias("rejected"),
            count_if(col("delay") > late_minutes).alias("late"),
            F.max("delay").alias("longest_delay_minutes"),
        )
    )
    return _fill_missing_dates(daily_metrics).fillna(
        0, ["messages", "copies", "rejected", "late"]
    )


def delivery_corrections(deliveries: DataFrame, updates: DataFrame) -> DataFrame:
    """Compare each order's latest raw update with its recorded attempts, by month of update.

    An order is new if it had no attempts, and reassigned if any attempt has a different runner. It
    is cancelled later if an attempt had succeeded and the update cancels it, and reinstated if all
    attempts were cancelled and the update marks it delivered.
    """
    recorded_outcomes = deliveries.groupBy("order_id").agg(
        bool_or(is_delivered()).alias("was_delivered"),
        F.min("runner_id").alias("least_runner"),
        F.max("runner_id").alias("greatest_runner"),
    )
    runner_id = col("runner_id")
    was_delivered = col("was_delivered")
    is_reassigned = (runner_id != col("least_runner")) | (
        runner_id != col("greatest_runner")
    )
    updated_outcomes = clean_deliveries(updates).drop(
        "pickup_time", "distance_km", "duration_min"
    )
    return (
        get_latest_updates(updated_outcomes)
        .join(disable_broadcast(recorded_outcomes), "order_id", "left")
        .groupBy(month_start(col("updated_at")).alias("update_month"))
        .agg(
            count("*").alias("orders"),
            count_if(was_delivered.isNull()).alias("new_orders"),
            count_if(is_reassigned).alias("reassigned"),
            count_if(was_delivered & ~is_delivered()).alias("cancelled_later"),
            count_if(~was_delivered & is_delivered()).alias("reinstated"),
        )
    )


def _fill_missing_dates(daily_metrics: DataFrame) -> DataFrame:
    """Add a row of null metrics for each missing ``received_date``. Expects one row per day."""
    date = col("received_date")
    day_offset = col("silence")
    gap_days = coalesce(datediff(lead(date).over(Window.orderBy(date)), date), lit(1))
    date_spine = daily_metrics.withColumn("gap", gap_days).withColumn(
        "silence", explode(sequence(lit(0), col("gap") - 1))
    )
    metric_columns = [
        when(day_offset == 0, col(name)).alias(name)
        for name in daily_metrics.columns[1:]
    ]
    return date_spine.select(
        date_add(date, day_offset).alias("received_date"), *metric_columns
    )
