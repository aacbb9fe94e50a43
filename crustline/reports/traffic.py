"""Concurrent trip reports, fleet-wide and per runner."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    isnotnull,
    posexplode,
    struct,
    when,
)

from crustline.functions.times import minutes_interval
from crustline.operators.ordered import with_running_total
from crustline.reports.trips import filter_timed_trips


def peak_concurrent_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent trips and the time it was first reached."""
    peak = F.min(struct(-col("under_way"), "time", "under_way"))
    return (
        _count_active_trips(deliveries)
        .groupBy(col("day").alias("pickup_date"))
        .agg(
            F.sum("starts").alias("trips"),
            peak["under_way"].alias("peak_trips"),
            peak["time"].alias("peak_time"),
        )
    )


def runner_trip_overlaps(deliveries: DataFrame) -> DataFrame:
    """Count each runner's trips that started during another of theirs, and peak concurrency."""
    overlapping_starts = when(col("under_way") > 1, col("starts")).otherwise(0)
    return (
        _count_active_trips(deliveries.filter(isnotnull("runner_id")), "runner_id")
        .groupBy("runner_id")
        .agg(
            F.sum("starts").alias("trips"),
            F.sum(overlapping_starts).alias("overlapping_trips"),
            F.max("under_way").alias("peak_trips"),
        )
    )


def _count_active_trips(deliveries: DataFrame, *group_cols: str) -> DataFrame:
    """Count new trips (``starts``) and active trips (``under_way``) at each trip start ``time``.

    Uses a sweep line: start and end events are counted per second and accumulated in time order.
    This avoids a self-join, and the cost of a trip is independent of its duration.
    """
    start_time = col("pickup_time")
    end_time = start_time + minutes_interval(col("duration_min"))
    start_count = count_if(col("is_end") == 0)
    end_count = count_if(col("is_end") == 1)
    event_counts = (
        filter_timed_trips(deliveries)
        .select(
            *group_cols, posexplode(array(start_time, end_time)).alias("is_end", "time")
        )
        .groupBy(*group_cols, "time")
        .agg(start_count.alias("starts"), (start_count - end_count).alias("change"))
        .withColumn("day", col("time").cast("date"))
    )
    active_counts = with_running_total(
        event_counts,
        "under_way",
        "change",
        by=group_cols,
        blocks=["day"],
        order=["time"],
    )
    return active_counts.filter(col("starts") > 0)
