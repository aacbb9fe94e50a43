"""Sessionize each runner's pickups into shifts, separated by an inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, lit, when

from crustline.functions.times import seconds_between, time_slot


def aggregate_pickup_buckets(deliveries: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate each runner's pickups into fixed time buckets of ``gap_seconds``.

    Pickups in the same bucket always belong to the same shift, so a bucket is a partial shift with
    the same schema. Even the busiest runner has only a few buckets per day.
    """
    bucket = time_slot(col("pickup_time"), gap_seconds).alias("slot")
    return (
        deliveries.filter(isnotnull("runner_id"))
        .groupBy("runner_id", bucket)
        .agg(
            F.min("pickup_time").alias("shift_start"),
            F.max("pickup_time").alias("last_pickup"),
            count("*").alias("pickups"),
            F.sum("distance_km").alias("total_km"),
        )
        .filter(isnotnull("shift_start"))
        .drop("slot")
    )


def compute_shift_changes(
    shifts: DataFrame, buckets: DataFrame, gap_seconds: int
) -> DataFrame:
    """Merge new pickup buckets into existing shifts, returning the shifts to upsert or delete.

    Shifts are keyed by runner and start time. An existing shift that was merged into one with an
    earlier start is returned with ``absorbed`` set.
    """
    candidate_shifts = shifts.join(
        buckets.select("runner_id"), "runner_id", "left_semi"
    )
    intervals = buckets.withColumn("is_new", lit(True)).unionByName(
        candidate_shifts.withColumn("is_new", lit(False))
    )
    runner_window = Window.partitionBy("runner_id").orderBy("shift_start", "is_new")
    prev_end = F.max("last_pickup").over(
        runner_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_shift_start = prev_end.isNull() | (
        seconds_between(prev_end, col("shift_start")) > gap_seconds
    )
    sessionized_df = intervals.withColumn(
        "opening", when(is_shift_start, col("shift_start"))
    ).withColumn("opening", F.max("opening").over(runner_window))
    merged_df = (
        sessionized_df.groupBy("runner_id", col("opening").alias("shift_start"))
        .agg(
            F.max("last_pickup").alias("last_pickup"),
            F.sum("pickups").alias("pickups"),
            F.sum("total_km").alias("total_km"),
            bool_or("is_new").alias("is_new"),
        )
        .filter("is_new")
        .select(*buckets.columns, lit(False).alias("absorbed"))
    )
    absorbed_df = sessionized_df.filter(
        ~col("is_new") & (col("shift_start") != col("opening"))
    )
    return merged_df.unionByName(
        absorbed_df.select(*buckets.columns, lit(True).alias("absorbed"))
    )
