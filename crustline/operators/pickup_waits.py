"""Sum pickup wait times in minutes over every pizza and attempt pair of an order.

Each wait is truncated to whole minutes, so the sum cannot be derived from per-side totals alone. A
typical order has few attempts and uses a plain join. For a skewed order with many attempts the
join would be quadratic, so the same sum is computed from ranks instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    extract,
    floor,
    hour,
    isnotnull,
    lit,
    minute,
    unix_date,
    when,
)

from crustline.functions.terms import prep_minutes
from crustline.operators.crowding import (
    SKEW_ATTEMPTS_THRESHOLD,
    combine_with_skew_handling,
)
from crustline.operators.joins import disable_broadcast, skew_join
from crustline.operators.ordered import with_running_total
from crustline.sources.scratch import materialize

ATTEMPT_KEY = ("order_id", "runner_id", "pickup_time")


def aggregate_pickup_waits(
    items: DataFrame,
    deliveries: DataFrame,
    attempts_threshold: int = SKEW_ATTEMPTS_THRESHOLD,
) -> DataFrame:
    """Return partial sums over pizza and attempt pairs, for the caller to aggregate.

    Each row has ``order_id``, ``runner_id``, ``pickup_time``, ``pizzas`` (pairs with a pizza id;
    null without a pickup), ``waits`` (pairs with both timestamps) and ``minutes`` (the sum of those
    waits). ``attempts_threshold`` only selects the strategy; the sums are exact either way.
    """
    return combine_with_skew_handling(
        items, deliveries, waits_by_join, waits_by_rank, attempts_threshold
    )


def waits_by_join(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute `aggregate_pickup_waits` with a plain join, returning one row per pair."""
    flagged_df = items.withColumn("has_product", isnotnull("pizza_id"))
    has_pickup = isnotnull("pickup_time")
    return flagged_df.join(disable_broadcast(deliveries), "order_id").select(
        *ATTEMPT_KEY,
        when(has_pickup, col("has_product").cast("bigint")).alias("pizzas"),
        when(has_pickup & isnotnull("order_time"), 1.0).alias("waits"),
        prep_minutes().cast("double").alias("minutes"),
    )


def waits_by_rank(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute `aggregate_pickup_waits` per distinct attempt, without generating any pairs."""
    item_counts = items.groupBy("order_id", "order_time").agg(
        count("*").cast("double").alias("item_rows"), count("pizza_id").alias("pizzas")
    )
    pickups = deliveries.groupBy(*ATTEMPT_KEY).agg(count("*").alias("attempts"))
    pickups = materialize(_with_time_parts(pickups, "pickup_time"), "crowded-pickups")
    item_counts = materialize(
        _with_time_parts(item_counts, "order_time"), "crowded-items"
    )
    order_totals = item_counts.groupBy("order_id").agg(
        F.sum("pizzas").alias("pizzas"),
        F.sum(when(isnotnull("minute"), col("item_rows"))).alias("timed_rows"),
        F.sum(col("minute") * col("item_rows")).alias("minute_sum"),
    )
    corrected_df = pickups.join(
        _compute_wait_corrections(item_counts, pickups),
        ["order_id", "minute", "tick"],
        "left",
    )
    wait_minutes = (
        col("timed_rows") * col("minute") - col("minute_sum") + col("correction")
    )
    return skew_join(corrected_df, order_totals, "order_id").select(
        *ATTEMPT_KEY,
        when(isnotnull("minute"), col("attempts") * col("pizzas")).alias("pizzas"),
        when(isnotnull("minute"), col("attempts") * col("timed_rows")).alias("waits"),
        (col("attempts") * wait_minutes).alias("minutes"),
    )


def _compute_wait_corrections(item_counts: DataFrame, pickups: DataFrame) -> DataFrame:
    """Compute each pickup's correction from clock-minute differences to truncated waits.

    A wait is one minute less if the pizza was ordered before the pickup but later within its
    minute, and one more if it was ordered after the pickup but earlier within its minute. Summed
    over the order's pizzas, this equals the pickup's rank among them by (tick, minute) minus its
    rank by (minute, tick).
    """
    group_keys = ["order_id", "day", "minute", "tick"]
    timeline = (
        item_counts.select(*group_keys, "item_rows")
        .unionByName(pickups.select(*group_keys, lit(0.0).alias("item_rows")))
        .filter(isnotnull("minute"))
        .groupBy(group_keys)
        .agg(F.sum("item_rows").alias("item_rows"))
    )
    ranked_df = with_running_total(
        timeline,
        "by_time",
        "item_rows",
        by=["order_id"],
        blocks=["day"],
        order=["minute", "tick"],
    )
    ranked_df = with_running_total(
        ranked_df,
        "by_tick",
        "item_rows",
        by=["order_id"],
        blocks=["tick", "day"],
        order=["minute"],
    )
    correction = col("by_tick") - col("by_time")
    return ranked_df.select(
        "order_id", "minute", "tick", correction.alias("correction")
    )


def _with_time_parts(df: DataFrame, column: str) -> DataFrame:
    """Split a timestamp into epoch ``day``, epoch ``minute`` and a ``tick`` within the minute.

    Ticks are even for whole seconds and odd for fractional ones. That is enough precision for
    comparing with pickup times, which are recorded in whole seconds.
    """
    day = unix_date(col(column).cast("date")).cast("bigint")
    second = extract(lit("SECOND"), column)
    return df.withColumns(
        {
            "day": day,
            "minute": (day * 24 + hour(column)) * 60 + minute(column),
            "tick": (floor(second) + ceil(second)).cast("int"),
        }
    )
