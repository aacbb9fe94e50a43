"""Range join of pizzas to their order's pickups within a time horizon after ordering."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, isnotnull, least, lit, sequence

from crustline.functions.terms import prep_minutes
from crustline.functions.times import minutes_interval, time_slot
from crustline.operators.crowding import (
    SKEW_ATTEMPTS_THRESHOLD,
    combine_with_skew_handling,
)
from crustline.operators.joins import disable_broadcast

# Duplicates of a pair are generated in chunks of this size, to spread them across tasks.
COPIES_PER_CHUNK = 100_000


def match_pickups(
    pizzas: DataFrame,
    pickups: DataFrame,
    horizon_minutes: int,
    crowded_attempts: int = SKEW_ATTEMPTS_THRESHOLD,
) -> DataFrame:
    """Join each pizza to every pickup of its order from 0 to ``horizon_minutes`` later."""
    pairs = combine_with_skew_handling(
        pizzas.filter(isnotnull("order_time")).select(
            "order_id", "pizza_id", "order_time"
        ),
        pickups.filter(isnotnull("pickup_time")).select(
            "order_id", "runner_id", "pickup_time"
        ),
        partial(_match_by_order, horizon=horizon_minutes),
        partial(_match_by_time_bucket, horizon=horizon_minutes),
        crowded_attempts,
    )
    wait_minutes = prep_minutes().alias("minute_diff")
    return pairs.select(
        "order_id", "runner_id", "pizza_id", "order_time", "pickup_time", wait_minutes
    )


def _match_by_order(pizzas: DataFrame, pickups: DataFrame, horizon: int) -> DataFrame:
    return pizzas.join(disable_broadcast(pickups), "order_id").filter(
        _is_within_horizon(horizon)
    )


def _match_by_time_bucket(
    pizzas: DataFrame, pickups: DataFrame, horizon: int
) -> DataFrame:
    """Join deduplicated rows on order id and time bucket, then restore the duplicates.

    Buckets are as wide as the horizon, and each pickup is assigned to its own bucket and the
    previous one.
    """
    to_bucket = partial(time_slot, seconds=max(horizon, 1) * 60)
    pickup_time = col("pickup_time")
    candidate_buckets = sequence(
        to_bucket(pickup_time - minutes_interval(horizon)), to_bucket(pickup_time)
    )
    bucketed_pizzas = _count_duplicates(pizzas, "pizzas").withColumn(
        "slot", to_bucket(col("order_time"))
    )
    bucketed_pickups = _count_duplicates(pickups, "pickups").withColumn(
        "slot", explode(candidate_buckets)
    )
    pairs = bucketed_pizzas.join(
        disable_broadcast(bucketed_pickups), ["order_id", "slot"]
    ).filter(_is_within_horizon(horizon))
    return _replicate_rows(pairs, col("pizzas") * col("pickups")).drop(
        "slot", "pizzas", "pickups"
    )


def _is_within_horizon(horizon: int) -> Column:
    return (col("pickup_time") - col("order_time")).between(
        minutes_interval(0), minutes_interval(horizon)
    )


def _count_duplicates(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy(rows.columns).agg(count("*").alias(name))


def _replicate_rows(rows: DataFrame, num_copies: Column) -> DataFrame:
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    remaining_copies = explode(sequence(num_copies, lit(1), lit(-COPIES_PER_CHUNK)))
    chunks = rows.withColumn("left_to_write", remaining_copies).repartition(
        num_partitions
    )
    copy_indices = sequence(lit(1), least("left_to_write", lit(COPIES_PER_CHUNK)))
    return chunks.withColumn("copy", explode(copy_indices)).select(rows.columns)
