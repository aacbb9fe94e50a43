"""Decompose trip speed into additive runner and customer effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from crustline.functions.terms import is_delivered, has_valid_speed, speed_kmh
from crustline.operators.joins import broadcast_if_small, hot_id_join, skew_join
from crustline.sources.scratch import materialize

# Materialize the effects at this interval to truncate lineage and keep failure recovery cheap.
SWEEPS_PER_PLAN = 3


def runner_customer_speed_effects(
    items: DataFrame, deliveries: DataFrame, sweeps: int = 10, prior_trips: float = 5
) -> DataFrame:
    """Estimate each runner's speed adjusted for customer effects, and vice versa.

    Uses backfitting: each sweep sets every runner's effect to the mean residual after customer
    effects, then does the same for customers. ``prior_trips`` pseudo-trips at the global mean speed
    are added to every mean, which shrinks estimates based on few trips.
    """
    if sweeps < 1:
        raise ValueError("at least one sweep is needed")
    pairs = materialize(
        _aggregate_runner_customer_trips(items, deliveries), "runner-customer-links"
    )
    stats = pairs.agg(
        zeroifnull(F.sum("speed_sum") / F.sum("trips")).alias("mean_speed"),
        *[count_distinct(key).alias(key) for key in ("runner_id", "customer_id")],
    ).first()
    mean_speed = stats.mean_speed
    residual = col("speed_sum") - col("trips") * (mean_speed + col("effect"))
    agg_exprs = [
        F.sum("trips").alias("deliveries"),
        (F.sum(residual) / (F.sum("trips") + prior_trips)).alias("effect"),
    ]

    def refit(group_key: str, join_key: str, other_effects: DataFrame) -> DataFrame:
        effects = broadcast_if_small(other_effects.drop("deliveries"), stats[join_key])
        return skew_join(pairs, effects, join_key).groupBy(group_key).agg(*agg_exprs)

    runner_effects = (
        pairs.withColumn("effect", lit(0.0)).groupBy("runner_id").agg(*agg_exprs)
    )
    for sweep in range(1, sweeps):
        runner_effects = refit(
            "runner_id",
            "customer_id",
            refit("customer_id", "runner_id", runner_effects),
        )
        if sweep % SWEEPS_PER_PLAN == 0:
            runner_effects = materialize(runner_effects, "runner-effects")
    customer_effects = refit("customer_id", "runner_id", runner_effects)

    def format_output(role: str, effects: DataFrame) -> DataFrame:
        return effects.select(
            lit(role).alias("role"),
            col(f"{role}_id").alias("entity_id"),
            "deliveries",
            (mean_speed + col("effect")).alias("adjusted_speed"),
        )

    return format_output("runner", runner_effects).unionByName(
        format_output("customer", customer_effects)
    )


def _aggregate_runner_customer_trips(
    items: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return the trip count and speed sum per runner and customer, for trips with a valid speed."""
    order_customers = (
        items.filter(isnotnull("customer_id"))
        .groupBy("order_id")
        .agg(F.min("customer_id").alias("customer_id"))
    )
    delivered = deliveries.filter(is_delivered() & isnotnull("runner_id"))
    trips = delivered.withColumn("speed", when(has_valid_speed(), speed_kmh()))
    return (
        hot_id_join(trips, order_customers, "order_id")
        .groupBy("runner_id", "customer_id")
        .agg(count("speed").alias("trips"), F.sum("speed").alias("speed_sum"))
        .filter(col("trips") > 0)
        # Co-locate each customer's rows so every sweep can partially aggregate before the shuffle.
        .hint("rebalance", "customer_id")
        .sortWithinPartitions("customer_id")
    )
