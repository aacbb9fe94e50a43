"""Track delivery state history as a type 2 slowly changing dimension (SCD2).

A state is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); a null bound is open.
The recorded attempts are an order's *initial* states, and its first version closes all of them.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from crustline.operators.joins import disable_broadcast, skew_join
from crustline.operators.ordered import with_next_timestamp
from crustline.sources.scratch import materialize

STATE_KEY = ("order_id", "valid_from", "original_id")
TRACKED_COLUMNS = (
    "runner_id",
    "pickup_time",
    "distance_km",
    "duration_min",
    "cancellation",
)


def build_initial_states(deliveries: DataFrame) -> DataFrame:
    """Convert cleaned attempts to unbounded states. ``original_id`` distinguishes duplicates."""
    null_timestamp = lit(None).cast("timestamp_ntz")
    return deliveries.withColumns(
        {
            "update_id": lit(None).cast("bigint"),
            "valid_from": null_timestamp,
            "valid_to": null_timestamp,
            "original_id": monotonically_increasing_id(),
        }
    )


def compute_history_changes(stored_df: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the states that the cleaned updates insert, replace or close.

    ``stored_df`` must contain all stored states of the updated orders. Updates with the same order
    and timestamp are deduplicated, keeping the highest update id.
    """
    incoming_df = updates.filter(isnotnull("order_id")).withColumnRenamed(
        "updated_at", "valid_from"
    )
    candidates = incoming_df.withColumn("is_stored", lit(False)).unionByName(
        stored_df.filter(isnotnull("valid_from")).withColumn("is_stored", lit(True)),
        allowMissingColumns=True,
    )
    latest = F.max(
        struct("update_id", "is_stored", "valid_to", *TRACKED_COLUMNS)
    ).alias("winner")
    versions = candidates.groupBy("order_id", "valid_from").agg(latest)
    versions = versions.select("order_id", "valid_from", "winner.*")
    versions = materialize(
        with_next_timestamp(versions, "end", "valid_from", "order_id"), "versions"
    )

    first_versions = versions.groupBy("order_id").agg(F.min("valid_from").alias("end"))
    initial_states = stored_df.filter(isnull("valid_from")).withColumn(
        "is_stored", lit(True)
    )
    closed_states = skew_join(
        initial_states, disable_broadcast(first_versions), "order_id"
    )
    states = closed_states.unionByName(versions, allowMissingColumns=True)
    is_unchanged = col("is_stored") & col("valid_to").eqNullSafe(col("end"))
    return (
        states.filter(~is_unchanged)
        .withColumn("valid_to", col("end"))
        .select(stored_df.columns)
    )


def get_states_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the states valid at a wall-clock time, each with the id of its source update."""
    as_of_ts = lit(as_of.isoformat()).cast("timestamp_ntz")
    has_started = isnull("valid_from") | (col("valid_from") <= as_of_ts)
    has_not_ended = isnull("valid_to") | (col("valid_to") > as_of_ts)
    return history.filter(has_started & has_not_ended).select(
        "order_id", *TRACKED_COLUMNS, "update_id"
    )
