"""Streaming jobs over delivery attempts and their corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crustline.operators.cleaning import clean_deliveries
from crustline.operators.feeds import get_latest_updates, filter_newer_updates
from crustline.operators.shifts import aggregate_pickup_buckets, compute_shift_changes
from crustline.reports.runners import runner_totals, with_success_rate
from crustline.sources.database import Database
from crustline.sources.incremental import KeyedTable
from crustline.sources.raw import stream_table
from crustline.streaming.runtime import (
    AVAILABLE_NOW,
    TriggerConfig,
    upsert_streaming_aggregate,
    run_stream,
    get_time_bounds,
)


def stream_latest_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest cleaned delivery record for each order from a stream of updates.

    The output table serves as the state: each batch is compared only with its own orders' rows.
    """
    database = Database(spark, output_dir)
    updates_df = stream_table(
        spark, data_dir, "runner_order_updates", pace.files_per_batch
    )
    schema = clean_deliveries(get_latest_updates(updates_df)).schema
    table = KeyedTable(spark, database.path("latest_deliveries"), schema, ["order_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = table.look_up(batch_df, "order_id", before=batch_id)
        table.upsert(
            batch_id,
            clean_deliveries(
                filter_newer_updates(get_latest_updates(batch_df), existing_df)
            ),
        )

    run_stream(updates_df, database, "latest_deliveries", process_batch, pace)
    return table.read()


def stream_runner_success(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each runner's assigned count, delivered count and success rate."""
    attempts_df = stream_table(spark, data_dir, "runner_orders", pace.files_per_batch)
    rates_df = with_success_rate(runner_totals(clean_deliveries(attempts_df)))
    return upsert_streaming_aggregate(
        rates_df, Database(spark, output_dir), "runner_success", ["runner_id"], pace
    )


def stream_runner_shifts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    gap_minutes: int = 120,
) -> DataFrame:
    """Sessionize each runner's pickups into shifts, split at gaps longer than ``gap_minutes``.

    Without a watermark, Spark's session windows would re-emit every shift in every batch. Instead,
    the output table serves as the state, and each batch writes only the shifts it changes.
    """
    database = Database(spark, output_dir)
    gap_seconds = gap_minutes * 60
    attempts_df = stream_table(spark, data_dir, "runner_orders", pace.files_per_batch)
    deliveries_df = clean_deliveries(attempts_df)
    schema = aggregate_pickup_buckets(deliveries_df, gap_seconds).schema
    table = KeyedTable(
        spark, database.path("runner_shifts"), schema, ["runner_id", "shift_start"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = table.read(before=batch_id)
        if batch_id > 0:
            start, end = get_time_bounds(batch_df, col("pickup_time"), gap_minutes)
            # Safe to push down: shifts only grow, so if one version matches, all later ones do.
            overlaps_batch = (col("last_pickup") >= start) & (col("shift_start") <= end)
            existing_df = table.read(before=batch_id, where=overlaps_batch)
        changes_df = compute_shift_changes(
            existing_df, aggregate_pickup_buckets(batch_df, gap_seconds), gap_seconds
        )
        table.upsert(batch_id, changes_df, deleted=col("absorbed"))

    pickups_df = deliveries_df.select("runner_id", "pickup_time", "distance_km")
    run_stream(pickups_df, database, "runner_shifts", process_batch, pace)
    return table.read()
