"""Streaming jobs that correlate pizza orders with their pickups."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnotnull, isnull, lit, when
from pyspark.sql.types import StructType

from crustline.functions.terms import is_delivered
from crustline.functions.times import minutes_interval
from crustline.operators.cleaning import clean_deliveries, filter_without_pushdown
from crustline.operators.pickup_matches import match_pickups
from crustline.sources.database import Database
from crustline.sources.incremental import BatchLog, KeyedTable
from crustline.sources.raw import stream_table
from crustline.streaming.runtime import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_stream,
    get_time_bounds,
)

WAIT_SCHEMA = """
    order_id bigint, runner_id bigint, pizza_id bigint,
    order_time timestamp_ntz, pickup_time timestamp_ntz, minute_diff bigint
"""


def stream_pickup_minutes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    horizon_minutes: int = 90,
) -> DataFrame:
    """Emit each pizza's wait time once it is matched to a pickup within ``horizon_minutes``.

    Either side can arrive arbitrarily late, so state can never be evicted. A stream-stream join
    would hold both tables in executor state and could not split a hot order key. Instead, the event
    history is stored as Parquet, and each batch looks up only the orders and times it can match.
    """
    database = Database(spark, output_dir)
    has_timestamp = isnotnull("order_time") | isnotnull("pickup_time")
    events_df = filter_without_pushdown(
        _stream_order_events(spark, data_dir, pace), has_timestamp
    ).drop("delivered")
    event_log = BatchLog(spark, database.path("pickup_events"), events_df.schema)
    match = partial(match_pickups, horizon_minutes=horizon_minutes)
    wait_log = BatchLog(
        spark, database.path("pickup_minutes"), StructType.fromDDL(WAIT_SCHEMA)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        event_log.write(batch_id, batch_df)
        new_df = event_log.scan([batch_id])
        if not event_log.batches(before=batch_id):
            wait_log.write(batch_id, match(new_df, new_df))
            return
        time_bounds = get_time_bounds(
            new_df, coalesce("order_time", "pickup_time"), horizon_minutes
        )
        in_time_range = col("order_time").between(*time_bounds) | col(
            "pickup_time"
        ).between(*time_bounds)
        existing_df = event_log.look_up(new_df, "order_id", before=batch_id).filter(
            in_time_range
        )
        wait_log.write(
            batch_id,
            match(new_df, new_df.unionByName(existing_df)).unionByName(
                match(existing_df, new_df)
            ),
        )

    run_stream(events_df, database, "pickup_minutes", process_batch, pace)
    return wait_log.read()


def stream_overdue_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    limit_minutes: int = 30,
) -> DataFrame:
    """Maintain a table of orders that were neither picked up in ``limit_minutes`` nor cancelled.

    Late data can reopen any order, so per-order state is stored in a table, not on the executors.
    Each batch merges its events into that state and re-evaluates only the affected orders.
    """
    database = Database(spark, output_dir)
    events_df = _stream_order_events(spark, data_dir, pace).drop(
        "pizza_id", "runner_id"
    )
    state_table = KeyedTable(
        spark, database.path("order_progress"), events_df.schema, ["order_id"]
    )
    schema = _with_overdue_status(events_df, limit_minutes).schema
    overdue_table = KeyedTable(
        spark, database.path("overdue_orders"), schema, ["order_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = state_table.look_up(batch_df, "order_id", before=batch_id)
        state_table.upsert(batch_id, _merge_order_state(existing_df, batch_df))
        status_df = _with_overdue_status(
            state_table.upserted_by(batch_id), limit_minutes
        )
        overdue_table.upsert(batch_id, status_df, deleted=isnull("status"))

    run_stream(events_df, database, "overdue_orders", process_batch, pace)
    return overdue_table.read()


def _merge_order_state(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """For each order in the batch, return its earliest times and whether any attempt succeeded."""
    return (
        batch_df.withColumn("touched", lit(True))
        .unionByName(existing_df.withColumn("touched", lit(False)))
        .groupBy("order_id")
        .agg(
            F.min("order_time").alias("order_time"),
            F.min("pickup_time").alias("pickup_time"),
            bool_or("delivered").alias("delivered"),
            bool_or("touched").alias("touched"),
        )
        .filter("touched")
    )


def _with_overdue_status(orders: DataFrame, limit_minutes: int) -> DataFrame:
    """Derive a ``status`` column from each order's state; it is null unless the order is overdue."""
    first_pickup = col("pickup_time")
    is_open = isnotnull("order_time") & coalesce("delivered", lit(True))
    deadline = col("order_time") + minutes_interval(limit_minutes)
    status = when(is_open & first_pickup.isNull(), "no_pickup").when(
        is_open & (first_pickup > deadline), "late_pickup"
    )
    return orders.select(
        "order_id",
        "order_time",
        first_pickup.alias("first_pickup"),
        status.alias("status"),
    )


def _stream_order_events(
    spark: SparkSession, data_dir: str, pace: TriggerConfig
) -> DataFrame:
    """Union order lines and delivery attempts into one stream, with nulls for missing columns."""
    customer_orders_df = stream_table(
        spark, data_dir, "customer_orders", pace.files_per_batch
    )
    runner_orders_df = stream_table(
        spark, data_dir, "runner_orders", pace.files_per_batch
    )
    pizzas_df = customer_orders_df.select("order_id", "pizza_id", "order_time")
    attempts_df = clean_deliveries(runner_orders_df).select(
        "order_id", "runner_id", "pickup_time", is_delivered().alias("delivered")
    )
    return pizzas_df.unionByName(attempts_df, allowMissingColumns=True).filter(
        isnotnull("order_id")
    )
