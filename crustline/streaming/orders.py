"""Streaming jobs over pizza order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull

from crustline.functions.terms import is_changed
from crustline.functions.times import hour_start
from crustline.operators.cleaning import clean_items
from crustline.operators.counters import apply_count_deltas
from crustline.operators.feeds import accepted_messages, rejected_messages
from crustline.reports.volume import sliding_product_demand
from crustline.sources.concurrency import map_concurrently
from crustline.sources.database import Database
from crustline.sources.incremental import BatchLog, KeyedTable
from crustline.sources.raw import read_table, stream_table
from crustline.streaming.runtime import (
    AVAILABLE_NOW,
    TriggerConfig,
    upsert_streaming_aggregate,
    run_stream,
    get_time_bounds,
)


def stream_clean_order_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Parse and clean incoming order lines, storing or quarantining each message exactly once.

    Duplicates can arrive arbitrarily late. Deduplicating against the stored message IDs avoids
    unbounded state on the executors.
    """
    database = Database(spark, output_dir)
    feed_df = stream_table(spark, data_dir, "order_feed", pace.files_per_batch)
    transforms = {
        "clean_order_lines": lambda messages_df: clean_items(
            accepted_messages(messages_df)
        ),
        "quarantined_order_lines": rejected_messages,
    }
    sinks = {
        name: BatchLog(spark, database.path(name), transform(feed_df).schema)
        for name, transform in transforms.items()
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_to_sink(name: str) -> None:
            sinks[name].append_unseen(
                batch_df, "message_id", transforms[name], batch_id
            )

        map_concurrently(batch_df.sparkSession, write_to_sink, transforms)

    run_stream(feed_df, database, "clean_order_lines", process_batch, pace)
    return sinks["clean_order_lines"].read()


def stream_hourly_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain hourly counts of all pizzas and of pizzas ordered with changes."""
    items_df = clean_items(
        stream_table(spark, data_dir, "customer_orders", pace.files_per_batch)
    )
    hourly_df = (
        items_df.filter(isnotnull("order_time") & isnotnull("order_id"))
        .groupBy(hour_start(col("order_time")).alias("hour_start"))
        .agg(
            count("*").alias("order_volume"),
            count_if(is_changed()).alias("changed_count"),
        )
    )
    return upsert_streaming_aggregate(
        hourly_df, Database(spark, output_dir), "hourly_volume", ["hour_start"], pace
    )


def stream_product_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    window_days: int = 7,
) -> DataFrame:
    """Maintain demand per product name over ``window_days`` sliding windows starting each midnight.

    The output table serves as the state: each batch increments the windows its pizzas fall in.
    """
    database = Database(spark, output_dir)
    pizzas_df = stream_table(spark, data_dir, "customer_orders", pace.files_per_batch)
    names_df = read_table(spark, data_dir, "pizza_names")
    schema = sliding_product_demand(pizzas_df, names_df, window_days).schema
    key_columns = ["window_start", "pizza_name"]
    table = KeyedTable(spark, database.path("product_demand"), schema, key_columns)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = table.read(before=batch_id)
        if batch_id > 0:
            time_bounds = get_time_bounds(
                batch_df, col("order_time"), window_days * 24 * 60
            )
            existing_df = table.read(
                before=batch_id, where=col("window_start").between(*time_bounds)
            )
        demand_df = sliding_product_demand(batch_df, names_df, window_days)
        table.upsert(batch_id, apply_count_deltas(existing_df, demand_df, key_columns))

    projected_df = pizzas_df.select("pizza_id", "order_time")
    run_stream(projected_df, database, "product_demand", process_batch, pace)
    return table.read()
