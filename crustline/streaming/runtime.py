"""Helpers for running streaming queries that write to stored tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from crustline.functions.times import minutes_interval
from crustline.sources.database import Database
from crustline.sources.incremental import KeyedTable


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming query.

    Without an ``interval``, the query processes all available files and terminates. With one, such
    as ``"1 minute"``, it polls for new files until it is stopped.
    """

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    stream_df: DataFrame,
    database: Database,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_config: TriggerConfig,
    output_mode: str = "append",
) -> None:
    """Pass each micro-batch and its ID to ``process_batch``, which must be idempotent."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", database.path(f"_checkpoints/{name}"))
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_streaming_aggregate(
    aggregate_df: DataFrame,
    database: Database,
    name: str,
    key_columns: Sequence[str],
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Upsert a streaming aggregate's updated rows in each batch and return the stored table."""
    table = KeyedTable(
        database.spark, database.path(name), aggregate_df.schema, key_columns
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_id, batch_df)

    run_stream(
        aggregate_df,
        database,
        name,
        process_batch,
        trigger_config,
        output_mode="update",
    )
    return table.read()


def get_time_bounds(
    batch_df: DataFrame, time_column: Column, margin_minutes: int
) -> list[Column]:
    """Return a batch's min and max time, padded by the margin, as literals for Parquet pushdown."""
    bounds = [
        F.min(time_column) - minutes_interval(margin_minutes),
        F.max(time_column) + minutes_interval(margin_minutes),
    ]
    bound_strings = batch_df.agg(*[bound.cast("string") for bound in bounds]).first()
    return [lit(value).cast("timestamp_ntz") for value in bound_strings]
