"""Incremental jobs that apply updates to the deliveries, history and runner totals tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from crustline.operators.cleaning import clean_deliveries
from crustline.operators.counters import apply_count_deltas
from crustline.operators.feeds import get_latest_updates, filter_newer_updates
from crustline.operators.history import (
    STATE_KEY,
    compute_history_changes,
    build_initial_states,
    get_states_as_of,
)
from crustline.plans.inputs import Inputs
from crustline.reports.runners import runner_totals, with_success_rate
from crustline.sources.database import Database
from crustline.sources.incremental import BatchLog, KeyedTable
from crustline.sources.scratch import materialize

COUNTER_COLUMNS = ("total_orders_assigned", "total_orders_delivered")
HISTORY_TABLE = "delivery_history"


def merge_runner_order_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected deliveries, keeping the latest version of each order.

    The first run initialises the table from ``runner_orders``. Updates may be batched arbitrarily,
    arrive out of order or be duplicated.
    """
    inputs = Inputs(spark, data_dir)
    database = Database(spark, output_dir)
    deliveries = open_deliveries(database, inputs)
    merge_updates(database, deliveries, inputs.raw("runner_order_updates"))
    return deliveries.read().drop("updated_at")


def refresh_runner_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored per-runner totals as updates reassign or cancel orders.

    Each batch of the deliveries table is applied to the totals in order. If a run stops between
    the merge and the refresh, or the merge runs on its own, the next run applies the missed batches.
    """
    inputs = Inputs(spark, data_dir)
    database = Database(spark, output_dir)
    deliveries = open_deliveries(database, inputs)
    totals = KeyedTable.open_or_start(
        spark,
        database.path("runner_totals"),
        ["runner_id"],
        lambda: with_success_rate(runner_totals(deliveries.read())),
        batch=deliveries.last_batch(),
    )
    merge_updates(database, deliveries, inputs.raw("runner_order_updates"))
    for batch in range(totals.last_batch() + 1, deliveries.last_batch() + 1):
        deltas = materialize(_compute_counter_deltas(deliveries, batch), "differences")
        previous_totals = totals.look_up(
            deltas, "runner_id", before=batch, match_nulls=True
        )
        updated_totals = with_success_rate(
            apply_count_deltas(previous_totals, deltas, ["runner_id"])
        )
        totals.upsert(batch, updated_totals, deleted=col("total_orders_assigned") == 0)
    return totals.read()


def build_delivery_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store every version of each order's delivery with its validity interval (SCD Type 2).

    The first run initialises the table from ``runner_orders``. Later runs write only new versions
    and the adjacent versions whose intervals they shorten, so updates may be batched arbitrarily,
    arrive out of order or be duplicated.
    """
    inputs = Inputs(spark, data_dir)
    database = Database(spark, output_dir)
    history = KeyedTable.open_or_start(
        spark,
        database.path(HISTORY_TABLE),
        STATE_KEY,
        lambda: build_initial_states(inputs.deliveries()),
    )
    updates = inputs.raw("runner_order_updates")
    _quarantine_orphan_updates(database, updates)
    changes = compute_history_changes(
        history.look_up(updates, "order_id"), clean_deliveries(updates)
    )
    history.upsert(history.last_batch() + 1, changes)
    return history.read().drop("original_id")


def read_deliveries_as_of(database: Database, as_of_time: datetime) -> DataFrame:
    """Read a snapshot of the deliveries as of a wall-clock time from the history table."""
    return get_states_as_of(
        KeyedTable.open(database.spark, database.path(HISTORY_TABLE)).read(), as_of_time
    )


def open_deliveries(database: Database, inputs: Inputs) -> KeyedTable:
    """Open the deliveries table, initialising it from the cleaned ``runner_orders`` if missing."""
    null_version_columns = {
        "update_id": lit(None).cast("bigint"),
        "updated_at": lit(None).cast("timestamp_ntz"),
    }
    path = database.path("current_deliveries")
    return KeyedTable.open_or_start(
        database.spark,
        path,
        ["order_id"],
        lambda: inputs.deliveries().withColumns(null_version_columns),
    )


def merge_updates(
    database: Database, deliveries: KeyedTable, updates: DataFrame
) -> None:
    """Upsert raw updates newer than the stored rows and quarantine those with a null order id."""
    _quarantine_orphan_updates(database, updates)
    batch = deliveries.last_batch() + 1
    latest_updates = get_latest_updates(updates)
    # Rows from the initial load have no version, so the first merge skips the comparison.
    if batch > 1:
        latest_updates = filter_newer_updates(
            latest_updates, deliveries.look_up(updates, "order_id")
        )
    deliveries.upsert(batch, clean_deliveries(latest_updates))


def _quarantine_orphan_updates(database: Database, updates: DataFrame) -> None:
    quarantine_log = BatchLog(
        database.spark, database.path("updates_without_order"), updates.schema
    )
    quarantine_log.append_unseen(updates.filter(isnull("order_id")), "update_id")


def _compute_counter_deltas(deliveries: KeyedTable, batch: int) -> DataFrame:
    """Return the positive and negative per-runner counter deltas for a batch of merged updates."""
    upserted = deliveries.upserted_by(batch)
    replaced = deliveries.look_up(upserted, "order_id", batch).join(
        upserted, "order_id", "left_semi"
    )
    retractions = runner_totals(replaced).withColumns(
        {name: -col(name) for name in COUNTER_COLUMNS}
    )
    return runner_totals(upserted).unionByName(retractions)
