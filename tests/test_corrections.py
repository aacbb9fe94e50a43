"""Tests for applying late-arriving rows and corrections to the order facts and delivery history."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from crustline.plans.fact_refresh import FACTS_TABLE, incremental_refresh
from crustline.plans.updates import (
    HISTORY_TABLE,
    build_delivery_history,
    read_deliveries_as_of,
)
from crustline.sources.database import Database
from crustline.sources.incremental import KeyedTable
from tests.messy_data import generate_messy_tables
from tests.support import (
    add_file,
    assert_meets_specification,
    assert_same_rows,
    at,
    physical_plan,
    write_tables,
)

FEEDS = ("order_feed", "runner_order_updates")


def update(
    update_id: int, order_id: int | None, runner_id: int, timestamp: str
) -> tuple:
    return update_id, order_id, runner_id, None, "2km", None, None, at(timestamp)


def test_late_item_moves_only_its_order_to_new_date_partition(spark, tmp_path):
    late_message = (
        1,
        "1",
        "5",
        "3",
        None,
        None,
        "2024-12-31 23:59:00",
        at("2025-01-09"),
    )
    # The unparseable order id is synthetic.
    malformed_message = (2, "#REF", "5", "3", None, None, None, at("2025-01-09"))
    data_dir = write_tables(
        tmp_path / "raw",
        customer_orders=[
            (order_id, 7, 3, None, None, at("2025-01-01")) for order_id in (1, 2)
        ],
        order_feed=[late_message, malformed_message],
    )
    facts_df = incremental_refresh(spark, data_dir, str(tmp_path / "out"))
    dec_31 = date(2024, 12, 31)
    jan_1 = date(2025, 1, 1)
    orders_df = facts_df.select("order_id", "customer_id", "order_date", "pizza_count")
    assert_same_rows(orders_df, [(1, 5, dec_31, 2), (2, 7, jan_1, 1)])

    partition_df = orders_df.filter(col("order_date") == jan_1)
    assert_same_rows(partition_df, [(2, 7, jan_1, 1)])
    assert "PartitionFilters: [isnotnull(order_date" in physical_plan(partition_df)
    upserted_df = KeyedTable.open(
        spark, str(tmp_path / "out" / FACTS_TABLE)
    ).upserted_by(1)
    assert_same_rows(upserted_df.select("order_id"), [(1,)])
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "rejected_messages"))
    assert_same_rows(rejected_df.drop("batch"), [(*malformed_message, "order_id")])


def test_late_update_is_inserted_between_adjacent_versions(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    timestamps = [
        "2025-01-01 10:00",
        "2025-01-01 11:00",
        "2025-01-01 12:00",
        "2025-01-05 09:00",
    ]
    on_time_updates = [update(n, 1, 20 + n, timestamps[n]) for n in (0, 2, 3)]
    initial_rows = [(1, 10, None, None, None, None)] * 2
    data_dir = write_tables(
        tmp_path / "0", runner_orders=initial_rows, runner_order_updates=on_time_updates
    )
    build_delivery_history(spark, data_dir, output_dir)
    late_updates = [
        update(8, 1, 99, timestamps[1]),
        update(9, 1, 21, timestamps[1]),
        update(7, None, 5, timestamps[1]),
    ]
    add_file(
        tmp_path / "1", "runner_order_updates", [*late_updates, on_time_updates[1]]
    )
    history_df = build_delivery_history(spark, str(tmp_path / "1"), output_dir)

    boundaries = [*map(at, timestamps), None]
    expected_versions = [(20 + n, boundaries[n], boundaries[n + 1]) for n in range(4)]
    validity_df = history_df.select("runner_id", "valid_from", "valid_to")
    assert_same_rows(validity_df, [(10, None, boundaries[0])] * 2 + expected_versions)
    upserted_df = KeyedTable.open(spark, f"{output_dir}/{HISTORY_TABLE}").upserted_by(2)
    assert_same_rows(upserted_df.select("runner_id"), [(20,), (21,)])


def test_history_is_independent_of_batching_and_supports_as_of_queries(
    spark, messy_dir, tmp_path
):
    tables = generate_messy_tables()
    output_dir = str(tmp_path / "out")
    updates = tables["runner_order_updates"]

    def write_batch(name: str, rows: list) -> str:
        return write_tables(tmp_path / name, **tables | {"runner_order_updates": rows})

    for name, rows in {
        "a": updates[1::2],
        "b": updates[::2],
        "c": updates[::3],
    }.items():
        history_df = build_delivery_history(spark, write_batch(name, rows), output_dir)
    assert_meets_specification("build_delivery_history", history_df, messy_dir)

    as_of = sorted(row[-1] for row in updates)[len(updates) // 2]
    as_of_dir = write_batch("then", [row for row in updates if row[-1] <= as_of])
    snapshot_df = read_deliveries_as_of(Database(spark, output_dir), as_of)
    assert_meets_specification("merge_runner_order_updates", snapshot_df, as_of_dir)
