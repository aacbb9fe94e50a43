"""Streaming jobs must produce the same tables regardless of micro-batch boundaries or restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from crustline.catalog import discover_jobs
from crustline.sources.incremental import BatchLog
from crustline.streaming import deliveries, orders, pickups
from crustline.streaming.runtime import TriggerConfig
from tests.messy_data import generate_messy_tables
from tests.support import (
    add_file,
    assert_meets_specification,
    assert_same_rows,
    at,
    write_tables,
)

STREAMING_JOBS = sorted(name for name in discover_jobs() if name.startswith("stream_"))
STREAMED_TABLES = (
    "customer_orders",
    "runner_orders",
    "order_feed",
    "runner_order_updates",
)


def make_pickup_row(
    order_id: int, time: str | None, cancellation: str | None = None
) -> tuple:
    return order_id, 5, time and f"2024-03-10 {time}", "2km", None, cancellation


def make_pizza_row(order_id: int, time: str) -> tuple:
    return order_id, 1, 1, None, None, at(f"2024-03-10 {time}")


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_stream_resumes_after_crash_between_write_and_commit(
    spark, tmp_path, monkeypatch, job
):
    tables = generate_messy_tables(seed=2, orders=120)
    raw_dir = tmp_path / "raw"
    output_dir = str(tmp_path / "out")
    for table in tables.keys() - STREAMED_TABLES:
        add_file(raw_dir, table, tables[table])

    def write_input_batch(batch_index: int) -> None:
        for table in STREAMED_TABLES:
            add_file(raw_dir, table, tables[table][batch_index::3])

    def write_then_crash(log, batch_id, df, original_write=BatchLog.write):
        original_write(log, batch_id, df)
        if batch_id == 1:
            raise OSError("connection lost")

    write_input_batch(0)
    write_input_batch(1)
    with monkeypatch.context() as patch:
        patch.setattr(BatchLog, "write", write_then_crash)
        with pytest.raises(StreamingQueryException, match="connection lost"):
            discover_jobs()[job](
                spark, str(raw_dir), output_dir, TriggerConfig(files_per_batch=1)
            )
    write_input_batch(2)
    result_df = discover_jobs()[job](
        spark, str(raw_dir), output_dir, TriggerConfig(files_per_batch=1)
    )
    assert_meets_specification(job, result_df, str(raw_dir))


def test_late_arriving_pickup_merges_two_shifts(spark, tmp_path):
    def run_shifts_stream(*times):
        data_dir = write_tables(
            tmp_path / "raw", runner_orders=[make_pickup_row(1, time) for time in times]
        )
        shifts_df = deliveries.stream_runner_shifts(
            spark, data_dir, str(tmp_path / "out")
        )
        return sorted(
            (f"{s.shift_start:%T}", s.pickups, s.total_km) for s in shifts_df.collect()
        )

    initial_shifts = [("01:00:00", 2, 4), ("05:00:01", 1, 2)]
    assert run_shifts_stream("01:00:00", "03:00:00", "05:00:01") == initial_shifts
    merged_shifts = [("00:30:00", 5, 10), ("23:00:00", 1, 2)]
    assert run_shifts_stream("04:00:00", "00:30:00", "23:00:00") == merged_shifts


def test_late_arriving_rows_retract_and_add_overdue_orders(spark, tmp_path):
    def run_overdue_stream(**new_rows):
        data_dir = write_tables(tmp_path / "raw", **new_rows)
        overdue_df = pickups.stream_overdue_orders(
            spark, data_dir, str(tmp_path / "out")
        )
        return {row.order_id: row.status for row in overdue_df.collect()}

    assert run_overdue_stream(
        customer_orders=[
            make_pizza_row(order_id, "02:00:00") for order_id in (1, 2, 3, 4)
        ],
        runner_orders=[
            make_pickup_row(3, "02:30:01"),
            make_pickup_row(4, "02:30:00"),
            make_pickup_row(5, "09:00:00"),
        ],
    ) == {1: "no_pickup", 2: "no_pickup", 3: "late_pickup"}
    assert run_overdue_stream(
        customer_orders=[
            make_pizza_row(4, "01:59:59.5"),
            make_pizza_row(5, "02:00:00"),
        ],
        runner_orders=[
            make_pickup_row(1, "02:10:00"),
            make_pickup_row(2, None, "Flat tyre"),
            make_pickup_row(3, "02:05:00"),
        ],
    ) == {4: "late_pickup", 5: "late_pickup"}


def test_rejected_message_is_quarantined_once(spark, tmp_path):
    # The unparseable order ID is synthetic.
    message = (1, "#REF", "2", "3", "", None, None, at("2025-01-01"))
    for _ in range(2):
        add_file(tmp_path / "raw", "order_feed", [message, message])
        accepted_df = orders.stream_clean_order_feed(
            spark, str(tmp_path / "raw"), str(tmp_path / "out")
        )
    quarantined_df = spark.read.parquet(
        str(tmp_path / "out" / "quarantined_order_lines")
    )
    assert_same_rows(accepted_df, [])
    assert_same_rows(quarantined_df.drop("batch"), [(*message, "order_id")])
