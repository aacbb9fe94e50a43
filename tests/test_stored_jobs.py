"""Tests for batch job outputs, including reruns, incremental loads and failure recovery.

The unparseable values in this module are synthetic.
"""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, input_file_name

from crustline.plans import (
    audits,
    cleaning,
    loading,
    operations,
    prep_time,
    refresh,
    updates,
)
from crustline.sources.database import Database
from crustline.sources.schemas import BASE_TABLE_SCHEMAS, SchemaMismatchError
from tests.messy_data import generate_messy_tables
from tests.support import (
    add_file,
    to_arrow_table,
    assert_meets_specification,
    assert_same_rows,
    at,
    write_tables,
)

RECEIVED_AT = at("2025-01-01 12:00")


def split_feed_into_batches(tmp_path, feed: str) -> list[str]:
    """Write a messy feed as out-of-order, overlapping and repeated batches; return their paths."""
    tables = generate_messy_tables()
    rows = tables[feed]
    batches = [rows[200:], rows[:120], rows[100:220], rows[200:]]
    return [
        write_tables(tmp_path / f"batch-{batch_id}", **{**tables, feed: batch_rows})
        for batch_id, batch_rows in enumerate(batches)
    ]


def test_load_raw_tables_is_idempotent_and_preserves_rows(spark, messy_dir, tmp_path):
    output_dir = str(tmp_path / "It's a Shop")
    for _ in range(2):
        loading.load_raw_tables(spark, messy_dir, output_dir)
    tables = generate_messy_tables()
    for table in BASE_TABLE_SCHEMAS:
        assert_same_rows(spark.table(f"crustline_it_s_a_shop.{table}"), tables[table])


@pytest.mark.parametrize("job", [loading.load_raw_tables, cleaning.clean_all_tables])
def test_schema_mismatch_fails_job_before_any_write(spark, tmp_path, job):
    data_dir = write_tables(tmp_path / "raw")
    spark.range(1).write.mode("overwrite").parquet(f"{data_dir}/pizza_recipes.parquet")
    with pytest.raises(SchemaMismatchError, match="pizza_recipes"):
        job(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


# Types of schema drift that can affect a single file of a table.
SCHEMA_DRIFT_CASES = {
    "renamed": lambda table: table.rename_columns({"cancellation": "reason"}),
    "lacking": lambda table: table.drop_columns("cancellation"),
    "retyped": lambda table: table.set_column(5, "cancellation", pa.array([True])),
}


@pytest.mark.parametrize("drift", SCHEMA_DRIFT_CASES)
@pytest.mark.parametrize(
    "job", [loading.load_raw_tables, cleaning.clean_all_tables, refresh.full_refresh]
)
def test_schema_drift_in_single_file_fails_job(spark, tmp_path, job, drift):
    attempts = [(1, 1, None, None, None, "Flat tyre")]
    for _ in range(3):
        data_dir = write_tables(tmp_path / "raw data", runner_orders=attempts)
    drifted_table = SCHEMA_DRIFT_CASES[drift](to_arrow_table("runner_orders", attempts))
    pq.write_table(drifted_table, f"{data_dir}/runner_orders.parquet/part-1.parquet")
    with pytest.raises(
        SchemaMismatchError, match="runner_orders: (cancellation|reason) is"
    ):
        job(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_describe_columns_reports_actual_schema(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    spark.range(1).write.mode("overwrite").parquet(f"{data_dir}/runners.parquet")
    declared_columns = [
        (table, field.name, field.dataType.simpleString())
        for table, schema in BASE_TABLE_SCHEMAS.items()
        if table != "runners"
        for field in schema
    ]
    columns_df = audits.describe_columns(spark, data_dir)
    assert columns_df.columns == ["table_name", "column_name", "data_type"]
    assert_same_rows(columns_df, [*declared_columns, ("runners", "id", "bigint")])


def test_rejected_messages_are_quarantined_once_with_raw_values(spark, tmp_path):
    valid = (1, " 007 ", None, "+3", "", "null", None, RECEIVED_AT)
    bad_id = (2, "7", "null", "x", None, None, "2025-01-01 11:59:00", RECEIVED_AT)
    bad_time = (3, "7", "8", "9", None, None, "asap", RECEIVED_AT)
    data_dir = write_tables(
        tmp_path / "raw", order_feed=[valid, bad_id, bad_time, bad_id, valid]
    )
    accepted_df = loading.load_order_feed(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(accepted_df, [(1, 7, None, 3, "", "null", None)])
    assert_same_rows(
        Database(spark, tmp_path / "out").read("rejected_order_lines"),
        [(*bad_id, "customer_id"), (*bad_time, "order_time")],
    )


def test_cleaning_records_discarded_values_in_audit_tables(spark, tmp_path):
    blank_extras_row = (1, 1, 1, "4", " ", RECEIVED_AT)
    unparseable_row = (1, 1, "pending", "3km", "9 min", "")
    data_dir = write_tables(
        tmp_path / "raw",
        customer_orders=[blank_extras_row, (2, 1, 1, "", "null", RECEIVED_AT)],
        runner_orders=[unparseable_row, (2, 1, "null", " ", None, None)],
        pizza_recipes=[(1, "4, , seasonal,5")],
    )
    cleaning.clean_all_tables(spark, data_dir, str(tmp_path / "out"), "tidy")
    expected_deliveries = [(1, 1, None, 3, None, None), (2, 1, None, None, None, None)]
    assert_same_rows(spark.sql("SELECT * FROM tidy.deliveries"), expected_deliveries)
    assert_same_rows(
        spark.sql("SELECT * FROM tidy.pizza_toppings_junc"), [(1, 4), (1, 5)]
    )
    database = Database(spark, tmp_path / "out")
    assert_same_rows(database.read("blank_extras"), [blank_extras_row])
    assert_same_rows(database.read("blank_cancellations"), [unparseable_row])
    assert_same_rows(
        database.read("unreadable_deliveries"),
        [(*unparseable_row, "pickup_time,duration")],
    )
    assert_same_rows(database.read("unreadable_recipe_tokens"), [(1, 3, "seasonal")])


def test_append_order_feed_is_independent_of_batching(spark, messy_dir, tmp_path):
    for data_dir in split_feed_into_batches(tmp_path, "order_feed"):
        result_df = loading.append_order_feed(spark, data_dir, str(tmp_path / "out"))
    assert_meets_specification("append_order_feed", result_df, messy_dir)


def test_merged_updates_and_runner_totals_are_independent_of_batching(
    spark, messy_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    first, second, third, first_replay = split_feed_into_batches(
        tmp_path, "runner_order_updates"
    )
    updates.refresh_runner_totals(spark, first, output_dir)
    updates.merge_runner_order_updates(spark, second, output_dir)
    merged_df = updates.merge_runner_order_updates(spark, third, output_dir)
    assert_meets_specification("merge_runner_order_updates", merged_df, messy_dir)
    totals_df = updates.refresh_runner_totals(spark, first_replay, output_dir)
    assert_meets_specification("refresh_runner_totals", totals_df, messy_dir)

    null_order_id_rows = {
        row for row in generate_messy_tables()["runner_order_updates"] if row[1] is None
    }
    quarantined_df = spark.read.parquet(f"{output_dir}/updates_without_order")
    assert_same_rows(quarantined_df.drop("batch"), null_order_id_rows)


def test_runner_with_no_remaining_orders_is_removed_from_totals(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        runner_orders=[(1, 10, None, None, None, None)] * 2
        + [(2, 12, None, None, None, None)],
        runner_order_updates=[(1, 1, 11, None, None, None, "Flat tyre", RECEIVED_AT)],
    )
    totals_df = updates.refresh_runner_totals(spark, data_dir)
    assert_same_rows(totals_df, [(11, 1, 0, 0.0), (12, 1, 1, 100.0)])


def test_order_facts_are_fully_replaced_and_partitioned_by_date(
    spark, messy_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    operations.build_order_facts(spark, messy_dir, output_dir)
    order_times = {1: at("2025-01-01"), 2: at("2025-01-02"), 3: None}
    orders = [
        (order_id, 1, 1, None, None, time) for order_id, time in order_times.items()
    ]
    data_dir = write_tables(tmp_path / "raw", customer_orders=orders)
    facts_df = operations.build_order_facts(spark, data_dir, output_dir)
    assert_same_rows(facts_df.select("order_id", "order_time"), order_times.items())
    single_day_df = facts_df.filter(col("order_date") == date(2025, 1, 2))
    assert (
        "/order_date=2025-01-02/" in single_day_df.select(input_file_name()).first()[0]
    )


def test_prep_size_correlation_registers_order_features_for_sql(
    spark, empty_dir, messy_dir
):
    for data_dir in (empty_dir, messy_dir):
        prep_time.prep_size_correlation(spark, data_dir)
    features_df = spark.sql("SELECT * FROM order_prep_features")
    assert_meets_specification("order_prep_features", features_df, messy_dir)


def test_full_refresh_stops_on_failure_resumes_and_detects_new_input(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "raw", **generate_messy_tables(seed=1, orders=30)
    )
    output_dir = tmp_path / "out"

    def list_part_files(table):
        return sorted((output_dir / table).rglob("part-*"))

    def raise_disk_full(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "store_clean_tables", raise_disk_full)
        with pytest.raises(OSError, match="disk full"):
            refresh.full_refresh(spark, data_dir, str(output_dir))
    loaded_files = list_part_files("customer_orders")
    assert (
        loaded_files
        and not list_part_files("volume_by_hour")
        and not list_part_files("delivery_speed")
    )

    result_df = refresh.full_refresh(spark, data_dir, str(output_dir))
    assert list_part_files("customer_orders") == loaded_files
    assert_meets_specification("full_refresh", result_df, data_dir)
    for report in ("change_breakdown", "delivered_by_product", "avg_pickup_minutes"):
        assert_meets_specification(
            report, Database(spark, output_dir).read(report), data_dir
        )

    add_file(tmp_path / "raw", "customer_orders", [(1, 1, 1, None, None, RECEIVED_AT)])
    result_df = refresh.full_refresh(spark, data_dir, str(output_dir))
    assert_meets_specification("full_refresh", result_df, data_dir)
