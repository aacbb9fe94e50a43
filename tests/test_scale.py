"""Test job scalability: physical plan shape and handling of hot keys."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, spark_partition_id, when

from crustline.catalog import discover_jobs
from crustline.models.cancellation_risk import fit_risk, predict_risk
from crustline.operators import joins
from crustline.plans import models
from crustline.plans.inputs import Inputs
from tests.messy_data import generate_messy_tables
from tests.support import (
    assert_meets_specification,
    assert_same_rows,
    at,
    executed_plan,
    sample_dir,
    settings,
    write_tables,
)

# Make Spark treat kilobytes of test data like gigabytes: too large to broadcast, and skewed.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}
HOT_KEY_ROW_COUNT = 60_000


@pytest.fixture(scope="module")
def one_huge_order(tmp_path_factory) -> str:
    """Write one order with an item and an attempt per minute; a naive join yields 3.6 billion rows."""
    times = [at("2024-01-01") + timedelta(minutes=n) for n in range(HOT_KEY_ROW_COUNT)]
    return write_tables(
        tmp_path_factory.mktemp("hot"),
        customer_orders=[(1, 2, 3, "4", None, time) for time in times],
        runner_orders=[
            (1, 5, str(time + timedelta(minutes=7)), "6", "9", "") for time in times
        ],
        pizza_names=[(3, "Meaty Mammoth")],
    )


@pytest.mark.parametrize(
    ("job", "row"),
    [
        ("delivered_by_product", ("Meaty Mammoth", HOT_KEY_ROW_COUNT**2)),
        ("customer_product_mix", (2, HOT_KEY_ROW_COUNT**2, 0)),
        (
            "change_breakdown",
            (2, HOT_KEY_ROW_COUNT**2, HOT_KEY_ROW_COUNT - HOT_KEY_ROW_COUNT**2),
        ),
        ("avg_distance_per_customer", (2, 6.0)),
        ("delivery_speed_by_customer", (5, 1, 2, 40.0)),
        ("avg_pickup_minutes", (5, 7.0)),
        ("order_prep_features", (7.0, HOT_KEY_ROW_COUNT**2, 1)),
    ],
)
def test_hot_key_on_both_sides_does_not_cause_join_explosion(
    spark, one_huge_order, job, row
):
    assert_same_rows(discover_jobs()[job](spark, one_huge_order), [row])


def test_pickup_stream_joins_hot_order_only_within_time_horizon(spark, one_huge_order):
    matches_df = discover_jobs()["stream_pickup_minutes"](
        spark, one_huge_order, horizon_minutes=7
    )
    assert matches_df.count() == sum(HOT_KEY_ROW_COUNT - gap for gap in range(8))


def test_pickup_stream_compares_duplicate_rows_once(spark, tmp_path):
    late_pickup = (1, 5, "2024-01-01 01:31:00", None, None, None)
    on_time_pickup = (1, 5, "2024-01-01 00:20:00", None, None, None)
    data_dir = write_tables(
        tmp_path,
        customer_orders=[(1, 2, 3, None, None, at("2024-01-01"))]
        * 3
        * HOT_KEY_ROW_COUNT,
        runner_orders=[late_pickup] * 3 * HOT_KEY_ROW_COUNT + [on_time_pickup],
    )
    matches_df = discover_jobs()["stream_pickup_minutes"](spark, data_dir)
    assert_same_rows(
        matches_df.groupBy("minute_diff").count(), [(20, 3 * HOT_KEY_ROW_COUNT)]
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with unique customer IDs where a third of the rows share one order ID."""
    order_id = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    ids_df = spark.range(0, 180_000, 1, 8)
    return ids_df.select(order_id.alias("order_id"), col("id").alias("customer_id"))


def test_skew_join_splits_unaggregated_hot_key_across_tasks(spark, skewed):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        joined_df = joins.skew_join(
            skewed, skewed.groupBy("order_id").count(), "order_id"
        )
        per_order_df = joined_df.groupBy("order_id").agg(
            F.sum("count"), F.max("customer_id")
        )
        assert "SortMergeJoin(skew=true)" in executed_plan(per_order_df)


def test_hot_id_join_keeps_partitions_balanced_without_aqe(spark, skewed):
    small_partition_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "640k"}
    with settings(
        spark, small_partition_conf | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = joins.hot_id_join(
            skewed, skewed.groupBy("order_id").count(), "order_id"
        )
        rows_per_task = dict(
            joined_df.groupBy(spark_partition_id()).count().collect()
        ).values()
    assert sum(rows_per_task) == 180_000
    assert max(rows_per_task) < 180_000 / 8


@pytest.mark.parametrize("limit", ["MAX_HOT_IDS", "MAX_BROADCAST_ROWS"])
def test_hot_id_join_falls_back_to_skew_join_above_limit(
    spark, skewed, monkeypatch, limit
):
    monkeypatch.setattr(joins, limit, 0)
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        joined_df = joins.hot_id_join(
            skewed, skewed.groupBy("order_id").count(), "order_id"
        )
        totals_df = joined_df.agg(F.sum("count"), F.max("customer_id"))
        plan = executed_plan(totals_df)
        assert_same_rows(totals_df, [(60_000**2 + 120_000, 179_999)])
    assert "SortMergeJoin(skew=true)" in plan and "Broadcast" not in plan


def test_risk_model_uses_skew_join_for_hot_customer(spark, skewed):
    attempts_df = skewed.toDF("customer_id", "order_id").withColumns(
        {
            "runner_id": col("order_id") % 997,
            "hour": col("order_id") % 24,
            "cancelled": col("order_id") % 11 == 0,
        }
    )
    model = fit_risk(attempts_df)
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        plan = executed_plan(
            predict_risk(model, attempts_df).agg(max_by("order_id", "risk"))
        )
    assert re.search(r"SortMergeJoin\(skew=true\) \[coalesce\(~customer_id", plan)


def test_result_is_unchanged_when_hot_orders_exceed_max_hot_ids(
    spark, messy_dir, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HOT_IDS", -1)
    job = "avg_pickup_minutes"
    assert_meets_specification(job, discover_jobs()[job](spark, messy_dir), messy_dir)


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("delivery_speed_by_customer", 3),
        ("avg_distance_per_trip", 3),
        ("order_prep_features", 2),
    ],
)
def test_order_join_shuffles_each_side_once(spark, job, shuffles):
    plan = executed_plan(discover_jobs()[job](spark, sample_dir("sf0.001")))
    assert len(re.findall(r"\bExchange ", plan)) == shuffles


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("clean_runner_orders", "runner_orders"),
        ("delivery_value_repairs", "runner_orders"),
        ("load_order_feed", "order_feed"),
    ],
)
def test_raw_table_is_scanned_once(spark, messy_dir, recorded_plans, job, table):
    result_plan = executed_plan(discover_jobs()[job](spark, messy_dir))
    assert "".join([*recorded_plans, result_plan]).count(f"/{table}.parquet]") == 1


@pytest.mark.parametrize(
    ("job", "table", "condition"),
    [
        (
            "merge_runner_order_updates",
            "current_deliveries",
            "GreaterThanOrEqual(order_id",
        ),
        ("refresh_runner_totals", "runner_totals", "GreaterThanOrEqual(runner_id"),
        ("build_delivery_history", "delivery_history", "GreaterThanOrEqual(order_id"),
        ("incremental_refresh", "current_order_facts", "GreaterThanOrEqual(order_id"),
        (
            "stream_latest_deliveries",
            "latest_deliveries",
            "GreaterThanOrEqual(order_id",
        ),
        ("stream_overdue_orders", "order_progress", "GreaterThanOrEqual(order_id"),
        ("stream_runner_shifts", "runner_shifts", "GreaterThanOrEqual(last_pickup"),
        ("stream_product_demand", "product_demand", "GreaterThanOrEqual(window_start"),
    ],
)
def test_batch_pushes_down_key_filter_when_scanning_earlier_changes(
    spark, tmp_path, recorded_plans, job, table, condition
):
    tables = generate_messy_tables(orders=60)
    for batch_index in range(3):
        batch_tables = {name: rows[batch_index::3] for name, rows in tables.items()}
        recorded_plans.clear()
        discover_jobs()[job](
            spark, write_tables(tmp_path / "raw", **batch_tables), str(tmp_path / "out")
        )
    scans = re.findall(
        rf"FileScan.*/{table}/changes/batch=1/.*", "".join(recorded_plans)
    )
    assert scans and all(
        condition in scan.partition("PushedFilters")[2] for scan in scans
    )
    assert not list((tmp_path / "out").glob("_checkpoints/*/state/*"))


def test_sort_splits_duplicate_rows_of_hot_customer_across_partitions(spark, tmp_path):
    for _ in range(8):
        data_dir = write_tables(
            tmp_path, customer_orders=[(1, 2, 3, None, None, None)] * 100
        )
    with settings(
        spark, CLUSTER_LIKE_SETTINGS | {"spark.sql.files.maxPartitionBytes": "1m"}
    ):
        sorted_df = discover_jobs()["sort_items_by_customer"](spark, data_dir)
        assert len(set(sorted_df.select(spark_partition_id()).collect())) >= 4


def test_speed_effects_match_between_broadcast_and_shuffle_joins(
    spark, messy_dir, monkeypatch
):
    broadcast_df = models.runner_customer_speed_effects(spark, messy_dir, sweeps=2)
    assert "BroadcastHashJoin" in executed_plan(broadcast_df)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 3)
    shuffled_df = models.runner_customer_speed_effects(spark, messy_dir, sweeps=2)
    assert "Broadcast" not in executed_plan(shuffled_df)
    assert_same_rows(shuffled_df, broadcast_df.collect())


@pytest.mark.parametrize(
    "job",
    [
        "change_breakdown",
        "delivered_order_sizes",
        "customer_profile",
        "avg_pickup_minutes",
        "avg_distance_per_trip",
        "delivery_speed_by_customer",
        "daily_operations_summary",
    ],
)
def test_tables_that_scale_with_order_volume_are_not_broadcast(spark, job):
    assert "Broadcast" not in executed_plan(
        discover_jobs()[job](spark, sample_dir("sf0.001"))
    )


@pytest.mark.parametrize(
    "job",
    [
        "clean_customer_orders_lossless",
        "delivery_speed",
        "tokens_by_position",
        "recipe_slot_tally",
    ],
)
def test_map_only_jobs_do_not_shuffle(spark, messy_dir, job):
    assert "Exchange" not in executed_plan(discover_jobs()[job](spark, messy_dir))


def test_cleaning_runs_in_single_codegen_stage(spark, messy_dir):
    inputs = Inputs(spark, messy_dir)
    for cleaned_df in (inputs.items(), inputs.deliveries()):
        assert (
            re.findall(r"\*\(\d+\) \w+", executed_plan(cleaned_df))[0] == "*(1) Project"
        )


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        ("total_items_ordered", ["pizza_id"]),
        ("duration_range", ["duration"]),
        ("peak_concurrent_deliveries", ["pickup_time duration cancellation"]),
        ("approx_frequent_variants", ["pizza_id exclusions extras"]),
        (
            "delivered_order_sizes",
            ["order_id pizza_id order_time", "order_id cancellation"],
        ),
        (
            "change_breakdown",
            ["order_id customer_id exclusions extras", "order_id cancellation"],
        ),
    ],
)
def test_tables_are_scanned_once_with_column_pruning(spark, messy_dir, job, scans):
    plan = executed_plan(discover_jobs()[job](spark, messy_dir))
    scanned_columns = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert [
        " ".join(re.findall(r"(\w+)#", columns)) for columns in scanned_columns
    ] == scans


def test_filter_on_parsed_column_does_not_repeat_parsing(spark, messy_dir):
    plan = executed_plan(discover_jobs()["runner_speed_trend"](spark, messy_dir))
    assert plan.count("RLIKE") == 3
