"""Test the approximate reports against exact results."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from crustline.functions.parsing import parse_id_list
from crustline.plans import orders, runners, toppings
from crustline.plans.inputs import Inputs
from tests.support import connect_duckdb, sample_dir, cached_specifications


@pytest.fixture(params=["sample", "messy", "empty"])
def data_dir(request, messy_dir, empty_dir) -> str:
    return {"sample": sample_dir("sf0.01"), "messy": messy_dir, "empty": empty_dir}[
        request.param
    ]


def test_weekly_reach_is_close_to_exact_distinct_counts(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT date_trunc('week', order_time)::DATE::VARCHAR,
               count(*), count(DISTINCT customer_id), count(DISTINCT order_id)
        FROM customer_orders WHERE order_time IS NOT NULL GROUP BY 1 ORDER BY 1
        """)
    estimates = sorted(orders.approx_weekly_reach(spark, data_dir).collect())
    for estimate, expected in zip(estimates, exact.fetchall(), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_duration_percentiles_are_within_rank_tolerance(spark, data_dir):
    durations_by_hour = defaultdict(list)
    for row in (
        connect_duckdb(data_dir)
        .sql(cached_specifications()["clean_runner_orders"])
        .fetchall()
    ):
        *_, pickup_time, _, minutes, cancellation = row
        if cancellation is None and pickup_time and (minutes or 0) > 0:
            durations_by_hour[pickup_time.hour].append(minutes)

    estimates = runners.approx_duration_percentiles(spark, data_dir).collect()
    assert sorted(row.hour_of_day for row in estimates) == sorted(durations_by_hour)
    for row in estimates:
        values = durations_by_hour[row.hour_of_day]
        rank_tolerance = 0.005 * len(values) + 1
        assert row.deliveries == len(values)
        assert row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = sum(v < estimate for v in values) + 1
            max_rank = sum(v <= estimate for v in values)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(values)
                <= max_rank + rank_tolerance
            )


def test_frequent_variants_are_within_error_bounds(spark, data_dir):
    topping_cols = [parse_id_list(col(name)) for name in ("exclusions", "extras")]
    pizzas = (
        Inputs(spark, data_dir)
        .raw("customer_orders")
        .select("pizza_id", *topping_cols)
        .collect()
    )
    exact_counts = Counter(
        (pizza_id, *(",".join(map(str, sorted(set(ids)))) for ids in changes))
        for pizza_id, *changes in pizzas
        if pizza_id is not None and any(changes)
    )
    total = exact_counts.total()
    variants_df = toppings.approx_frequent_variants(spark, data_dir)
    estimates = {row[:3]: row.pizzas for row in variants_df.collect()}
    assert {
        variant for variant, n in exact_counts.items() if n >= 0.001 * total
    } <= set(estimates)
    for variant, estimate in estimates.items():
        assert exact_counts[variant] >= 0.0005 * total
        assert abs(estimate - exact_counts[variant]) <= 0.0005 * total
