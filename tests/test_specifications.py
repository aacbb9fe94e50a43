"""Check each exact-result job against its SQL specification on sample, messy and empty tables."""

import re

import pytest

from crustline.catalog import discover_jobs
from crustline.operators.trip_sums import compute_trip_aggregates
from crustline.plans.inputs import Inputs
from crustline.reports import prep_time, trips
from tests.support import (
    assert_meets_specification,
    physical_plan,
    sample_dir,
    cached_specifications,
)

EXACT_JOBS = sorted(cached_specifications())
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|CollectLimit"
)

# Maps job name to (sort column, descending).
SORTED_JOBS = {
    "order_sizes": ("pizzas_ordered", True),
    "delivered_order_sizes": ("pizzas_ordered_successfully", True),
    "volume_by_hour": ("hour_of_day", False),
    "volume_by_weekday": ("day_of_week", False),
    "orders_by_weekday": ("weekday_number", False),
    "sort_items_by_customer": ("customer_id", False),
    "delivery_speed_by_customer": ("runner_id", False),
}


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_job_matches_spec_on_messy_tables(spark, messy_dir, job):
    assert_meets_specification(job, discover_jobs()[job](spark, messy_dir), messy_dir)


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_job_matches_spec_on_empty_tables(spark, empty_dir, job):
    assert_meets_specification(job, discover_jobs()[job](spark, empty_dir), empty_dir)


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_job_matches_spec_with_scalable_plan_on_sample_tables(
    spark, recorded_plans, job
):
    data_dir = sample_dir("sf0.001")
    result_df = discover_jobs()[job](spark, data_dir)
    assert_meets_specification(job, result_df, data_dir)
    assert not UNSCALABLE_OPERATOR_PATTERN.findall(
        "".join([*recorded_plans, physical_plan(result_df)])
    )


@pytest.mark.parametrize(
    "crowded_attempts", [1, 100, 10**6], ids=["apart", "mixed", "at once"]
)
def test_reports_from_shared_trip_aggregates_match_spec(
    spark, messy_dir, crowded_attempts
):
    inputs = Inputs(spark, messy_dir)
    aggregates = compute_trip_aggregates(
        inputs.items(), inputs.deliveries(), crowded_attempts
    )
    for report, aggregate_df in [
        (prep_time.avg_pickup_minutes, aggregates.waits),
        (prep_time.order_prep_features, aggregates.waits),
        (trips.avg_distance_per_customer, aggregates.distances),
        (trips.delivery_speed_by_customer, aggregates.speeds),
    ]:
        assert_meets_specification(report.__name__, report(aggregate_df), messy_dir)


@pytest.mark.parametrize("job", SORTED_JOBS)
def test_job_output_is_sorted(spark, messy_dir, job):
    column, descending = SORTED_JOBS[job]
    values = [row[column] for row in discover_jobs()[job](spark, messy_dir).collect()]
    assert len(set(values)) > 1
    assert values == sorted(
        values, key=lambda v: (v is not None, v), reverse=descending
    )
