"""Check jobs against hand-computed results for five synthetic orders."""

from datetime import date

import pytest

from crustline.catalog import discover_jobs
from tests.support import assert_same_rows, at, write_tables

JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))
INPUT_TABLES = {
    "runners": [(1, date(2021, 1, 3)), (2, date(2021, 1, 4)), (3, date(2021, 1, 10))],
    "pizza_names": [(1, "Meaty Mammoth"), (2, "Leafy Lantern")],
    "pizza_recipes": [(1, "1, 2"), (2, "2,3")],
    "pizza_toppings": [(1, "Ham"), (2, "Cheese"), (3, "Kale")],
    "customer_orders": [
        (1, 10, 1, "3, 3", "null", at("2024-01-05 18:00")),
        (1, 10, 1, "3,2", "1", at("2024-01-05 18:00")),
        (2, 20, 2, "", "1", at("2024-01-05 18:10")),
        (3, 30, 2, "9", None, at("2024-01-05 18:20")),
        (4, 10, 2, None, None, at("2024-03-02 12:00")),
        (5, 40, 1, None, None, at("2024-02-03 12:30")),
    ],
    "runner_orders": [
        (1, 1, "2024-01-05 18:20:00", "10km", "30 minutes", ""),
        (2, 1, "2024-01-05 18:25:30", "4.5 km", "15mins", None),
        (3, 1, "2024-01-05 18:50:00", "2", "10", "null"),
        (4, 2, "null", "null", "null", "Oven fire"),
        (5, 2, "2024-02-03 12:45:00", "6km", "30", None),
    ],
    "order_feed": [
        (1, "6", "10", "1", None, None, "2025-01-01 10:00:00", at("2025-01-01 11:01")),
        (1, "6", "10", "1", None, None, "2025-01-01 10:00:00", at("2025-01-01 11:01")),
        (2, "seven", "10", "1", None, None, None, at("2025-01-04 09:00")),
    ],
    "runner_order_updates": [
        (1, 1, 3, None, None, None, None, at("2024-01-06")),
        (2, 2, 1, None, None, None, None, at("2024-01-07")),
        (3, 2, 1, None, None, None, "No answer", at("2024-03-01")),
        (4, 4, 2, None, None, None, "", at("2024-03-03")),
        (5, 6, 2, None, None, None, None, at("2024-03-04")),
    ],
}

EXPECTED_RESULTS = {
    # Customers 10, 20 and 30 form the January cohort; only 10 orders again, in March.
    "customer_retention": [
        (JAN, JAN, 3, 3, 1.0),
        (JAN, MAR, 1, 3, 1 / 3),
        (FEB, FEB, 1, 1, 1.0),
    ],
    # Order-to-door minutes: 20 + 30, 15 + 15 and 30 + 10 for hour 18; 15 + 30 for hour 12.
    "door_time_by_hour": [(18, 40.0, 3, 66.67), (12, 45.0, 1, 100.0)],
    # Order 1 is reassigned. In March, order 2 is cancelled, 4 is reinstated and 6 is new.
    "delivery_corrections": [(JAN, 1, 0, 1, 0, 0), (MAR, 3, 1, 0, 1, 1)],
    # Order 2's trip starts during order 1's trip; order 3's starts exactly when order 1's ends.
    "runner_trip_overlaps": [(1, 3, 1, 2), (2, 1, 0, 1)],
    "exclusions_not_in_recipe": [(1, 3, 2, "Kale"), (2, 9, 1, None)],
    "order_feed_health": [
        (date(2025, 1, 1), 1, 1, 0, 1, 61),
        (date(2025, 1, 2), 0, 0, 0, 0, None),
        (date(2025, 1, 3), 0, 0, 0, 0, None),
        (date(2025, 1, 4), 1, 0, 1, 0, None),
    ],
    "total_items_ordered": [(6,)],
    "orders_per_customer": [(10, 2), (20, 1), (30, 1), (40, 1)],
    "delivered_order_count": [(4,)],
    "delivered_by_product": [("Meaty Mammoth", 3), ("Leafy Lantern", 2)],
    "customer_product_mix": [(10, 2, 1), (20, 0, 1), (30, 0, 1), (40, 1, 0)],
    # Order 2 has blank exclusions, so cleaning discards its extra.
    "change_breakdown": [(10, 2, 1), (20, 0, 1), (30, 1, 0), (40, 0, 1)],
    "delivered_changed_items": [(3,)],
    "delivered_both_changes": [(1,)],
    "volume_by_hour": [(12, 2), (18, 4)],
    "volume_by_weekday": [("Friday", 4), ("Saturday", 2)],
    "weekly_signups": [("2020-12-28", 1), ("2021-01-04", 2)],
    # Runner 1's per-pizza pickup wait times are 20, 20, 15 and 30 minutes.
    "avg_pickup_minutes": [(1, 21.25), (2, 15.0)],
    "prep_time_by_order_size": [(1, 20.0), (2, 20.0)],
    "avg_distance_per_customer": [(10, 10.0), (20, 5.0), (30, 2.0), (40, 6.0)],
    "duration_range": [(20,)],
    "delivery_speed": [(1, 1, 20.0), (1, 2, 20.0), (1, 3, 12.0), (2, 5, 12.0)],
    "runner_success_rate": [(1, 100.0), (2, 50.0)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), **INPUT_TABLES)


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_job_matches_hand_computed_result(spark, data_dir, job):
    assert_same_rows(discover_jobs()[job](spark, data_dir), EXPECTED_RESULTS[job])
