"""Test repair suggestions for unparseable delivery values. The values in this module are synthetic."""

from crustline.plans import audits
from tests.support import assert_same_rows, sample_dir, write_tables

EXPECTED_SUGGESTIONS = {
    "pickup_time": {
        "19/07/2024 20:41": "2024-07-19 20:41:00",
        " 2024-07-19T20:41:05": "2024-07-19 20:41:05",
        "07/19/2024 20:41": None,
        "2024-02-30 19:04:11": None,
        "pending": None,
    },
    "distance": {
        "4 KM": "4.00",
        "7,5 km": "7.50",
        "3.14159265358979323846264338 KM": "3.14",
        "0000001234567 Km": "1234567.00",
        "3 mi": "4.83",
        "800 m": "0.80",
        "1,250 metres": "1.25",
        "99999999999km": None,
        "9" * 20_000: None,
    },
    "duration": {
        "9 min": "9",
        "7.5 Minutes": "8",
        "1h": "60",
        "2 hours": "120",
        "1,5 h": "90",
        "1h 5m": "65",
        "1h 5min": "65",
        "1 hr 5 mins": "65",
        "100 hours and 75 minutes": "6075",
        "00:25": "25",
        "mins": None,
        "h": None,
    },
}


def test_reports_only_unparseable_values_with_suggestions(spark, tmp_path):
    valid_values = {"pickup_time": "null", "distance": "2km", "duration": " "}
    cases = [
        (column, *case)
        for column, cases in EXPECTED_SUGGESTIONS.items()
        for case in cases.items()
    ]
    attempts = [
        (1, 2, *{**valid_values, column: raw}.values(), None)
        for column, raw, _ in cases
    ]
    repairs_df = audits.delivery_value_repairs(
        spark, write_tables(tmp_path, runner_orders=attempts)
    )
    assert_same_rows(repairs_df, [(1, 2, *case) for case in cases])


def test_suggestions_are_parseable_and_cover_most_parse_failures(spark, tmp_path):
    repairs = audits.delivery_value_repairs(spark, sample_dir("sf0.01")).collect()
    repaired_rows = [
        (
            1,
            2,
            *[
                row.suggestion if row.column_name == name else None
                for name in EXPECTED_SUGGESTIONS
            ],
            None,
        )
        for row in repairs
        if row.suggestion
    ]
    assert len(repaired_rows) > 0.75 * len(repairs)
    data_dir = write_tables(tmp_path, runner_orders=repaired_rows)
    assert_same_rows(audits.delivery_value_repairs(spark, data_dir), [])
