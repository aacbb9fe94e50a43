"""Test column expressions against hand-picked cases and exact arithmetic.

The malformed strings in this module are synthetic.
"""

import math
import re
from datetime import date
from fractions import Fraction

import pytest
from hypothesis import given, strategies
from hypothesis import settings as hypothesis_settings
from pyspark.sql.functions import col

from crustline.functions import missing, parsing, rounding, times
from crustline.operators.cleaning import parse_distance, parse_duration
from tests.support import at, create_df, settings

few_large_examples = hypothesis_settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


@pytest.fixture(
    params=[
        {"spark.sql.ansi.enabled": "true"},
        {"spark.sql.ansi.enabled": "false"},
        {
            "spark.sql.codegen.wholeStage": "false",
            "spark.sql.codegen.factoryMode": "NO_CODEGEN",
        },
    ],
    ids=["ansi", "lenient", "interpreted"],
)
def any_mode(spark, request):
    with settings(spark, request.param):
        yield spark


def evaluate(spark, function, types: list[str], arguments: list[tuple]) -> list:
    """Evaluate a column function on the executors and return one result per argument tuple."""
    schema = ", ".join(
        ["n int", *[f"c{i} {data_type}" for i, data_type in enumerate(types)]]
    )
    df = create_df(
        spark, schema, [(n, *values) for n, values in enumerate(arguments)]
    ).repartition(2)
    results = df.select("n", function(*map(col, df.columns[1:]))).collect()
    return [value for _, value in sorted(results)]


def assert_cases(spark, function, cases: dict, data_type: str = "string") -> None:
    values = evaluate(spark, function, [data_type], [(case,) for case in cases])
    assert dict(zip(cases, values)) == cases


def round_half_away_from_zero(value: Fraction) -> int:
    return int(math.copysign(1, value)) * math.floor(abs(value) + Fraction(1, 2))


def test_null_if_missing(spark):
    null_cases = dict.fromkeys([None, "", "   ", "null", "NULL", "nuLL"])
    unchanged_cases = {
        text: text for text in [" null", "null ", "nullable", "\t", " ", " 4 "]
    }
    assert_cases(spark, missing.null_if_missing, null_cases | unchanged_cases)


def test_parse_distance(any_mode):
    valid = {"20km": 20, "13.4 km": 13, "2.5": 3, "-2.5km": -3, " 6 km ": 6, "1km2": 12}
    edge_cases = {"2147483647.4": 2147483647, "2.4" + "9" * 60: 2, "0" * 60 + "7": 7}
    invalid = [
        "4 KM",
        "3 mi",
        "7,5 km",
        "km",
        "",
        "null",
        "2147483647.5",
        "1e2",
        "5.",
        "5\n",
    ]
    assert_cases(
        any_mode,
        parse_distance,
        valid | edge_cases | dict.fromkeys([*invalid, "9" * 60]),
    )


def test_parse_duration(spark):
    valid = {"32 minutes": 32, "25mins": 25, "15 minute": 15, "40": 40, "0.4 minute": 0}
    assert_cases(
        spark,
        parse_duration,
        valid | dict.fromkeys(["9 min", "5 Minutes", "1h 5m", None]),
    )


def test_parse_timestamp(any_mode):
    valid = ["2024-03-10 02:30:00", "2024-02-29 23:59:59", "1969-12-31 00:00:01"]
    invalid = [
        *[
            "2023-02-29 10:00:00",
            "2024-03-10 24:00:00",
            "2024-03-10T10:00:00",
            "2024-03-10",
        ],
        *[
            "0000-01-01 00:00:00",
            "2024-03-10 10:00:0Z",
            "2024-03-10 10:00:00 ",
            "null",
            "",
        ],
    ]
    cases = {text: at(text) for text in valid} | dict.fromkeys(invalid)
    assert_cases(any_mode, parsing.parse_timestamp, cases)


def test_parse_id_list_and_id_set(any_mode):
    cases = {
        None: [],
        "null": [],
        "7, 7,": [7, 7],
        " 07 ,,6.5,-1.5": [7, 7, -2],
        "7;8, 1 2,\t3,4\n,５,9": [9],
        "3,9223372036854775807.5,9223372036854775807," + "9" * 40: [3, 2**63 - 1],
    }
    assert_cases(any_mode, parsing.parse_id_list, cases)
    assert_cases(
        any_mode,
        parsing.parse_id_set,
        {text: sorted(set(ids)) for text, ids in cases.items()},
    )


@few_large_examples
@given(strategies.lists(strategies.text("0159,,,  .-+x\t", max_size=14), min_size=150))
def test_parse_id_list_matches_reference_parser(spark, texts):
    def parse_expected_ids(text):
        tokens = [token.strip(" ") for token in text.split(",")]
        return [
            round_half_away_from_zero(Fraction(t))
            for t in tokens
            if re.fullmatch(r"[+-]?\d+(\.\d+)?", t)
        ]

    assert_cases(
        spark, parsing.parse_id_list, {text: parse_expected_ids(text) for text in texts}
    )


def test_round_ratio_matches_exact_arithmetic(spark):
    pairs = [(n, d) for n in range(-410, 410) for d in (-200, -7, 3, 8, 40, 200, 1600)]
    pairs += [(60 * (2**31 - 1), d) for d in (7, 32, 160, 2400)]
    expected = [round_half_away_from_zero(Fraction(100 * n, d)) / 100 for n, d in pairs]
    assert (
        evaluate(spark, rounding.round_ratio, ["bigint", "bigint"], pairs) == expected
    )


def test_round_ratio_returns_null_for_zero_divisor_or_null_input(spark):
    pairs = [(1, 0), (1, None), (None, 1)]
    assert (
        evaluate(spark, rounding.round_ratio, ["bigint", "bigint"], pairs) == [None] * 3
    )


def test_round_float_rounds_half_away_from_zero_despite_float_error(spark):
    cases = {
        1.005: 1.01,
        -1.005: -1.01,
        15.625: 15.63,
        1.0049999: 1.0,
        -0.001: 0.0,
        None: None,
    }
    assert_cases(spark, rounding.round_float, cases, "double")


def test_minutes_between_truncates_toward_zero_and_ignores_dst(spark):
    cases = {
        ("2024-05-01 10:00:50", "2024-05-01 10:02:10"): 1,
        ("2024-05-01 10:02:10", "2024-05-01 10:00:50"): -1,
        ("2024-05-01 10:00:00.000001", "2024-05-01 10:01:00"): 0,
        ("2024-03-10 02:30:00", "2024-03-10 03:10:00"): 40,
        ("2024-11-03 00:30:00", "2024-11-03 02:30:00"): 120,
    }
    pairs = [(at(start), at(end)) for start, end in cases]
    minutes = evaluate(spark, times.minutes_between, ["timestamp_ntz"] * 2, pairs)
    assert minutes == list(cases.values())


def test_hour_start_is_not_shifted_in_dst_gap(spark):
    cases = {at("2024-03-10 02:30"): at("2024-03-10 02:00")}
    assert_cases(spark, times.hour_start, cases, "timestamp_ntz")


def test_week_start(spark):
    mondays = {
        date(2021, 1, 3): date(2020, 12, 28),
        date(2021, 1, 4): date(2021, 1, 4),
        None: None,
    }
    fridays = {
        date(2020, 12, 31): date(2020, 12, 25),
        date(2021, 1, 7): date(2021, 1, 1),
    }
    assert_cases(spark, times.week_start, mondays, "date")
    assert_cases(
        spark, lambda day: times.week_start(day, date(2021, 1, 1)), fridays, "date"
    )
