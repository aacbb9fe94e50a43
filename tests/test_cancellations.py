"""Tests for classifying cancellations by cause. The reason strings here are synthetic."""

from pyspark.sql.functions import col

from crustline.plans import runners
from crustline.reports.cancellations import classify_cancellation_cause
from tests.support import assert_same_rows, create_df, sample_dir, write_tables

EXPECTED_CAUSES = {
    "Nobody at the door": "customer",
    "PAYMENT DECLINED": "customer",
    "she changed her mind": "customer",
    "Cancelled by the customer": "customer",
    "Oven out of order": "kitchen",
    "ANNULÉ AU COMPTOIR": "kitchen",
    "Waited too long": "kitchen",
    " Flat tyre ": "runner",
    "ran out of petrol": "runner",
    "ring twice " * 500 + "then the scooter broke down": "runner",
    "Storm warning, then a puncture": "external",
    "Puncture, then a storm": "runner",
    "Customer ordered by accident": "customer",
    "Chef dropped the pizza": "kitchen",
    "App crashed": "external",
    "Call dropped": "external",
    "Runner took too long": "runner",
    "Runner went to the wrong address": "runner",
    "Driver cancelled": "runner",
    "our courier overslept": "runner",
    "Sorry - the cook mixed up two tickets": "kitchen",
    "Recipient fell asleep": "customer",
    "Box eaten by a rider": "runner",
    "Customer cancelled because the driver was rude": "runner",
    "Runner gave up due to heavy snowfall": "external",
    "Guest complained that the courier never rang": "runner",
    "Runner could not reach the customer": "customer",
    "Driver says nobody was home": "customer",
    "Runner was robbed": "unknown",
    "Accident": "unknown",
    "dropped": "unknown",
    "It took too long": "unknown",
    "order got lost": "unknown",
    "unproven": "unknown",
    "n/a": "unknown",
    "\t": "unknown",
}


def test_classifies_reasons_by_cause(spark):
    reasons_df = create_df(spark, "reason string", zip(EXPECTED_CAUSES))
    assert (
        dict(
            reasons_df.select(
                "reason", classify_cancellation_cause(col("reason"))
            ).collect()
        )
        == EXPECTED_CAUSES
    )


def test_cause_groups_cover_all_cancellations_with_few_unknowns(spark):
    data_dir = sample_dir("sf0.01")
    groups = runners.cancellation_cause_groups(spark, data_dir).collect()
    assert_same_rows(
        runners.cancellation_reasons(spark, data_dir), [row[1:5] for row in groups]
    )
    assert sum(row.share for row in groups if row.cause == "unknown") < 0.1
    assert {row.reason for row in groups if row.counts_against_runner} == {"flat tyre"}


def test_fair_success_rate_counts_only_runner_caused_cancellations(spark, tmp_path):
    reasons_by_runner = {
        1: [None, "", "null", "Flat tyre", "Out of dough", "No answer", "Snow", "?"],
        2: ["Oven fire"],
        None: ["Flat tyre"],
    }
    attempts = [
        (7, runner_id, None, None, None, reason)
        for runner_id, reasons in reasons_by_runner.items()
        for reason in reasons
    ]
    rates_df = runners.runner_fair_success_rate(
        spark, write_tables(tmp_path, runner_orders=attempts)
    )
    expected = [
        (1, 8, 3, 1, 1, 1, 1, 1, 37.5, 75.0),
        (2, 1, 0, 0, 1, 0, 0, 0, 0.0, None),
    ]
    assert_same_rows(rates_df, expected)
