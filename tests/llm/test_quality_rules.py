"""Test base quality rules against a Python reference, and boilerplate removal on synthetic hosts."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from crustline.llm.quality_rules import (
    QualityThresholds,
    apply_rules,
    build_rule_report,
)
from tests.llm.support import (
    CROSS_JOIN_PATTERN,
    EDGE_CASE_ROWS,
    PYTHON_OPERATOR_PATTERN,
    create_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, create_df, physical_plan

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
BOILERPLATE_TEMPLATE = (
    "Subscribe to our letter, issue {}, and never miss a story from the valley again"
)


def reference_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    n_repeated_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_repeated_lines,
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference_on_edge_cases_and_repetitive_text(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "A ", "b\n", "#🍕\t", "\n \n"]
    rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(100)]
    rows += [*EDGE_CASE_ROWS, (100, "spam " * 20_000)]
    report_df = build_rule_report(
        create_documents_df(spark, rows, "source", "key", "measures")
    )
    assert_same_rows(
        [row[:7] for row in report_df.collect()],
        [(n, *reference_quality_metrics(t)) for n, t in rows],
    )


def test_strips_boilerplate_per_host_and_drops_documents_left_too_short(spark):
    def make_boilerplate_row(doc_id: int, host: str | None) -> tuple:
        boilerplate = BOILERPLATE_TEMPLATE.format(doc_id)
        return (
            doc_id,
            f"{boilerplate.upper()}\n{generate_text(doc_id)}\n---\n  {boilerplate}!",
            host,
        )

    frequent_rows = [make_boilerplate_row(n, "a") for n in range(6)] + [
        make_boilerplate_row(n, None) for n in range(10, 16)
    ]
    rare_rows = [make_boilerplate_row(n, "b") for n in range(20, 25)]
    duplicate_rows = [(n, generate_text(30), "a") for n in range(30, 50)]
    short_rows = [(50, f"{BOILERPLATE_TEMPLATE}\n{generate_text(50, 9)}", "a")]
    docs_df = create_df(
        spark,
        SOURCE_DOCUMENT_SCHEMA,
        [*frequent_rows, frequent_rows[0], *rare_rows, *duplicate_rows, *short_rows],
    )

    stripped_rows = [
        (n, f"{generate_text(n)}\n---", host)
        for n, _, host in [*frequent_rows, frequent_rows[0]]
    ]
    lenient_thresholds = QualityThresholds(repeat_percent=100)
    assert_same_rows(
        apply_rules(docs_df, limits=lenient_thresholds),
        [*stripped_rows, *rare_rows, *duplicate_rows],
    )
    report = {
        row.doc_id: row[-4:]
        for row in build_rule_report(docs_df, limits=lenient_thresholds).collect()
    }
    assert (report[0], report[20]) == ((False, True, 2, 30), (False, True, 0, 0))
    assert report[50] == (False, False, 1, 15)


def test_boilerplate_on_large_host_must_exceed_ratio_or_line_ceiling(spark):
    rows = [
        (n, generate_text(n, 12) + "\nHome" * (n < 10) + "\nShop" * (n < 11), "a")
        for n in range(500)
    ]
    docs_df = create_df(spark, SOURCE_DOCUMENT_SCHEMA, rows)
    for thresholds, expected_removed in [
        (QualityThresholds(), 11),
        (QualityThresholds(line_ceiling=9), 21),
    ]:
        report_df = build_rule_report(docs_df, limits=thresholds)
        assert_same_rows(
            report_df.agg(F.sum("n_boilerplate_lines")), [(expected_removed,)]
        )


def test_preserves_columns_on_edge_cases_without_python_udfs_or_cross_joins(
    spark, recorded_plans
):
    docs_df = create_documents_df(
        spark, EDGE_CASE_ROWS, "source", "key", "Boilerplate", "host", "a.b"
    )
    filtered_df = apply_rules(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df,
        [
            row
            for row in docs_df.collect()
            if not reference_quality_metrics(row.text)[-1]
        ],
    )
    plans = "".join([*recorded_plans, physical_plan(filtered_df)])
    assert not PYTHON_OPERATOR_PATTERN.search(plans) and not CROSS_JOIN_PATTERN.search(
        plans
    )


def test_handles_empty_input(spark):
    empty_df = create_df(spark, SOURCE_DOCUMENT_SCHEMA, [])
    assert (
        apply_rules(empty_df).collect() == build_rule_report(empty_df).collect() == []
    )
