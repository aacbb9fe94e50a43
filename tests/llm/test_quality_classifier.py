"""Tests for the rule ensemble classifier: text statistics, rule generation and held-out accuracy."""

import math

import numpy as np
import pytest

from crustline.llm.quality_classifier import (
    RuleEnsemble,
    drop_low_quality,
    fit_rule_ensemble,
    score_documents,
)
from crustline.llm.rule_fitting import Condition, generate_rules, fit_lasso_logistic
from crustline.llm.text_statistics import STATISTIC_NAMES, text_statistics
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import assert_same_rows, create_df, physical_plan

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_labeled_example(doc_id: int) -> tuple[int, str, int]:
    """Return a labeled document: prose (1) or one of three kinds of synthetic junk (0)."""
    text = generate_text(doc_id, 30 + doc_id % 90)
    junk_texts = [
        text.replace(" ", "$$ "),
        text.upper().replace(" ", "!! "),
        f"{text[:20]} " * 30,
    ]
    return (doc_id, junk_texts[doc_id % 7], 0) if doc_id % 7 < 3 else (doc_id, text, 1)


EXAMPLES = [make_labeled_example(doc_id) for doc_id in range(400)]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = create_documents_df(
        spark, [*(row[:2] for row in EXAMPLES), *EDGE_CASE_ROWS], "label", "statistics"
    )
    labels = [
        (n, quality if n % 50 else 1 - quality) for n, _, quality in EXAMPLES[:300]
    ]
    labels += [(None, 1), (-1, 0), (-2, None), (-7, 5), (-9, 1), (-9, 1), (9999, 0)]
    return fit_rule_ensemble(
        docs_df, create_df(spark, LABEL_SCHEMA, labels), max_examples=250
    )


def test_text_statistics_match_hand_computed_values():
    stats, empty_stats = text_statistics(
        [b"GO go 42!\nGO go 42!\n#done", b""]
    ).to_pylist()
    char_ratios = [4 / 25, 4 / 25, 1 / 25, 0, 2 / 25, 6 / 25, 12 / 25]
    word_stats = [7, 19 / 7, 6 / 7, 0, 3 / 7, 4 / 7, 2 / 7]
    assert list(stats.values()) == pytest.approx(
        [*char_ratios, *word_stats, 23 / 3, 9 / 23, 1 / 3]
    )
    assert empty_stats == dict.fromkeys(STATISTIC_NAMES, 0)


def test_repetition_statistics_are_independent_of_text_length():
    short_stats, long_stats = text_statistics(
        [generate_text(1, n_words).encode() for n_words in (400, 40_000)]
    ).to_pylist()
    for name in ("distinct_word_share", "top_word_share", "repeated_pair_share"):
        assert long_stats[name] == pytest.approx(short_stats[name], abs=0.05)


def test_generates_one_rule_per_tree_node():
    values = np.repeat([0.0, 1.0, 2.0], [300, 100, 20])
    rules = generate_rules({"x": values}, (values == 1).astype(float), trees=1, depth=3)
    rule_strings = [" and ".join(map(str, rule)) for rule in rules]
    assert rule_strings == ["x <= 0.5", "x > 0.5", "x > 1.5", "x <= 1.5 and x > 0.5"]
    assert (
        generate_rules({"x": np.zeros(4)}, np.arange(4.0) % 2, trees=3, depth=3) == []
    )


def test_lasso_weights_satisfy_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 40)) < 0.3
    labels = (
        rng.random(3000) < 1 / (1 + np.exp(1 - 3 * features[:, 0] + 2 * features[:, 1]))
    ).astype(float)
    intercept, *weights = fit_lasso_logistic(features, labels, penalty=0.01)
    errors = 1 / (1 + np.exp(-intercept - features @ weights)) - labels
    gradient = errors @ features / 3000
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert [errors.mean(), *gradient[:2]] == pytest.approx([0, -0.01, 0.01], abs=1e-4)
    assert np.abs(gradient[2:]).max() <= 0.01


def test_drops_held_out_junk_in_one_pass(spark, model):
    docs_df = create_documents_df(
        spark, [row[:2] for row in EXAMPLES[300:]], "score", "statistics"
    )
    filtered_df = drop_low_quality(docs_df, model)
    expected_ids = {doc_id for doc_id, _, quality in EXAMPLES[300:] if quality}
    assert len({row.doc_id for row in filtered_df.collect()} ^ expected_ids) <= 2
    assert filtered_df.columns == docs_df.columns
    assert physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert 0 < len(model.weights) < 60


def test_compiled_scores_match_reference_on_edge_cases(spark, model):
    def reference_score(text: str | None) -> float:
        [stats] = text_statistics([(text or "").encode()]).to_pylist()
        log_odds = model.intercept + sum(
            weight
            for rule, weight in model.weights.items()
            if all(
                (stats[name] > threshold) == (op == ">") for name, op, threshold in rule
            )
        )
        return 1 / (1 + math.exp(-log_odds))

    scored_df = score_documents(
        create_documents_df(spark, EDGE_CASE_ROWS, "score"), model
    )
    assert_same_rows(
        scored_df,
        [(doc_id, text, reference_score(text)) for doc_id, text in EDGE_CASE_ROWS],
    )


def test_model_str_lists_intercept_and_rules():
    model = RuleEnsemble(2.0, {(Condition("n_words", "<=", 9.5),): -4.25})
    assert str(model) == "+2.00\n-4.25 if n_words <= 9.5"


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = create_documents_df(spark, [(1, "a"), (2, None)])
    model = fit_rule_ensemble(docs_df, create_df(spark, LABEL_SCHEMA, labels))
    assert_same_rows(
        score_documents(docs_df, model).select("score"), [(score,), (score,)]
    )


def test_handles_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    model = fit_rule_ensemble(empty_df, create_df(spark, LABEL_SCHEMA, [(1, 1)]))
    assert drop_low_quality(empty_df, model).collect() == []
