"""An interpretable text quality classifier based on a sparse rule ensemble.

Shallow trees are trained on statistics of labelled texts, and the path to each node becomes a rule.
Lasso logistic regression weights the rules and drops most of them (Friedman and Popescu,
"Predictive Learning via Rule Ensembles", 2008). The rest compile into a single column expression.
Feature extraction and scoring run in Spark; training collects only a bounded sample's statistics.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, lit, xxhash64

from crustline.llm.frames import unique_column_name, materialize_lookup
from crustline.llm.rule_fitting import Rule, generate_rules, fit_lasso_logistic
from crustline.llm.text_statistics import STATISTIC_NAMES, statistics_column

# Below 0.5 so that a document is dropped only when it is clearly more likely to be low quality.
MIN_QUALITY_SCORE = 0.3


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of high quality as the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, statistics_col: str) -> Column:
        """Return the probability of high quality as an expression over the statistics struct."""
        terms = [
            _rule_indicator(rule, statistics_col) * weight
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        sorted_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in sorted_rules
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
    num_trees: int = 24,
    max_depth: int = 4,
    l1_penalty: float = 0.001,
) -> RuleEnsemble:
    """Fit a rule ensemble on up to ``max_examples`` labelled documents, sampled by id hash.

    ``labels`` must have ``doc_id`` and a 0/1 column named by ``label_col``. Rows with any other label
    or a null id are ignored, conflicting labels resolve to 0, and duplicate rows count once.
    If either class is missing, the model scores every text with the smoothed positive rate.
    """
    examples = _collect_training_examples(docs, labels, label_col, max_examples)
    targets = examples["label"].to_numpy()
    if not 0 < targets.sum() < len(targets):
        return RuleEnsemble(
            math.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1)), {}
        )

    statistics = {name: examples[name].to_numpy() for name in STATISTIC_NAMES}
    rules = generate_rules(statistics, targets, num_trees, max_depth)
    rule_matrix = np.empty((len(targets), len(rules)), bool)
    for rule_index, rule in enumerate(rules):
        rule_matrix[:, rule_index] = np.all(
            [condition.holds(statistics) for condition in rule], axis=0
        )
    intercept, *weights = fit_lasso_logistic(rule_matrix, targets, l1_penalty).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def score_documents(
    docs: DataFrame, model: RuleEnsemble, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with the probability that the full text is high quality.

    The score depends only on the text, so identical texts score the same. Null text is scored as an
    empty string. All rows and other columns are preserved, and empty input produces empty output.
    """
    statistics_col = unique_column_name(
        docs.withColumn(output_col, lit(0)), "statistics"
    )
    with_statistics = docs.withColumn(
        statistics_col, statistics_column(docs.sparkSession, "text")
    )
    return with_statistics.withColumn(output_col, model.score(statistics_col)).drop(
        statistics_col
    )


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return rows whose ``score_documents`` score is at least ``min_score``, with all columns."""
    score_col = unique_column_name(docs, "score")
    return (
        score_documents(docs, model, score_col)
        .filter(col(score_col) >= min_score)
        .drop(score_col)
    )


def _rule_indicator(rule: Rule, statistics_col: str) -> Column:
    predicates = (
        f"`{statistics_col}`.{name} {comparison} {value!r}D"
        for name, comparison, value in rule
    )
    return expr(" AND ".join(predicates)).cast("double")


def _collect_training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> pa.Table:
    """Collect the sample's ``label`` and statistics, sorted so that training is deterministic."""
    valid_labels = labels.select("doc_id", col(label_col).cast("double").alias("label"))
    valid_labels = (
        valid_labels.filter(col("label").isin(0, 1)).groupBy("doc_id").min("label")
    )
    matched_labels = valid_labels.toDF("doc_id", "label").join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    texts = docs.select("doc_id", "text").join(
        materialize_lookup(sampled_labels, "example_ids"), "doc_id"
    )
    statistics = statistics_column(docs.sparkSession, "text").alias("statistics")
    examples = texts.select("doc_id", "label", statistics).select(
        "doc_id", "label", "statistics.*"
    )
    return examples.distinct().orderBy(examples.columns).limit(max_examples).toArrow()
