"""Extract rules from decision trees and fit lasso weights on a bounded in-memory sample."""

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

NEWTON_STEPS = 25
COORDINATE_STEPS = 2_000
TOLERANCE = 1e-9

# Maps each statistic name to its values, one per example.
Statistics = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """A threshold comparison (``<=`` or ``>``) on a single statistic."""

    statistic: str
    comparison: str
    value: float

    def holds(self, statistics: Statistics) -> np.ndarray:
        """Return a boolean mask of the examples that satisfy the condition."""
        return (statistics[self.statistic] > self.value) == (self.comparison == ">")

    def __str__(self) -> str:
        return f"{self.statistic} {self.comparison} {self.value:.4g}"


Rule = tuple[Condition, ...]


def generate_rules(
    statistics: Statistics, labels: np.ndarray, trees: int, depth: int
) -> list[Rule]:
    """Return the decision paths to all nodes of a random forest as rules, shortest first."""
    rng = np.random.default_rng(0)
    feature_names = list(statistics)

    def iter_paths(row_indices: np.ndarray, path: Rule) -> Iterator[Rule]:
        if len(path) == depth or np.ptp(labels[row_indices]) == 0:
            return
        candidates = rng.choice(
            feature_names, math.ceil(math.sqrt(len(feature_names))), replace=False
        ).tolist()
        splits = [
            (
                *_find_best_split(statistics[name][row_indices], labels[row_indices]),
                name,
            )
            for name in candidates
        ]
        purity, threshold, name = max(splits)
        for comparison in ("<=", ">") if purity else ():
            child_path = (*path, Condition(name, comparison, threshold))
            # Keep the last condition per (statistic, comparison), since it is the tightest bound.
            yield tuple(
                sorted({condition[:2]: condition for condition in child_path}.values())
            )
            yield from iter_paths(
                row_indices[child_path[-1].holds(statistics)[row_indices]], child_path
            )

    bootstrap_samples = (
        rng.integers(len(labels), size=len(labels)) for _ in range(trees)
    )
    rules = {
        rule
        for row_indices in bootstrap_samples
        for rule in iter_paths(row_indices, ())
    }
    return sorted(rules, key=lambda rule: (len(rule), rule))


def fit_lasso_logistic(
    rule_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an L1-regularised logistic regression and return the intercept and one weight per rule.

    ``rule_matrix`` indicates which examples (rows) satisfy which rules (columns). The objective is
    the mean logistic loss plus ``penalty`` times the sum of absolute weights. Columns are not
    standardised, so a low-support rule needs a large effect to be selected, which suppresses noise.
    """
    # Deduplicate examples with the same label and rule matches into one weighted row.
    patterns = np.packbits(np.column_stack([labels == 1, rule_matrix]), axis=1)
    _, row_indices, counts = np.unique(
        patterns, axis=0, return_index=True, return_counts=True
    )
    design_matrix = np.column_stack(
        [np.ones(len(row_indices), bool), rule_matrix[row_indices]]
    ).astype(np.float32)
    labels = labels[row_indices].astype(np.float32)
    sample_weights = (counts / len(rule_matrix)).astype(np.float32)
    penalties = np.append(0, np.full(rule_matrix.shape[1], penalty))
    weights = np.zeros(len(penalties))
    for _ in range(NEWTON_STEPS):
        probabilities = (
            1 + np.tanh(design_matrix @ weights.astype(np.float32) / 2)
        ) / 2
        gradient = (sample_weights * (probabilities - labels)) @ design_matrix
        # Update only the active set: weights that are nonzero or whose gradient reaches the penalty.
        active = np.flatnonzero((weights != 0) | (np.abs(gradient) >= penalties))
        scaled_design = design_matrix[:, active]
        scaled_design *= np.sqrt(
            sample_weights * np.maximum(probabilities * (1 - probabilities), 1e-4)
        )[:, None]
        hessian = scaled_design.T @ scaled_design
        weights[active] = _run_coordinate_descent(
            weights[active], gradient[active], hessian, penalties[active]
        )
    return weights


def _find_best_split(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the Gini purity and threshold of the best split; purity is 0 if all values are equal."""
    order = np.argsort(values)
    values = values[order]
    cum_positives = np.cumsum(labels[order])
    left_counts = np.arange(1, len(order))
    purity = (
        cum_positives[:-1] ** 2 / left_counts
        + (cum_positives[-1] - cum_positives[:-1]) ** 2 / left_counts[::-1]
    )
    purity[values[:-1] == values[1:]] = 0
    best = purity.argmax()
    return float(purity[best]), float(values[best] + values[best + 1]) / 2


def _run_coordinate_descent(
    weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise an L1-penalised quadratic by greedily updating the weight with the largest gain."""
    curvature = hessian.diagonal()
    for _ in range(COORDINATE_STEPS):
        unpenalized = weights - gradient / curvature
        targets = np.sign(unpenalized) * np.maximum(
            np.abs(unpenalized) - penalties / curvature, 0
        )
        gains = curvature * (targets - weights) ** 2
        best = gains.argmax()
        if gains[best] < TOLERANCE:
            break
        gradient = gradient + hessian[best] * (targets[best] - weights[best])
        weights[best] = targets[best]
    return weights
