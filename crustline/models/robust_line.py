"""Huber regression of preparation time on order size.

The loss is quadratic up to a threshold and linear beyond it, so every order contributes but
outliers have bounded influence. MLlib's Huber regression is not used because it estimates a scale
jointly with the coefficients and cannot take a fixed threshold in minutes.
"""

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    sequence,
    when,
    zeroifnull,
)

from crustline.sources.scratch import materialize

# Each line search evaluates the step sizes 2^k for every k in this range, in a single pass.
STEP_EXPONENTS = (-40, 20)
# Small curvature assigned to orders beyond the threshold, to keep the Hessian non-singular.
OUTLIER_CURVATURE = 1e-6
TOLERANCE = 1e-9
MAX_PASSES = 300


def robust_prep_time_fit(orders: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Regress ``minutes`` on ``size``; return one row with the order count, intercept and slope."""
    # Both columns are small integers, so each pass can scan a histogram instead of the orders.
    histogram = materialize(
        orders.groupBy("size", "minutes").count(), "size-by-minutes"
    )
    intercept, slope = _minimise_huber_loss(histogram, threshold)
    return histogram.agg(
        zeroifnull(F.sum("count")).alias("orders"),
        lit(intercept).cast("double").alias("base_minutes"),
        lit(slope).cast("double").alias("minutes_per_pizza"),
    )


def _minimise_huber_loss(
    histogram: DataFrame, threshold: float
) -> tuple[float | None, float | None]:
    """Solve for the intercept and slope using Newton's method with a line search."""
    if not histogram.agg(F.min("size") < F.max("size")).first()[0]:
        return None, None
    coefs = np.zeros(2)
    current = _evaluate_step_sizes(histogram, coefs, np.zeros(2), threshold)[0]
    for _ in range(MAX_PASSES):
        hessian = [
            [current.curve_1, current.curve_x],
            [current.curve_x, current.curve_xx],
        ]
        direction = np.linalg.lstsq(hessian, _negative_gradient(current), rcond=0)[0]
        if (
            np.abs(direction).max() < TOLERANCE
            or np.abs(_negative_gradient(current)).max() < TOLERANCE
        ):
            break
        current = _select_best_step(
            _evaluate_step_sizes(histogram, coefs, direction, threshold), direction
        )
        coefs = coefs + current.step * direction
        if np.abs(current.step * direction).max() < TOLERANCE * max(
            1.0, np.abs(coefs).max()
        ):
            break
    else:
        raise ArithmeticError(f"the line did not settle within {MAX_PASSES} passes")
    return float(coefs[0]), float(coefs[1])


def _evaluate_step_sizes(
    histogram: DataFrame, coefs: np.ndarray, direction: np.ndarray, threshold: float
) -> list[Row]:
    """Return the negative gradient and Hessian terms at each step size, smallest step first."""
    size = col("size").cast("double")
    step = col("step")
    exponents = explode(sequence(*map(lit, STEP_EXPONENTS)))
    intercept, slope = (
        float(coef) + step * float(delta) for coef, delta in zip(coefs, direction)
    )
    residuals = (
        histogram.withColumn("exponent", exponents)
        .withColumn("step", F.pow(2.0, "exponent"))
        .withColumn("residual", col("minutes") - intercept - slope * size)
    )
    weight = threshold / greatest(F.abs("residual"), lit(threshold))
    neg_gradient = col("count") * weight * col("residual")
    curvature = col("count") * when(weight < 1, weight * OUTLIER_CURVATURE).otherwise(
        1.0
    )
    derivatives = residuals.groupBy("step").agg(
        F.sum(neg_gradient).alias("pull_1"),
        F.sum(neg_gradient * size).alias("pull_x"),
        F.sum(curvature).alias("curve_1"),
        F.sum(curvature * size).alias("curve_x"),
        F.sum(curvature * size * size).alias("curve_xx"),
    )
    return sorted(derivatives.collect())


def _negative_gradient(candidate: Row) -> np.ndarray:
    return np.array([candidate.pull_1, candidate.pull_x])


def _select_best_step(candidates: list[Row], direction: np.ndarray) -> Row:
    """Select the better of the two steps that bracket the minimum of the convex loss.

    The step with the smaller absolute directional derivative is returned.
    """
    descent_rates = [
        _negative_gradient(candidate) @ direction for candidate in candidates
    ]
    upper = next(
        (i for i, rate in enumerate(descent_rates) if rate <= 0), len(candidates) - 1
    )
    return candidates[
        min(max(upper - 1, 0), upper, key=lambda i: abs(descent_rates[i]))
    ]
