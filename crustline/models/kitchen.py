"""Predict an order's preparation time from its size, number of changed pizzas and hour."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_insert,
    array_repeat,
    col,
    concat,
    greatest,
    hour,
    isnotnull,
    lit,
)

from crustline.models.holdout import split_at_cutoff
from crustline.operators.ordered import median_from_histogram
from crustline.sources.scratch import materialize

# Order sizes at which the marginal minutes per pizza may change, as ovens reach capacity.
SIZE_KNOTS = (4, 8)
# Ridge penalty strength, as a number of orders. It matters only for rare hours and sizes.
PRIOR_ORDERS = 10


def fit_prep_times(facts: DataFrame) -> LinearRegressionModel | None:
    """Fit a piecewise linear model to order facts with a preparation time; return None if empty.

    The model is fitted to the median of each feature combination, weighted by its order count,
    which makes it robust to outliers such as stuck orders and clock errors.
    """
    group_cols = ["pizza_count", "changed_count", "hour"]
    histogram = _with_hour(facts).groupBy(*group_cols, "prep_minutes").count()
    medians = median_from_histogram(
        histogram, group_cols, "prep_minutes", "count", F.sum("count").alias("orders")
    )
    medians = materialize(medians, "order-kinds")
    order_count = medians.agg(F.sum("orders")).first()[0]
    if not order_count:
        return None
    regression = LinearRegression(
        labelCol="median",
        weightCol="orders",
        predictionCol="predicted_minutes",
        regParam=PRIOR_ORDERS / order_count,
        standardization=False,
        solver="normal",
    )
    return regression.fit(_with_features(medians))


def predict_prep_times(
    model: LinearRegressionModel | None, orders: DataFrame
) -> DataFrame:
    """Add ``predicted_minutes`` to placed orders, or null if ``model`` is None."""
    if model is None:
        return orders.withColumn("predicted_minutes", lit(None).cast("double"))
    predictions = model.transform(_with_features(_with_hour(orders)))
    return predictions.select(*orders.columns, "predicted_minutes")


def backtest_prep_times(facts: DataFrame, cutoff: date) -> DataFrame:
    """Train on orders before the cutoff and predict the later ones."""
    labeled_orders = facts.filter(isnotnull("prep_minutes")).select(
        "order_id", "order_time", "pizza_count", "changed_count", "prep_minutes"
    )
    train_df, test_df = split_at_cutoff(
        materialize(labeled_orders, "timed-orders"), "order_time", cutoff
    )
    return predict_prep_times(fit_prep_times(train_df), test_df).drop(
        "order_time", "changed_count"
    )


def _with_hour(orders: DataFrame) -> DataFrame:
    return orders.withColumn("hour", hour("order_time"))


def _with_features(df: DataFrame) -> DataFrame:
    size = col("pizza_count")
    hinge_features = [greatest(size - knot, lit(0)) for knot in SIZE_KNOTS]
    count_features = array(size, col("changed_count"), *hinge_features).cast(
        "array<double>"
    )
    hour_one_hot = array_insert(array_repeat(lit(0.0), 23), col("hour") + 1, lit(1.0))
    return df.withColumn(
        "features", array_to_vector(concat(count_features, hour_one_hot))
    )
