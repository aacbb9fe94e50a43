"""Customer segmentation by order size, share of changed pizzas and time of day."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    lit,
    stddev_pop,
    when,
)

from crustline.functions.terms import is_changed
from crustline.sources.scratch import materialize

FEATURE_COLUMNS = ("pizzas_per_order", "changed_share", "lunch_share", "night_share")
LUNCH_HOURS = (11, 12, 13, 14)
NIGHT_HOURS = (22, 23, 0, 1, 2, 3, 4)


def build_customer_features(items: DataFrame) -> DataFrame:
    """Compute each customer's pizzas per order and shares of changed, lunch and night pizzas."""
    hour = F.hour("order_time")
    return (
        items.dropna(subset=["customer_id", "order_id", "order_time"])
        .groupBy("customer_id")
        .agg(
            (count("*") / count_distinct("order_id")).alias("pizzas_per_order"),
            avg(is_changed().cast("int")).alias("changed_share"),
            avg(hour.isin(*LUNCH_HOURS).cast("int")).alias("lunch_share"),
            avg(hour.isin(*NIGHT_HOURS).cast("int")).alias("night_share"),
        )
    )


def segment_customers(
    items: DataFrame, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Return the output of `build_customer_features` with a k-means ``segment`` column.

    Features are scaled to unit variance before clustering.
    """
    features = materialize(build_customer_features(items), "customer-habits")
    stddev_exprs = [
        when(F.min(name) < F.max(name), stddev_pop(name)) for name in FEATURE_COLUMNS
    ]
    stddevs = zip(FEATURE_COLUMNS, features.agg(*stddev_exprs).first())
    scaled_cols = [col(name) / stddev for name, stddev in stddevs if stddev]
    if not scaled_cols:
        return features.withColumn("segment", lit(0))
    vectors = features.withColumn("features", array_to_vector(array(*scaled_cols)))
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.02, predictionCol="segment"
    )
    return kmeans.fit(vectors).transform(vectors).drop("features")
