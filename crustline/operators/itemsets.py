"""Count id co-occurrence in baskets. A basket is an ascending array of distinct ids."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    lit,
    posexplode,
    sequence,
    try_divide,
    when,
)

from crustline.operators.joins import global_aggregate
from crustline.operators.profiling import union_all
from crustline.sources.scratch import materialize

# Maximum number of a basket's ids whose pairs are generated from a single row.
CHUNK_SIZE = 32


def compute_pair_lifts(baskets: DataFrame) -> DataFrame:
    """Compute the ``baskets`` count and ``lift`` of each id pair ``a`` < ``b`` sharing a ``basket``.

    Before pairs are generated, baskets are split into chunks and grouped by the suffix starting at
    each chunk. This deduplicates identical baskets and spreads a large one over many tasks.
    """
    chunk_starts = sequence(lit(1), greatest(F.size("basket"), lit(1)), lit(CHUNK_SIZE))
    chunks = (
        baskets.withColumn("start", explode(chunk_starts))
        .groupBy(F.slice("basket", col("start"), F.size("basket")).alias("basket"))
        .agg(count("*").alias("weight"))
    )
    suffixes = _explode_with_suffix(chunks, "basket", F.slice("basket", 1, CHUNK_SIZE))
    suffixes = materialize(suffixes.withColumnRenamed("id", "a"), "basket-tails")
    pairs = (
        suffixes.select("a", explode("rest").alias("b"), "weight")
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("baskets"))
    )
    id_counts = suffixes.groupBy("a").agg(
        F.sum("weight").cast("double").alias("holding")
    )
    # Only a basket's last id has an empty suffix, so this counts each basket once.
    total_baskets = global_aggregate(
        suffixes, F.sum(when(F.size("rest") == 0, col("weight")))
    )
    expected_count = col("holding_a") * col("holding_b") / total_baskets
    return (
        pairs.join(id_counts.toDF("a", "holding_a"), "a")
        .join(id_counts.toDF("b", "holding_b"), "b")
        .select("a", "b", "baskets", (col("baskets") / expected_count).alias("lift"))
    )


def find_frequent_itemsets(
    baskets: DataFrame, min_support: float, max_size: int
) -> DataFrame:
    """Return each set of ``ids`` meeting ``min_support``, with its ``baskets`` and ``support``.

    Itemsets are extended one id at a time and infrequent ones are pruned, so the cost of a long
    basket depends on its frequent subsets. MLlib's FP-growth has no itemset size limit, and would
    enumerate every subset of a long basket that occurs frequently.
    """
    distinct_baskets = materialize(
        baskets.groupBy("basket").agg(count("*").alias("weight")), "baskets"
    )
    total_baskets = distinct_baskets.agg(F.sum("weight")).first()[0] or 0
    min_count = math.ceil(Fraction(str(min_support)) * total_baskets)

    def find_frequent_extensions(prefixes: DataFrame) -> DataFrame:
        return (
            prefixes.select("ids", explode("rest").alias("id"), "weight")
            .groupBy("ids", "id")
            .agg(F.sum("weight").alias("baskets"))
            .filter(col("baskets") >= min_count)
            .select(array_append("ids", col("id")).alias("ids"), "baskets")
        )

    prefixes = distinct_baskets.select(
        array().cast("array<bigint>").alias("ids"),
        col("basket").alias("rest"),
        "weight",
    )
    levels = [find_frequent_extensions(prefixes)]
    # At most (mean basket size / min_support) ids can be frequent, regardless of row count.
    frequent_ids = global_aggregate(levels[0], flatten(collect_list("ids")))
    prefixes = prefixes.withColumn("rest", array_intersect("rest", frequent_ids))
    for size in range(1, max_size):
        prefixes = _explode_with_suffix(prefixes, "rest", col("rest")).select(
            array_append("ids", col("id")).alias("ids"), "rest", "weight"
        )
        if size > 1:
            prefixes = prefixes.join(levels[-1], "ids", "left_semi")
        levels.append(find_frequent_extensions(prefixes))
    return union_all(levels).withColumn(
        "support", try_divide("baskets", lit(total_baskets))
    )


def _explode_with_suffix(df: DataFrame, column: str, prefix: Column) -> DataFrame:
    """Explode an array's ``prefix`` into one row per ``id``, with the later elements as ``rest``."""
    other_columns = [name for name in df.columns if name != column]
    exploded_df = df.select("*", posexplode(prefix).alias("position", "id"))
    suffix = F.slice(column, col("position") + 2, F.size(column))
    return exploded_df.select(*other_columns, "id", suffix.alias("rest"))
