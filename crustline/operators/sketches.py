"""Approximate counts from fixed-size sketches, for when exact counting would shuffle too much."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from crustline.operators.joins import global_aggregate

# 2^14 registers give a standard error of 0.8%.
HLL_REGISTER_BITS = 14

# The map tasks' sketches are merged in this many groups, so that no single task merges them all.
MERGE_GROUPS = 64


def estimate_distinct(column: str) -> Column:
    """Return a HyperLogLog aggregate that estimates the number of distinct non-null ids.

    An unmerged sketch's estimate depends on row order, while a merged one's does not. Merging
    the sketch with itself makes the result deterministic for a given set of ids.
    """
    sketch = hll_sketch_agg(column, HLL_REGISTER_BITS)
    return hll_sketch_estimate(hll_union(sketch, sketch))


def find_heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the frequent values of a non-null column, each with a row count ``estimate``.

    Every value with at least ``min_share`` of the rows is returned, and none with less than half
    that share. The error is at most ``min_share / 4`` of the total row count. This takes a single
    pass, and each task shuffles one sketch regardless of cardinality.
    """
    # The sketch's error is at most 3.5 / capacity of its row count, and its load factor is 3/4.
    max_items_tracked = math.ceil(0.75 * 3.5 / (min_share / 4))
    sketches = df.groupBy(spark_partition_id() % MERGE_GROUPS).agg(
        call_function(
            "approx_top_k", col(column), lit(max_items_tracked), lit(max_items_tracked)
        ).alias("top"),
        count("*").alias("seen"),
    )
    # Store each group's row count alongside its counters, using null as a sentinel item.
    row_count_entry = struct(lit(None).alias("item"), col("seen").alias("count"))
    estimates = (
        sketches.select(inline(concat("top", array(row_count_entry))))
        .groupBy(col("item").alias(column))
        .agg(F.sum("count").alias("estimate"))
    )
    total_rows = global_aggregate(
        estimates, F.sum(when(isnull(column), col("estimate")))
    )
    return estimates.filter(
        isnotnull(column) & (col("estimate") >= total_rows * 0.75 * min_share)
    )
