"""Isolate skewed orders, those with very many attempts or pizzas, from many-to-many joins."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crustline.operators.joins import (
    broadcast_if_small,
    find_hot_ids,
    collect_ids_if_small,
    skew_join,
)
from crustline.sources.scratch import materialize

# Approximate attempt and pizza counts at which an order is considered skewed. Below both, it joins
# to at most about a million rows, which a single task handles easily.
SKEW_ATTEMPTS_THRESHOLD = 100
SKEW_ITEMS_THRESHOLD = 10_000

CombineStrategy = Callable[[DataFrame, DataFrame], DataFrame]


def combine_with_skew_handling(
    items: DataFrame,
    attempts: DataFrame,
    default_strategy: CombineStrategy,
    skew_strategy: CombineStrategy,
    attempts_threshold: int = SKEW_ATTEMPTS_THRESHOLD,
) -> DataFrame:
    """Combine each order's items and attempts, using an equivalent strategy for skewed orders.

    A single job samples the ids of both tables to detect skewed orders. Usually there are none and
    ``skew_strategy`` is skipped. ``default_strategy`` does not need to handle hot ids.
    """
    hot_item_ids_df = find_hot_ids(items, "order_id", SKEW_ITEMS_THRESHOLD)
    hot_ids_df = find_hot_ids(attempts, "order_id", attempts_threshold).union(
        hot_item_ids_df
    )
    hot_ids = collect_ids_if_small(hot_ids_df, "order_id")
    if hot_ids is None:
        hot_ids_df = materialize(hot_ids_df.select("order_id"), "crowded-orders")
        hot_ids_df = broadcast_if_small(hot_ids_df, hot_ids_df.count())
        regular_dfs = [
            skew_join(df, hot_ids_df, "order_id", "left_anti")
            for df in (items, attempts)
        ]
        skewed_dfs = [
            skew_join(df, hot_ids_df, "order_id", "left_semi")
            for df in (items, attempts)
        ]
    elif hot_ids:
        is_skewed = col("order_id").isin(hot_ids)
        regular_dfs = [df.filter(~is_skewed) for df in (items, attempts)]
        skewed_dfs = [df.filter(is_skewed) for df in (items, attempts)]
    else:
        return default_strategy(items, attempts)
    return default_strategy(*regular_dfs).unionByName(skew_strategy(*skewed_dfs))
