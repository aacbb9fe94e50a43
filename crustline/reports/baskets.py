"""Market basket analysis of products within an order and toppings on a pizza."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat_ws,
    isnotnull,
    size,
    sort_array,
    split,
)

from crustline.functions.missing import has_value
from crustline.functions.parsing import parse_id_set
from crustline.operators.cleaning import filter_without_pushdown
from crustline.operators.itemsets import find_frequent_itemsets, compute_pair_lifts
from crustline.operators.sketches import find_heavy_hitters


def pizza_pairs_ordered_together(customer_orders: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of products ordered together."""
    baskets = (
        customer_orders.filter(isnotnull("order_id") & isnotnull("pizza_id")).groupBy(
            "order_id"
        )
        # collect_set deduplicates, so the menu size bounds each basket even for very large orders.
        .agg(sort_array(collect_set("pizza_id")).alias("basket"))
    )
    return compute_pair_lifts(baskets).toDF(
        "pizza_id_a", "pizza_id_b", "orders", "lift"
    )


def frequent_extra_sets(
    customer_orders: DataFrame, min_support: float = 0.005, max_size: int = 4
) -> DataFrame:
    """Find itemsets of extras that meet ``min_support`` among pizzas with at least one extra."""
    baskets = customer_orders.select(parse_id_set(col("extras")).alias("basket"))
    itemsets = find_frequent_itemsets(
        filter_without_pushdown(baskets, size("basket") > 0), min_support, max_size
    )
    return itemsets.select(
        _format_ids(col("ids")).alias("topping_ids"),
        size("ids").alias("set_size"),
        col("baskets").alias("pizzas"),
        "support",
    )


def approx_frequent_variants(
    customer_orders: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find product variants that account for at least ``min_share`` of all customised pizzas.

    Counts are approximate, and variants with at least half that share may also be returned.
    """
    has_exclusions_or_extras = has_value(col("exclusions")) | has_value(col("extras"))
    parsed_items = customer_orders.filter(
        isnotnull("pizza_id") & has_exclusions_or_extras
    ).select(
        "pizza_id",
        _format_ids(parse_id_set(col("exclusions"))).alias("excluded"),
        _format_ids(parse_id_set(col("extras"))).alias("added"),
    )
    changed_items = filter_without_pushdown(
        parsed_items, (col("excluded") != "") | (col("added") != "")
    )
    variants = changed_items.select(
        concat_ws("/", "pizza_id", "excluded", "added").alias("variant")
    )
    parts = split("variant", "/")
    return find_heavy_hitters(variants, "variant", min_share).select(
        parts[0].cast("bigint").alias("pizza_id"),
        parts[1].alias("excluded_ids"),
        parts[2].alias("extra_ids"),
        col("estimate").alias("pizzas"),
    )


def _format_ids(ids: Column) -> Column:
    return array_join(ids.cast("array<string>"), ",")
