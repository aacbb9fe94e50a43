"""Topping reports: recipes, extras and exclusions.

Each id list is parsed independently, so ``items`` here means the losslessly cleaned items. Raw
order rows give the same results, because null placeholders and blanks contain no ids.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    explode_outer,
    isnotnull,
    size,
    sort_array,
    when,
)

from crustline.functions.parsing import parse_id_list, parse_id_set
from crustline.functions.terms import is_changed
from crustline.functions.times import week_start
from crustline.operators.id_lists import explode_id_list, explode_ids_with_position
from crustline.operators.joins import skew_join
from crustline.operators.order_lines import delivered_lines, build_order_lines
from crustline.operators.ordered import with_count_rank
from crustline.sources.scratch import materialize


def explode_recipe_toppings(recipes: DataFrame) -> DataFrame:
    """Explode recipes into one ``pizza_id`` and ``topping_id`` row per parseable token."""
    return explode_id_list(recipes, "toppings", "topping_id")


def tokens_by_position(recipes: DataFrame, customer_orders: DataFrame) -> DataFrame:
    """Explode the all-digit ids in recipes, exclusions and extras, with owner id and position."""
    recipe_lists = recipes.unpivot(
        col("pizza_id").alias("owner_id"), ["toppings"], "list_name", "ids"
    )
    order_lists = customer_orders.unpivot(
        col("order_id").alias("owner_id"), ["exclusions", "extras"], "list_name", "ids"
    )
    tokens = explode_ids_with_position(
        recipe_lists.unionByName(order_lists), "ids", "topping_id"
    )
    return tokens.select("list_name", "owner_id", "position", "topping_id")


def recipe_topping_names(
    recipes: DataFrame, toppings: DataFrame, pizza_names: DataFrame
) -> DataFrame:
    """Count each product's distinct standard toppings and list their names."""
    recipe_toppings = (
        recipes.filter(isnotnull("pizza_id"))
        .select(
            "pizza_id", explode_outer(parse_id_set(col("toppings"))).alias("topping_id")
        )
        .distinct()
    )
    topping_summary = (
        _with_topping_name(recipe_toppings, toppings)
        .groupBy("pizza_id")
        .agg(
            count("topping_id").alias("topping_count"),
            (count("topping_id") - count("topping_name")).alias("unnamed_count"),
            array_join(sort_array(collect_list("topping_name")), ", ").alias(
                "topping_names"
            ),
        )
    )
    name_lookup = pizza_names.groupBy("pizza_id").agg(
        F.min("pizza_name").alias("pizza_name")
    )
    return topping_summary.join(name_lookup, "pizza_id", "left").select(
        "pizza_id", "pizza_name", "topping_count", "unnamed_count", "topping_names"
    )


def order_topping_changes(customer_orders: DataFrame, toppings: DataFrame) -> DataFrame:
    """Return one row per id in a pizza's exclusions or extras, with the topping name."""
    change_lists = _unpivot_change_lists(
        customer_orders, "order_id", "customer_id", "pizza_id"
    )
    return _with_topping_name(
        explode_id_list(change_lists, "ids", "topping_id"), toppings
    )


def topping_change_ranking(
    customer_orders: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Rank toppings by pizza count, separately for extras and exclusions."""
    counts = (
        _unpivot_change_lists(customer_orders, "customer_id")
        .withColumn("topping_id", explode(parse_id_set(col("ids"))))
        .groupBy("change_type", "topping_id")
        .agg(
            count("*").alias("pizzas"), count_distinct("customer_id").alias("customers")
        )
    )
    counts = materialize(counts, "topping-counts")
    ranked = with_count_rank(counts, "popularity_rank", "pizzas", by="change_type")
    return _with_topping_name(ranked, toppings).select(
        "change_type",
        "topping_id",
        "topping_name",
        "pizzas",
        "customers",
        "popularity_rank",
    )


def exclusions_not_in_recipe(
    customer_orders: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Count pizzas per product and excluded topping, where that topping is not in the recipe."""
    unmatched_exclusions = (
        customer_orders.filter(isnotnull("pizza_id"))
        .select(
            "pizza_id", explode(parse_id_set(col("exclusions"))).alias("topping_id")
        )
        .groupBy("pizza_id", "topping_id")
        .agg(count("*").alias("pizzas"))
        .join(explode_recipe_toppings(recipes), ["pizza_id", "topping_id"], "left_anti")
    )
    return _with_topping_name(unmatched_exclusions, toppings)


def with_portions(items: DataFrame, recipes: DataFrame) -> DataFrame:
    """Add ``topping_ids``: the recipe minus exclusions plus extras, one element per portion."""
    recipe = sort_array(collect_set("topping_id")).alias("recipe")
    recipe_lookup = explode_recipe_toppings(recipes).groupBy("pizza_id").agg(recipe)
    standard_ids = coalesce("recipe", array())
    remaining_ids = array_except(standard_ids, parse_id_list(col("exclusions")))
    customized_ids = sort_array(concat(remaining_ids, parse_id_list(col("extras"))))
    topping_ids = when(is_changed(), customized_ids).otherwise(standard_ids)
    with_recipe = skew_join(items, recipe_lookup, "pizza_id", "left")
    return with_recipe.withColumn("topping_ids", topping_ids).drop("recipe")


def ordered_pizza_toppings(items: DataFrame, recipes: DataFrame) -> DataFrame:
    """Return the topping ids and portion count of each ordered pizza."""
    portion_count = size("topping_ids").alias("portions")
    pizzas = with_portions(items, recipes)
    return pizzas.select(
        "order_id", "customer_id", "pizza_id", "topping_ids", portion_count
    )


def weekly_topping_usage(
    items: DataFrame, deliveries: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Count the portions of each topping on delivered pizzas per week.

    Identical pizza variants are pre-aggregated before their portions are computed.
    """
    weekly_items = items.withColumn("week", week_start(col("order_time")))
    delivered = delivered_lines(build_order_lines(weekly_items, deliveries))
    variant_counts = delivered.groupBy(
        "week", "pizza_id", "exclusions", "extras"
    ).count()
    usage = (
        with_portions(variant_counts, recipes)
        .select("week", explode("topping_ids").alias("topping_id"), "count")
        .groupBy("week", "topping_id")
        .agg(F.sum("count").alias("portions"))
    )
    enriched = _with_topping_name(usage, toppings)
    return enriched.select(
        col("week").cast("string"), "topping_id", "topping_name", "portions"
    )


def _unpivot_change_lists(customer_orders: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot exclusions and extras into ``change_type`` and ``ids``, two rows per pizza."""
    value_cols = [col("exclusions").alias("exclusion"), col("extras").alias("extra")]
    return customer_orders.unpivot(list(id_cols), value_cols, "change_type", "ids")


def _with_topping_name(df: DataFrame, toppings: DataFrame) -> DataFrame:
    """Add ``topping_name``, using the minimum name per id so duplicate ids cannot fan out rows."""
    name_lookup = toppings.groupBy("topping_id").agg(
        F.min("topping_name").alias("topping_name")
    )
    return skew_join(df, name_lookup, "topping_id", "left")
