"""Entry points that build the recipe, topping and market basket reports from the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from crustline.operators.id_lists import explode_comma_slots
from crustline.plans.inputs import Inputs
from crustline.reports import baskets, toppings


def tokens_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all topping lists into their digit-only ids, keeping each id's position."""
    inputs = Inputs(spark, data_dir)
    return toppings.tokens_by_position(
        inputs.raw("pizza_recipes"), inputs.raw("customer_orders")
    )


def recipe_slot_tally(
    spark: SparkSession, data_dir: str, last_slot: int = 9
) -> DataFrame:
    """Return the untrimmed token before each of a recipe's first ``last_slot`` commas."""
    return explode_comma_slots(
        Inputs(spark, data_dir).raw("pizza_recipes"), "toppings", last_slot
    )


def recipe_topping_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each product's standard toppings by name."""
    inputs = Inputs(spark, data_dir)
    return toppings.recipe_topping_names(
        inputs.raw("pizza_recipes"),
        inputs.raw("pizza_toppings"),
        inputs.raw("pizza_names"),
    )


def order_topping_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each pizza's exclusions and extras to topping names."""
    inputs = Inputs(spark, data_dir)
    return toppings.order_topping_changes(
        inputs.raw("customer_orders"), inputs.raw("pizza_toppings")
    )


def topping_change_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the most frequently added and most frequently excluded toppings."""
    inputs = Inputs(spark, data_dir)
    return toppings.topping_change_ranking(
        inputs.raw("customer_orders"), inputs.raw("pizza_toppings")
    )


def exclusions_not_in_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find excluded toppings that are not in the product's recipe, to detect stale recipes."""
    table_names = ("customer_orders", "pizza_recipes", "pizza_toppings")
    return toppings.exclusions_not_in_recipe(
        *map(Inputs(spark, data_dir).raw, table_names)
    )


def ordered_pizza_toppings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ordered pizza's final toppings: its recipe, minus exclusions, plus extras."""
    inputs = Inputs(spark, data_dir)
    return toppings.ordered_pizza_toppings(
        inputs.lossless_items(), inputs.raw("pizza_recipes")
    )


def weekly_topping_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the portions of each topping on delivered pizzas per week, for inventory planning."""
    inputs = Inputs(spark, data_dir)
    return toppings.weekly_topping_usage(
        inputs.lossless_items(),
        inputs.deliveries(),
        inputs.raw("pizza_recipes"),
        inputs.raw("pizza_toppings"),
    )


def pizza_pairs_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of products ordered together."""
    return baskets.pizza_pairs_ordered_together(
        Inputs(spark, data_dir).raw("customer_orders")
    )


def frequent_extra_sets(
    spark: SparkSession, data_dir: str, min_support: float = 0.005, max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets of extras added to the same pizza."""
    customer_orders = Inputs(spark, data_dir).raw("customer_orders")
    return baskets.frequent_extra_sets(customer_orders, min_support, max_size)


def approx_frequent_variants(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find frequently ordered pizza customisations as candidates for new menu items."""
    customer_orders = Inputs(spark, data_dir).raw("customer_orders")
    return baskets.approx_frequent_variants(customer_orders, min_share)
