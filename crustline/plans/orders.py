"""Order volume and customer reports, run from the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from crustline.plans.inputs import Inputs
from crustline.reports import customers, volume


def total_items_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all pizzas ordered, including cancelled ones."""
    return volume.total_items_ordered(Inputs(spark, data_dir).raw("customer_orders"))


def delivered_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the successful deliveries."""
    return volume.delivered_order_count(Inputs(spark, data_dir).deliveries())


def delivered_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivered pizzas per product name."""
    inputs = Inputs(spark, data_dir)
    return volume.delivered_by_product(inputs.lines(), inputs.raw("pizza_names"))


def order_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the number of pizzas per order time, largest first."""
    return volume.order_sizes(Inputs(spark, data_dir).raw("customer_orders"))


def delivered_order_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the number of delivered pizzas per order time, largest first."""
    return volume.delivered_order_sizes(Inputs(spark, data_dir).lines())


def largest_delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the largest delivered orders, grouping by order id."""
    inputs = Inputs(spark, data_dir)
    return volume.largest_delivered_orders(
        inputs.raw("customer_orders"), inputs.deliveries()
    )


def volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pizzas ordered in each hour of the day."""
    return volume.volume_by_hour(Inputs(spark, data_dir).raw("customer_orders"))


def volume_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pizzas ordered on each day of the week."""
    return volume.volume_by_weekday(Inputs(spark, data_dir).raw("customer_orders"))


def orders_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders, not pizzas, for each day of the week, in calendar order."""
    return volume.orders_by_weekday(Inputs(spark, data_dir).raw("customer_orders"))


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each week's distinct customers and orders without shuffling their ids."""
    return volume.approx_weekly_reach(Inputs(spark, data_dir).raw("customer_orders"))


def sort_items_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cleaned order items, sorted by customer."""
    return customers.sort_items_by_customer(Inputs(spark, data_dir).items())


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per customer, treating each distinct order time as one order."""
    return customers.orders_per_customer(Inputs(spark, data_dir).raw("customer_orders"))


def items_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order items per customer."""
    return customers.items_per_customer(Inputs(spark, data_dir).raw("customer_orders"))


def customer_product_mix(
    spark: SparkSession,
    data_dir: str,
    meat: str = customers.FLAGSHIP_PRODUCTS["meat_ordered_count"],
    vegetarian: str = customers.FLAGSHIP_PRODUCTS["veg_ordered_count"],
) -> DataFrame:
    """Count the meat and the vegetarian flagship pizzas that each customer ordered."""
    inputs = Inputs(spark, data_dir)
    products = {"meat_ordered_count": meat, "veg_ordered_count": vegetarian}
    return customers.customer_product_mix(
        inputs.lines(), inputs.raw("pizza_names"), products
    )


def changed_items_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's delivered pizzas that had an exclusion or an extra."""
    return customers.changed_items_per_customer(Inputs(spark, data_dir).lines())


def change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's delivered pizzas with topping changes to all their other pizzas."""
    return customers.change_breakdown(Inputs(spark, data_dir).lines())


def delivered_changed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivered pizzas that had exclusions or extras."""
    return customers.delivered_changed_items(Inputs(spark, data_dir).lines())


def delivered_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changed and unchanged delivered pizzas per customer, using lossless cleaning."""
    return customers.delivered_change_breakdown(
        Inputs(spark, data_dir).lossless_lines()
    )


def delivered_both_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivered pizzas that had both exclusions and extras."""
    return customers.delivered_both_changes(Inputs(spark, data_dir).lossless_lines())


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer: orders, deliveries, favourite product and topping changes."""
    inputs = Inputs(spark, data_dir)
    return customers.customer_profile(inputs.lossless_items(), inputs.deliveries())


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention over time for each monthly cohort of new customers."""
    return customers.customer_retention(Inputs(spark, data_dir).raw("customer_orders"))
