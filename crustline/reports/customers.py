"""Reports on customer orders and pizza changes (exclusions and extras)."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from crustline.functions.terms import is_changed
from crustline.functions.times import month_start
from crustline.operators.joins import disable_broadcast, skew_join
from crustline.operators.order_lines import delivered_lines, build_order_lines

# Maps output column name to product name for the flagship meat and vegetarian pizzas.
FLAGSHIP_PRODUCTS = {
    "meat_ordered_count": "Meaty Mammoth",
    "veg_ordered_count": "Leafy Lantern",
}


def sort_items_by_customer(items: DataFrame) -> DataFrame:
    """Sort all rows by customer id in ascending order, nulls first.

    The secondary sort keys mitigate skew by letting one customer's rows, even exact duplicates,
    span multiple partitions.
    """
    with_partition_id = items.withColumn("origin", spark_partition_id())
    return with_partition_id.orderBy("customer_id", "order_id", "origin").drop("origin")


def orders_per_customer(items: DataFrame) -> DataFrame:
    """Count each customer's orders as the number of distinct order times."""
    return items.groupBy("customer_id").agg(
        count_distinct("order_time").alias("unique_orders")
    )


def items_per_customer(items: DataFrame) -> DataFrame:
    """Count each customer's rows with a non-null order id, so ``total_orders`` counts pizzas."""
    return items.groupBy("customer_id").agg(count("order_id").alias("total_orders"))


def customer_product_mix(
    lines: DataFrame,
    pizza_names: DataFrame,
    products: Mapping[str, str] = FLAGSHIP_PRODUCTS,
) -> DataFrame:
    """Count each customer's pizzas once per delivery attempt, with one column per given product.

    Cancelled attempts are included. A customer who ordered only other products in ``pizza_names``
    gets zero counts.
    """
    name_counts = pizza_names.groupBy("pizza_id").agg(
        *[
            count_if(col("pizza_name") == name).alias(output_col)
            for output_col, name in products.items()
        ]
    )
    return (
        skew_join(lines.filter(isnotnull("attempts")), name_counts, "pizza_id")
        .groupBy("customer_id")
        .agg(
            *[
                F.sum(col("attempts") * col(output_col)).alias(output_col)
                for output_col in products
            ]
        )
    )


def changed_items_per_customer(lines: DataFrame) -> DataFrame:
    """Count each customer's changed pizzas, once per successful attempt."""
    return (
        delivered_lines(lines)
        .groupBy("customer_id")
        .agg(_changes().alias("changes_count"))
    )


def change_breakdown(lines: DataFrame) -> DataFrame:
    """Return `changed_items_per_customer` with a count of all other pizzas, even cancelled ones.

    Multiple successful attempts for an order can make ``not_changed_count`` negative. Use
    `delivered_change_breakdown` for a breakdown of delivered pizzas only.
    """
    return (
        lines.filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            _changes().alias("changes_count"),
            (count("*") - _changes()).alias("not_changed_count"),
            F.max("successes").alias("successes"),
        )
        .transform(delivered_lines)
        .drop("successes")
    )


def delivered_changed_items(lines: DataFrame) -> DataFrame:
    """Count pizzas with exclusions **or** extras, once per successful attempt."""
    changed_lines = delivered_lines(lines).filter("changed")
    return changed_lines.agg(zeroifnull(F.sum("successes")).alias("excl_and_extras"))


def delivered_change_breakdown(lines: DataFrame) -> DataFrame:
    """Count each customer's changed and unchanged delivered pizzas, once per pizza."""
    return (
        delivered_lines(lines)
        .groupBy("customer_id")
        .agg(
            count_if("changed").alias("changes_count"),
            count_if(~col("changed")).alias("not_changed_count"),
        )
    )


def delivered_both_changes(lines: DataFrame) -> DataFrame:
    """Count delivered pizzas with exclusions **and** extras, once per pizza."""
    lines_with_both_changes = delivered_lines(lines).filter(
        isnotnull("exclusions") & isnotnull("extras")
    )
    return lines_with_both_changes.agg(count("*").alias("excl_and_extras"))


def customer_profile(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Summarise orders, deliveries, favourite product and change rate per non-null customer id."""
    items = items.filter(isnotnull("customer_id"))
    order_counts = (
        build_order_lines(items, deliveries)
        .select("customer_id", "order_id", (col("successes") > 0).alias("delivered"))
        .distinct()
        .groupBy("customer_id")
        .agg(
            count("*").alias("orders"), count_if("delivered").alias("delivered_orders")
        )
    )
    preferences = _aggregate_product_preferences(items)
    return preferences.join(
        disable_broadcast(order_counts), "customer_id", "left"
    ).select(
        "customer_id",
        zeroifnull("orders").alias("orders"),
        zeroifnull("delivered_orders").alias("delivered_orders"),
        *preferences.columns[1:],
    )


def customer_retention(items: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by the month of their first order."""
    # In both windows, each partition holds at most one row per calendar month.
    first_month = F.min("order_month").over(Window.partitionBy("customer_id"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        items.filter(isnotnull("customer_id") & isnotnull("order_time"))
        .select("customer_id", month_start(col("order_time")).alias("order_month"))
        .distinct()
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", "order_month")
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retained_share", col("active_customers") / col("cohort_size"))
    )


def _changes() -> Column:
    return F.sum(col("changed").cast("int") * col("successes"))


def _aggregate_product_preferences(items: DataFrame) -> DataFrame:
    """Aggregate item-level metrics per customer. Ties for favourite go to the lowest pizza id."""
    product_stats = items.groupBy("customer_id", "pizza_id").agg(
        count("*").alias("item_rows"),
        count_if(is_changed()).alias("changed"),
        F.min("order_time").alias("first"),
        F.max("order_time").alias("last"),
    )
    pizza_count = when(isnotnull("pizza_id"), col("item_rows")).otherwise(0)
    return product_stats.groupBy("customer_id").agg(
        F.sum(pizza_count).alias("pizzas"),
        F.min(struct(-pizza_count, "pizza_id"))["pizza_id"].alias("favourite_pizza_id"),
        F.min("first").alias("first_order_time"),
        F.max("last").alias("last_order_time"),
        (F.sum("changed") / F.sum("item_rows")).alias("changed_share"),
    )
