"""Order and delivery volume reports: overall, by product, by order and by time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    hour,
    isnotnull,
    lit,
    sequence,
    when,
)

from crustline.functions.terms import is_delivered
from crustline.functions.times import (
    day_start,
    week_start,
    weekday_name,
    weekday_number,
)
from crustline.operators.joins import global_aggregate
from crustline.operators.order_lines import delivered_lines
from crustline.operators.sketches import estimate_distinct


def total_items_ordered(items: DataFrame) -> DataFrame:
    """Count items with a non-null pizza id, regardless of delivery status."""
    return items.agg(count("pizza_id").alias("total_pizzas_ordered"))


def delivered_order_count(deliveries: DataFrame) -> DataFrame:
    """Count successful delivery attempts."""
    return deliveries.agg(count_if(is_delivered()).alias("orders_delivered"))


def delivered_by_product(lines: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Count pizzas per product name, once per successful attempt and matching ``pizza_names`` row.

    Names are joined after aggregating to one row per product.
    """
    products = (
        delivered_lines(lines)
        .groupBy("pizza_id")
        .agg(F.sum("successes").alias("delivered"))
    )
    return (
        products.join(pizza_names, "pizza_id")
        .groupBy("pizza_name")
        .agg(F.sum("delivered").alias("num_pizzas_delivered"))
    )


def sliding_product_demand(
    items: DataFrame, pizza_names: DataFrame, window_days: int
) -> DataFrame:
    """Count pizzas per product name in sliding ``window_days`` windows that start every midnight.

    Windows are summed from daily counts, so each item is processed once instead of once per window.
    """
    window_starts = sequence(date_sub("day", window_days - 1), "day")
    name_counts = pizza_names.groupBy("pizza_id", "pizza_name").agg(
        count("*").alias("namings")
    )
    return (
        items.filter(isnotnull("order_time"))
        .groupBy("pizza_id", col("order_time").cast("date").alias("day"))
        .count()
        .join(name_counts, "pizza_id")
        .withColumn("first_day", explode(window_starts))
        .groupBy(day_start(col("first_day")).alias("window_start"), "pizza_name")
        .agg(F.sum(col("count") * col("namings")).alias("pizzas_ordered"))
    )


def order_sizes(items: DataFrame) -> DataFrame:
    """Count pizzas per order time, largest first. Orders with the same timestamp are merged."""
    sizes = items.groupBy("order_time").agg(count("pizza_id").alias("pizzas_ordered"))
    return _sort_by_size_desc(sizes, "pizzas_ordered")


def delivered_order_sizes(lines: DataFrame) -> DataFrame:
    """Count pizzas like `order_sizes`, but once per successful attempt."""
    pizza_count = when(isnotnull("pizza_id"), col("successes")).otherwise(0)
    delivered_count = F.sum(pizza_count).alias("pizzas_ordered_successfully")
    sizes = delivered_lines(lines).groupBy("order_time").agg(delivered_count)
    return _sort_by_size_desc(sizes, "pizzas_ordered_successfully")


def largest_delivered_orders(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the delivered orders with the most pizzas, including ties."""
    pizzas = items.select("order_id", isnotnull("pizza_id").cast("int").alias("pizzas"))
    successes = deliveries.filter(is_delivered()).select(
        "order_id", lit(1).alias("successes")
    )
    sizes = (
        pizzas.unionByName(successes, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            F.sum("pizzas").alias("pizza_count"), F.sum("successes").alias("successes")
        )
        .dropna()
        .drop("successes")
    )
    return sizes.filter(
        col("pizza_count") == global_aggregate(sizes, F.max("pizza_count"))
    )


def volume_by_hour(items: DataFrame) -> DataFrame:
    """Count items with a non-null order id per hour of the day, sorted by hour."""
    return (
        items.groupBy(hour("order_time").alias("hour_of_day"))
        .agg(count("order_id").alias("order_volume"))
        .orderBy("hour_of_day")
    )


def volume_by_weekday(items: DataFrame) -> DataFrame:
    """Count items with a non-null order id per weekday, sorted alphabetically."""
    return (
        items.groupBy(weekday_number(col("order_time")).alias("weekday"))
        .agg(count("order_id").alias("order_volume"))
        .select(weekday_name(col("weekday")).alias("day_of_week"), "order_volume")
        .orderBy("day_of_week")
    )


def orders_by_weekday(items: DataFrame) -> DataFrame:
    """Count distinct orders per weekday, sorted from Monday to Sunday."""
    day_of_week = weekday_name(col("weekday_number")).alias("day_of_week")
    return (
        items.filter(isnotnull("order_id") & isnotnull("order_time"))
        .groupBy(weekday_number(col("order_time")).alias("weekday_number"))
        .agg(count_distinct("order_id").alias("order_volume"))
        .select("weekday_number", day_of_week, "order_volume")
        .orderBy("weekday_number")
    )


def approx_weekly_reach(items: DataFrame) -> DataFrame:
    """Return each week's exact row count and approximate distinct customer and order counts."""
    return (
        items.filter(isnotnull("order_time"))
        .groupBy(week_start(col("order_time")).alias("week"))
        .agg(
            count("*").alias("row_count"),
            estimate_distinct("customer_id").alias("customers"),
            estimate_distinct("order_id").alias("orders"),
        )
        .withColumn("week", col("week").cast("string"))
    )


def _sort_by_size_desc(sizes: DataFrame, size_col: str) -> DataFrame:
    # Order sizes are heavily skewed; the secondary key spreads the sort across partitions.
    return sizes.orderBy(desc(size_col), "order_time")
