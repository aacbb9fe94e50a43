"""Join pizzas to pre-aggregated delivery attempts to avoid a many-to-many join.

Most order reports are defined over every pair of a pizza row and an attempt with the same order
id. Neither table has a unique key, so an id can repeat in both and a plain join would grow
quadratically. Attempts are counted first instead, and reports weight each pizza by that count.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from crustline.functions.terms import is_changed, is_delivered
from crustline.operators.joins import hot_id_join


def count_attempts_per_order(deliveries: DataFrame) -> DataFrame:
    """Count each order's ``attempts``, and the ``successes`` among them."""
    return deliveries.groupBy("order_id").agg(
        count("*").alias("attempts"), count_if(is_delivered()).alias("successes")
    )


def build_order_lines(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each pizza row that has an order id, with its order's ``attempts`` and ``successes``.

    Both are null if there was no attempt. The ``changed`` flag is computed before the shuffle, so
    the topping list columns can be pruned unless a report selects them.
    """
    flagged_df = items.withColumn("changed", is_changed())
    return hot_id_join(
        flagged_df, count_attempts_per_order(deliveries), "order_id", "left"
    )


def delivered_lines(lines: DataFrame) -> DataFrame:
    """Return the lines of orders with at least one successful attempt."""
    return lines.filter(col("successes") > 0)
