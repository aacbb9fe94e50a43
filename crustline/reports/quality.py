"""Data quality reports on the raw tables: profiling, unparseable values and integrity checks."""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_replace,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from crustline.functions.missing import is_blank, has_value, is_null_placeholder
from crustline.functions.parsing import DIGITS_PATTERN
from crustline.functions.repairs import (
    repair_distance,
    repair_duration,
    repair_pickup_time,
)
from crustline.operators.cleaning import (
    DELIVERY_PARSERS,
    parse_distance,
    parse_duration,
)
from crustline.operators.profiling import profile_columns, union_all

REPAIR_FUNCTIONS = {
    "pickup_time": repair_pickup_time,
    "distance": repair_distance,
    "duration": repair_duration,
}


def describe_columns(
    spark: SparkSession, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Return one row per table column, with its Spark SQL data type."""
    columns = [
        {
            "table_name": table,
            "column_name": field.name,
            "data_type": field.dataType.simpleString(),
        }
        for table, schema in schemas.items()
        for field in schema
    ]
    return spark.createDataFrame(pa.Table.from_pylist(columns))


def missing_value_profile(
    customer_orders: DataFrame, runner_orders: DataFrame
) -> DataFrame:
    """Count nulls, null placeholders, blanks and other values in each dirty string column."""
    string_tables = {
        "customer_orders": customer_orders.select("exclusions", "extras"),
        "runner_orders": runner_orders.drop("order_id", "runner_id"),
    }
    statistics = {
        "real_nulls": lambda column: count_if(isnull(column)),
        "placeholders": lambda column: count_if(is_null_placeholder(column)),
        "blanks": lambda column: count_if(is_blank(column)),
        "other_values": count,
        "longest": lambda column: F.max(length(column)),
    }
    other_values = col("other_values") - col("placeholders") - col("blanks")
    return profile_columns(string_tables, statistics).withColumn(
        "other_values", other_values
    )


def unit_format_profile(runner_orders: DataFrame) -> DataFrame:
    """Count rows and parse failures per distance and duration format, with digits masked as 9."""
    value = col("value")
    is_distance = col("column_name") == "distance"
    parsed_value = when(is_distance, parse_distance(value)).otherwise(
        parse_duration(value)
    )
    # Raw values have low cardinality, so aggregate first and parse each distinct value once.
    value_counts = (
        runner_orders.unpivot([], ["distance", "duration"], "column_name", "value")
        .filter(value.isNotNull())
        .groupBy("column_name", "value")
        .count()
    )
    value_format = regexp_replace(value, DIGITS_PATTERN, "9").alias("shape")
    return value_counts.groupBy("column_name", value_format).agg(
        F.sum("count").alias("row_count"),
        _sum_if("count", parsed_value.isNull()).alias("lost_count"),
        F.min(value).alias("example"),
    )


def delivery_value_repairs(runner_orders: DataFrame) -> DataFrame:
    """Return each unparseable value with a parseable ``suggestion``, or null if there is none."""
    raw_value = col("raw_value")

    def apply_by_column(functions: Mapping[str, Callable[[Column], Column]]) -> Column:
        cases = [
            when(col("column_name") == name, function(raw_value).cast("string"))
            for name, function in functions.items()
        ]
        return coalesce(*cases)

    id_cols = ["order_id", "runner_id"]
    values = runner_orders.unpivot(
        id_cols, list(REPAIR_FUNCTIONS), "column_name", "raw_value"
    )
    unparseable = values.filter(
        has_value(raw_value) & apply_by_column(DELIVERY_PARSERS).isNull()
    )
    return unparseable.withColumn("suggestion", apply_by_column(REPAIR_FUNCTIONS))


def integrity_audit(
    customer_orders: DataFrame,
    runner_orders: DataFrame,
    runners: DataFrame,
    pizza_names: DataFrame,
    pizza_recipes: DataFrame,
) -> DataFrame:
    """Count referential integrity violations, duplicate keys and orders with conflicting rows.

    The tables are first aggregated to one row per key, which avoids row-level joins.
    """
    checks = [
        _check_order_integrity(customer_orders, runner_orders),
        _check_product_integrity(customer_orders, pizza_names, pizza_recipes),
        _check_runner_integrity(runner_orders, runners),
    ]
    return union_all(
        df.unpivot([], df.columns, "check_name", "violations") for df in checks
    )


def _check_order_integrity(
    customer_orders: DataFrame, runner_orders: DataFrame
) -> DataFrame:
    has_conflict = (F.min("customer_id") < F.max("customer_id")) | (
        F.min("order_time") < F.max("order_time")
    )
    orders = _count_rows_per_key(
        "order_id",
        {"items": customer_orders, "attempts": runner_orders},
        has_conflict.alias("mixed"),
    )
    return orders.agg(
        _count_unmatched_rows("order_id", "items", "attempts").alias(
            "item_without_delivery"
        ),
        _count_unmatched_rows("order_id", "attempts", "items").alias(
            "delivery_without_item"
        ),
        _count_duplicate_keys("order_id", "attempts").alias("repeated_delivery"),
        count_if(isnotnull("order_id") & col("mixed")).alias("inconsistent_order"),
    )


def _check_product_integrity(
    customer_orders: DataFrame, names: DataFrame, recipes: DataFrame
) -> DataFrame:
    tables = {"items": customer_orders, "names": names, "recipes": recipes}
    return _count_rows_per_key("pizza_id", tables).agg(
        _count_unmatched_rows("pizza_id", "items", "names").alias("item_without_name"),
        _count_unmatched_rows("pizza_id", "items", "recipes").alias(
            "item_without_recipe"
        ),
        _count_duplicate_keys("pizza_id", "names").alias("repeated_name"),
    )


def _check_runner_integrity(runner_orders: DataFrame, runners: DataFrame) -> DataFrame:
    return _count_rows_per_key(
        "runner_id", {"attempts": runner_orders, "signups": runners}
    ).agg(
        _count_unmatched_rows("runner_id", "attempts", "signups").alias(
            "delivery_without_runner"
        ),
        _count_duplicate_keys("runner_id", "signups").alias("repeated_runner"),
    )


def _count_rows_per_key(
    key: str, tables: Mapping[str, DataFrame], *aggregates: Column
) -> DataFrame:
    """Return one row per key, with a row count column for each table."""
    tagged_dfs = [df.withColumn(name, lit(True)) for name, df in tables.items()]
    counts = [count(name).alias(name) for name in tables]
    return (
        union_all(tagged_dfs, fill_missing=True).groupBy(key).agg(*counts, *aggregates)
    )


def _count_unmatched_rows(
    key: str, left_count_col: str, right_count_col: str
) -> Column:
    return _sum_if(left_count_col, isnull(key) | (col(right_count_col) == 0))


def _count_duplicate_keys(key: str, count_col: str) -> Column:
    return count_if(isnotnull(key) & (col(count_col) > 1))


def _sum_if(count_col: str, condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, col(count_col))))
