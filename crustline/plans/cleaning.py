"""Jobs that clean the raw tables. The raw tables themselves are never modified."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from crustline.operators import cleaning
from crustline.operators.id_lists import get_unparseable_tokens
from crustline.operators.profiling import ROW_AND_NULL_COUNTS, profile_columns
from crustline.reports.toppings import explode_recipe_toppings
from crustline.sources.concurrency import map_concurrently
from crustline.sources.database import Database, drop_metadata_columns
from crustline.sources.raw import read_validated_tables, read_table

TABLES_TO_CLEAN = ("customer_orders", "runner_orders", "pizza_recipes")
CLEAN_TABLES = JUNCTION, ITEMS, DELIVERIES = (
    "pizza_toppings_junc",
    "items",
    "deliveries",
)


def store_clean_tables(
    database: Database, raw_tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Publish the junction and both cleaned tables, and write audit tables of discarded values."""
    customer_orders, runner_orders, recipes = (
        raw_tables[table] for table in TABLES_TO_CLEAN
    )
    other_tables = {
        "blank_extras": cleaning.filter_blank_rows(customer_orders, "extras"),
        "blank_cancellations": cleaning.filter_blank_rows(
            runner_orders, "cancellation"
        ),
        ITEMS: cleaning.clean_items(customer_orders),
        **_build_junction_tables(recipes),
    }
    steps = {
        "deliveries": lambda: _store_deliveries(database, runner_orders),
        "others": lambda: database.replace_all(other_tables),
    }
    database.check_name()
    results = map_concurrently(database.spark, lambda step: steps[step](), steps)
    stored = results["deliveries"] | results["others"]
    database.list_in_catalog({table: stored[table] for table in CLEAN_TABLES})
    return stored


def build_topping_junction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the product-topping junction table and an audit table of unparseable recipe tokens."""
    tables = _build_junction_tables(read_table(spark, data_dir, "pizza_recipes"))
    return Database(spark, output_dir).replace_all(tables)[JUNCTION]


def clean_customer_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the order items with placeholders removed; a blank topping list nulls both lists."""
    items = cleaning.clean_items(read_table(spark, data_dir, "customer_orders"))
    return Database(spark, output_dir).replace(ITEMS, items)


def clean_customer_orders_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each topping list independently, flagging rows where standard cleaning loses a list."""
    flagged = cleaning.flag_rescued_rows(read_table(spark, data_dir, "customer_orders"))
    return cleaning.clean_items_lossless(flagged)


def clean_runner_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the delivery attempts with typed columns, and an audit table of unparseable rows."""
    runner_orders = read_table(spark, data_dir, "runner_orders")
    return _store_deliveries(Database(spark, output_dir), runner_orders)[DELIVERIES]


def clean_all_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database_name: str = "",
) -> DataFrame:
    """Validate, clean and write orders, deliveries and recipes, then profile the output columns."""
    raw = read_validated_tables(spark, data_dir, *TABLES_TO_CLEAN)
    stored = store_clean_tables(Database(spark, output_dir, database_name), raw)
    return profile_columns(
        {table: stored[table] for table in CLEAN_TABLES},
        {**ROW_AND_NULL_COUNTS, "distinct_count": count_distinct},
    )


def _build_junction_tables(recipes: DataFrame) -> dict[str, DataFrame]:
    return {
        JUNCTION: explode_recipe_toppings(recipes),
        "unreadable_recipe_tokens": get_unparseable_tokens(recipes, "toppings"),
    }


def _store_deliveries(
    database: Database, runner_orders: DataFrame
) -> dict[str, DataFrame]:
    """Write the deliveries, then select unparseable rows from the output to avoid parsing twice."""
    stored = database.replace(
        DELIVERIES, cleaning.clean_deliveries_with_rescued_data(runner_orders)
    )
    audit_tables = {"unreadable_deliveries": cleaning.unreadable_deliveries(stored)}
    return {
        DELIVERIES: drop_metadata_columns(stored),
        **database.replace_all(audit_tables),
    }
