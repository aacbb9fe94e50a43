"""Jobs that publish cleaned tables to a named database and run reports without cleaning again."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import typeof

from crustline.operators.cleaning import clean_deliveries, clean_items
from crustline.operators.profiling import ROW_AND_NULL_COUNTS, profile_columns
from crustline.plans.cleaning import CLEAN_TABLES, DELIVERIES, ITEMS, JUNCTION
from crustline.plans.report_packs import (
    MEASURE_STATISTICS,
    STANDARD_REPORTS,
    build_standard_reports,
    summarise_reports,
)
from crustline.reports.toppings import explode_recipe_toppings
from crustline.sources.database import Database
from crustline.sources.raw import read_validated_tables
from crustline.sources.schemas import BASE_TABLE_SCHEMAS

LOOKUP_TABLES = ("runners", "pizza_names", "pizza_recipes", "pizza_toppings")
PUBLISHED_TABLES = (*CLEAN_TABLES, *LOOKUP_TABLES)


def publish_clean_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database_name: str = "",
) -> DataFrame:
    """Publish the cleaned and lookup tables to the catalog, and profile their columns.

    Republishing points the same table names at the new data. A database name that is already
    registered at another location is rejected before anything is written.
    """
    database = Database(spark, output_dir, database_name)
    _publish_tables(database, data_dir)
    tables = {
        table: spark.table(f"{database.catalog_name}.{table}")
        for table in PUBLISHED_TABLES
    }
    statistics = {
        "data_type": lambda column: typeof(F.max(column)),
        **ROW_AND_NULL_COUNTS,
    }
    return profile_columns(tables, statistics)


def query_clean_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database_name: str = "",
    reports: Sequence[str] = tuple(STANDARD_REPORTS),
) -> DataFrame:
    """Run standard reports against the published tables, and summarise each measure.

    The raw tables are read only if the database is missing or incomplete, to publish it first.
    Use `run_reports` to get the full report rows.
    """
    database = Database(spark, output_dir, database_name)
    if not database.current_folders().keys() >= set(PUBLISHED_TABLES):
        _publish_tables(database, data_dir)
    return summarise_reports(
        run_reports(database, *reports), "double", MEASURE_STATISTICS
    )


def run_reports(database: Database, *reports: str) -> dict[str, DataFrame]:
    """Return standard reports keyed by name, from a database published by any session."""
    if unknown := set(reports) - STANDARD_REPORTS.keys():
        raise ValueError(f"no such standard report: {', '.join(sorted(unknown))}")
    database.check_name()
    return build_standard_reports(
        database.read_all(ITEMS, DELIVERIES, "pizza_names", "runners"), reports
    )


def _publish_tables(database: Database, data_dir: str) -> None:
    raw = read_validated_tables(database.spark, data_dir, *BASE_TABLE_SCHEMAS)
    database.publish(
        {
            ITEMS: clean_items(raw["customer_orders"]),
            DELIVERIES: clean_deliveries(raw["runner_orders"]),
            JUNCTION: explode_recipe_toppings(raw["pizza_recipes"]),
            **{table: raw[table] for table in LOOKUP_TABLES},
        }
    )
