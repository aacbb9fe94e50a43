"""Data quality audits of the raw tables, to review before relying on a report."""

from pyspark.sql import DataFrame, SparkSession

from crustline.operators.cleaning import filter_blank_rows
from crustline.plans.inputs import Inputs
from crustline.reports import feeds, quality
from crustline.sources.raw import read_actual_schemas
from crustline.sources.schemas import BASE_TABLE_SCHEMAS


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the actual columns and data types of the base tables."""
    return quality.describe_columns(
        spark, read_actual_schemas(spark, data_dir, BASE_TABLE_SCHEMAS)
    )


def audit_blank_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw order items whose extras are blank, before cleaning nulls them."""
    return filter_blank_rows(Inputs(spark, data_dir).raw("customer_orders"), "extras")


def audit_blank_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw delivery rows whose cancellation is blank, before cleaning nulls it."""
    return filter_blank_rows(
        Inputs(spark, data_dir).raw("runner_orders"), "cancellation"
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each representation of a missing value in the uncleaned string columns."""
    inputs = Inputs(spark, data_dir)
    return quality.missing_value_profile(
        inputs.raw("customer_orders"), inputs.raw("runner_orders")
    )


def unit_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distance and duration formats, and show which ones cleaning cannot parse."""
    return quality.unit_format_profile(Inputs(spark, data_dir).raw("runner_orders"))


def delivery_value_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a corrected value for each unparseable pickup time, distance and duration."""
    return quality.delivery_value_repairs(Inputs(spark, data_dir).raw("runner_orders"))


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphaned and duplicate keys that silently drop or fan out rows in reports."""
    tables = (
        "customer_orders",
        "runner_orders",
        "runners",
        "pizza_names",
        "pizza_recipes",
    )
    return quality.integrity_audit(*map(Inputs(spark, data_dir).raw, tables))


def order_feed_health(
    spark: SparkSession, data_dir: str, late_minutes: int = 60
) -> DataFrame:
    """Count total, duplicate, rejected and late order messages per day, to detect outages."""
    return feeds.order_feed_health(
        Inputs(spark, data_dir).raw("order_feed"), late_minutes
    )


def delivery_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that updates add, reassign, cancel or reinstate after they were reported."""
    inputs = Inputs(spark, data_dir)
    return feeds.delivery_corrections(
        inputs.deliveries(), inputs.raw("runner_order_updates")
    )
