"""Jobs that build the order fact table and the summaries derived from order facts."""

from pyspark.sql import DataFrame, SparkSession

from crustline.plans.inputs import Inputs
from crustline.reports import operations
from crustline.sources.database import Database


def build_order_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per order with its item aggregates and outcome, partitioned by order date."""
    facts = Inputs(spark, data_dir).order_facts()
    return Database(spark, output_dir).replace(
        "order_facts", facts, partition_by=["order_date"]
    )


def daily_operations_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily demand, outcomes and preparation time, with a rolling seven-day total."""
    return operations.daily_operations_summary(Inputs(spark, data_dir).order_facts())


def door_time_by_hour(
    spark: SparkSession, data_dir: str, promised_minutes: int = 45
) -> DataFrame:
    """Report order-to-door time and the on-time delivery rate by hour of day."""
    return operations.door_time_by_hour(
        Inputs(spark, data_dir).order_facts(), promised_minutes
    )
