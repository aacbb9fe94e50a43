"""Jobs that ingest the raw tables and the order feed into a database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from crustline.operators.feeds import (
    accepted_messages,
    split_validated,
    validate_messages,
)
from crustline.operators.profiling import ROW_AND_NULL_COUNTS, profile_columns
from crustline.sources.database import Database
from crustline.sources.incremental import BatchLog
from crustline.sources.raw import read_validated_tables, read_table
from crustline.sources.schemas import BASE_TABLE_SCHEMAS
from crustline.sources.scratch import materialize


def store_raw_tables(database: Database, data_dir: str) -> dict[str, DataFrame]:
    """Validate the six base tables against their schemas, then publish them unchanged."""
    return database.publish(
        read_validated_tables(database.spark, data_dir, *BASE_TABLE_SCHEMAS)
    )


def load_raw_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database_name: str = "",
) -> DataFrame:
    """Load the six base tables, overwriting earlier copies, and return row and null counts."""
    stored = store_raw_tables(Database(spark, output_dir, database_name), data_dir)
    return profile_columns(stored, ROW_AND_NULL_COUNTS)


def load_order_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the order feed into typed order lines, write the valid ones and quarantine the rest."""
    messages = read_table(spark, data_dir, "order_feed").distinct()
    accepted, rejected = split_validated(
        materialize(validate_messages(messages), "messages")
    )
    tables = {
        "order_lines": accepted.drop("received_at"),
        "rejected_order_lines": rejected,
    }
    return Database(spark, output_dir).replace_all(tables)["order_lines"]


def append_order_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently append the accepted order lines to the order log.

    The first run bootstraps the table from ``customer_orders``. Appended rows keep their message
    id, so the table itself records which messages have been ingested.
    """
    table = open_order_log(Database(spark, output_dir), data_dir)
    table.append_unseen(
        read_table(spark, data_dir, "order_feed"), "message_id", accepted_messages
    )
    return table.read().drop("message_id")


def open_order_log(database: Database, data_dir: str) -> BatchLog:
    """Open the order log, bootstrapping it from ``customer_orders`` if it has no batches yet."""
    schema = StructType([*BASE_TABLE_SCHEMAS["customer_orders"]]).add(
        "message_id", "long"
    )
    table = BatchLog(database.spark, database.path("order_book"), schema)
    if not table.batches():
        orders = read_table(database.spark, data_dir, "customer_orders")
        table.write(0, orders.withColumn("message_id", lit(None).cast("bigint")))
    return table
