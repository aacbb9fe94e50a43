"""Parse and validate the order line feed, and deduplicate the update feed by version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, struct, trim, when

from crustline.functions.parsing import parse_integer, parse_timestamp
from crustline.operators.cleaning import filter_without_pushdown

# Updates are ordered by change time, with ties going to the one received last.
VERSION_COLUMNS = ("updated_at", "update_id")


def parse_padded_id(text: Column) -> Column:
    """Parse an integer id, ignoring leading and trailing spaces."""
    return parse_integer(trim(text))


MESSAGE_PARSERS = {
    "order_id": parse_padded_id,
    "customer_id": parse_padded_id,
    "pizza_id": parse_padded_id,
    "order_time": parse_timestamp,
}


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add ``typed_<column>`` for the ids and the time, and the first ``failing_column``, if any."""
    typed_df = messages.withColumns(
        {f"typed_{name}": parser(col(name)) for name, parser in MESSAGE_PARSERS.items()}
    )
    parse_failures = [
        when(isnotnull(name) & isnull(f"typed_{name}"), name)
        for name in MESSAGE_PARSERS
    ]
    return typed_df.withColumn("failing_column", coalesce(*parse_failures))


def split_validated(validated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of `validate_messages` into accepted and rejected messages."""
    typed_columns = {name: f"typed_{name}" for name in MESSAGE_PARSERS}
    valid_df = filter_without_pushdown(validated_df, isnull("failing_column"))
    accepted_df = valid_df.withColumns(
        {name: col(source) for name, source in typed_columns.items()}
    )
    rejected_df = validated_df.filter(isnotnull("failing_column"))
    return accepted_df.drop(
        "failing_column", *typed_columns.values()
    ), rejected_df.drop(*typed_columns.values())


def accepted_messages(messages: DataFrame) -> DataFrame:
    """Return messages whose ids and time are parseable or null, with those columns parsed."""
    return split_validated(validate_messages(messages))[0]


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return invalid messages with their raw values and the first ``failing_column``."""
    return split_validated(validate_messages(messages))[1]


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each order, taking all columns from that one row."""
    payload_columns = [
        name for name in updates.columns if name not in ("order_id", *VERSION_COLUMNS)
    ]
    return (
        updates.filter(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(F.max(struct(*VERSION_COLUMNS, *payload_columns)).alias("newest"))
        .select("order_id", "newest.*")
        .select("order_id", *payload_columns, "update_id", "updated_at")
    )


def filter_newer_updates(updates: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return updates whose order is missing, unversioned or at an older version in ``stored_df``."""
    version = struct(*VERSION_COLUMNS)
    stored_versions = stored_df.filter(isnotnull("update_id")).select(
        col("order_id").alias("stored_order"), version.alias("stored_version")
    )
    is_stale = (col("order_id") == col("stored_order")) & (
        version <= col("stored_version")
    )
    return updates.join(stored_versions, is_stale, "left_anti")
