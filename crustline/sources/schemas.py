"""Declared schemas of the raw tables.

Base tables have no primary key: every column is nullable, and rows and IDs may be duplicated.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
DAY = DateType()
TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


BASE_TABLE_SCHEMAS = {
    # One row per runner registration.
    "runners": _build_schema(runner_id=ID, registration_date=DAY),
    # One row per pizza, so identical rows are separate pizzas.
    "customer_orders": _build_schema(
        order_id=ID,
        customer_id=ID,
        pizza_id=ID,
        exclusions=TEXT,
        extras=TEXT,
        order_time=TIME,
    ),
    # One row per delivery attempt.
    "runner_orders": _build_schema(
        order_id=ID,
        runner_id=ID,
        pickup_time=TEXT,
        distance=TEXT,
        duration=TEXT,
        cancellation=TEXT,
    ),
    "pizza_names": _build_schema(pizza_id=ID, pizza_name=TEXT),
    "pizza_recipes": _build_schema(pizza_id=ID, toppings=TEXT),
    "pizza_toppings": _build_schema(topping_id=ID, topping_name=TEXT),
}

FEED_SCHEMAS = {
    # New order lines as unparsed strings. Rows that share a message_id are exact duplicates.
    "order_feed": _build_schema(
        message_id=ID,
        order_id=TEXT,
        customer_id=TEXT,
        pizza_id=TEXT,
        exclusions=TEXT,
        extras=TEXT,
        order_time=TEXT,
        received_at=TIME,
    ),
    # New and corrected delivery rows. Rows that share an update_id are exact duplicates.
    "runner_order_updates": _build_schema(
        update_id=ID,
        order_id=ID,
        runner_id=ID,
        pickup_time=TEXT,
        distance=TEXT,
        duration=TEXT,
        cancellation=TEXT,
        updated_at=TIME,
    ),
}

SCHEMAS = BASE_TABLE_SCHEMAS | FEED_SCHEMAS

# Types accepted in place of a declared type because they widen to it losslessly.
_TYPE_PROMOTIONS = {"tinyint": "bigint", "smallint": "bigint", "int": "bigint"}


class SchemaMismatchError(ValueError):
    """Raised when a table's columns do not match its declared schema."""


def check_schema(table: str, actual: StructType, expected: StructType) -> None:
    """Raise `SchemaMismatchError` unless columns match by name and type, ignoring order."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    errors = [
        f"{name} is not declared" for name in actual_types if name not in expected_types
    ]
    for name, expected_type in expected_types.items():
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif expected_type not in (
            actual_types[name],
            _TYPE_PROMOTIONS.get(actual_types[name]),
        ):
            errors.append(f"{name} is {actual_types[name]}, not {expected_type}")
    if errors:
        raise SchemaMismatchError(f"{table}: {'; '.join(errors)}")
