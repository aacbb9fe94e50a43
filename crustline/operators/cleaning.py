"""Clean order lines and delivery attempts without adding, dropping or shuffling rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from crustline.functions.missing import (
    is_blank,
    has_value,
    null_if_missing,
    null_if_placeholder,
)
from crustline.functions.parsing import (
    parse_decimal,
    parse_rounded,
    parse_timestamp,
    strip_units,
)

LIST_COLUMNS = ("exclusions", "extras")

# Unit suffixes entered by runners, in the order they are stripped.
UNITS = {"distance": ("km",), "duration": ("minutes", "mins", "minute")}
CLEAN_COLUMN_NAMES = {"distance": "distance_km", "duration": "duration_min"}


def parse_distance(text: Column) -> Column:
    """Parse text such as ``4.7 km``, rounding to whole kilometres."""
    return parse_rounded(strip_units(text, UNITS["distance"]), "int")


def parse_duration(text: Column) -> Column:
    """Parse text such as ``9mins``, rounding to whole minutes."""
    return parse_rounded(strip_units(text, UNITS["duration"]), "int")


DELIVERY_PARSERS = {
    "pickup_time": parse_timestamp,
    "distance": parse_distance,
    "duration": parse_duration,
}


def filter_blank_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where a string column is empty or contains only spaces."""
    return df.filter(is_blank(col(column)))


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Update several columns on the matching rows. All expressions use the pre-update values."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on derived columns without evaluating their expressions twice.

    Spark pushes a plain filter below the projection and duplicates each expression it references.
    A generator that yields zero or one row is not subject to predicate pushdown.
    """
    return df.withColumn("kept", explode(when(condition, lit([True])))).drop("kept")


def clean_items(customer_orders: DataFrame) -> DataFrame:
    """Null the placeholders in both topping lists, and null **both** lists if either is blank.

    The second rule discards a populated list when the other one is blank. The standard reports
    are defined with this data loss; `clean_items_lossless` avoids it.
    """
    null_if_any_blank = when(_has_blank_list(), None)
    return customer_orders.withColumns(
        {
            name: null_if_any_blank.otherwise(null_if_placeholder(col(name)))
            for name in LIST_COLUMNS
        }
    )


def clean_items_lossless(customer_orders: DataFrame) -> DataFrame:
    """Null the placeholders and blanks in each topping list independently."""
    return customer_orders.withColumns(
        {name: null_if_missing(col(name)) for name in LIST_COLUMNS}
    )


def flag_rescued_rows(customer_orders: DataFrame) -> DataFrame:
    """Add a ``rescued`` flag, true for raw rows where `clean_items` would null a populated list."""
    has_populated_list = has_value(col("exclusions")) | has_value(col("extras"))
    return customer_orders.withColumn(
        "rescued", coalesce(_has_blank_list() & has_populated_list, lit(False))
    )


def clean_deliveries(runner_orders: DataFrame) -> DataFrame:
    """Parse the pickup time, whole kilometres and whole minutes, and null missing cancellations.

    Unparseable values become null. Other columns pass through, so this also works on updates.
    """
    # Strip units in a separate projection, because parsing evaluates its input twice.
    stripped_df = runner_orders.withColumns(
        {name: strip_units(col(name), units) for name, units in UNITS.items()}
    )
    cleaned_columns = {
        **{name: parse_rounded(col(name), "int") for name in UNITS},
        "pickup_time": parse_timestamp(col("pickup_time")),
        "cancellation": null_if_missing(col("cancellation")),
    }
    return stripped_df.withColumns(cleaned_columns).withColumnsRenamed(
        CLEAN_COLUMN_NAMES
    )


def clean_deliveries_exact(runner_orders: DataFrame) -> DataFrame:
    """Apply `clean_deliveries` and add ``exact_km``, the unrounded distance as a decimal."""
    exact_km = parse_decimal(
        strip_units(col("distance"), UNITS["distance"]), "decimal(28,18)"
    )
    deliveries = clean_deliveries(runner_orders.withColumn("exact_km", exact_km))
    return update_where(deliveries, isnull("distance_km"), {"exact_km": lit(None)})


def clean_deliveries_with_rescued_data(runner_orders: DataFrame) -> DataFrame:
    """Apply `clean_deliveries`, keeping the raw row in ``_raw`` when a value fails to parse."""
    raw = col("_raw")
    cleaned_df = clean_deliveries(runner_orders.withColumn("_raw", struct("*")))
    parse_failures = [
        when(isnull(CLEAN_COLUMN_NAMES.get(name, name)) & has_value(raw[name]), name)
        for name in DELIVERY_PARSERS
    ]
    rescued_data = raw.withField("unreadable_columns", concat_ws(",", *parse_failures))
    return cleaned_df.withColumn(
        "_raw", when(coalesce(*parse_failures).isNotNull(), rescued_data)
    )


def unreadable_deliveries(cleaned_df: DataFrame) -> DataFrame:
    """Return the raw rows kept by `clean_deliveries_with_rescued_data` and their failed columns."""
    return cleaned_df.filter(isnotnull("_raw.unreadable_columns")).select("_raw.*")


def _has_blank_list() -> Column:
    return is_blank(col("exclusions")) | is_blank(col("extras"))
