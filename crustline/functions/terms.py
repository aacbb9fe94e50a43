"""Business definitions shared by the reports, as expressions over cleaned columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, isnull, try_divide

from crustline.functions.times import minutes_between


def is_delivered() -> Column:
    """Check whether a delivery attempt succeeded, meaning it has no cancellation."""
    return isnull("cancellation")


def is_changed() -> Column:
    """Check whether a pizza has exclusions or extras."""
    return isnotnull("exclusions") | isnotnull("extras")


def has_valid_speed() -> Column:
    """Check whether a trip's distance and duration are both positive."""
    return (col("distance_km") > 0) & (col("duration_min") > 0)


def prep_minutes() -> Column:
    """Return whole minutes from order to pickup; clock skew can make this negative."""
    return minutes_between(col("order_time"), col("pickup_time"))


def speed_fraction() -> tuple[Column, Column]:
    """Return a trip's speed in km/h as (numerator, denominator), for exact rounding."""
    return col("distance_km") * 60.0, col("duration_min")


def speed_kmh() -> Column:
    """Return a trip's unrounded speed in km/h; null if the duration is 0."""
    return try_divide(*speed_fraction())
