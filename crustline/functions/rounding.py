"""Rounding to two decimal places, with ties rounded away from zero."""

from pyspark.sql import Column
from pyspark.sql.functions import signum, try_divide

# How far below a tie, in hundredths, a floating-point result may be and still round as a tie.
FLOAT_TOLERANCE = 1e-9


def ratio_in_hundredths(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as an integer number of hundredths; null if the denominator is 0.

    Scaling before dividing keeps ties exact: 201/200 becomes 100.5, which a double represents
    exactly, rather than 1.005, which it does not.
    """
    return _round_to_integer(try_divide((numerator * 100).cast("double"), denominator))


def round_ratio(numerator: Column, denominator: Column) -> Column:
    """Round the ratio of two exact numbers to two decimal places; null if the denominator is 0."""
    return ratio_in_hundredths(numerator, denominator) / 100


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return round_ratio(part * 100, total)


def round_float(value: Column) -> Column:
    """Round a floating-point result, such as a mean of fractions, to two decimal places."""
    return _round_to_integer(value * 100, FLOAT_TOLERANCE) / 100


def _round_to_integer(value: Column, tolerance: float = 0.0) -> Column:
    return (value + signum(value) * (0.5 + tolerance)).cast("bigint")
