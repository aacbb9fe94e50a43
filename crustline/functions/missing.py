"""Missing-value handling for string columns: nulls, the literal "null", and blanks."""

from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import trim, when

# Every case variant of "null". A set lookup is cheaper than lowercasing each value.
NULL_PLACEHOLDERS = ["".join(letters) for letters in product(*zip("null", "NULL"))]


def is_null_placeholder(text: Column) -> Column:
    """Check whether the text is exactly "null", ignoring case. Padded values do not match."""
    return text.isin(NULL_PLACEHOLDERS)


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or only spaces. Tabs do not count as spaces."""
    return trim(text) == ""


def has_value(text: Column) -> Column:
    """Check that the text is not null, a null placeholder or blank. Never returns null."""
    return text.isNotNull() & ~(is_null_placeholder(text) | is_blank(text))


def null_if_placeholder(text: Column) -> Column:
    """Replace the literal "null" with null."""
    return when(~is_null_placeholder(text), text)


def null_if_missing(text: Column) -> Column:
    """Replace null placeholders and blanks with null, leaving other values untrimmed."""
    return when(has_value(text), text)
