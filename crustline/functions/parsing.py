"""Strict parsers for numbers, timestamps and id lists stored as strings.

Spark's casts accept more than these formats do (exponents, tabs, partial timestamps), so each
parser validates the format first. Invalid input returns null and never raises, with or without
ANSI mode.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    lit,
    regexp_extract_all,
    replace,
    sort_array,
    trim,
    when,
)

from crustline.functions.missing import has_value

DIGITS_PATTERN = r"\d+"
INTEGER = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?\d+(?:\.\d+)?"
TIMESTAMP = r"(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches; unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A{pattern}\z")


def strip_units(text: Column, units: Iterable[str]) -> Column:
    """Remove each unit string in order (case-sensitive), then trim surrounding spaces."""
    for unit in units:
        text = replace(text, lit(unit))
    return trim(text)


def parse_integer(text: Column, pattern: str = INTEGER) -> Column:
    """Parse a 64-bit integer."""
    return when(is_full_match(text, pattern), text.try_cast("bigint"))


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a decimal, rounding half away from zero to the scale of ``decimal_type``."""
    return when(is_full_match(text, DECIMAL_PATTERN), text.try_cast(decimal_type))


def parse_rounded(text: Column, integer_type: str = "bigint") -> Column:
    """Parse a decimal and round it half away from zero to an integer; null on overflow."""
    return parse_decimal(text, "decimal(19,0)").try_cast(integer_type)


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string as a ``timestamp_ntz``."""
    return when(is_full_match(text, TIMESTAMP), text.try_cast("timestamp_ntz"))


def parse_id_list(text: Column) -> Column:
    """Parse comma-separated ids, preserving order and duplicates; null gives an empty array.

    Tokens are trimmed and parsed as in `parse_rounded`. Invalid tokens are skipped.
    """
    return _empty_if_missing(text, array_compact(_parse_numeric_tokens(text)))


def parse_id_set(text: Column) -> Column:
    """Parse ids as in `parse_id_list`, then deduplicate and sort them in ascending order."""
    distinct_ids = array_except(_parse_numeric_tokens(text), array(lit(None)))
    return _empty_if_missing(text, sort_array(distinct_ids))


def _parse_numeric_tokens(text: Column) -> Column:
    """Parse the list's decimal tokens as integers, with null for any that overflow."""
    tokens = regexp_extract_all(text, lit(rf"(?:\A|,) *({DECIMAL_PATTERN}) *(?=,|\z)"))
    return tokens.try_cast("array<decimal(19,0)>").try_cast("array<bigint>")


def _empty_if_missing(text: Column, ids: Column) -> Column:
    """Return an empty array for a missing list, which skips parsing in the most common case."""
    return when(has_value(text), ids).otherwise(array())
