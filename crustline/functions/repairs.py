"""Lenient parsers for delivery values that strict cleaning rejects.

Each returns a string that strict cleaning accepts, or null if the value cannot be repaired.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    trim,
    when,
)

from crustline.functions.parsing import parse_rounded, parse_timestamp

KM_PER_MILE = Decimal("1.609344")
KM_PER_METRE = Decimal("0.001")

_AMOUNT_PATTERN = r"(\d++(?:[.,]\d++)?)"


def repair_distance(text: Column) -> Column:
    """Normalise a distance to kilometres with two decimal places.

    Accepts kilometres, miles or metres (case-insensitive) and decimal commas.
    """
    kilometres = _extract_number(
        text, rf"{_AMOUNT_PATTERN} *(?:kms?|kilomet(?:re|er)s?)?"
    )
    miles = _extract_number(text, rf"{_AMOUNT_PATTERN} *mi(?:les?)?")
    # Metres are not given to three decimals, so treat such a comma or dot as a thousands separator.
    ungrouped = regexp_replace(text, r"(?<=\d)[.,](?=\d{3}(?!\d))", "")
    metres = _extract_number(ungrouped, rf"{_AMOUNT_PATTERN} *m(?:et(?:re|er)s?)?")
    return _format_amount(
        coalesce(kilometres, miles * KM_PER_MILE, metres * KM_PER_METRE), places=2
    )


def repair_duration(text: Column) -> Column:
    """Normalise a duration to whole minutes.

    Accepts hours, minutes or both (full or abbreviated units, case-insensitive), or ``01:05``.
    """
    units_pattern = rf"(?:{_AMOUNT_PATTERN} *h(?:(?:ou)?rs?)?,? *(?:and )?)?(?:{_AMOUNT_PATTERN} *(?:m|min(?:ute)?s?)?)?"
    clock_pattern = r"(\d++):([0-5]?\d)"

    def parse_minutes(pattern: str) -> Column:
        hours = _extract_number(text, pattern)
        minutes = _extract_number(text, pattern, group=2)
        return coalesce(hours * 60 + minutes, hours * 60, minutes)

    return _format_amount(
        coalesce(parse_minutes(units_pattern), parse_minutes(clock_pattern)), places=0
    )


def repair_pickup_time(text: Column) -> Column:
    """Normalise a timestamp with padding, no seconds, a ``T`` separator or a day-first date."""
    text = regexp_replace(trim(text), r"\A(\d\d)/(\d\d)/(\d{4})", "$3-$2-$1")
    text = regexp_replace(text, r"\A(.{10})T", "$1 ")
    text = when(length(text) == 16, concat(text, lit(":00"))).otherwise(text)
    return when(parse_timestamp(text).isNotNull(), text)


def _extract_number(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract the number in a capture group of a case-insensitive match on the entire text."""
    captured = regexp_extract(trim(text), rf"(?i)\A{pattern}\z", group)
    return replace(captured, lit(","), lit(".")).try_cast("decimal(30,16)")


def _format_amount(amount: Column, places: int) -> Column:
    """Format the amount as a string; null if it would overflow the cleaned table's column."""
    text = amount.try_cast(f"decimal(20,{places})").cast("string")
    return when(parse_rounded(text, "int").isNotNull(), text)
