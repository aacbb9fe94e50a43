"""Explode comma-separated id lists into rows. None of these transformations shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    least,
    lit,
    octet_length,
    posexplode,
    regexp_count,
    sequence,
    split,
    split_part,
    trim,
    when,
)

from crustline.functions.parsing import (
    DIGITS_PATTERN,
    is_full_match,
    parse_integer,
    parse_rounded,
)
from crustline.operators.cleaning import filter_without_pushdown


def explode_tokens(df: DataFrame, column: str) -> DataFrame:
    """Explode a list into one row per trimmed ``token``, with its 1-based ``position``."""
    tokens = df.select("*", posexplode(split(column, ",")).alias("position", "token"))
    return tokens.drop(column).withColumns(
        {"position": col("position") + 1, "token": trim("token")}
    )


def explode_id_list(df: DataFrame, column: str, id_column: str) -> DataFrame:
    """Return one row per decimal token, rounded to an integer id. Duplicates are kept."""
    ids = explode_tokens(df, column).withColumn(id_column, parse_rounded(col("token")))
    return filter_without_pushdown(ids, isnotnull(id_column)).drop("position", "token")


def get_unparseable_tokens(df: DataFrame, column: str) -> DataFrame:
    """Return the non-empty tokens that `explode_id_list` skips."""
    token = col("token")
    return explode_tokens(df, column).filter(
        (token != "") & parse_rounded(token).isNull()
    )


def explode_ids_with_position(df: DataFrame, column: str, id_column: str) -> DataFrame:
    """Return one row per all-digit token, with its position in the unfiltered list."""
    ids = explode_tokens(df, column).withColumn(
        id_column, parse_integer(col("token"), DIGITS_PATTERN)
    )
    return filter_without_pushdown(ids, isnotnull(id_column)).drop("token")


def explode_comma_slots(df: DataFrame, column: str, last_slot: int) -> DataFrame:
    """Return one row per slot ``n``, with the untrimmed ``token`` before the ``n``-th comma.

    Slot 0 is empty. The last token has no trailing comma, so it has no slot.
    """
    comma_count = regexp_count(column, lit(","))
    slots = df.filter(isnotnull(column)).withColumn(
        "n", explode(sequence(lit(0), least(comma_count, lit(last_slot))))
    )
    token = when(col("n") > 0, split_part(column, lit(","), "n")).otherwise("")
    return slots.withColumns(
        {
            "token": token,
            "all_digits": is_full_match(token, DIGITS_PATTERN),
            "list_bytes": octet_length(column),
        }
    ).drop(column)
