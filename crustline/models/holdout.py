"""Time-based train/test split for backtesting."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

DEFAULT_CUTOFF = date(2024, 10, 1)


def split_at_cutoff(
    df: DataFrame, time_col: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split into rows before the cutoff date and rows on or after it, dropping null dates."""
    is_before_cutoff = col(time_col).cast("date") < lit(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)
