"""Per-column statistics of whole tables, for job summaries and audits."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, count_if, inline, isnull, lit, struct

Statistics = Mapping[str, Callable[[Column], Column]]

ROW_AND_NULL_COUNTS: Statistics = {
    "row_count": lambda column: count("*"),
    "null_count": lambda column: count_if(isnull(column)),
}


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def profile_columns(
    tables: Mapping[str, DataFrame], statistics: Statistics
) -> DataFrame:
    """Compute statistics per ``table_name`` and ``column_name`` in a single pass over each table."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            struct(
                lit(name).alias("column_name"),
                *[
                    stat_fn(df[name]).alias(stat_name)
                    for stat_name, stat_fn in statistics.items()
                ],
            )
            for name in df.columns
        ]
        summary_df = df.agg(array(*column_stats).alias("summaries"))
        return summary_df.select(
            lit(table_name).alias("table_name"), inline("summaries")
        )

    return union_all(profile_table(table_name, df) for table_name, df in tables.items())
