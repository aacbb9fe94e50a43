"""Running totals, ranks and medians that never sort a whole group's rows in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    desc,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    sequence,
    when,
)


def with_running_total(
    df: DataFrame,
    output_column: str,
    value_column: str,
    *,
    blocks: Sequence[str],
    order: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the running total of ``value_column``, including ties, within each ``by`` group.

    Rows are ordered by ``blocks`` (such as the day) and then by ``order``; none of these columns
    may be null. Each block is summed independently, and only one row per block goes through the
    window that computes the offset from preceding blocks.
    """
    keys = [*by, *blocks]
    group_window = Window.partitionBy(*by).orderBy(*blocks)
    block_window = Window.partitionBy(*keys).orderBy(*order)
    block_totals = df.groupBy(keys).agg(F.sum(value_column).alias("total"))
    block_offsets = block_totals.select(
        *keys, (F.sum("total").over(group_window) - col("total")).alias("carried")
    )
    running_total = col("carried") + F.sum(value_column).over(block_window)
    # An inner join would add null checks to only one side, so the input would be computed twice.
    return (
        df.join(block_offsets, keys, "left")
        .withColumn(output_column, running_total)
        .drop("carried")
    )


def with_next_timestamp(
    df: DataFrame, output_column: str, time_column: str, by: str
) -> DataFrame:
    """Add the next timestamp in each ``by`` group, whose timestamps must be distinct and non-null.

    Each day is sorted independently; only its first and last rows enter the group-wide window.
    """
    day_window = Window.partitionBy(by, col(time_column).cast("date")).orderBy(
        time_column
    )
    next_time = lead(time_column).over(day_window)
    prev_time = lag(time_column).over(day_window)
    is_inner = next_time.isNotNull() & prev_time.isNotNull()
    flagged_df = df.withColumns({output_column: next_time, "is_inner": is_inner})
    next_boundary_time = lead(time_column).over(
        Window.partitionBy(by).orderBy(time_column)
    )
    boundary_df = flagged_df.filter(~col("is_inner")).withColumn(
        output_column, coalesce(output_column, next_boundary_time)
    )
    return flagged_df.filter("is_inner").unionByName(boundary_df).drop("is_inner")


def with_rolling_sum(
    daily_df: DataFrame,
    output_column: str,
    value_column: str,
    date_column: str,
    span: int,
) -> DataFrame:
    """Add the sum over the ``span`` calendar days ending on each date. Expects one row per date."""
    exploded_df = daily_df.withColumn("age", explode(sequence(lit(0), lit(span - 1))))
    end_date_window = Window.partitionBy(date_add(date_column, col("age")))
    return (
        exploded_df.withColumn(output_column, F.sum(value_column).over(end_date_window))
        .filter("age = 0")
        .drop("age")
    )


def with_count_rank(
    df: DataFrame, output_column: str, count_column: str, by: str
) -> DataFrame:
    """Add each row's SQL ``RANK`` by descending ``count_column`` within its non-null ``by`` group.

    Only the distinct counts are ranked. Counts that sum to n have at most sqrt(2n) distinct values.
    """
    tie_counts = df.groupBy(by, count_column).agg(count("*").alias("tied"))
    cumulative_count = F.sum("tied").over(
        Window.partitionBy(by).orderBy(desc(count_column))
    )
    ranks = tie_counts.select(
        by, count_column, (cumulative_count - col("tied") + 1).alias(output_column)
    )
    return df.join(ranks, [by, count_column]).select(*df.columns, output_column)


def median_from_histogram(
    histogram: DataFrame,
    by: Sequence[str],
    value_column: str,
    count_column: str,
    *aggregates: Column,
) -> DataFrame:
    """Compute each group's exact ``median``, plus any extra aggregates of its histogram rows.

    ``histogram`` holds the row count per group and integer value, so cost scales with a group's
    number of distinct values rather than its size. Null values are ignored.
    """
    window = Window.partitionBy(*by).orderBy(value_column)
    non_null_count = F.sum(when(isnotnull(value_column), col(count_column)))
    cumulative_count = non_null_count.over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_count = non_null_count.over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    cumulative_df = histogram.withColumn(
        "past_middle", cumulative_count * 2 - total_count
    )
    lower = F.min(when(col("past_middle") >= 0, col(value_column)))
    upper = F.min(when(col("past_middle") > 0, col(value_column)))
    return cumulative_df.groupBy(*by).agg(
        (lower / 2 + upper / 2).alias("median"), *aggregates
    )
