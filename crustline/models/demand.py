"""Top-down forecast of daily demand per product.

Trend and weekday seasonality are estimated on total sales, where there is enough data. Each product
gets its recent share of the total, adjusted by its own weekday seasonality, which is shrunk toward
the overall pattern when its sales are sparse.
"""

from collections.abc import Mapping
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    explode,
    get,
    isnotnull,
    lit,
    sequence,
    try_divide,
    zeroifnull,
)

from crustline.functions.times import weekday_number
from crustline.models.holdout import split_at_cutoff
from crustline.sources.scratch import materialize

# Half-life of the exponential decay applied to past sales.
HALF_LIFE_DAYS = 84
# Recent weekday sales at which a product's own seasonality and the overall one have equal weight.
PRIOR_PIZZAS = 1000
# History length at which the trend slope is halved. Longer histories get less shrinkage.
TREND_SHRINKAGE_DAYS = 56
# Half-life of the weight of zero-sales days in a gap between two days with sales.
CLOSURE_HALF_LIFE_DAYS = 3


def aggregate_daily_sales(items: DataFrame) -> DataFrame:
    """Count ``pizzas`` per product and ``order_date``."""
    return (
        items.filter(isnotnull("pizza_id") & isnotnull("order_time"))
        .groupBy("pizza_id", col("order_time").cast("date").alias("order_date"))
        .agg(count("*").alias("pizzas"))
    )


def forecast_demand(sales: DataFrame, start_date: date, days: int) -> DataFrame:
    """Return a ``forecast`` per product and day, beginning at ``start_date``.

    ``sales`` is the output of `aggregate_daily_sales` for the dates before ``start_date``.
    """
    sales_with_age = sales.withColumn("age", datediff(lit(start_date), "order_date"))
    # Safe to collect: one row per calendar day, regardless of order volume.
    totals_by_age = dict(sales_with_age.groupBy("age").agg(F.sum("pizzas")).collect())
    min_age = min(totals_by_age, default=1)
    weekday_totals = np.zeros(7)
    for age, pizzas in totals_by_age.items():
        weekday_totals[(start_date.weekday() - age) % 7] += pizzas * _decay_weight(
            age - min_age
        )

    weekday = weekday_number(col("order_date"))
    weighted_sales = col("pizzas") * _decay_weight(col("age") - min_age)
    product_stats = sales_with_age.groupBy("pizza_id").agg(
        try_divide(F.sum(weighted_sales), lit(float(weekday_totals.sum()))).alias(
            "share"
        ),
        array(
            *[F.sum(weighted_sales * (weekday == day).cast("int")) for day in range(7)]
        ).alias("own"),
    )
    expected = col("share") * get(lit(weekday_totals.tolist()), weekday)
    seasonal_adjustment = (get("own", weekday) + PRIOR_PIZZAS) / (
        expected + PRIOR_PIZZAS
    )
    total_forecast = get(lit(_forecast_totals(totals_by_age, days).tolist()), "ahead")
    return (
        product_stats.withColumn("ahead", explode(sequence(lit(0), lit(days - 1))))
        .withColumn("order_date", date_add(lit(start_date), col("ahead")))
        .select(
            "pizza_id",
            "order_date",
            (total_forecast * col("share") * seasonal_adjustment).alias("forecast"),
        )
    )


def backtest_demand(items: DataFrame, cutoff: date, days: int = 28) -> DataFrame:
    """Forecast ``days`` days from the cutoff and join the actual ``pizzas`` ordered."""
    train_df, test_df = split_at_cutoff(
        materialize(aggregate_daily_sales(items), "daily-sales"), "order_date", cutoff
    )
    actuals = test_df.filter(col("order_date") < lit(cutoff + timedelta(days)))
    return (
        forecast_demand(train_df, cutoff, days)
        .join(actuals, ["pizza_id", "order_date"], "left")
        .select(
            "pizza_id", "order_date", zeroifnull("pizzas").alias("pizzas"), "forecast"
        )
    )


def _decay_weight(age):
    """Return the exponential decay weight for ``age`` in days: a scalar, array or Column."""
    return 0.5 ** (age / HALF_LIFE_DAYS)


def _forecast_totals(totals_by_age: Mapping[int, int], days: int) -> np.ndarray:
    """Forecast total daily sales as a weighted linear trend times a weekday factor."""
    if not totals_by_age:
        return np.zeros(days)
    past_days = np.arange(-max([7, *totals_by_age]), 0)
    future_days = np.arange(days)
    sales = np.array([totals_by_age.get(-day, 0) for day in past_days], dtype=float)
    weights = _decay_weight(-past_days) * _trading_day_weights(sales)
    weekday = past_days % 7

    def weekday_ratio(values: np.ndarray, baseline: np.ndarray | float) -> np.ndarray:
        numerator = np.bincount(weekday, weights * values)
        denominator = np.bincount(weekday, weights * baseline)
        return np.divide(numerator, denominator, out=np.ones(7), where=denominator > 0)

    # Demean within each weekday so that weekly seasonality does not bias the slope.
    demeaned_days = past_days - weekday_ratio(past_days, 1.0)[weekday]
    slope = (
        weights
        @ (demeaned_days * sales)
        / (weights @ demeaned_days**2 + TREND_SHRINKAGE_DAYS**3 / 12)
    )
    level = np.average(sales - slope * past_days, weights=weights)
    seasonal_factors = weekday_ratio(sales, np.maximum(level + slope * past_days, 0))
    return (
        np.maximum(level + slope * future_days, 0) * seasonal_factors[future_days % 7]
    )


def _trading_day_weights(sales: np.ndarray) -> np.ndarray:
    """Return a weight from 0 to 1 per day, downweighting days when the business was likely closed.

    Weights ramp up as cumulative sales approach the median daily volume, so early outlier dates do
    not extend the history. They decay during a long gap in sales, unless the gap is still ongoing.
    """
    ramp_up = np.minimum(np.cumsum(sales) / np.median(sales[sales > 0]), 1) ** 4
    day_index = np.arange(len(sales))
    last_sale_day = np.maximum.accumulate(np.where(sales > 0, day_index, 0))
    gap_days = np.where(last_sale_day < last_sale_day[-1], day_index - last_sale_day, 0)
    return ramp_up * 0.5 ** (gap_days / CLOSURE_HALF_LIFE_DAYS)
