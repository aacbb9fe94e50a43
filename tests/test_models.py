"""Test models against simple baselines on holdout data and, where available, brute-force results."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from crustline.models.recommendations import recommend
from crustline.models.robust_line import robust_prep_time_fit
from crustline.plans import models, prep_time
from tests.messy_data import generate_messy_tables
from tests.support import (
    assert_same_rows,
    at,
    connect_duckdb,
    create_df,
    sample_dir,
    cached_specifications,
    write_tables,
)

CUTOFF = at("2024-10-01")


@pytest.fixture(scope="module")
def sample() -> str:
    return sample_dir("sf0.01")


def table(data_dir: str, name: str) -> pd.DataFrame:
    """Load a raw table, or the result of a job's SQL specification, into pandas."""
    return (
        connect_duckdb(data_dir)
        .sql(cached_specifications().get(name, f"FROM {name}"))
        .df()
    )


def linear_baseline_mae(
    train: pd.DataFrame, holdout: pd.DataFrame, x: str, y: str
) -> float:
    slope, intercept = np.polyfit(train[x].astype(float), train[y].astype(float), 1)
    return (holdout[y] - intercept - slope * holdout[x]).abs().mean()


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_prep_time_model_beats_linear_baseline(spark, sample):
    facts = table(sample, "build_order_facts").dropna(subset="prep_minutes")
    train = facts[facts.order_time < CUTOFF]
    holdout = facts[facts.order_time >= CUTOFF]
    scored = models.prep_time_model(spark, sample).toPandas()
    assert_same_rows(scored.iloc[:, :3].values, holdout[scored.columns[:3]].values)
    mae = (scored.prep_minutes - scored.predicted_minutes).abs().mean(skipna=False)
    assert mae <= 0.95 * linear_baseline_mae(
        train, holdout, "pizza_count", "prep_minutes"
    )


def test_duration_model_beats_linear_baseline(spark, sample):
    trips = table(sample, "clean_runner_orders").dropna(
        subset=["distance_km", "duration_min"]
    )
    trips = trips[
        trips.cancellation.isna() & (trips.distance_km > 0) & (trips.duration_min > 0)
    ]
    train = trips[trips.pickup_time < CUTOFF]
    holdout = trips[trips.pickup_time >= CUTOFF]
    scored = models.delivery_duration_model(spark, sample).toPandas()
    assert sorted(scored.duration_min) == sorted(holdout.duration_min)
    mae = (scored.duration_min - scored.predicted_minutes).abs().mean(skipna=False)
    assert mae <= 0.9 * linear_baseline_mae(
        train, holdout, "distance_km", "duration_min"
    )


def test_risk_model_beats_hourly_cancellation_rate_baseline(spark, sample):
    order_times = table(sample, "build_order_facts")[
        ["order_id", "order_time"]
    ].dropna()
    attempts = table(sample, "clean_runner_orders").merge(order_times, on="order_id")
    attempts = attempts.assign(
        hour=attempts.order_time.dt.hour, lost=attempts.cancellation.notna()
    )
    train = attempts[attempts.order_time < CUTOFF]
    holdout = attempts[attempts.order_time >= CUTOFF]
    baseline_auc = compute_roc_auc(
        holdout.lost, holdout.hour.map(train.groupby("hour").lost.mean())
    )
    scored = models.cancellation_risk_model(spark, sample).toPandas()
    assert sorted(scored.order_id) == sorted(holdout.order_id)
    assert compute_roc_auc(scored.cancelled, scored.risk) >= baseline_auc + 0.02
    assert scored.risk.mean() == pytest.approx(scored.cancelled.mean(), rel=0.15)


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    items = table(sample, "customer_orders").dropna(subset=["pizza_id", "order_time"])
    daily_sales = Counter(zip(items.pizza_id, items.order_time.dt.date))
    rows = models.daily_demand_forecast(spark, sample).collect()
    assert len(rows) == 28 * items[items.order_time < CUTOFF].pizza_id.nunique()
    assert all(row.pizzas == daily_sales[row.pizza_id, row.order_date] for row in rows)

    def predict_seasonal_naive(row):
        weeks_back = (row.order_date - CUTOFF.date()).days // 7 + 1
        return daily_sales[row.pizza_id, row.order_date - timedelta(weeks=weeks_back)]

    squared_error = sum((row.pizzas - row.forecast) ** 2 for row in rows)
    assert squared_error <= 0.7 * sum(
        (row.pizzas - predict_seasonal_naive(row)) ** 2 for row in rows
    )


def test_forecast_captures_weekly_seasonality(spark, tmp_path):
    days = [CUTOFF - timedelta(days_back) for days_back in range(1, 43)]
    rows = [(1, 1, 1, None, None, day) for day in days for _ in range(day.weekday())]
    forecast = models.daily_demand_forecast(
        spark, write_tables(tmp_path, customer_orders=rows)
    )
    for row in forecast.collect():
        assert row.forecast == pytest.approx(row.order_date.weekday())


@pytest.mark.parametrize(
    "strays",
    [[at("1970-01-01")], [at("1970-01-01")] * 900, [CUTOFF - timedelta(45)]],
    ids=len,
)
def test_forecast_is_robust_to_outlier_dates_before_short_history(
    spark, tmp_path, strays
):
    days = [CUTOFF - timedelta(days_back) for days_back in range(1, 31)]
    times = [*strays, *(day for day in days for _ in range(100 + 10 * day.weekday()))]
    rows = [(1, 1, 1, None, None, time) for time in times]
    forecast = models.daily_demand_forecast(
        spark, write_tables(tmp_path, customer_orders=rows)
    )
    for row in forecast.collect():
        assert row.forecast == pytest.approx(
            100 + 10 * row.order_date.weekday(), rel=0.02
        )


def test_forecast_trend_shrinkage_decreases_with_history_length(spark, tmp_path):
    def forecast_weekly_growth(days: int) -> float:
        times = [
            CUTOFF - timedelta(lag)
            for lag in range(1, days + 1)
            for _ in range(300 - lag)
        ]
        rows = [(1, 1, 1, None, None, time) for time in times]
        data_dir = write_tables(tmp_path / str(days), customer_orders=rows)
        forecast = sorted(models.daily_demand_forecast(spark, data_dir).collect())
        return forecast[7].forecast - forecast[0].forecast

    growth_14d, growth_55d, growth_56d, growth_250d = map(
        forecast_weekly_growth, (14, 55, 56, 250)
    )
    assert (
        0
        < growth_14d
        < 0.5
        < growth_55d
        < growth_56d
        < growth_55d + 0.2
        < 6.5
        < growth_250d
        < 7.1
    )


def split_purchases_at_cutoff(data_dir: str) -> tuple[dict[int, set], dict[int, set]]:
    """Return the menu products each customer bought before the cutoff, and on or after it."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    query = """
        SELECT customer_id, pizza_id, order_time
        FROM customer_orders SEMI JOIN pizza_names USING (pizza_id)
        WHERE customer_id IS NOT NULL AND order_time IS NOT NULL
    """
    for customer, pizza, time in connect_duckdb(data_dir).sql(query).fetchall():
        (train if time < CUTOFF else holdout)[customer].add(pizza)
    return train, holdout


def get_validated_recommendations(spark, data_dir: str) -> dict[int, set]:
    purchased, _ = split_purchases_at_cutoff(data_dir)
    all_products = set().union(*purchased.values())
    ranks_by_customer = {customer: {} for customer in purchased}
    for customer, rank, pizza in models.pizza_recommendations(
        spark, data_dir
    ).collect():
        ranks_by_customer[customer][pizza] = rank
    for customer, ranks in ranks_by_customer.items():
        candidates = all_products - purchased[customer]
        assert set(ranks) <= candidates
        assert sorted(ranks.values()) == [1, 2, 3][: len(candidates)]
    return {customer: set(ranks) for customer, ranks in ranks_by_customer.items()}


def test_recommendations_beat_popularity_baseline(spark, sample):
    train, holdout = split_purchases_at_cutoff(sample)
    buyer_counts = Counter(pizza for products in train.values() for pizza in products)
    popular = sorted(buyer_counts, key=lambda pizza: (-buyer_counts[pizza], pizza))
    baseline_hits = sum(
        len(
            holdout[customer].intersection(
                [p for p in popular if p not in products][:3]
            )
        )
        for customer, products in train.items()
    )
    recommendations = get_validated_recommendations(spark, sample)
    hits = sum(
        len(pizzas & holdout[customer]) for customer, pizzas in recommendations.items()
    )
    assert hits >= 1.4 * baseline_hits


def test_recommendations_are_personalized_for_long_tail_buyers(spark):
    rng, purchases = random.Random(0), []
    for customer in range(3000):
        base_id = customer % 3 * 10_000
        popular_ids = [] if customer < 300 else [base_id + n for n in range(4)]
        long_tail_ids = rng.sample(range(base_id + 100, base_id + 1000), 5)
        purchases += [(customer, pizza, 1.0) for pizza in popular_ids + long_tail_ids]
    df = create_df(spark, "customer_id long, pizza_id long, weight double", purchases)
    recommendations = recommend(df).where("customer_id < 300").collect()
    assert len(recommendations) == 900
    assert all(row.pizza_id // 10_000 == row.customer_id % 3 for row in recommendations)


def test_recommendations_with_few_or_no_candidates(spark, messy_dir, empty_dir):
    assert {
        len(pizzas)
        for pizzas in get_validated_recommendations(spark, messy_dir).values()
    } > {0, 1}
    assert get_validated_recommendations(spark, empty_dir) == {}


def test_segments_are_compact_and_converged(spark, sample):
    segments = models.customer_segments(spark, sample).toPandas()
    expected_features = connect_duckdb(sample).sql(f"""
        SELECT customer_id, count(*) / count(DISTINCT order_id),
               count(coalesce(exclusions, extras)) / count(*),
               avg((hour(order_time) BETWEEN 11 AND 14)::INT),
               avg((hour(order_time) NOT BETWEEN 5 AND 21)::INT)
        FROM ({cached_specifications()["clean_customer_orders_lossless"]})
        WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND order_time IS NOT NULL
        GROUP BY ALL
        """)
    assert_same_rows(
        segments.iloc[:, :5].itertuples(index=False), expected_features.fetchall()
    )

    features = segments.iloc[:, 1:5]
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(segments.segment).mean()
    distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (distances.argmin(axis=1) == segments.segment).mean() >= 0.95
    assert (
        distances[segments.index, segments.segment].sum()
        <= 0.5 * (features.values**2).sum()
    )


@pytest.mark.parametrize("customers", [0, 1, 3])
def test_segments_with_too_few_or_identical_customers(spark, tmp_path, customers):
    rows = [(1, customer, 1, None, None, CUTOFF) for customer in range(customers)]
    segments = models.customer_segments(
        spark, write_tables(tmp_path, customer_orders=rows)
    )
    assert_same_rows(segments, [(c, 1.0, 0.0, 0.0, 1.0, 0) for c in range(customers)])


def test_speed_effects_match_reference_implementation(spark, messy_dir, empty_dir):
    trips = connect_duckdb(messy_dir).sql(f"""
        SELECT d.runner_id, customer_id, 60 * d.distance_km::DOUBLE / d.duration_min
        FROM ({cached_specifications()["clean_runner_orders"]}) AS d
        JOIN ({cached_specifications()["build_order_facts"]}) USING (order_id)
        WHERE cancellation IS NULL AND d.distance_km > 0 AND d.duration_min > 0
          AND d.runner_id IS NOT NULL AND customer_id IS NOT NULL
        """)
    trips = trips.fetchall()
    mean_speed = sum(trip[2] for trip in trips) / len(trips)
    counts = [Counter(trip[factor] for trip in trips) for factor in (0, 1)]
    effects = [Counter(), Counter()]
    for factor in (0, 1) * 10:
        effects[factor] = Counter()
        for trip in trips:
            residual = trip[2] - mean_speed - effects[1 - factor][trip[1 - factor]]
            effects[factor][trip[factor]] += residual / (
                counts[factor][trip[factor]] + 5
            )
    expected = [
        (role, entity, n, mean_speed + effects[factor][entity])
        for factor, role in enumerate(["runner", "customer"])
        for entity, n in counts[factor].items()
    ]
    assert_same_rows(models.runner_customer_speed_effects(spark, messy_dir), expected)
    assert_same_rows(models.runner_customer_speed_effects(spark, empty_dir), [])


def generate_noisy_orders(
    seed: int, count: int, noise_scale: int
) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    sizes = [rng.choice([0, 1, 1, 2, 3, 40]) for _ in range(count)]
    return [
        (n, 8 + 3 * n + int(noise_scale * math.tan(rng.uniform(-1.5, 1.57))))
        for n in sizes
    ]


@pytest.mark.parametrize(
    "orders",
    [
        generate_noisy_orders(1, 500, 2),
        generate_noisy_orders(2, 12, 100_000),
        [(1, 10), (2, 14)],
        [(1, 0), (1, 100), (2, 0), (2, 1000)],
        [(1, 10), (2, 14), (3, 18), (2, 4_000_000_000)],
    ],
    ids=[
        "outliers",
        "nothing near the line",
        "exact",
        "many best lines",
        "clock error",
    ],
)
def test_robust_fit_has_zero_huber_loss_gradient(spark, orders):
    fit = robust_prep_time_fit(
        create_df(spark, "size long, minutes long", orders)
    ).first()
    size, minutes = np.array(orders, dtype=float).T
    clipped_residuals = np.clip(
        minutes - fit.base_minutes - fit.minutes_per_pizza * size, -3, 3
    )
    assert fit.orders == len(orders)
    assert [
        clipped_residuals.mean(),
        (clipped_residuals * size).mean(),
    ] == pytest.approx([0, 0], abs=1e-6)


def test_robust_fit_requires_two_distinct_order_sizes(spark, empty_dir):
    single_size_df = create_df(spark, "size long, minutes long", [(2, 5), (2, 9)])
    assert_same_rows(robust_prep_time_fit(single_size_df), [(2, None, None)])
    assert_same_rows(
        prep_time.robust_prep_time_fit(spark, empty_dir), [(0, None, None)]
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (models.prep_time_model, ["order_id", "predicted_minutes"]),
        (models.delivery_duration_model, ["order_id", "predicted_minutes"]),
        (models.cancellation_risk_model, ["order_id", "risk"]),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(spark, tmp_path, job, columns):
    def predict_with_delay(name: str, delay: int):
        rng = random.Random(6)
        items, attempts = [], []
        for order in range(80):
            order_time = CUTOFF + timedelta(days=order - 60, hours=order % 3)
            added_delay = delay if order_time >= CUTOFF else 0
            pickup_time = order_time + timedelta(
                minutes=rng.randrange(5, 20) + added_delay
            )
            duration = rng.randrange(5, 40) + added_delay
            cancelled = rng.random() < 0.2 or (
                added_delay and job is models.cancellation_risk_model
            )
            items += [(order, order % 7, 1, None, None, order_time)] * rng.randrange(
                1, 4
            )
            attempts += [
                (
                    order,
                    order % 5,
                    str(pickup_time),
                    "4",
                    str(duration),
                    "x" if cancelled else "",
                )
            ]
        data_dir = write_tables(
            tmp_path / name, customer_orders=items, runner_orders=attempts
        )
        return job(spark, data_dir).select(columns).collect()

    on_time_predictions = predict_with_delay("on-time", 0)
    assert len(on_time_predictions) > 10
    assert_same_rows(predict_with_delay("delayed", 30), on_time_predictions)


def test_holdout_orders_do_not_leak_into_forecast_or_recommendations(
    spark, messy_dir, tmp_path
):
    tables = generate_messy_tables()
    holdout_orders = [(1, 3, 2, None, None, CUTOFF), (1, 77, 99, None, None, CUTOFF)]
    tables["customer_orders"] += holdout_orders * 50
    augmented_dir = write_tables(tmp_path, **tables)
    for job in (models.daily_demand_forecast, models.pizza_recommendations):
        expected = job(spark, messy_dir).drop("pizzas").collect()
        assert_same_rows(job(spark, augmented_dir).drop("pizzas"), expected)


@pytest.mark.parametrize(
    ("job", "untrained"),
    [
        (models.prep_time_model, {None}),
        (models.delivery_duration_model, {None}),
        (models.cancellation_risk_model, {0.5}),
        (models.daily_demand_forecast, set()),
    ],
)
def test_predictions_on_messy_data_are_finite_unless_training_set_is_empty(
    spark, messy_dir, job, untrained
):
    predictions = [row[-1] for row in job(spark, messy_dir).collect()]
    assert predictions and all(map(math.isfinite, predictions))
    assert {
        row[-1] for row in job(spark, messy_dir, date(1900, 1, 1)).collect()
    } == untrained
