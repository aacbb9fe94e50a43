"""Test operators against brute-force reference implementations."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when, zeroifnull

from crustline.operators import cleaning, joins, ordered, pickup_matches
from crustline.operators.itemsets import find_frequent_itemsets, compute_pair_lifts
from crustline.operators.joins import BatchIds, find_hot_ids, hot_id_join, skew_join
from crustline.operators.pickup_waits import aggregate_pickup_waits
from crustline.operators.sketches import estimate_distinct, find_heavy_hitters
from tests.support import assert_same_rows, at, create_df


def test_update_where_uses_pre_update_values(spark):
    df = create_df(spark, "a int, b int", [(1, 2), (3, 4), (None, 5)])
    swapped_df = cleaning.update_where(df, col("a") < 2, {"a": col("b"), "b": col("a")})
    assert_same_rows(swapped_df, [(2, 1), (3, 4), (None, 5)])


def test_blank_list_nulls_both_list_columns_only_in_standard_cleaning(spark):
    raw_df = create_df(
        spark,
        "n int, exclusions string, extras string",
        [
            (1, "4", ""),
            (2, " ", "1"),
            (3, "4", None),
            (4, "4", "Null"),
            (5, "", "null"),
        ],
    )
    standard = [
        (1, None, None),
        (2, None, None),
        (3, "4", None),
        (4, "4", None),
        (5, None, None),
    ]
    lossless = [(1, "4", None), (2, None, "1"), *standard[2:]]
    assert_same_rows(cleaning.clean_items(raw_df), standard)
    assert_same_rows(cleaning.clean_items(cleaning.clean_items(raw_df)), standard)
    assert_same_rows(cleaning.clean_items_lossless(raw_df), lossless)
    assert_same_rows(
        cleaning.flag_rescued_rows(raw_df).filter("rescued").select("n"), [(1,), (2,)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, how):
    ids = [None, 0, -1, 5, 5, 2**63 - 1, -(2**63)]
    df = create_df(spark, "id bigint, n int", zip(ids, range(7)))
    lookup_df = create_df(
        spark, "id bigint, m int", [(None, 1), (-1, 2), (5, 3), (-(2**63), 4), (9, 5)]
    )
    assert_same_rows(
        skew_join(df, lookup_df, "id", how), df.join(lookup_df, "id", how).collect()
    )


def test_skew_join_supports_null_safe_matching(spark):
    df = create_df(spark, "id bigint", [(None,), (-1,), (0,)])
    lookup_df = create_df(spark, "id bigint, m int", [(None, 1), (0, 2)])
    assert_same_rows(
        skew_join(df, lookup_df, "id", match_nulls=True), [(None, 1), (0, 2)]
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "max_hot_ids", [0, 2, 9], ids=["none hot", "some hot", "all hot"]
)
def test_hot_id_join_result_is_independent_of_hot_key_limit(
    spark, monkeypatch, how, max_hot_ids
):
    monkeypatch.setattr(joins, "hot_id_rows", lambda spark: 1)
    monkeypatch.setattr(joins, "MAX_HOT_IDS", max_hot_ids)
    ids = [None, None, None, 0, 0, -1, 5, 5, 2**63 - 1, -(2**63)]
    df = create_df(spark, "id bigint, n int", zip(ids, range(10)))
    summary_df = create_df(
        spark, "id bigint, m int", [(None, 1), (-1, 2), (5, 3), (-(2**63), 4), (9, 5)]
    )
    expected_df = df.dropna().join(summary_df, "id", how)
    assert_same_rows(hot_id_join(df, summary_df, "id", how), expected_df.collect())


def test_find_hot_ids_returns_only_high_frequency_keys(spark):
    key = when(col("id") < 5_000, col("id") % 10).otherwise(floor(col("id") / 5))
    df = spark.range(0, 50_000, 1, 4).select(key.alias("key"))
    assert {row.key for row in find_hot_ids(df, "key", 100).collect()} == set(range(10))


@pytest.mark.parametrize(("limit", "kept"), [(3, [2, 5, 5]), (2, [2, 3, 5, 5])])
def test_history_is_filtered_to_batch_keys_or_key_range(
    spark, monkeypatch, limit, kept
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    history_df = create_df(spark, "id bigint", zip([1, 2, 3, 5, 5, 6, None]))
    batch_df = create_df(spark, "id bigint", zip([5, 2, 2, None]))
    assert_same_rows(BatchIds(batch_df, "id").narrow(history_df), zip(kept))
    assert_same_rows(BatchIds(batch_df.limit(0), "id").narrow(history_df), [])


def test_running_total_spans_blocks_and_includes_ties(spark):
    rng = random.Random(1)
    rows = [tuple(rng.randrange(-2, 4) for _ in range(4)) for _ in range(200)]
    totals_df = ordered.with_running_total(
        create_df(spark, "g int, block int, step int, v int", rows),
        "total",
        "v",
        by=["g"],
        blocks=["block"],
        order=["step"],
    )
    expected = [
        (
            *row,
            sum(
                other[3]
                for other in rows
                if other[0] == row[0] and other[:3] <= row[:3]
            ),
        )
        for row in rows
    ]
    assert_same_rows(totals_df, expected)


def test_rolling_sum_uses_calendar_day_window(spark):
    rows = [(date(2024, 2, 25) + timedelta(n), 2**n) for n in (0, 1, 6, 7, 20)]
    totals_df = ordered.with_rolling_sum(
        create_df(spark, "day date, v int", rows), "t", "v", "day", 7
    )
    assert [row.t for row in totals_df.orderBy("day").collect()] == [
        1,
        3,
        67,
        194,
        2**20,
    ]


def test_count_rank_assigns_same_rank_to_ties(spark):
    df = create_df(spark, "g int, n int", [(1, 9), (1, 9), (1, 4), (1, 1), (2, 1)])
    ranked_df = ordered.with_count_rank(df, "rank", "n", by="g")
    assert_same_rows(ranked_df, [(1, 9, 1), (1, 9, 1), (1, 4, 3), (1, 1, 4), (2, 1, 1)])


def test_median_from_histogram(spark):
    rng = random.Random(2)
    value_pool = [None, -3, 0, 1, 2, 7, 2**31 - 1]
    groups = {g: rng.choices(value_pool, k=rng.randrange(1, 9)) for g in range(80)} | {
        80: [None]
    }
    df = create_df(
        spark, "g int, v int", [(g, v) for g, values in groups.items() for v in values]
    )
    medians_df = ordered.median_from_histogram(
        df.groupBy("g", "v").count(), ["g"], "v", "count"
    )
    non_null_values = {
        g: [v for v in values if v is not None] for g, values in groups.items()
    }
    expected = [
        (g, float(statistics.median(v)) if v else None)
        for g, v in non_null_values.items()
    ]
    assert_same_rows(medians_df, expected)


@pytest.mark.parametrize(
    "crowded_attempts", [1, 20, 1000], ids=["ranked", "mixed", "joined"]
)
def test_pickup_waits_match_brute_force_for_each_strategy(spark, crowded_attempts):
    rng = random.Random(3)

    def random_timestamp(*microsecond_choices):
        offset = timedelta(
            minutes=rng.randrange(-3, 3), seconds=rng.choice([0, 1, 30, 59])
        )
        time = (
            at("1970-01-01")
            + offset
            + timedelta(microseconds=rng.choice(microsecond_choices))
        )
        return None if rng.random() < 0.1 else time + timedelta(rng.choice([0, 0, 400]))

    ids = [1, 1, 1, 2, 3, None]
    items = [
        (rng.choice(ids), rng.choice([5, None]), random_timestamp(0, 1, 999_999))
        for _ in range(150)
    ]
    attempts = [
        (rng.choice(ids), rng.choice([8, 9, None]), random_timestamp(0))
        for _ in range(80)
    ]
    items += [(4, 5, None), (5, 5, random_timestamp(0))]
    attempts += [(4, 8, at("2024-01-01")), (6, 8, at("2024-01-01"))]
    expected = defaultdict(Counter)
    for order, pizza, order_time in items:
        for attempt_order, runner, pickup_time in attempts:
            if order is not None and order == attempt_order:
                sums = expected[order, runner, pickup_time]
                sums["pizzas"] += pizza is not None and pickup_time is not None
                if order_time and pickup_time:
                    sums.update(
                        waits=1,
                        minutes=int((pickup_time - order_time) / timedelta(minutes=1)),
                    )

    waits_df = aggregate_pickup_waits(
        create_df(
            spark, "order_id long, pizza_id long, order_time timestamp_ntz", items
        ),
        create_df(
            spark, "order_id long, runner_id long, pickup_time timestamp_ntz", attempts
        ),
        crowded_attempts,
    )
    metrics = ["pizzas", "waits", "minutes"]
    totals_df = waits_df.groupBy("order_id", "runner_id", "pickup_time").agg(
        *[zeroifnull(F.sum(metric)).cast("long") for metric in metrics]
    )
    assert_same_rows(
        totals_df,
        [(*key, *[sums[m] for m in metrics]) for key, sums in expected.items()],
    )


@pytest.mark.parametrize("horizon", [0, 10])
@pytest.mark.parametrize(
    "crowded_attempts", [1, 20, 1000], ids=["slots", "mixed", "joined"]
)
def test_match_pickups_equals_brute_force_for_each_strategy(
    spark, monkeypatch, crowded_attempts, horizon
):
    monkeypatch.setattr(pickup_matches, "COPIES_PER_CHUNK", 4)
    rng = random.Random(7)
    offsets = [-1200, -601, -600, -1, 0, 0.5, 599, 600, 600.5, 601, 1800]
    times = [
        None,
        *(at("1970-01-01") + timedelta(seconds=offset) for offset in offsets),
    ]

    def generate_rows(count: int) -> list[tuple]:
        choices = ([1, 1, 1, 2, 3, None], [8, None], times)
        return [tuple(map(rng.choice, choices)) for _ in range(count)]

    items = generate_rows(150)
    pickups = generate_rows(80)
    expected = [
        (
            order,
            runner,
            pizza,
            order_time,
            pickup_time,
            (pickup_time - order_time) // timedelta(minutes=1),
        )
        for order, pizza, order_time in items
        for pickup_order, runner, pickup_time in pickups
        if order and order == pickup_order and order_time and pickup_time
        if order_time <= pickup_time <= order_time + timedelta(minutes=horizon)
    ]
    matches_df = pickup_matches.match_pickups(
        create_df(
            spark, "order_id long, pizza_id long, order_time timestamp_ntz", items
        ),
        create_df(
            spark, "order_id long, runner_id long, pickup_time timestamp_ntz", pickups
        ),
        horizon,
        crowded_attempts,
    )
    assert_same_rows(matches_df, expected)


def generate_random_baskets(seed: int) -> list[list[int]]:
    rng = random.Random(seed)
    baskets = [
        sorted(rng.sample(range(-2, 9), rng.randrange(1, 7))) for _ in range(170)
    ]
    return baskets + [list(range(14))] * 29 + [list(range(-20, 20))]


def test_compute_pair_lifts(spark):
    baskets = [*generate_random_baskets(4), list(range(64)), list(range(3, 100))]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, n, n * len(baskets) / item_counts[a] / item_counts[b])
        for (a, b), n in pair_counts.items()
    ]
    assert_same_rows(
        compute_pair_lifts(create_df(spark, "basket array<long>", zip(baskets))),
        expected,
    )


@pytest.mark.parametrize(
    ("support", "needed", "max_size"), [(0.07, 14, 4), (0.175, 35, 3)]
)
def test_find_frequent_itemsets(spark, support, needed, max_size):
    baskets = generate_random_baskets(5)
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, max_size + 1)
        for itemset in combinations(basket, size)
    )
    expected = [
        (list(ids), n, n / len(baskets)) for ids, n in counts.items() if n >= needed
    ]
    itemsets_df = find_frequent_itemsets(
        create_df(spark, "basket array<long>", zip(baskets)), support, max_size
    )
    assert_same_rows(itemsets_df, expected)


def test_heavy_hitters_stay_within_error_bounds_when_sketch_overflows(spark):
    total, min_share = 300_000, 0.01
    # In half of the rows, value k has a frequency of about 1/k^2; the other half are all unique.
    value = when(col("id") % 2 == 0, floor(total / (col("id") + 1))).otherwise(
        -col("id")
    )
    df = spark.range(0, total, 1, 5).select(value.cast("string").alias("v"))
    exact_counts = dict(
        df.groupBy("v").count().filter(col("count") >= total * min_share / 2).collect()
    )
    estimates = dict(find_heavy_hitters(df, "v", min_share).collect())
    assert (
        {v for v, n in exact_counts.items() if n >= total * min_share}
        <= set(estimates)
        <= set(exact_counts)
    )
    assert all(
        abs(estimates[v] - exact_counts[v]) <= total * min_share / 4 for v in estimates
    )


def test_estimate_distinct_is_independent_of_duplicates_and_partitioning(spark):
    unique_df = spark.range(0, 50_000, 1, 1)
    duplicated_df = spark.range(0, 150_000, 1, 7).select(
        (col("id") * 7919 % 50_000).alias("id")
    )
    first, second = (
        df.agg(estimate_distinct("id")).first()[0] for df in (unique_df, duplicated_df)
    )
    assert first == second == pytest.approx(50_000, rel=0.03)
