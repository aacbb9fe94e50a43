"""Generate small raw tables with far more data quality issues than real data.

All values, including the malformed ones, are synthetic.
"""

import random
from datetime import date, datetime, timedelta

MISSING_VALUES = [None, "", "  ", "null", "NULL", "nUlL"]
TOPPING_LISTS = [
    *[
        "1",
        "2, 3",
        "3,1,2",
        "4,4",
        " 5 , 1 ",
        "1,,2,",
        "07",
        "6.5",
        "-2.5",
        "+3",
        "7;8",
        "1 2",
    ],
    *[
        "1,2,3,4,5,6,7,8,9,10,11,12",
        "9223372036854775807",
        "9223372036854775807.5,2",
        "5.",
    ],
    *[
        "999999999999999999999999,1",
        "0000000000000000000000002",
        "1e3",
        ".5",
        "3\n",
        "\t4",
    ],
    *[" null", "\t", "７", "épicé, 2", ",", "2 ", "no olives 🍕 " * 40],
]
DISTANCES = [
    *[
        "3km",
        "4.5 km",
        "2.5",
        "13.4km",
        "0.335km",
        "8",
        " 6 km ",
        "1km2",
        "20km",
        "+7",
        "-2.5km",
    ],
    *[
        "0",
        "0.4",
        "4 KM",
        "7,5 km",
        "3 mi",
        "km",
        "2147483647.4",
        "2147483647.5",
        "1e2",
        "5\n",
    ],
]
DURATIONS = [
    *[
        "18 minutes",
        "9mins",
        "12 minute",
        "21",
        "32",
        "64 mins",
        "7.5",
        "3",
        "40minutes",
        "0",
    ],
    *[
        "-6",
        "9 min",
        "1h 5m",
        "4000",
        "2147483647",
        "-2147483648",
        "99999999999",
        "5 Minutes",
    ],
]
CANCELLATION_REASONS = [
    "Flat tyre",
    " flat TYRE ",
    "Oven out of order",
    "ANNULÉ",
    "annulé",
    "null ",
    "\t",
    "注文",
]
BAD_TIMES = [
    *[
        "2024-02-30 10:00:00",
        "2024-03-10 24:00:00",
        "2024-03-10 10:00:60",
        "0000-00-00 00:00:00",
    ],
    *[
        "2024-03-10T10:00:00",
        "2024-03-10 10:00",
        "2024-3-10 10:00:00",
        " 2024-03-10 10:00:00",
    ],
    *["2024-03-10 10:00:00.5", "2024-03-10 10:00:00\n", "2024-03-10", "pending"],
]
BAD_IDS = ["", " ", "null", "12O4", "9223372036854775808", "1.0", "\t3", "３"]
# Timestamps just before a DST gap, a DST overlap, a year boundary, the epoch and the default cutoff.
HOT_TIMESTAMPS = [
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 11, 3, 0, 30),
    datetime(2023, 12, 31, 23, 0),
    datetime(1969, 12, 31, 23, 0),
    datetime(2024, 9, 30, 23, 0),
    datetime(2024, 3, 14, 11, 0),
]
HOT_ORDER_ID = 7


def generate_messy_tables(seed: int = 0, orders: int = 300) -> dict[str, list[tuple]]:
    """Generate rows for every raw table, skewed so about a third share one order id."""
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def maybe_replace(value, alternatives, probability=0.2):
        return rng.choice(alternatives) if rng.random() < probability else value

    def random_order_id() -> int:
        return HOT_ORDER_ID if rng.random() < 0.3 else rng.randrange(orders)

    def make_order_time(order_id: int) -> datetime:
        jitter = (
            rng.randrange(-9000, 9000)
            if order_id == HOT_ORDER_ID or rng.random() < 0.1
            else 0
        )
        return HOT_TIMESTAMPS[order_id % len(HOT_TIMESTAMPS)] + timedelta(
            seconds=order_id * 30 + jitter
        )

    def random_toppings():
        return maybe_replace(rng.choice(TOPPING_LISTS), MISSING_VALUES, 0.5)

    def make_customer_order() -> tuple:
        order_id = random_order_id()
        customer_id = maybe_replace(order_id % 40, [1, 2, -(2**63), 2**63 - 1], 0.15)
        order_time = make_order_time(order_id) + timedelta(
            microseconds=maybe_replace(0, [1, 500_000])
        )
        pizza_id = rng.randrange(1, 9)
        return (
            maybe_null(order_id),
            maybe_null(customer_id),
            maybe_null(pizza_id),
            random_toppings(),
            random_toppings(),
            maybe_null(order_time),
        )

    def make_runner_order() -> tuple:
        order_id = random_order_id()
        wait_seconds = maybe_replace(
            rng.randrange(-600, 6000), [0, -1, 1800, 1801, 5400, 5401, 12600]
        )
        return (
            maybe_null(order_id),
            maybe_null(rng.randrange(14)),
            maybe_replace(
                str(make_order_time(order_id) + timedelta(seconds=wait_seconds)),
                BAD_TIMES + MISSING_VALUES,
            ),
            maybe_replace(rng.choice(DISTANCES[:9]), DISTANCES + MISSING_VALUES, 0.3),
            maybe_replace(rng.choice(DURATIONS[:9]), DURATIONS + MISSING_VALUES, 0.3),
            maybe_replace(rng.choice(MISSING_VALUES), CANCELLATION_REASONS, 0.25),
        )

    def make_feed_message(message_id: int) -> tuple:
        *ids, exclusions, extras, order_time = make_customer_order()
        formatted_ids = [
            None if i is None else maybe_replace(f"{i}", [f" {i} ", f"{i:+05}"])
            for i in ids
        ]
        raw_ids = [maybe_replace(text, BAD_IDS, 0.07) for text in formatted_ids]
        raw_time = maybe_replace(
            order_time and str(order_time.replace(microsecond=0)),
            BAD_TIMES + MISSING_VALUES,
            0.15,
        )
        return (
            message_id,
            *raw_ids,
            exclusions,
            extras,
            raw_time,
            make_order_time(message_id),
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
        return rows

    def random_date():
        return date(2020, 12, 20) + timedelta(rng.randrange(30))

    return {
        "customer_orders": add_duplicates(
            [make_customer_order() for _ in range(orders * 3)]
        ),
        "runner_orders": add_duplicates(
            [make_runner_order() for _ in range(orders * 2)]
            + [
                (1, 20, None, None, None, "Flat tyre"),
                (None, 21, None, None, None, None),
            ]
        ),
        "runners": add_duplicates(
            [
                (maybe_null(rng.randrange(2, 18)), maybe_null(random_date()))
                for _ in range(30)
            ]
        ),
        "pizza_names": [
            *[
                (1, "Meaty Mammoth"),
                (1, "Meaty Mammoth"),
                (2, "Leafy Lantern"),
                (2, "Garden"),
            ],
            *[
                (3, "Meaty Mammoth"),
                (4, "meaty mammoth"),
                (5, None),
                (6, "Leafy Lantern "),
            ],
            *[(None, "Draft"), (99, "Never Ordered")],
        ],
        "pizza_recipes": [
            *[(rng.choice([1, 2, 3, 4, 5, None]), text) for text in TOPPING_LISTS],
            *[(6, None), (7, ""), (98, "1, 2"), (98, "1, 2")],
        ],
        "pizza_toppings": [
            *[
                (1, "Olive"),
                (1, "Olive"),
                (2, "Égg"),
                (2, "Zest"),
                (3, None),
                (4, "Olive"),
            ],
            *[(5, "🍄"), (6, "ｆig"), (7, "basil"), (None, "Trial")],
        ],
        "order_feed": add_duplicates(
            [make_feed_message(message_id) for message_id in range(orders)]
        ),
        "runner_order_updates": add_duplicates(
            [
                (update_id, *make_runner_order(), rng.choice(HOT_TIMESTAMPS))
                for update_id in range(orders)
            ]
        ),
    }
