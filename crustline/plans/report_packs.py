"""The order and runner report packs, each with thirteen standard reports written by one job.

Each pack joins orders to deliveries once and reuses the result in every report that needs it.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from crustline.operators.order_lines import build_order_lines
from crustline.operators.profiling import Statistics, profile_columns
from crustline.operators.trip_sums import TripAggregates, compute_trip_aggregates
from crustline.plans.inputs import Inputs
from crustline.plans.prep_time import PREP_FEATURES_VIEW
from crustline.reports import customers, prep_time, runners, trips, volume
from crustline.sources.database import Database
from crustline.sources.scratch import materialize_as_view, materialize

# Dimension columns of the reports. All other columns are measures.
DIMENSIONS = (
    "customer_id",
    "day_of_week",
    "hour_of_day",
    "order_id",
    "order_time",
    "pizza_name",
    "pizzas_in_order",
    "runner_id",
    "week",
)


class ReportInputs:
    """The cleaned tables and shared joins that the standard reports read.

    Each join is materialized on first access. Most runner reports scan ``deliveries``, so pass a
    materialized table when running them.
    """

    def __init__(self, tables: Mapping[str, DataFrame]):
        self.tables = tables
        self.items = tables["items"]
        self.deliveries = tables["deliveries"]

    @cached_property
    def lines(self) -> DataFrame:
        """Order items with each order's counts of attempted and successful deliveries."""
        lines = build_order_lines(self.items, self.deliveries).drop(
            "order_id", "exclusions", "extras"
        )
        return materialize(lines, "order-lines")

    @cached_property
    def sums(self) -> TripAggregates:
        """Pickup wait, distance and speed aggregates."""
        return compute_trip_aggregates(self.items, self.deliveries)

    @cached_property
    def features(self) -> DataFrame:
        """Preparation time and size of each picked-up order."""
        return materialize_as_view(
            prep_time.order_prep_features(self.sums.waits), PREP_FEATURES_VIEW
        )


ORDER_REPORTS: dict[str, Callable[[ReportInputs], DataFrame]] = {
    "total_items_ordered": lambda t: volume.total_items_ordered(t.items),
    "orders_per_customer": lambda t: customers.orders_per_customer(t.items),
    "delivered_order_count": lambda t: volume.delivered_order_count(t.deliveries),
    "delivered_by_product": lambda t: volume.delivered_by_product(
        t.lines, t.tables["pizza_names"]
    ),
    "customer_product_mix": lambda t: customers.customer_product_mix(
        t.lines, t.tables["pizza_names"]
    ),
    "order_sizes": lambda t: volume.order_sizes(t.items),
    "delivered_order_sizes": lambda t: volume.delivered_order_sizes(t.lines),
    "items_per_customer": lambda t: customers.items_per_customer(t.items),
    "changed_items_per_customer": lambda t: customers.changed_items_per_customer(
        t.lines
    ),
    "change_breakdown": lambda t: customers.change_breakdown(t.lines),
    "delivered_changed_items": lambda t: customers.delivered_changed_items(t.lines),
    "volume_by_hour": lambda t: volume.volume_by_hour(t.items),
    "volume_by_weekday": lambda t: volume.volume_by_weekday(t.items),
}
RUNNER_REPORTS: dict[str, Callable[[ReportInputs], DataFrame]] = {
    "weekly_signups": lambda t: runners.weekly_signups(t.tables["runners"]),
    "avg_pickup_minutes": lambda t: prep_time.avg_pickup_minutes(t.sums.waits),
    "prep_time_by_order_size": lambda t: prep_time.prep_time_by_order_size(t.features),
    "order_prep_features": lambda t: t.features,
    "prep_moments": lambda t: prep_time.prep_moments(t.features),
    "prep_size_correlation": lambda t: prep_time.prep_size_correlation(t.features),
    "avg_distance_per_customer": lambda t: trips.avg_distance_per_customer(
        t.sums.distances
    ),
    "duration_range": lambda t: trips.duration_range(t.deliveries),
    "delivery_speed": lambda t: trips.delivery_speed(t.deliveries),
    "delivery_speed_by_customer": lambda t: trips.delivery_speed_by_customer(
        t.sums.speeds
    ),
    "assigned_per_runner": lambda t: runners.assigned_per_runner(t.deliveries),
    "delivered_per_runner": lambda t: runners.delivered_per_runner(t.deliveries),
    "runner_success_rate": lambda t: runners.runner_success_rate(t.deliveries),
}
STANDARD_REPORTS = ORDER_REPORTS | RUNNER_REPORTS
MEASURE_STATISTICS: Statistics = {
    "value_count": count,
    "total": F.sum,
    "largest": F.max,
}


def build_standard_reports(
    tables: Mapping[str, DataFrame], names: Iterable[str]
) -> dict[str, DataFrame]:
    """Build the named reports from ``items``, ``deliveries`` and any lookup tables they need."""
    inputs = ReportInputs(tables)
    return {name: STANDARD_REPORTS[name](inputs) for name in names}


def order_metrics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the thirteen order reports and return each measure's row count, sum and maximum."""
    inputs = Inputs(spark, data_dir)
    tables = {
        "items": inputs.items(),
        "deliveries": inputs.deliveries(),
        "pizza_names": inputs.raw("pizza_names"),
    }
    stored = Database(spark, output_dir).replace_all(
        build_standard_reports(tables, ORDER_REPORTS)
    )
    return summarise_reports(stored, "bigint", {"total": F.sum, "largest": F.max})


def runner_metrics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the thirteen runner reports and return each measure's counts, sum and maximum."""
    inputs = Inputs(spark, data_dir)
    deliveries = materialize(inputs.deliveries(), "deliveries")
    tables = {
        "items": inputs.items(),
        "deliveries": deliveries,
        "runners": inputs.raw("runners"),
    }
    stored = Database(spark, output_dir).replace_all(
        build_standard_reports(tables, RUNNER_REPORTS)
    )
    return summarise_reports(stored, "double", MEASURE_STATISTICS)


def summarise_reports(
    reports: Mapping[str, DataFrame], kind: str, statistics: Statistics
) -> DataFrame:
    """Return one row per ``report`` and ``measure``, with ``row_count`` and the given statistics.

    Measures are cast to the data type ``kind`` before aggregation.
    """
    measures = {
        report: df.select([df[c].cast(kind) for c in df.columns if c not in DIMENSIONS])
        for report, df in reports.items()
    }
    summary = profile_columns(
        measures, {"row_count": lambda _: count("*"), **statistics}
    )
    return summary.withColumnsRenamed(
        {"table_name": "report", "column_name": "measure"}
    )
