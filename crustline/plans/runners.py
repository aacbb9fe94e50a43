"""Entry points that build the runner, trip and cancellation reports from the raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crustline.operators.trip_sums import customer_distances, compute_customer_speeds
from crustline.plans.inputs import Inputs
from crustline.reports import cancellations, runners, traffic, trips

DEFAULT_WEEK_ANCHOR = date(2021, 1, 1)


def weekly_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runner sign-ups per week, with weeks starting on Monday."""
    return runners.weekly_signups(Inputs(spark, data_dir).raw("runners"))


def weekly_signups_anchored(
    spark: SparkSession, data_dir: str, anchor: date = DEFAULT_WEEK_ANCHOR
) -> DataFrame:
    """Count runner sign-ups in seven-day buckets aligned to the ``anchor`` date."""
    return runners.weekly_signups(Inputs(spark, data_dir).raw("runners"), anchor)


def assigned_per_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders assigned to each runner, including cancelled orders."""
    return runners.assigned_per_runner(Inputs(spark, data_dir).raw("runner_orders"))


def delivered_per_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that each runner delivered."""
    return runners.delivered_per_runner(Inputs(spark, data_dir).deliveries())


def runner_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of assigned orders delivered, per runner with any deliveries."""
    return runners.runner_success_rate(Inputs(spark, data_dir).deliveries())


def runner_success_rate_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute success rates for all runners, including those with no deliveries or no orders."""
    inputs = Inputs(spark, data_dir)
    return runners.runner_success_rate_all(inputs.deliveries(), inputs.raw("runners"))


def runner_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the runners in each weekly sign-up cohort who made a delivery in each month."""
    inputs = Inputs(spark, data_dir)
    return runners.runner_cohort_activity(inputs.raw("runners"), inputs.deliveries())


def monthly_runner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare runners by month on deliveries, distance, speed and typical trip duration."""
    return runners.monthly_runner_scorecard(Inputs(spark, data_dir).deliveries())


def avg_distance_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the whole-kilometre trip distances per customer, weighted by pizza count."""
    inputs = Inputs(spark, data_dir)
    distances = customer_distances(inputs.raw("customer_orders"), inputs.deliveries())
    return trips.avg_distance_per_customer(distances)


def avg_distance_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the unrounded trip distances per customer, weighting each trip equally."""
    inputs = Inputs(spark, data_dir)
    return trips.avg_distance_per_trip(
        inputs.raw("customer_orders"), inputs.exact_deliveries()
    )


def duration_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between the longest and shortest delivery durations."""
    return trips.duration_range(Inputs(spark, data_dir).deliveries())


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate delivery duration percentiles for each hour of the day."""
    return trips.approx_duration_percentiles(Inputs(spark, data_dir).deliveries())


def delivery_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speed of each successful delivery."""
    return trips.delivery_speed(Inputs(spark, data_dir).deliveries())


def delivery_speed_exact_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speed of each successful delivery from its unrounded distance."""
    return trips.delivery_speed_exact_distance(
        Inputs(spark, data_dir).exact_deliveries()
    )


def delivery_speed_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speed and customer of each successful delivery."""
    inputs = Inputs(spark, data_dir)
    speeds = compute_customer_speeds(inputs.raw("customer_orders"), inputs.deliveries())
    return trips.delivery_speed_by_customer(speeds)


def runner_speed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend in each runner's delivery speed over time."""
    return trips.runner_speed_trend(Inputs(spark, data_dir).deliveries())


def speed_outliers(
    spark: SparkSession, data_dir: str, factor: float = 3.0
) -> DataFrame:
    """Find deliveries whose speed is an outlier for their runner, suggesting a data entry error."""
    return trips.speed_outliers(Inputs(spark, data_dir).deliveries(), factor)


def peak_concurrent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent deliveries per day, for fleet sizing."""
    return traffic.peak_concurrent_deliveries(Inputs(spark, data_dir).deliveries())


def runner_trip_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each runner's overlapping trips to detect shared accounts and double bookings."""
    return traffic.runner_trip_overlaps(Inputs(spark, data_dir).deliveries())


def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and post-pickup cancellations by stated reason."""
    return cancellations.cancellation_reasons(Inputs(spark, data_dir).deliveries())


def cancellation_cause_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the free-text cancellation reasons by responsible party."""
    return cancellations.cancellation_cause_groups(Inputs(spark, data_dir).deliveries())


def runner_fair_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each runner's success rate, counting only runner-caused cancellations as failures."""
    return cancellations.runner_fair_success_rate(Inputs(spark, data_dir).deliveries())
