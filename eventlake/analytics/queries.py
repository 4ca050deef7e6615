"""Report entry points that derive their bronze or silver input from a dataset on the fly."""

from pyspark.sql import DataFrame, SparkSession

from eventlake.analytics import (
    attribution,
    estimates,
    orders,
    products,
    redeliveries,
    revenue,
    sessions,
    users,
)
from eventlake.plans.layers import (
    GOLD_INPUT_COLUMNS,
    derive_bronze,
    aggregate_minute_metrics,
    derive_silver,
)
from eventlake.schema import EVENT_COLUMNS
from eventlake.sources.warehouse import Warehouse


def revenue_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled per-minute metrics for the three gold tables, with cumulative daily revenue."""
    return revenue.dashboard(
        aggregate_minute_metrics(derive_silver(spark, data_dir, GOLD_INPUT_COLUMNS))
    )


def gold_time_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up gold metrics and active users by hour, day, week and all time."""
    return revenue.time_rollups(derive_silver(spark, data_dir))


def revenue_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each minute's revenue against the preceding hour."""
    return revenue.anomaly_scores(
        aggregate_minute_metrics(derive_silver(spark, data_dir, GOLD_INPUT_COLUMNS))
    )


def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by currency and every combination of device, source and payment method."""
    return revenue.by_segment(derive_silver(spark, data_dir))


def revenue_by_evolved_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue per campaign, voucher and shipping city."""
    return revenue.by_optional_field(derive_silver(spark, data_dir, EVENT_COLUMNS))


def duplicate_revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily revenue without deduplication to keeping each event's first or latest delivery."""
    return redeliveries.duplicate_impact(derive_bronze(spark, data_dir))


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's revenue as of end of day with its final value."""
    return redeliveries.restatement(derive_bronze(spark, data_dir))


def top_products_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten products by revenue."""
    return products.best_sellers(derive_silver(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in multiple paid orders."""
    return products.bought_together(derive_silver(spark, data_dir))


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its milestones, amounts and state."""
    return orders.lifecycle(derive_silver(spark, data_dir))


def order_cohort_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cancellation rates for each daily order cohort."""
    return orders.cohort_cancellation(derive_silver(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart additions that were not ordered or paid for within a day."""
    return orders.abandoned_carts(derive_silver(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with its entry attributes, start and end times, activity and revenue."""
    return sessions.summary(derive_silver(spark, data_dir))


def session_ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions that reach view, cart, checkout and payment in that order, per day and source."""
    return sessions.ordered_funnel(derive_silver(spark, data_dir))


def session_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events for a deterministic 10% sample of sessions."""
    return sessions.sample(derive_silver(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained and paying users per day for each daily cohort of new users."""
    return users.retention(derive_silver(spark, data_dir))


def user_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each paying user from 1 to 5 on recency, frequency and revenue (RFM)."""
    return users.value_scores(derive_silver(spark, data_dir))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to a cluster of user ids connected by shared sessions."""
    return users.identity_clusters(derive_silver(spark, data_dir))


def campaign_last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each payment to the last campaign the user saw in the preceding week."""
    return attribution.last_touch(derive_silver(spark, data_dir, EVENT_COLUMNS))


def source_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how removing each traffic source affects the journey conversion probability."""
    return attribution.removal_effect(derive_silver(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and sessions per hour."""
    return estimates.active_users(derive_silver(spark, data_dir))


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a user sketch per day and source, then estimate daily and weekly reach from the stored sketches."""
    sketches = estimates.daily_reach_sketches(derive_silver(spark, data_dir))
    return estimates.rolling_reach(
        Warehouse.scratch(spark).table(estimates.DAILY_REACH).replace(sketches).read()
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of payment amounts per day and payment method."""
    return estimates.amount_quantiles(derive_silver(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters among event, user, session and product ids."""
    return estimates.heavy_keys(derive_bronze(spark, data_dir))
