"""Forecast hourly revenue from daily seasonality."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.measures import is_type, or_zero, revenue
from eventlake.functions.time import HOUR, at, period_number, period_start
from eventlake.runtime import materialise

_HOURS_PER_DAY = 24
# Smoothing weights, keyed by the offset in hours from an observation to the target hour of day.
_WEIGHT_BY_DISTANCE = {-1: 1, 0: 3, 1: 1}


def estimate_daily_seasonality(hourly_revenue: DataFrame) -> DataFrame:
    """Estimate revenue per ``time_of_day`` as the weighted median of that hour and the adjacent hours.

    The median is robust to outliers such as flash sales and minimises absolute error.
    """
    weights = F.create_map(
        *[F.lit(item) for pair in _WEIGHT_BY_DISTANCE.items() for item in pair]
    )
    return (
        hourly_revenue.select(
            "hour", "revenue", F.explode(weights).alias("distance", "weight")
        )
        .groupBy(
            F.pmod(F.col("hour") + F.col("distance"), F.lit(_HOURS_PER_DAY)).alias(
                "time_of_day"
            )
        )
        .agg(
            F.percentile(F.col("revenue").cast("double"), 0.5, F.col("weight")).alias(
                "typical"
            )
        )
    )


def forecast_revenue(
    silver: DataFrame, start: datetime, horizon_hours: int = 72
) -> DataFrame:
    """Train on data before ``start`` and return hourly forecast and actual revenue from ``start`` onwards."""
    start_hour = period_number(at(start), HOUR)
    hourly_revenue = materialise(
        silver.filter(is_type("order_paid"))
        .groupBy((period_number("event_time", HOUR) - start_hour).alias("hour"))
        .agg(revenue().alias("revenue"))
    )
    first_hour = min(hourly_revenue.agg(F.min("hour")).first()[0] or 0, 0)
    time_spine = silver.sparkSession.range(first_hour, horizon_hours).toDF("hour")
    series = time_spine.join(hourly_revenue, "hour", "left").withColumn(
        "revenue", or_zero("revenue")
    )
    return (
        series.filter("hour >= 0")
        .withColumn("time_of_day", F.col("hour") % _HOURS_PER_DAY)
        .join(
            estimate_daily_seasonality(series.filter("hour < 0")), "time_of_day", "left"
        )
        .select(
            period_start(start_hour + F.col("hour"), HOUR).alias("metric_hour"),
            F.col("revenue").alias("actual_revenue"),
            F.greatest("typical", F.lit(0.0)).alias("forecast_revenue"),
        )
    )
