"""Revenue over time and by segment."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.measures import (
    EVENT_TYPE_BY_COUNT_COLUMN,
    amount,
    cancellation_rate,
    is_type,
    money_sum,
    or_zero,
    revenue,
    sums,
    type_counts,
)
from eventlake.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    WEEK,
    floor_to,
    period_number,
    period_start,
)
from eventlake.plans.evolution import with_optional_fields
from eventlake.plans.layers import GOLD_COLUMNS
from eventlake.schema import MONEY, OPTIONAL_FIELDS

SEGMENT_COLUMNS = ("device", "source", "payment_method")

_ADDITIVE_METRICS = (*EVENT_TYPE_BY_COUNT_COLUMN, "gross_revenue")
_MINUTES_PER_DAY = DAY // MINUTE
_BASELINE_MINUTES = 60


def dashboard(minute_metrics: DataFrame) -> DataFrame:
    """Zero-fill missing minutes for each day that has data, and add cumulative daily revenue."""
    indexed = minute_metrics.withColumns(
        {
            "day": period_number("metric_minute", DAY),
            "minute": period_number("metric_minute", MINUTE),
        }
    )
    # Explode each row over its own minute and the gap after it. A day's first row also covers the leading gap.
    day_window = Window.partitionBy("day").orderBy("minute")
    day_start = F.col("day") * _MINUTES_PER_DAY
    first_minute = F.when(F.row_number().over(day_window) == 1, day_start).otherwise(
        F.col("minute")
    )
    last_minute = (
        F.coalesce(F.lead("minute").over(day_window), day_start + _MINUTES_PER_DAY) - 1
    )
    time_spine = indexed.withColumns(
        {"first": first_minute, "last": last_minute}
    ).withColumn("slot", F.explode(F.sequence("first", "last")))
    filled = time_spine.withColumns(
        {
            name: F.when(F.col("slot") == F.col("minute"), F.col(name)).otherwise(0)
            for name in _ADDITIVE_METRICS
        }
    )
    running_revenue = F.sum("gross_revenue").over(
        Window.partitionBy("day").orderBy("slot")
    )
    return filled.withColumn("cancellation_rate", cancellation_rate()).select(
        period_start("slot", MINUTE).alias("metric_minute"),
        *GOLD_COLUMNS,
        running_revenue.alias("day_revenue_so_far")
    )


def time_rollups(silver: DataFrame) -> DataFrame:
    """Roll up gold metrics and exact active user counts by hour, day, week and all time.

    Events are pre-aggregated by user and hour, so only those rows are exploded to the four grains.
    """
    hourly = silver.groupBy(floor_to("event_time", HOUR).alias("hour"), "user_id").agg(
        *type_counts(*EVENT_TYPE_BY_COUNT_COLUMN), revenue().alias("gross_revenue")
    )
    starts = {
        "hour": F.col("hour"),
        "day": floor_to("hour", DAY),
        "week": floor_to("hour", WEEK),
        "all": F.lit(None),
    }
    periods = F.create_map(*[F.lit(item) for pair in starts.items() for item in pair])
    return (
        hourly.select(
            "user_id",
            *_ADDITIVE_METRICS,
            F.explode(periods).alias("grain", "period_start")
        )
        .groupBy("grain", "period_start")
        .agg(
            *sums(*_ADDITIVE_METRICS), F.count_distinct("user_id").alias("active_users")
        )
        .withColumn("cancellation_rate", cancellation_rate())
        .select("grain", "period_start", *GOLD_COLUMNS, "active_users")
    )


def anomaly_scores(minute_metrics: DataFrame) -> DataFrame:
    """Compute the z-score of each minute's revenue against the preceding 60 minutes.

    Missing minutes count as zero. The score is null if all 60 values are equal. Days are scored in
    parallel, with the preceding hour replicated into each day's partition.
    """
    minute = period_number("metric_minute", MINUTE)
    row_day, overlap_day = (
        F.floor((F.col("minute") + offset) / _MINUTES_PER_DAY)
        for offset in (0, _BASELINE_MINUTES)
    )
    replicated = minute_metrics.select(
        "metric_minute", "gross_revenue", minute.alias("minute")
    ).withColumn("day", F.explode(F.sequence(row_day, overlap_day)))
    baseline_window = (
        Window.partitionBy("day").orderBy("minute").rangeBetween(-_BASELINE_MINUTES, -1)
    )
    agg_funcs = {
        "present": F.count,
        "total": F.sum,
        "spread": F.var_pop,
        "low": F.min,
        "high": F.max,
    }
    baselines = replicated.withColumns(
        {
            name: or_zero(agg_func("gross_revenue").over(baseline_window))
            for name, agg_func in agg_funcs.items()
        }
    )
    coverage = F.col("present") / _BASELINE_MINUTES
    observed_mean = F.try_divide(F.col("total").cast("double"), "present")
    variance = coverage * F.col("spread") + coverage * (1 - coverage) * observed_mean**2
    all_equal = (F.col("low") == F.col("high")) & (
        (coverage == 1) | (F.col("low") == 0)
    )
    deviation = (F.col("gross_revenue") * _BASELINE_MINUTES - F.col("total")).cast(
        "double"
    ) / _BASELINE_MINUTES
    return baselines.filter(F.col("day") == row_day).select(
        "metric_minute",
        "gross_revenue",
        F.col("total").cast(MONEY).alias("previous_hour_revenue"),
        F.when(~all_equal, F.try_divide(deviation, F.sqrt(variance))).alias("z_score"),
    )


def by_segment(silver: DataFrame) -> DataFrame:
    """Aggregate payments, exact paying users and revenue by currency and every subset of the segment columns."""
    per_user = (
        silver.filter(is_type("order_paid"))
        .groupBy("currency", *SEGMENT_COLUMNS, "user_id")
        .agg(F.count("*").alias("payments"), F.sum(amount()).alias("amount"))
    )
    subsets = [
        subset
        for size in range(len(SEGMENT_COLUMNS) + 1)
        for subset in combinations(SEGMENT_COLUMNS, size)
    ]
    grouping_label = F.concat_ws(
        ",", *[F.when(F.grouping(name) == 0, name) for name in SEGMENT_COLUMNS]
    )
    return (
        per_user.groupingSets(
            [["currency", *subset] for subset in subsets], "currency", *SEGMENT_COLUMNS
        )
        .agg(
            F.when(grouping_label == "", "total")
            .otherwise(grouping_label)
            .alias("grouped_by"),
            F.sum("payments").alias("paid_event_count"),
            F.count_distinct("user_id").alias("paying_users"),
            money_sum("amount").alias("gross_revenue"),
        )
        .select(
            "grouped_by",
            "currency",
            *SEGMENT_COLUMNS,
            "paid_event_count",
            "paying_users",
            "gross_revenue"
        )
    )


def by_optional_field(silver: DataFrame) -> DataFrame:
    """Aggregate payments, orders and revenue per campaign, voucher and city. Only payment payloads are parsed."""
    return (
        with_optional_fields(silver.filter(is_type("order_paid")))
        .withColumn("amount", amount())
        .unpivot(
            ["order_id", "amount"], list(OPTIONAL_FIELDS), "field_name", "field_value"
        )
        .groupBy("field_name", "field_value")
        .agg(
            F.count("*").alias("paid_event_count"),
            F.count_distinct("order_id").alias("paid_orders"),
            money_sum("amount").alias("gross_revenue"),
        )
    )
