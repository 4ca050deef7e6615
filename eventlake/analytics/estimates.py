"""Approximate dashboard metrics computed from mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType

from eventlake.functions.measures import amount, is_type
from eventlake.functions.time import HOUR, date_of, floor_to
from eventlake.runtime import materialise
from eventlake.schema import COUNT, MONEY, TEXT, build_schema
from eventlake.sources.spec import TableSpec

KEY_COLUMNS = ("event_id", "user_id", "session_id", "product_id")

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# Doubles retain cent precision up to this magnitude.
_DOUBLE_PRECISION_LIMIT = 10**12
# This many counters bounds the frequency error at about 0.02% of the row count.
_COUNTERS = 10_000
_MERGE_GROUPS = 256

DAILY_REACH = TableSpec(
    "analytics.daily_reach_sketches",
    "A sketch of the users of each day and traffic source, from which any range of days can be estimated",
    build_schema(
        ("event_date", DateType(), "Day of the events"),
        ("source", TEXT, "Channel that brought the users"),
        ("event_count", COUNT, "Events, counted exactly"),
        ("users", BinaryType(), "HyperLogLog sketch of the user ids"),
    ),
)


def _distinct_sketch(column: str) -> Column:
    # Hash the values first because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.xxhash64(column), _HLL_LG_CONFIG_K)


def active_users(silver: DataFrame) -> DataFrame:
    """Return hourly event counts with approximate distinct user and session counts."""
    return silver.groupBy(floor_to("event_time", HOUR).alias("metric_hour")).agg(
        F.count("*").alias("event_count"),
        F.hll_sketch_estimate(_distinct_sketch("user_id")).alias("approx_users"),
        F.hll_sketch_estimate(_distinct_sketch("session_id")).alias("approx_sessions"),
    )


def daily_reach_sketches(silver: DataFrame) -> DataFrame:
    """Build the ``DAILY_REACH`` rows: one bounded-size user sketch per day and traffic source."""
    return silver.groupBy(date_of("event_time").alias("event_date"), "source").agg(
        F.count("*").alias("event_count"), _distinct_sketch("user_id").alias("users")
    )


def rolling_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day distinct users per source using only the daily sketches."""
    week_window = (
        Window.partitionBy("source")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-6, 0)
    )
    return sketches.select(
        "event_date",
        "source",
        "event_count",
        F.hll_sketch_estimate("users").alias("approx_day_users"),
        F.hll_sketch_estimate(F.hll_union_agg("users").over(week_window)).alias(
            "approx_week_users"
        ),
    )


def amount_quantiles(silver: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 payment amounts per day and payment method.

    The sketch stores doubles, so the rare amounts that exceed double precision are recovered from the payments.
    """
    quantiles = {"p50_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}
    group_key = F.struct(
        date_of("event_time").alias("event_date"), "payment_method"
    ).alias("group")
    payments = materialise(
        silver.filter(is_type("order_paid")).select(
            group_key, amount().cast(MONEY).alias("amount")
        )
    )
    as_double = F.col("amount").cast("double")
    estimates = F.percentile_approx(
        as_double, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    approx_quantiles = payments.groupBy("group").agg(
        F.count("*").alias("paid_event_count"),
        *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
    )
    large_payments = payments.filter(
        ~F.col("amount").between(-_DOUBLE_PRECISION_LIMIT, _DOUBLE_PRECISION_LIMIT)
    )

    def restore_precision(name: str) -> Column:
        return F.coalesce(
            F.max(F.when(as_double == F.col(name), F.col("amount"))),
            F.max(name).cast(MONEY),
        ).alias(name)

    return (
        approx_quantiles.join(large_payments.distinct(), "group", "left")
        .groupBy("group.event_date", "group.payment_method", "paid_event_count")
        .agg(*map(restore_precision, quantiles))
    )


def heavy_keys(
    rows: DataFrame, columns: Sequence[str] = KEY_COLUMNS, share: float = 0.0015
) -> DataFrame:
    """Find each column's heavy hitters: values estimated to occur in at least ``share`` of the rows.

    Each task builds fixed-size frequent-item sketches, and only the sketches are shuffled. They are merged
    in two stages so that no single task has to read the sketches from all other tasks.
    """
    partial_sketches = rows.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.count("*").alias("_rows"),
        *[
            F.call_function(
                "approx_top_k_accumulate", F.col(name), F.lit(_COUNTERS)
            ).alias(name)
            for name in columns
        ],
    )

    def estimate_frequent_items(name: str) -> Column:
        merged = F.call_function("approx_top_k_combine", F.col(name), F.lit(_COUNTERS))
        items = F.call_function("approx_top_k_estimate", merged, F.lit(_COUNTERS))
        return F.struct(F.lit(name).alias("column_name"), items.alias("items"))

    return (
        partial_sketches.groupBy(F.lit(True))
        .agg(
            F.sum("_rows").alias("_rows"),
            F.array(*map(estimate_frequent_items, columns)).alias("columns"),
        )
        .select("_rows", F.inline("columns"))
        .select("_rows", "column_name", F.inline("items"))
        .filter(F.isnotnull("item") & (F.col("count") >= F.col("_rows") * share))
        .select(
            "column_name",
            F.col("item").alias("key_value"),
            F.col("count").alias("approx_rows"),
        )
    )
