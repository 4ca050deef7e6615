"""Session summaries, funnel analysis and deterministic sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.measures import first_event, is_type, revenue
from eventlake.functions.time import date_of
from eventlake.operators.skew import salted_join
from eventlake.runtime import materialise

FUNNEL_STAGES = ("page_view", "add_to_cart", "checkout_started", "order_paid")
SAMPLE_SEED = 20250310


def summary(silver: DataFrame) -> DataFrame:
    """Return one row per session with its first and last event details, activity counts and revenue."""
    sessions = silver.groupBy("session_id").agg(
        first_event("user_id", "device", "source").alias("first"),
        F.max(F.struct("event_time", "event_id", "event_type")).alias("last"),
        F.count("*").alias("event_count"),
        F.count_if(is_type("page_view")).alias("page_views"),
        F.count_distinct(F.when(is_type("add_to_cart"), F.col("product_id"))).alias(
            "carted_products"
        ),
        revenue().alias("gross_revenue"),
    )
    return sessions.select(
        "session_id",
        "first.user_id",
        "first.device",
        "first.source",
        F.col("first.event_time").alias("started_at"),
        F.col("last.event_time").alias("ended_at"),
        F.col("last.event_type").alias("last_event_type"),
        "event_count",
        "page_views",
        "carted_products",
        "gross_revenue",
    )


def ordered_funnel(silver: DataFrame) -> DataFrame:
    """Count sessions that reach view, cart, checkout and payment in that order, by entry date and source.

    To avoid sorting each session, its first view and last payment are used as bounds. A session converts if
    the first cart addition after that view is no later than the last checkout before that payment.
    """
    ts = F.col("event_time")
    is_view, is_cart, is_checkout, is_payment = map(is_type, FUNNEL_STAGES)
    events = materialise(
        silver.filter(is_type(*FUNNEL_STAGES)).select(
            "session_id", "event_id", "event_type", "event_time", "source"
        )
    )
    bounds = materialise(
        events.filter(is_view | is_payment)
        .groupBy("session_id")
        .agg(
            first_event("source", where=is_view).alias("entry"),
            F.max(F.when(is_payment, ts)).alias("last_payment"),
        )
        .dropna(subset="entry")
        .select(
            "session_id",
            F.col("entry.event_time").alias("entered"),
            "entry.source",
            "last_payment",
        )
    )
    mid_funnel_times = (
        salted_join(
            events.filter(is_cart | is_checkout).select("session_id", "event_type", ts),
            bounds,
            ["session_id"],
        )
        .groupBy("session_id")
        .agg(
            F.min(F.when(is_cart & (ts >= F.col("entered")), ts)).alias("carted"),
            F.max(F.when(is_checkout, ts)).alias("last_checkout"),
            F.max(F.when(is_checkout & (ts <= F.col("last_payment")), ts)).alias(
                "last_paid_checkout"
            ),
        )
    )
    return (
        bounds.join(mid_funnel_times, "session_id", "left")
        .groupBy(date_of("entered").alias("entry_date"), "source")
        .agg(
            F.count("*").alias("viewed_sessions"),
            F.count("carted").alias("carted_sessions"),
            F.count_if(F.col("carted") <= F.col("last_checkout")).alias(
                "checkout_sessions"
            ),
            F.count_if(F.col("carted") <= F.col("last_paid_checkout")).alias(
                "paid_sessions"
            ),
        )
        .withColumn(
            "conversion_rate", F.col("paid_sessions") / F.col("viewed_sessions")
        )
    )


def sample(silver: DataFrame, one_in: int = 10, seed: int = SAMPLE_SEED) -> DataFrame:
    """Return all events for about 1 / ``one_in`` of sessions, sampled deterministically by session id and seed."""
    is_sampled = F.pmod(F.xxhash64(F.lit(seed), "session_id"), F.lit(one_in)) == 0
    return silver.filter(is_sampled).select(
        "event_id",
        "session_id",
        "user_id",
        "event_type",
        "event_time",
        "quantity",
        "price",
    )
