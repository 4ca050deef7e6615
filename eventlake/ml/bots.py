"""Unsupervised bot detection: scores how closely a session resembles a crawler or script."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.measures import is_type, sums
from eventlake.functions.time import MINUTE, period_number
from eventlake.runtime import materialise

# Bots tend to exceed humans on each signal: click volume, click rate, active time and views per action.
SIGNALS = ("clicks", "peak_clicks_per_minute", "active_minutes", "views_per_action")

# A session this many standard deviations above the baseline scores 0.5.
_ANOMALY_THRESHOLD = 5.0
# In a normal distribution, the 95th percentile lies this many standard deviations above the median.
_P95_Z_SCORE = 1.645
_MIN_DEVIATION = 0.25


def compute_session_signals(silver: DataFrame) -> DataFrame:
    """Compute signals per session. Checkouts and orders emit one event per line item, so do not count as clicks."""
    minute_counts = silver.groupBy(
        "session_id", period_number("event_time", MINUTE)
    ).agg(
        F.count("*").alias("events"),
        F.count_if(is_type("page_view", "add_to_cart")).alias("clicks"),
        F.count_if(is_type("page_view")).alias("views"),
    )
    return minute_counts.groupBy("session_id").agg(
        *sums("clicks"),
        F.max("clicks").alias("peak_clicks_per_minute"),
        F.count_if(F.col("clicks") > 0).alias("active_minutes"),
        (F.sum("views") / (F.sum("events") - F.sum("views") + 1)).alias(
            "views_per_action"
        ),
    )


def score_sessions(silver: DataFrame) -> DataFrame:
    """Return each session's signals, a ``bot_score`` from 0 to 1, and an ``is_bot`` flag for scores above 0.5.

    The baseline is estimated from quantiles of the log-transformed signals, which are robust to outliers.
    Only positive deviations count, so a session is never flagged for being short or inactive.
    """
    sessions = materialise(compute_session_signals(silver))
    quantiles = sessions.agg(
        *[
            F.percentile_approx(F.log1p(name), [0.5, 0.95]).alias(name)
            for name in SIGNALS
        ]
    ).first()

    def clipped_z_score(name: str) -> Column:
        median, p95 = quantiles[name] or (0.0, 0.0)
        stddev = max((p95 - median) / _P95_Z_SCORE, _MIN_DEVIATION)
        return F.greatest((F.log1p(name) - median) / stddev, F.lit(0.0))

    squared_distance = sum(clipped_z_score(name) ** 2 for name in SIGNALS)
    scored = sessions.withColumn(
        "bot_score", squared_distance / (squared_distance + _ANOMALY_THRESHOLD**2)
    )
    return scored.withColumn("is_bot", F.col("bot_score") > 0.5)
