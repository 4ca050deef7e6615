"""Attribution of payments to campaigns and traffic sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.measures import amount, first_event, is_type, or_zero
from eventlake.functions.time import MINUTE, WEEK, period_number
from eventlake.operators.asof import asof_join
from eventlake.operators.markov import compute_removal_effects
from eventlake.operators.running import with_running_aggregate
from eventlake.plans.evolution import with_optional_fields
from eventlake.runtime import materialise
from eventlake.schema import MONEY


def last_touch(silver: DataFrame, lookback_seconds: int = WEEK) -> DataFrame:
    """Attribute each payment to the user's latest campaign-tagged page view within the lookback window."""
    views_and_payments = with_optional_fields(
        silver.filter(is_type("page_view", "order_paid")), ("campaign_id",)
    )
    events = materialise(
        views_and_payments.filter(
            is_type("order_paid") | (F.col("campaign_id") != "")
        ).select(
            "event_type",
            "user_id",
            "event_time",
            "event_id",
            "campaign_id",
            amount().cast(MONEY).alias("amount"),
        )
    )
    payments = events.filter(is_type("order_paid"))
    touches = events.filter(is_type("page_view")).select(
        "user_id", "event_time", "event_id", "campaign_id"
    )
    attributed = asof_join(
        payments,
        touches,
        keys=["user_id"],
        time="event_time",
        tolerance_seconds=lookback_seconds,
    )
    return attributed.select(
        "event_id",
        "user_id",
        "amount",
        "match.campaign_id",
        F.col("match.event_time").alias("touched_at"),
    )


def count_journey_transitions(silver: DataFrame) -> DataFrame:
    """Count ``visits`` and ``conversions`` for each transition from ``previous`` to ``source``.

    A visit is one user's events within a session. A journey is a user's sequence of visits up to one with a payment.
    ``previous`` is the source of the preceding visit in the journey, or null for the first visit.
    """
    visits = materialise(
        silver.groupBy("user_id", "session_id")
        .agg(
            first_event("source").alias("first"),
            F.bool_or(is_type("order_paid")).alias("converts"),
        )
        .select("user_id", "first.event_time", "session_id", "first.source", "converts")
        .fillna({"source": "unknown"})
    )
    visits_with_previous = with_running_aggregate(
        visits,
        F.max,
        {"before": F.struct("event_time", "session_id", "source", "converts")},
        keys=["user_id"],
        block=period_number("event_time", MINUTE),
        order=["event_time", "session_id"],
        include_own_row=False,
    )
    previous_source = F.when(~F.col("before.converts"), F.col("before.source"))
    return visits_with_previous.groupBy(
        previous_source.alias("previous"), "source"
    ).agg(F.count("*").alias("visits"), F.count_if("converts").alias("conversions"))


def removal_effect(silver: DataFrame) -> DataFrame:
    """Compute the journey conversion probability with and without each traffic source."""
    transition_counts = materialise(count_journey_transitions(silver))
    journey_starts = or_zero(F.sum(F.when(F.isnull("previous"), F.col("visits"))))
    journey_count = transition_counts.agg(journey_starts).first()[0]
    states = transition_counts.groupBy(F.col("source").alias("state")).agg(
        F.sum("visits").alias("total"),
        (journey_starts / journey_count).alias("starts"),
        (F.sum("conversions") / F.sum("visits")).alias("wins"),
    )
    transition_probs = transition_counts.join(
        states, F.col("previous") == F.col("state")
    ).selectExpr("previous AS origin", "source AS target", "visits / total AS p")
    return states.join(
        compute_removal_effects(states, transition_probs), "state"
    ).selectExpr(
        "state AS source",
        "total AS visits",
        "win_probability",
        "win_probability_without",
    )
