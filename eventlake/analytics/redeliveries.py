"""Revenue impact of duplicate, late-arriving and revised events."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.measures import amount, is_type, money_sum
from eventlake.functions.time import date_of
from eventlake.plans.layers import GOLD_INPUT_COLUMNS, deduplicate_by, with_tiebreaks
from eventlake.runtime import union_all


def _daily_revenue(
    payments: DataFrame, view_filters: Mapping[str, Column]
) -> DataFrame:
    """Aggregate daily payment counts and revenue for each named condition in ``view_filters``."""
    agg_exprs = [
        expr
        for name, condition in view_filters.items()
        for expr in (
            F.count_if(condition).alias(f"{name}_events"),
            money_sum(F.when(condition, amount())).alias(f"{name}_revenue"),
        )
    ]
    return payments.groupBy(date_of("event_time").alias("event_date")).agg(*agg_exprs)


def duplicate_impact(bronze: DataFrame) -> DataFrame:
    """Compare daily revenue using all deliveries, the first per event, and the latest per event."""
    deliveries = with_tiebreaks(bronze, GOLD_INPUT_COLUMNS)
    delivery = F.struct(
        "ingested_at", "event_time", "tiebreak", "event_type", "quantity", "price"
    )
    deduplicated = (
        deliveries.groupBy("event_id")
        .agg(F.min(delivery).alias("first"), F.max(delivery).alias("latest"))
        .unpivot([], ["first", "latest"], "view", "winner")
        .select("view", "winner.*")
    )
    views = union_all([bronze.withColumn("view", F.lit("all")), deduplicated])
    view_filters = {name: F.col("view") == name for name in ("all", "first", "latest")}
    return _daily_revenue(views.filter(is_type("order_paid")), view_filters)


def restatement(bronze: DataFrame) -> DataFrame:
    """Compare each day's revenue as of end of day with its final value after all later deliveries.

    A single deduplication covers all days: the version kept for an event and ingestion date is valid
    from the end of that day until the next date on which the event is redelivered.
    """
    ingest_date = date_of("ingested_at")
    daily_latest = deduplicate_by(
        bronze, ["event_id", ingest_date], GOLD_INPUT_COLUMNS
    ).withColumn("ingest_date", ingest_date)
    replaced_on = F.lead("ingest_date").over(
        Window.partitionBy("event_id").orderBy("ingest_date")
    )
    versions = daily_latest.withColumn("replaced_on", replaced_on)
    event_date = date_of("event_time")
    is_final = F.isnull("replaced_on")
    is_current_at_close = (F.col("ingest_date") <= event_date) & (
        is_final | (F.col("replaced_on") > event_date)
    )
    payments = versions.filter(is_type("order_paid") & (is_current_at_close | is_final))
    return _daily_revenue(
        payments, {"closing": is_current_at_close, "final": is_final}
    ).withColumn("restated_by", F.col("final_revenue") - F.col("closing_revenue"))
