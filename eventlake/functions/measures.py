"""Shared business measure definitions that keep reports consistent with the gold tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlake.schema import MONEY, RATE

# Maps each count column to the event type it counts.
EVENT_TYPE_BY_COUNT_COLUMN = {
    "page_view_count": "page_view",
    "add_to_cart_count": "add_to_cart",
    "checkout_started_count": "checkout_started",
    "order_paid_count": "order_paid",
    "created_order_count": "order_created",
    "cancelled_order_count": "order_cancelled",
}


def is_type(*event_types: str) -> Column:
    return F.col("event_type").isin(*event_types)


def units() -> Column:
    """Return the event's quantity, defaulting to one if null."""
    return F.coalesce("quantity", F.lit(1))


def amount() -> Column:
    """Return price times units, regardless of currency or sign. A null price is treated as zero."""
    return F.coalesce("price", F.lit(0)) * units()


def or_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def money_sum(value: Column | str) -> Column:
    """Return the exact sum of a group's monetary amounts, or zero if there are none."""
    return or_zero(F.sum(value)).cast(MONEY)


def revenue() -> Column:
    """Sum the amounts of a group's ``order_paid`` events."""
    return money_sum(F.when(is_type("order_paid"), amount()))


def type_counts(*column_names: str) -> list[Column]:
    """Build count aggregates for the given columns of ``EVENT_TYPE_BY_COUNT_COLUMN``."""
    return [
        F.count_if(is_type(EVENT_TYPE_BY_COUNT_COLUMN[name])).alias(name)
        for name in column_names
    ]


def sums(*column_names: str) -> list[Column]:
    """Build a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in column_names]


def cancellation_rate() -> Column:
    """Return the ratio of cancelled to created order events, truncated to eight decimals; zero if none were created."""
    created = F.col("created_order_count")
    cancelled = F.col("cancelled_order_count")
    scale_factor = 10**RATE.scale
    scaled_rate = F.call_function(
        "div", cancelled.cast("decimal(19,0)") * scale_factor, created
    )
    return (
        F.when(created > 0, scaled_rate.cast("decimal(19,0)") / scale_factor)
        .otherwise(0)
        .cast(RATE)
    )


def first_event(*columns: Column | str, where: Column | None = None) -> Column:
    """Return a group's earliest event as a struct including the given columns, breaking ties by lowest event ID."""
    event = F.struct("event_time", "event_id", *columns)
    return F.min(event if where is None else F.when(where, event))
