"""Order lifecycle, cancellation and cart abandonment reports."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.measures import amount, first_event, is_type, money_sum
from eventlake.functions.time import DAY, HOUR, at, date_of, period_number, plus_seconds
from eventlake.operators.skew import estimate_hot_keys, salted_join
from eventlake.runtime import materialise
from eventlake.schema import MONEY

ORDER_TYPES = ("order_created", "order_paid", "order_cancelled")
CART_ABANDONMENT_SECONDS = DAY


def _first_event_time(event_type: str) -> Column:
    return F.min(F.when(is_type(event_type), F.col("event_time")))


def aggregate_orders(silver: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per order with its milestone timestamps and any extra aggregates."""
    return (
        silver.filter(is_type(*ORDER_TYPES) & F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            _first_event_time("order_created").alias("created_at"),
            _first_event_time("order_paid").alias("paid_at"),
            _first_event_time("order_cancelled").alias("cancelled_at"),
            *extra_aggs,
        )
    )


def lifecycle(silver: DataFrame) -> DataFrame:
    """Return each order's milestones, amounts and state, flagging orders with out-of-sequence events."""
    orders = aggregate_orders(
        silver,
        first_event("user_id")["user_id"].alias("user_id"),
        money_sum(F.when(is_type("order_created"), amount())).alias("created_amount"),
        money_sum(F.when(is_type("order_paid"), amount())).alias("paid_amount"),
    )
    state = (
        F.when(F.isnotnull("cancelled_at"), "cancelled")
        .when(F.isnotnull("paid_at"), "paid")
        .otherwise("open")
    )
    milestones = ("created_at", "paid_at", "cancelled_at")
    return orders.select(
        "order_id",
        "user_id",
        *milestones,
        "created_amount",
        "paid_amount",
        state.alias("order_state"),
        (~F.col("created_at").eqNullSafe(F.least(*milestones))).alias(
            "out_of_sequence"
        ),
    )


def cohort_cancellation(silver: DataFrame) -> DataFrame:
    """Count the orders that were eventually paid or cancelled, by creation date and payment method."""
    creation_event = first_event("payment_method", where=is_type("order_created"))
    return (
        aggregate_orders(
            silver, creation_event["payment_method"].alias("payment_method")
        )
        .filter(F.isnotnull("created_at"))
        .groupBy(date_of("created_at").alias("created_date"), "payment_method")
        .agg(
            F.count("*").alias("created_orders"),
            F.count("paid_at").alias("paid_orders"),
            F.count("cancelled_at").alias("cancelled_orders"),
            F.count_if(F.col("cancelled_at") <= plus_seconds("created_at", HOUR)).alias(
                "cancelled_within_hour"
            ),
        )
        .withColumn(
            "cancelled_share", F.col("cancelled_orders") / F.col("created_orders")
        )
    )


def abandoned_carts(
    silver: DataFrame, patience: int = CART_ABANDONMENT_SECONDS
) -> DataFrame:
    """Return cart additions that the user neither ordered nor paid for within ``patience`` seconds.

    Additions whose abandonment window is still open at the latest event time are excluded.
    """
    keys = ("event_id", "user_id", "session_id", "product_id")
    events = materialise(
        silver.select(
            *keys, "event_type", "event_time", amount().cast(MONEY).alias("amount")
        )
    )
    max_event_time = events.agg(F.max("event_time")).first()[0] or datetime.min
    line_items = events.dropna(subset="product_id").withColumn(
        "period", period_number("event_time", patience)
    )
    deadline = plus_seconds("event_time", patience)
    carts = line_items.filter(is_type("add_to_cart") & (deadline <= at(max_event_time)))
    is_purchased = (F.col("last_in_period") >= F.col("event_time")) | (
        F.col("first_in_next") <= deadline
    )
    abandoned = salted_join(
        carts, _purchase_bounds(line_items), ["user_id", "product_id", "period"], "left"
    ).filter(~F.coalesce(is_purchased, F.lit(False)))
    checkouts = (
        events.filter(is_type("checkout_started"))
        .groupBy("session_id")
        .agg(F.max("event_time").alias("last_checkout"))
    )
    return salted_join(
        abandoned,
        checkouts,
        ["session_id"],
        "left",
        estimate_hot_keys(carts.select("session_id")),
    ).select(
        "event_id",
        "user_id",
        "product_id",
        F.col("event_time").alias("carted_at"),
        "amount",
        F.coalesce(F.col("last_checkout") >= F.col("event_time"), F.lit(False)).alias(
            "reached_checkout"
        ),
    )


def _purchase_bounds(line_items: DataFrame) -> DataFrame:
    """Return the last purchase time in each period and the first in the next, per user and product.

    A cart's abandonment window spans the rest of its own period and the start of the next. These two
    timestamps are therefore enough to detect abandonment without joining carts to individual purchases.
    """
    period_offset = F.col("back")
    return (
        line_items.filter(is_type("order_created", "order_paid"))
        .withColumn("back", F.explode(F.lit([0, 1])))
        .groupBy(
            "user_id", "product_id", (F.col("period") - period_offset).alias("period")
        )
        .agg(
            F.max(F.when(period_offset == 0, F.col("event_time"))).alias(
                "last_in_period"
            ),
            F.min(F.when(period_offset == 1, F.col("event_time"))).alias(
                "first_in_next"
            ),
        )
    )
