"""Matches new orders to their payments regardless of arrival order, and flags overdue orders."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions.measures import is_type
from eventlake.functions.time import HOUR, at, date_of, plus_seconds
from eventlake.operators.asof import asof_join
from eventlake.operators.prefilter import KeyFilter
from eventlake.operators.upsert import KeyedUpsert
from eventlake.plans.layers import to_bronze
from eventlake.runtime import collect_control_rows
from eventlake.schema import TEXT, TIME, build_schema
from eventlake.sources.spec import MERGED_FILE_ROWS, TableSpec
from eventlake.sources.warehouse import Warehouse
from eventlake.streaming.batches import (
    Batch,
    start_foreach_batch,
    read_high_watermark,
    with_high_watermark,
)

INPUT_COLUMNS = ("order_id", "event_type", "event_time")
PAYMENT_WINDOW_SECONDS = HOUR

ORDER_PAYMENTS = TableSpec(
    "analytics.order_payments",
    "Each creation of an order with its first payment in the hour after it",
    build_schema(
        ("order_id", TEXT, "The order"),
        ("created_at", TIME, "When it was created"),
        ("paid_at", TIME, "When it was first paid within the hour, if it was"),
    ),
    dated_by="created_at",
    file_rows=MERGED_FILE_ROWS,
)
SEEN_PAYMENTS = TableSpec(
    "meta.seen_payments",
    "Payments, kept for orders that arrive after them",
    build_schema(
        ("order_id", TEXT, "The order"), ("event_time", TIME, "When it was paid")
    ),
    dated_by="event_time",
    listed=False,
)


def match_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Find each order's first payment within the payment window. Both inputs have ``order_id`` and ``event_time``."""
    matched = asof_join(
        orders,
        payments,
        keys=["order_id"],
        time="event_time",
        tolerance_seconds=PAYMENT_WINDOW_SECONDS,
        forward=True,
    )
    return matched.select(
        "order_id",
        F.col("event_time").alias("created_at"),
        F.col("match.event_time").alias("paid_at"),
    )


def start_payment_match(
    landed: DataFrame, warehouse: Warehouse, every_seconds: int | None = None
) -> StreamingQuery:
    """Incrementally upsert the matches. Each batch rematches only its own orders, on the dates it can affect."""
    is_order_event = is_type("order_created", "order_paid") & F.isnotnull("order_id")
    one_day = timedelta(days=1)

    def process_batch(batch: Batch) -> None:
        matches_table = warehouse.table(ORDER_PAYMENTS)
        payments_table = warehouse.table(SEEN_PAYMENTS)

        def select_order_events(event_type: str) -> DataFrame:
            return batch.rows.filter(is_order_event & is_type(event_type)).select(
                "order_id", "event_time"
            )

        daily_bounds = collect_control_rows(
            batch.rows.groupBy(date_of("event_time")).agg(
                F.min(F.when(is_order_event, F.col("event_time"))).alias(
                    "first_order_event"
                ),
                F.max("event_time").alias("last_event"),
            )
        )
        watermark = max(
            [
                read_high_watermark(matches_table),
                *(bounds.last_event for bounds in daily_bounds),
            ]
        )
        affected_days = {
            (bounds.first_order_event - timedelta(seconds=lookback)).date()
            for bounds in daily_bounds
            if bounds.first_order_event
            for lookback in (0, PAYMENT_WINDOW_SECONDS)
        }
        payments_table.append(select_order_events("order_paid").distinct(), batch.marks)
        order_filter = KeyFilter(batch.rows.filter(is_order_event), "order_id")
        upsert = KeyedUpsert(
            matches_table,
            order_filter,
            matches_table.parts(on_days=affected_days.__contains__),
        )
        existing_orders = upsert.stored.select(
            "order_id", F.col("created_at").alias("event_time")
        )
        candidates = payments_table.read(
            payments_table.parts(
                on_days=lambda day: day in affected_days
                or day - one_day in affected_days
            )
        )
        matched = match_payments(
            existing_orders.unionByName(
                select_order_events("order_created")
            ).distinct(),
            order_filter.matching(candidates),
        )
        upsert.commit(matched, with_high_watermark(batch.marks, watermark))

    stream = to_bronze(landed.select(*INPUT_COLUMNS))
    return start_foreach_batch(
        "payments",
        stream,
        warehouse,
        [ORDER_PAYMENTS, SEEN_PAYMENTS],
        process_batch,
        every_seconds,
    )


def order_states(warehouse: Warehouse) -> DataFrame:
    """Return the matches, each marked 'paid', 'overdue' or 'waiting' as of the latest event in the stream.

    The state is derived at read time, so rows need no rewrite just because time has advanced.
    """
    matches_table = warehouse.table(ORDER_PAYMENTS)
    is_expired = plus_seconds("created_at", PAYMENT_WINDOW_SECONDS) < at(
        read_high_watermark(matches_table)
    )
    state = (
        F.when(F.isnotnull("paid_at"), "paid")
        .when(is_expired, "overdue")
        .otherwise("waiting")
    )
    return matches_table.read().withColumn("match_state", state)
