"""Alerts on the order cancellation rate over five-minute sliding windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from eventlake.functions.measures import cancellation_rate, is_type, sums, type_counts
from eventlake.functions.time import MINUTE, floor_to
from eventlake.plans.layers import to_bronze
from eventlake.runtime import union_all
from eventlake.schema import (
    COUNT,
    EVENT,
    ORDER_COUNTS,
    RATE,
    TIME,
    build_schema,
    select_fields,
)
from eventlake.sources.spec import TableSpec
from eventlake.sources.warehouse import Warehouse
from eventlake.streaming.batches import Batch, first_sightings, start_foreach_batch

INPUT_COLUMNS = ("event_id", "event_type", "event_time")
MIN_CANCELLATIONS = 3

CANCELLATION_WINDOWS = TableSpec(
    "analytics.cancellation_windows",
    "New and cancelled orders in five-minute windows that start at every minute",
    build_schema(
        ("window_start", TIME, "First moment of the window"),
        ("window_end", TIME, "End of the window, excluded"),
        ("created_order_count", COUNT, "Order lines created"),
        ("cancelled_order_count", COUNT, "Order lines cancelled"),
        ("cancellation_rate", RATE, "Cancelled over created lines"),
        (
            "alert",
            BooleanType(),
            "Several cancellations, and more than half as many as new lines",
        ),
    ),
)
SEEN_ORDER_EVENTS = TableSpec(
    "meta.seen_order_events",
    "Order events that the windows have counted",
    select_fields(EVENT, *INPUT_COLUMNS),
    dated_by="event_time",
    listed=False,
)


def add_to_windows(windows: DataFrame, events: DataFrame) -> DataFrame:
    """Add each event to the counts of its five windows, pre-aggregating by minute before the fan-out."""
    new_counts = (
        events.groupBy(floor_to("event_time", MINUTE).alias("minute"))
        .agg(*type_counts(*ORDER_COUNTS))
        .select(F.window("minute", "5 minutes", "1 minute"), *ORDER_COUNTS)
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *ORDER_COUNTS
        )
    )
    created, cancelled = map(F.col, ORDER_COUNTS)
    return (
        union_all([windows, new_counts])
        .groupBy("window_start", "window_end")
        .agg(*sums(*ORDER_COUNTS))
        .withColumn("cancellation_rate", cancellation_rate())
        .withColumn(
            "alert", (cancelled >= MIN_CANCELLATIONS) & (cancelled * 2 > created)
        )
    )


def start_cancellation_alerts(
    landed: DataFrame, warehouse: Warehouse, every_seconds: int | None = None
) -> StreamingQuery:
    """Start a stream that updates the cancellation windows. Events are deduplicated, and late events still count."""

    def process_batch(batch: Batch) -> None:
        windows_table = warehouse.table(CANCELLATION_WINDOWS)
        with first_sightings(warehouse.table(SEEN_ORDER_EVENTS), batch) as (
            new_events,
            _,
        ):
            windows_table.exchange(
                windows_table.parts(),
                add_to_windows(windows_table.read(), new_events),
                batch.marks,
            )

    stream = to_bronze(landed.select(*INPUT_COLUMNS)).filter(
        is_type("order_created", "order_cancelled")
    )
    return start_foreach_batch(
        "alerts",
        stream,
        warehouse,
        [CANCELLATION_WINDOWS, SEEN_ORDER_EVENTS],
        process_batch,
        every_seconds,
    )
