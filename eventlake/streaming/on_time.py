"""Publishes each minute's metrics once, as soon as no more on-time events can arrive for it.

Windows close based on the producers' ``ingested_at`` timestamps; an event-time watermark would let one fast clock
close them early. They also close only after every partition and file has been fully consumed. Until then, a lagging
one could still hold on-time events, and the counts would depend on the batch size.
"""

import time
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.time import MINUTE, at, floor_to, plus_seconds
from eventlake.plans.layers import aggregate_minute_metrics, to_bronze
from eventlake.schema import (
    ALLOWED_DELAY_SECONDS,
    EVENT,
    FUNNEL_COUNTS,
    MINUTE_METRICS,
    select_fields,
)
from eventlake.sources.spec import TableSpec
from eventlake.sources.warehouse import Warehouse
from eventlake.streaming.batches import (
    Batch,
    start_foreach_batch,
    read_high_watermark,
    with_high_watermark,
)

_DEDUP_COLUMNS = ("event_id", "event_type", "event_time", "quantity", "price")
INPUT_COLUMNS = (*_DEDUP_COLUMNS, "ingested_at")

CLOSED_MINUTES = TableSpec(
    "analytics.on_time_minutes",
    "Funnel and revenue of punctual events; a minute is appended once and never revised",
    select_fields(MINUTE_METRICS, "metric_minute", *FUNNEL_COUNTS, "gross_revenue"),
)
LATE_EVENTS = TableSpec(
    "analytics.late_events",
    "Deliveries that came too late to count in their minute",
    select_fields(EVENT, *INPUT_COLUMNS),
)
OPEN_EVENTS = TableSpec(
    "meta.open_minute_events",
    "Events of the minutes still open",
    select_fields(EVENT, *_DEDUP_COLUMNS),
    listed=False,
)


def _is_window_closed(watermark: datetime) -> Column:
    return plus_seconds(
        floor_to("event_time", MINUTE), MINUTE + ALLOWED_DELAY_SECONDS
    ) <= at(watermark)


def publish_on_time_minutes(
    landed: DataFrame, warehouse: Warehouse, every_seconds: int | None = None
) -> None:
    """Process all available data and close the windows that are due. Repeat if ``every_seconds`` is set.

    A row that reaches the source after its window has closed counts as late, regardless of its timestamp.
    """
    closed_table, late_table, open_table = map(
        warehouse.table, (CLOSED_MINUTES, LATE_EVENTS, OPEN_EVENTS)
    )

    def route_events(batch: Batch) -> None:
        within_allowed_delay = F.col("ingested_at") <= plus_seconds(
            "event_time", ALLOWED_DELAY_SECONDS
        )
        is_on_time = within_allowed_delay & ~_is_window_closed(
            read_high_watermark(closed_table)
        )
        max_ingested_at = max(
            read_high_watermark(open_table),
            batch.rows.agg(F.max("ingested_at")).first()[0] or datetime.min,
        )
        late_table.append(batch.rows.filter(~is_on_time), batch.marks)
        open_table.append(
            batch.rows.filter(is_on_time),
            with_high_watermark(batch.marks, max_ingested_at),
        )

    stream = to_bronze(landed.select(*INPUT_COLUMNS))
    tables = [CLOSED_MINUTES, LATE_EVENTS, OPEN_EVENTS]
    while True:
        start_foreach_batch(
            "on_time", stream, warehouse, tables, route_events, None
        ).awaitTermination()
        prev_watermark = read_high_watermark(closed_table)
        watermark = read_high_watermark(open_table)
        events = open_table.read()
        if watermark > prev_watermark:
            newly_closed_events = events.filter(
                _is_window_closed(watermark) & ~_is_window_closed(prev_watermark)
            ).distinct()
            closed_table.append(
                aggregate_minute_metrics(newly_closed_events),
                with_high_watermark({}, watermark),
            )
            open_table.exchange(
                open_table.parts(), events.filter(~_is_window_closed(watermark))
            )
        if every_seconds is None:
            return
        time.sleep(every_seconds)
