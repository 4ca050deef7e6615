"""Sessionizes each user's events into visits using a 30-minute inactivity gap, ignoring producer session ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions.measures import is_type
from eventlake.functions.time import MINUTE
from eventlake.operators.intervals import merge_spans, aggregate_to_spans
from eventlake.operators.prefilter import KeyFilter
from eventlake.operators.upsert import KeyedUpsert
from eventlake.plans.layers import to_bronze
from eventlake.schema import COUNT, EVENT, TEXT, TIME, build_schema, select_fields
from eventlake.sources.spec import MERGED_FILE_ROWS, TableSpec
from eventlake.sources.warehouse import Warehouse
from eventlake.streaming.batches import Batch, first_sightings, start_foreach_batch

INPUT_COLUMNS = ("user_id", "event_id", "event_type", "event_time")
INACTIVITY_GAP_SECONDS = 30 * MINUTE

VISITS = TableSpec(
    "analytics.user_visits",
    "Stretches of a user's activity without a pause of more than 30 minutes",
    build_schema(
        ("user_id", TEXT, "The visitor"),
        ("visit_start", TIME, "Time of the first event"),
        ("visit_end", TIME, "Time of the last event so far"),
        ("event_count", COUNT, "Events, repeats counted once"),
        ("paid_event_count", COUNT, "Order lines paid"),
    ),
    dated_by="visit_end",
    file_rows=MERGED_FILE_ROWS,
)
SEEN_VISIT_EVENTS = TableSpec(
    "meta.seen_visit_events",
    "Events that the visits have counted",
    select_fields(EVENT, *INPUT_COLUMNS),
    dated_by="event_time",
    listed=False,
)


def add_to_visits(visits: DataFrame, events: DataFrame) -> DataFrame:
    """Merge events into visits. Each event starts a visit, extends one or joins two together."""
    measures = {
        "event_count": F.count("*"),
        "paid_event_count": F.count_if(is_type("order_paid")),
    }
    spans = visits.withColumnsRenamed(
        {"visit_start": "start", "visit_end": "end"}
    ).unionByName(
        aggregate_to_spans(
            events, "user_id", "event_time", INACTIVITY_GAP_SECONDS, measures
        )
    )
    merged = merge_spans(spans, "user_id", INACTIVITY_GAP_SECONDS)
    return merged.withColumnsRenamed({"start": "visit_start", "end": "visit_end"})


def start_user_visits(
    landed: DataFrame, warehouse: Warehouse, every_seconds: int | None = None
) -> StreamingQuery:
    """Incrementally upsert visits. Each batch recomputes only its users' visits, from the day before its events on."""

    def process_batch(batch: Batch) -> None:
        visits_table = warehouse.table(VISITS)
        with first_sightings(warehouse.table(SEEN_VISIT_EVENTS), batch) as (
            new_events,
            event_days,
        ):
            affected_parts = visits_table.parts(
                on_days=lambda end_day: any(
                    (day - end_day).days <= 1 for day in event_days
                )
            )
            upsert = KeyedUpsert(
                visits_table, KeyFilter(new_events, "user_id"), affected_parts
            )
            upsert.commit(add_to_visits(upsert.stored, new_events), batch.marks)

    stream = to_bronze(landed.select(*INPUT_COLUMNS))
    return start_foreach_batch(
        "visits",
        stream,
        warehouse,
        [VISITS, SEEN_VISIT_EVENTS],
        process_batch,
        every_seconds,
    )
