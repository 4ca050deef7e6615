"""Enriches, validates and publishes the shop's events as keyed JSON messages."""

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.labels import matching_labels, lookup
from eventlake.functions.measures import is_type
from eventlake.functions.time import to_wire_time
from eventlake.schema import (
    EVENT_TYPES,
    LINE_FIELDS,
    OPTIONAL_FIELDS,
    PENDING_EVENT,
    STATUS_BY_TYPE,
    TEXT,
    extend_schema,
)
from eventlake.sources.registry import Contract
from eventlake.sources.spec import TableSpec
from eventlake.sources.topic import Topic
from eventlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

UNPUBLISHED = TableSpec(
    "ods.unpublished_events",
    "Events that were not published because they are invalid",
    extend_schema(
        PENDING_EVENT,
        ("problems", TEXT, "Everything that is wrong with the event, joined by commas"),
    ),
)


def validation_errors() -> Column:
    """Return a pending event's validation errors, or an empty string if it is valid."""
    required = [
        name
        for name in PENDING_EVENT.names
        if name not in (*LINE_FIELDS, *OPTIONAL_FIELDS)
    ]
    return matching_labels(
        {
            **{f"missing_{name}": F.isnull(name) for name in required},
            "unknown_event_type": ~is_type(*EVENT_TYPES),
            "price_not_finite": F.isnan("price") | (F.abs("price") == float("inf")),
        }
    )


def _json_object(columns: Iterable[str]) -> Column:
    """Serialize columns as compact JSON with sorted keys. ``to_json`` omits SQL nulls but writes JSON nulls."""

    def to_json_field(name: str) -> Column:
        if name not in LINE_FIELDS:
            return F.col(name)
        return F.coalesce(
            F.col(name).cast("variant"), F.parse_json(F.lit("null"))
        ).alias(name)

    return F.to_json(
        F.struct(*map(to_json_field, sorted(columns))), {"ignoreNullFields": "true"}
    )


def to_messages(events: DataFrame, contract: Contract) -> DataFrame:
    """Serialize valid events as message keys and values. Each value embeds a copy of itself in ``raw_payload``."""
    enriched = events.select(*PENDING_EVENT.names).withColumns(
        {
            "event_time": to_wire_time("event_time"),
            "ingested_at": to_wire_time("ingested_at"),
            "status": lookup(STATUS_BY_TYPE, F.col("event_type")),
            "schema_id": F.lit(contract.schema_id),
            "schema_version": F.lit(contract.version),
        }
    )
    with_payload = enriched.withColumn("raw_payload", _json_object(enriched.columns))
    return with_payload.select(
        F.col("event_id").alias("msg_key"),
        _json_object(with_payload.columns).alias("msg_value"),
    )


def publish(
    pending: DataFrame, contract: Contract | None, topic: Topic, warehouse: Warehouse
) -> None:
    """Send valid events to the topic and write invalid events, with their errors, to the warehouse."""
    unpublished = warehouse.table(UNPUBLISHED)
    if contract is None:
        log.warning("No schema is registered for the events, so none is published")
        unpublished.append(
            pending.withColumn("problems", F.lit("no_registered_schema"))
        )
        return
    validated = pending.withColumn("problems", validation_errors())
    unpublished.append(validated.filter(F.col("problems") != ""))
    topic.send(to_messages(validated.filter(F.col("problems") == ""), contract))
