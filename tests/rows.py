"""Builders for small test inputs. Times are offsets in seconds from ``NOON``."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventlake.runtime import create_small_df
from eventlake.schema import EVENT, MESSAGE, STATUS_BY_TYPE

NOON = datetime(2025, 3, 8, 12)


def timestamp_at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def event(
    event_id: str | None,
    event_type: str = "page_view",
    at: float = 0,
    stamped: float | None = None,
    price: str | None = None,
    **others,
) -> dict:
    """Build a raw event row. The ingestion time (``stamped``) defaults to the event time (``at``)."""
    return {
        "event_id": event_id,
        "event_type": event_type,
        "event_time": timestamp_at(at),
        "user_id": "ann",
        "session_id": "visit",
        "price": price and Decimal(price),
        "currency": "USD",
        "status": STATUS_BY_TYPE.get(event_type),
        "payment_method": "card",
        "device": "web",
        "source": "direct",
        "ingested_at": timestamp_at(at if stamped is None else stamped),
        **others,
    }


def create_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType = EVENT
) -> DataFrame:
    """Create a DataFrame from mappings, filling missing fields with null."""
    return create_small_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def make_payload(**overrides: str | None) -> str:
    """Build a payload from valid defaults and field overrides given as raw JSON. Pass None to omit a field."""
    fields = {
        "event_id": '"e"',
        "event_type": '"page_view"',
        "event_time": '"2025-03-08T12:00:00Z"',
        "user_id": '"ann"',
        "session_id": '"visit"',
        "ingested_at": '"2025-03-08T12:00:05Z"',
        **overrides,
    }
    return (
        "{"
        + ",".join(
            f"{json.dumps(name)}:{raw_json}"
            for name, raw_json in fields.items()
            if raw_json is not None
        )
        + "}"
    )


def create_messages_df(spark: SparkSession, values: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of messages in a single topic partition, with offsets starting at 0."""
    return create_small_df(
        spark,
        [(0, offset, NOON, "key", value) for offset, value in enumerate(values)],
        MESSAGE,
    )


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values in ascending order."""
    return sorted(row[0] for row in df.select(name).collect())


def collect_by_key(df: DataFrame, key_column: str, *value_columns: str) -> dict:
    """Collect a dict mapping each unique key to a column value, or to a tuple if several columns are given."""
    rows = df.select(key_column, *value_columns).collect()
    values_by_key = {
        row[0]: row[1:] if len(value_columns) > 1 else row[1] for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key_column} repeats"
    return values_by_key
