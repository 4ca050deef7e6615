"""A small edge-case dataset. All data, including the malformed payloads, is synthetic.

Values are sampled from small pools, and timestamps fall on or near the boundaries used by the jobs, so
ties, duplicates, nulls and off-by-one cases are common.
"""

import json
import random
from collections.abc import Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from eventlake import schema
from eventlake.sources.registry import EVENT_SUBJECT, event_fields

SCHEMAS = {
    "raw_events": schema.EVENT,
    "topic_messages": schema.MESSAGE,
    "pending_events": schema.PENDING_EVENT,
    "lake_events": schema.LAKE_EVENT,
    "job_checkpoints": schema.CHECKPOINT,
    "schema_registry": schema.REGISTRY,
    "mended_messages": schema.MESSAGE_CORRECTION,
    "schema_requests": schema.SCHEMA_REQUEST,
}

# A day boundary, an hour skipped by daylight saving time in New York, and a week boundary.
_BASE_TIMESTAMPS = (
    datetime(2025, 3, 1, 23, 59),
    datetime(2025, 3, 8, 2, 30),
    datetime(2025, 3, 2, 23, 30),
)
_TIME_STEPS_SECONDS = (
    0,
    0,
    0,
    1,
    59,
    60,
    300,
    1800,
    1801,
    3600,
    3601,
    86_400,
    86_401,
    604_800,
    604_801,
)
_INGESTION_DELAYS_SECONDS = (0, 0, 0, 5, 30, 31, -40, 7200, 90_000)
_MALFORMED_PAYLOADS = (
    None,
    "",
    " ",
    "null",
    "7",
    "[]",
    "[{}]",
    "{}",
    "not json",
    '{"event_id":"cut',
    '{"a":1} {"a":2}',
)
_EDGE_CASE_FIELDS = (
    {"event_id": None},
    {"event_time": "2025-02-30T00:00:00Z"},
    {"ingested_at": "2025-03-10 00:00:00", "session_id": None},
    {"user_id": 17},
    {"quantity": "3", "price": "12.345"},
    {"quantity": 1.5, "price": True},
    {"quantity": 2**31, "price": 1e17},
    {"quantity": [1], "price": {"net": 1}},
    {"quantity": "", "price": "free"},
    {"Campaign_id": "loud", "extra": {"campaign_id": "nested"}},
    {"schema_id": "2", "voucher_code": 10},
    {"schema_id": 9},
    {"schema_id": 404},
    {"schema_version": None},
)


def _generate_event(rng: random.Random) -> dict:
    event_type = rng.choice(
        (
            *schema.EVENT_TYPES * 3,
            "ORDER_PAID",
            "Order_Paid",
            "order_paid ",
            "",
            "prüfung",
        )
    )
    event_time = rng.choice(_BASE_TIMESTAMPS) + timedelta(
        seconds=rng.choice(_TIME_STEPS_SECONDS)
    )
    user_index = rng.choice((0, 0, 0, 0, 1, 2, 4, 5, 7, 9))
    return {
        "event_id": rng.choice(
            ("stuck", "", "É", *(f"e{rng.randrange(400)}" for _ in range(30)))
        ),
        "event_type": event_type,
        "event_time": event_time,
        "user_id": {4: "", 5: "😀", 7: "～"}.get(user_index, f"u{user_index}"),
        "session_id": f"s{user_index * 3 + rng.randrange(4)}",
        "order_id": rng.choice((None, "", "O1", *(f"o{i}" for i in range(9)))),
        "product_id": rng.choice((None, "", "p1", "p1", "p2", "P2", "p3", "ü")),
        "quantity": rng.choice((None, 0, -1, 1, 2, 2**31 - 1)),
        "price": rng.choice(
            (None, *map(Decimal, ("0", "-5.50", "10.25", "10.25", "99999999.99")))
        ),
        "currency": rng.choice((None, "USD", "USD", "usd", "eur", "")),
        "status": rng.choice(
            (None, " PAID ", *[schema.STATUS_BY_TYPE.get(event_type)] * 6)
        ),
        "payment_method": rng.choice((None, "card", "CARD", "paypal", "")),
        "device": rng.choice((None, "web", "iOS", " web")),
        "source": rng.choice((None, "ads", "Email", "direct", "unknown")),
        "ingested_at": event_time
        + timedelta(seconds=rng.choice(_INGESTION_DELAYS_SECONDS)),
    }


def _to_json_fields(row: Mapping, rng: random.Random) -> dict:
    optional_fields = {
        "campaign_id": rng.choice(("spring", "Spring", "", None)),
        "voucher_code": "TEN",
        "shipping_city": rng.choice(("Huế", 'the "old"\ntown \\ 🏙')),
    }
    version = rng.choice((1, 2))
    return {
        **row,
        **{name: f"{row[name].isoformat()}Z" for name in ("event_time", "ingested_at")},
        "price": None if row["price"] is None else float(row["price"]),
        "schema_id": version,
        "schema_version": version,
        **{
            name: value for name, value in optional_fields.items() if rng.random() < 0.4
        },
    }


def _generate_payload(fields: Mapping, rng: random.Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(_MALFORMED_PAYLOADS)
    overrides = rng.choice(_EDGE_CASE_FIELDS) if rng.random() < 0.4 else {}
    return json.dumps(
        {**fields, **overrides},
        ensure_ascii=rng.random() < 0.5,
        indent=rng.choice((None, None, 1)),
    )


def _generate_message(index: int, rng: random.Random) -> dict:
    fields = _to_json_fields(_generate_event(rng), rng)
    return {
        "topic_partition": rng.choice((0, 0, 0, 5)),
        "topic_offset": 2**40 + index * 5_000,
        "broker_time": datetime(2025, 3, 10, 12)
        + timedelta(milliseconds=rng.choice((-600_000, -1, 0, 600_000))),
        "msg_key": rng.choice((None, "other", fields["event_id"], fields["event_id"])),
        "msg_value": _generate_payload(
            {**fields, "raw_payload": _generate_payload(fields, rng)}, rng
        ),
    }


def _to_exported_row(row: Mapping) -> dict:
    lowercase_columns = ("event_type", "status", "payment_method", "device", "source")
    return {
        **row,
        **{name: row[name] and row[name].lower() for name in lowercase_columns},
        **{name: row[name] or None for name in ("order_id", "product_id")},
        "currency": row["currency"] and row["currency"].upper(),
        "price": None if row["price"] is None else float(row["price"]),
    }


def checkpoints() -> list[dict]:
    watermarks = {
        ("lake_export", "dwh.bronze_events", "lakehouse.raw_events"): datetime(
            2025, 3, 8, 2, 27, 30
        ),
        ("LAKE_EXPORT", "dwh.bronze_events", "lakehouse.raw_events"): datetime(
            2025, 3, 1, 23, 59
        ),
        ("clean", "dwh.silver_events", "lakehouse.clean_events"): datetime(
            2025, 3, 2, 23, 30
        ),
        ("reset", "dwh.silver_events", "finance.events"): None,
        ("eager", "dwh.bronze_events", "sandbox.events"): datetime(2026, 1, 1),
        ("stock", "dwh.stock", "lakehouse.stock"): datetime(2025, 3, 1),
    }
    rows = [
        (*key, None, watermark, "SUCCESS", None, datetime(2025, 3, 9))
        for key, watermark in watermarks.items()
    ]
    return [dict(zip(schema.CHECKPOINT.names, row)) for row in rows]


def _make_registry_rows() -> list[dict]:
    fields = [
        (field.name, field.kind, field.nullable, list(field.symbols) or None)
        for field in event_fields()
    ]
    rows = [
        (1, EVENT_SUBJECT, 1, fields[:-3]),
        (
            2,
            EVENT_SUBJECT,
            2,
            [*fields, (None, "int", False, None), ("photo", "bytes", False, None)],
        ),
        (2, "replayed-value", 1, fields),
        (9, "stock-value", 7, []),
    ]
    return [dict(zip(schema.REGISTRY.names, row)) for row in rows]


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    raw_events = [
        {**row, "raw_payload": _generate_payload(_to_json_fields(row, rng), rng)}
        for row in (_generate_event(rng) for _ in range(500))
    ]
    raw_events += [
        {**row, "device": rng.choice((None, row["device"], "tv"))}
        for row in rng.sample(raw_events, 80)
    ]
    rng.shuffle(raw_events)
    exported_events = [
        _to_exported_row(row) for row in raw_events if 2 <= row["ingested_at"].day <= 4
    ]
    lake_events = [
        row for row in exported_events for _ in range(rng.choice((0, 2, *[1] * 30)))
    ]
    sparse_partition_message = {
        **_generate_message(0, rng),
        "topic_partition": 9,
        "broker_time": datetime(2025, 3, 10, 20),
    }
    prices = (None, 0.1 + 0.2, 10.0, 1e-7, float("nan"), float("-inf"))
    return {
        "raw_events": raw_events,
        "topic_messages": [
            *(_generate_message(i, rng) for i in range(250)),
            sparse_partition_message,
        ],
        "pending_events": [
            {**_generate_event(rng), "price": rng.choice(prices)} for _ in range(80)
        ]
        + [{}],
        "lake_events": [
            *lake_events,
            {"ingested_at": datetime(2025, 3, 3, 9, 4, 59, 999_999)},
        ],
        "job_checkpoints": checkpoints(),
        "schema_registry": _make_registry_rows(),
        "mended_messages": [
            {**_generate_message(rng.randrange(260), rng), "mend_id": i}
            for i in range(500)
        ],
        "schema_requests": [
            {**row, "subject": EVENT_SUBJECT, "request_id": -i}
            for i, row in enumerate(_make_registry_rows())
        ],
    }


def write(output_dir: Path, rows: Mapping[str, list[dict]]) -> str:
    """Write each table as Parquet. Tables missing from ``rows`` are written empty."""
    for name, table_schema in SCHEMAS.items():
        table = pa.Table.from_pylist(rows.get(name, []), to_arrow_schema(table_schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
