"""Test queries on small edge-case inputs against hand-computed results."""

from collections import Counter
from datetime import date
from decimal import Decimal
from typing import NamedTuple

import pytest

from eventlake.functions.time import DAY, HOUR
from eventlake.schema import CHECKPOINT, MESSAGE, REGISTRY
from eventlake.sources import dataset
from eventlake.sources.registry import EVENT_SUBJECT
from eventlake.sources.warehouse import Warehouse
from eventlake.streaming import monitoring
from tests import odd_data
from tests.comparison import to_multiset
from tests.rows import NOON, make_payload, event, timestamp_at
from tests.side_by_side import submit_selected_checks
from tests.test_queries import QUERIES

SATURDAY = date(2025, 3, 8)
SUNDAY = date(2025, 3, 9)
MIDNIGHT = DAY // 2
BRONZE = "dwh.bronze_events"
SILVER = "dwh.silver_events"
REGISTRY_ROWS = [
    dict(zip(REGISTRY.names, row))
    for row in [
        (1, EVENT_SUBJECT, 1, [("old", "int", True, None)]),
        (2, EVENT_SUBJECT, 2, [("n", "int", True, None)]),
        (2, "other", 5, []),
    ]
]


class Example(NamedTuple):
    """A test case: input tables and the expected result rows after applying the `where` filter."""

    tables: dict[str, list[dict]]
    expected: list[tuple]
    where: str = "true"


def make_raw_events_input(*rows: dict) -> dict[str, list[dict]]:
    return {"raw_events": list(rows)}


def make_message(
    offset: int,
    value: str | None,
    partition: int = 0,
    at: float = 0,
    key: str | None = "e",
) -> dict:
    return dict(zip(MESSAGE.names, (partition, offset, timestamp_at(at), key, value)))


def make_topic_messages_input(*rows: dict) -> dict[str, list[dict]]:
    return {"topic_messages": list(rows)}


def make_checkpoint(job_name: str, source_table: str, window_end: int | None) -> dict:
    return dict(
        zip(
            CHECKPOINT.names,
            (
                job_name,
                source_table,
                "lake.t",
                None,
                window_end and timestamp_at(window_end),
                "OK",
                0,
                NOON,
            ),
        )
    )


def make_paid_event(
    event_id: str, price: str | None, at: float = 0, **overrides
) -> dict:
    return event(event_id, "order_paid", at, price=price, **overrides)


def format_json_timestamp(seconds: int) -> str:
    return f'"{timestamp_at(seconds).isoformat()}Z"'


EXAMPLES = {
    "business_rule_checks": Example(
        make_raw_events_input(
            event("sound", "PAGE_VIEW", status="Viewed", order_id="", currency="usd"),
            event("half an order", order_id="o", device=None),
            make_paid_event(
                "no quantity",
                "1",
                order_id="o",
                product_id="p",
                status="viewed",
                source="ads ",
            ),
            event("unchecked", "refund", currency="EUR"),
        ),
        [
            ("status_fits", 3, 1, "fail"),
            ("ids_fit", 3, 1, "fail"),
            ("amounts_fit", 3, 1, "fail"),
            ("currency_known", 3, 0, "pass"),
            ("payment_method_known", 3, 0, "pass"),
            ("device_known", 3, 1, "fail"),
            ("source_known", 3, 1, "fail"),
        ],
    ),
    "checkpoint_backlog": Example(
        {
            **make_raw_events_input(event("a", at=1), event("a", at=301)),
            "job_checkpoints": [
                make_checkpoint("two", BRONZE, 1),
                make_checkpoint("one", BRONZE, 2),
                make_checkpoint("deduplicated", SILVER, 1),
                make_checkpoint("level", BRONZE, 601),
                make_checkpoint("beyond", BRONZE, 602),
                make_checkpoint("reset", BRONZE, None),
                make_checkpoint("lost", "dwh.stock", None),
            ],
        },
        [
            ("two", BRONZE, "lake.t", "OK", timestamp_at(1), "behind", 2, 2),
            ("one", BRONZE, "lake.t", "OK", timestamp_at(2), "behind", 1, 1),
            ("deduplicated", SILVER, "lake.t", "OK", timestamp_at(1), "behind", 1, 2),
            ("level", BRONZE, "lake.t", "OK", timestamp_at(601), "caught_up", 0, 0),
            ("beyond", BRONZE, "lake.t", "OK", timestamp_at(602), "ahead", 0, 0),
            ("reset", BRONZE, "lake.t", "OK", None, "not_started", None, None),
            ("lost", "dwh.stock", "lake.t", "OK", None, "unknown_source", None, None),
        ],
    ),
    "load_progress": Example(
        make_topic_messages_input(
            make_message(3, None, at=2 * DAY + 5),
            make_message(8, make_payload(), at=2 * DAY - 0.001),
            make_message(90, make_payload(), at=2 * DAY),
            make_message(4, make_payload(), partition=1, at=2 * DAY),
        ),
        [(0, 8, 90, 1, 1, 1), (1, None, 4, 0, 0, 1)],
    ),
    "load_nulled_values": Example(
        make_topic_messages_input(
            make_message(
                1, make_payload(quantity='"2147483647"', price="9999999999999999.994")
            ),
            make_message(
                2,
                make_payload(
                    quantity="2147483648",
                    price="9999999999999999.995",
                    event_type='"PAID"',
                ),
            ),
            make_message(3, make_payload(quantity="null", price='""')),
            make_message(4, make_payload(quantity="true", user_id=None)),
        ),
        [
            (0, 2, "quantity", "e", "paid", "number"),
            (0, 2, "price", "e", "paid", "number"),
            (0, 3, "price", "e", "page_view", "string"),
        ],
    ),
    "topic_peek": Example(
        make_topic_messages_input(
            *[
                make_message(offset, "{", at=-offset)
                for offset in (60, 10, 9, 30, 20, 40)
            ],
            make_message(7, None, partition=1),
        ),
        [
            (0, "first", 1, 9, timestamp_at(-9), "e", "{"),
            (0, "first", 5, 40, timestamp_at(-40), "e", "{"),
            (0, "last", 1, 60, timestamp_at(-60), "e", "{"),
            (1, "first", 1, 7, NOON, "e", None),
            (1, "last", 1, 7, NOON, "e", None),
        ],
        "place NOT IN (2, 3, 4)",
    ),
    "schema_evolution_check": Example(
        make_topic_messages_input(
            make_message(
                1,
                make_payload(campaign_id='""', raw_payload=r'"{\"campaign_id\":\"\"}"'),
            ),
            make_message(2, make_payload(campaign_id='"lost"', raw_payload='"{}"')),
            make_message(3, make_payload(campaign_id='"rejected"', user_id=None)),
            make_message(
                4,
                make_payload(
                    voucher_code="null", Shipping_City='"Oslo"', raw_payload='"{}"'
                ),
            ),
            make_message(5, "[]"),
        ),
        [(True, False, False, 3, 2, 1), (False, False, False, 1, 1, 1)],
    ),
    "schema_version_usage": Example(
        {
            "raw_events": [
                event(
                    "e",
                    raw_payload=f'{{"schema_id":{schema_id},"schema_version":{version}}}',
                )
                for schema_id, version in [
                    (2, 2),
                    ('"2"', 2),
                    (1, 1),
                    (2, 5),
                    (3, 2),
                    (2, "2.0"),
                ]
            ],
            "schema_registry": REGISTRY_ROWS,
        },
        [
            (SATURDAY, 2, 2, "current", 2),
            (SATURDAY, 1, 1, "outdated", 1),
            (SATURDAY, 2, 5, "mismatched", 1),
            (SATURDAY, 3, 2, "unknown", 1),
            (SATURDAY, 2, None, "unstamped", 1),
        ],
    ),
    "payload_field_drift": Example(
        {
            "raw_events": [
                event("e", at=seconds, raw_payload=payload)
                for seconds, payload in enumerate(
                    [
                        '{"n":1,"old":{"x":1}}',
                        '{"n":"1","N":null}',
                        r'{"n":2.5}',
                        '{"n":1',
                    ]
                )
            ],
            "schema_registry": REGISTRY_ROWS,
        },
        [
            ("n", "number", 2, timestamp_at(0), timestamp_at(2), True),
            ("n", "string", 1, timestamp_at(1), timestamp_at(1), True),
            ("N", "null", 1, timestamp_at(1), timestamp_at(1), False),
            ("old", "object", 1, timestamp_at(0), timestamp_at(0), False),
        ],
    ),
    "column_profile": Example(
        make_raw_events_input(
            *[
                event("e", device=device, quantity=1)
                for device in (None, "", "web", "Web", "web ", "\téé")
            ]
        ),
        [
            ("device", 6, 1, 5, 1, 1, 5),
            ("quantity", 6, 0, 1, None, None, None),
            ("order_id", 6, 6, 0, 0, 0, None),
        ],
        "column_name IN ('device', 'quantity', 'order_id')",
    ),
    "ingest_delay_profile": Example(
        make_raw_events_input(
            *[event("e", stamped=delay) for delay in (-1, *[0] * 9, *[7] * 8, 30, 31)],
            event("e", at=MIDNIGHT - 0.1, stamped=MIDNIGHT, device=None),
        ),
        [
            (SATURDAY, "web", 20, 1, 1, 0, 30, 31, 31),
            (SUNDAY, None, 1, 0, 0, 1, 1, 1, 1),
        ],
    ),
    "duplicate_event_ids": Example(
        make_raw_events_input(
            event("a"),
            event("a", device="WEB"),
            event("a", at=59),
            make_paid_event("a", None, at=60),
            event("A"),
        ),
        [("a", 4, 3, 2, 2, timestamp_at(0), timestamp_at(60))],
    ),
    "layer_row_counts": Example(
        make_raw_events_input(
            event("a"),
            event("a"),
            event("a", stamped=MIDNIGHT),
            event("b", stamped=MIDNIGHT - 1),
        ),
        [
            *[(layer, SATURDAY, 3, 2) for layer in ("raw", "bronze")],
            *[(layer, SUNDAY, 1, 1) for layer in ("raw", "bronze", "silver")],
            *[(layer, None, 4, 2) for layer in ("raw", "bronze")],
            ("silver", SATURDAY, 1, 1),
            ("silver", None, 2, 2),
            ("lake", None, 0, 0),
        ],
    ),
    "latest_gold_minutes": Example(
        make_raw_events_input(
            make_paid_event("old", "5", at=-60),
            *[event(f"view{minute}", at=60 * minute) for minute in range(11)],
            make_paid_event("view10", "9", at=9000, stamped=0),
        ),
        [
            ("gold_revenue_per_minute", timestamp_at(-60), 1, 5, *[None] * 7),
            *[
                (
                    "gold_conversion_funnel",
                    timestamp_at(60 * minute),
                    *[None] * 5,
                    1,
                    0,
                    0,
                    0,
                )
                for minute in range(1, 11)
            ],
        ],
    ),
    "rerun_safety_check": Example(
        make_raw_events_input(
            make_paid_event("tied", "1"),
            make_paid_event("tied", "2"),
            event("view", at=60),
        ),
        [
            ("bronze_events", 3, 3, 0, 1),
            ("silver_events", 2, 2, 0, 0),
            ("gold_revenue_per_minute", 1, 1, 0, 0),
            ("gold_order_cancellation_rate", 0, 0, 0, 0),
            ("gold_conversion_funnel", 2, 2, 0, 0),
        ],
    ),
    "revenue_dashboard": Example(
        make_raw_events_input(
            make_paid_event("a", "2"),
            make_paid_event("b", "3", at=MIDNIGHT - 1),
            event("c", at=MIDNIGHT + DAY),
        ),
        [
            (timestamp_at(-MIDNIGHT), 0, 0, 0, 0, 0, 0, 0, 0, 0),
            (timestamp_at(MIDNIGHT - 60), 0, 0, 0, 1, 3, 0, 0, 0, 5),
            (timestamp_at(MIDNIGHT + DAY), 1, 0, 0, 0, 0, 0, 0, 0, 0),
            (timestamp_at(MIDNIGHT + 2 * DAY - 60), 0, 0, 0, 0, 0, 0, 0, 0, 0),
        ],
        "string(metric_minute) RLIKE ' (00:00|23:59)'",
    ),
    "gold_time_rollups": Example(
        make_raw_events_input(
            *[
                event(event_id, "order_created", at=MIDNIGHT + DAY - 1)
                for event_id in "abc"
            ],
            *[
                event(user_id, "order_cancelled", at=MIDNIGHT + DAY, user_id=user_id)
                for user_id in ("ann", "bob")
            ],
        ),
        [
            ("hour", timestamp_at(MIDNIGHT + DAY - HOUR), 0, 0, 0, 0, 0, 3, 0, 0, 1),
            ("day", timestamp_at(MIDNIGHT), 0, 0, 0, 0, 0, 3, 0, 0, 1),
            ("week", timestamp_at(MIDNIGHT - 6 * DAY), 0, 0, 0, 0, 0, 3, 0, 0, 1),
            *[
                (grain, timestamp_at(MIDNIGHT + DAY), 0, 0, 0, 0, 0, 0, 2, 0, 2)
                for grain in ("hour", "day", "week")
            ],
            ("all", None, 0, 0, 0, 0, 0, 3, 2, Decimal("0.66666666"), 2),
        ],
    ),
    "revenue_by_segment": Example(
        make_raw_events_input(
            make_paid_event("a", "2", quantity=3),
            make_paid_event("b", None, device=None),
            make_paid_event("c", "5", currency=None),
        ),
        [
            ("total", "USD", None, None, None, 2, 1, 6),
            ("total", None, None, None, None, 1, 1, 5),
            ("device,payment_method", "USD", "web", None, "card", 1, 1, 6),
            ("device,payment_method", "USD", None, None, "card", 1, 1, 0),
            ("device,payment_method", None, "web", None, "card", 1, 1, 5),
        ],
        "grouped_by IN ('total', 'device,payment_method')",
    ),
    "revenue_by_evolved_field": Example(
        make_raw_events_input(
            make_paid_event(
                "a",
                "1",
                order_id="o",
                raw_payload='{"shipping_city":"Å","voucher_code":1.10}',
            ),
            make_paid_event(
                "b",
                "2",
                order_id="o",
                raw_payload=r'{"shipping_city":"Å","voucher_code":""}',
            ),
            make_paid_event("c", "4", raw_payload='{"shipping_city":"cut'),
        ),
        [
            ("campaign_id", None, 3, 1, 7),
            ("shipping_city", "Å", 2, 1, 3),
            ("shipping_city", None, 1, 0, 4),
            ("voucher_code", "1.10", 1, 1, 1),
            ("voucher_code", "", 1, 1, 2),
            ("voucher_code", None, 1, 0, 4),
        ],
    ),
    "top_products_daily": Example(
        make_raw_events_input(
            *[
                make_paid_event(product_id, "2", product_id=product_id)
                for product_id in "abcdefghiZ"
            ],
            make_paid_event("best", "1", product_id="z", quantity=3),
            make_paid_event("no product", "99"),
            make_paid_event("refund", "-1", at=MIDNIGHT, product_id="a"),
        ),
        [
            (SATURDAY, 1, "z", 1, 3, 3),
            (SATURDAY, 2, "Z", 1, 1, 2),
            (SATURDAY, 10, "h", 1, 1, 2),
            (SUNDAY, 1, "a", 1, 1, -1),
        ],
        "place NOT BETWEEN 3 AND 9",
    ),
    "order_lifecycle": Example(
        make_raw_events_input(
            event("b", "order_created", price="4", order_id="at once"),
            make_paid_event("a", "3", order_id="at once", user_id="bob"),
            event("c", "order_created", at=1, order_id="reversed"),
            event("d", "order_cancelled", order_id="reversed"),
            make_paid_event("e", "5", order_id="never created"),
            event("f", "order_created", order_id="waiting"),
        ),
        [
            ("at once", "bob", NOON, NOON, None, 4, 3, "paid", False),
            ("reversed", "ann", timestamp_at(1), None, NOON, 0, 0, "cancelled", True),
            ("never created", "ann", None, NOON, None, 0, 5, "paid", True),
            ("waiting", "ann", NOON, None, None, 0, 0, "open", False),
        ],
    ),
    "order_cohort_cancellation": Example(
        make_raw_events_input(
            *[
                event(order_id, "order_created", order_id=order_id)
                for order_id in "abcd"
            ],
            event(
                "second line", "order_created", order_id="a", payment_method="paypal"
            ),
            *[
                event(
                    f"cancel {order_id}",
                    "order_cancelled",
                    at=seconds,
                    order_id=order_id,
                )
                for order_id, seconds in zip("abcx", (HOUR, HOUR + 1, -DAY, 0))
            ],
            make_paid_event("payment", "1", order_id="a"),
        ),
        [(SATURDAY, "card", 4, 1, 3, 2, 0.75)],
    ),
    "session_summary": Example(
        make_raw_events_input(
            event("B", user_id="bob", device=None),
            *[
                event(event_id, "add_to_cart", product_id=product_id)
                for event_id, product_id in zip("acd", ("p", "p", None))
            ],
            make_paid_event("y", "2", at=9 * DAY, quantity=2),
            event("z", "refund", at=9 * DAY),
        ),
        [
            (
                "visit",
                "bob",
                None,
                "direct",
                NOON,
                timestamp_at(9 * DAY),
                "refund",
                6,
                1,
                1,
                4,
            )
        ],
    ),
    "user_retention": Example(
        make_raw_events_input(
            event("a", at=MIDNIGHT - 1),
            make_paid_event("b", None, at=MIDNIGHT),
            event("c", user_id="Ann"),
        ),
        [(SATURDAY, 0, 2, 2, 0, 1.0), (SATURDAY, 1, 2, 1, 1, 0.5)],
    ),
    "stream_cancellation_alerts": Example(
        make_raw_events_input(
            *[event(event_id, "order_created") for event_id in "abcde"],
            event("f", "order_created", at=-240),
            *[event(event_id, "order_cancelled", at=59) for event_id in "xyzz"],
        ),
        [
            (timestamp_at(-300), timestamp_at(0), 1, 0, 0, False),
            (timestamp_at(-240), timestamp_at(60), 6, 3, Decimal("0.5"), False),
            *[
                (
                    timestamp_at(start),
                    timestamp_at(start + 300),
                    5,
                    3,
                    Decimal("0.6"),
                    True,
                )
                for start in (-180, -120, -60, 0)
            ],
        ],
        "hour(window_end) = 12",
    ),
    "stream_late_messages": Example(
        make_topic_messages_input(
            make_message(1, make_payload(event_time=format_json_timestamp(100))),
            make_message(
                2, make_payload(event_time=format_json_timestamp(900), user_id=None)
            ),
            make_message(3, make_payload(event_time=format_json_timestamp(70))),
            make_message(
                4, make_payload(event_time=format_json_timestamp(0)), partition=1
            ),
            make_message(5, make_payload(event_time=format_json_timestamp(69))),
        ),
        [(0, 5, "e", timestamp_at(69), timestamp_at(100), 31)],
    ),
    "stream_quality_monitor": Example(
        make_topic_messages_input(
            make_message(
                1,
                make_payload(
                    event_type='"PAGE_VIEW"', ingested_at=format_json_timestamp(30)
                ),
            ),
            make_message(
                2,
                make_payload(
                    event_type='"page_view "', ingested_at=format_json_timestamp(31)
                ),
                at=599.999,
                key=None,
            ),
            make_message(3, None, at=600, key=None),
        ),
        [(NOON, 2, 0, 0.0, 1, 1, 1), (timestamp_at(600), 1, 1, 1.0, 0, 0, 0)],
    ),
}


def late_messages(spark, data_dir: str):
    warehouse = Warehouse.scratch(spark)
    monitoring.start_late_messages(
        dataset.message_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.read(monitoring.LATE_MESSAGES)


@pytest.fixture(scope="module")
def example_checks(request, spark, tmp_path_factory):
    queries = {**QUERIES, "stream_late_messages": late_messages}

    def check_example(name: str) -> None:
        tables, expected, condition = EXAMPLES[name]
        result_df = queries[name](
            spark, odd_data.write(tmp_path_factory.mktemp(name), tables)
        )
        assert to_multiset(result_df.filter(condition)) == Counter(expected)

    yield from submit_selected_checks(request, check_example)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(example_checks, name):
    example_checks[name].result()
