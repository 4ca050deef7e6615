"""Test event schema registration and publishing against the registered schema."""

import json
import math
from collections import Counter
from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from eventlake.ingest.parsing import landed_rows
from eventlake.ingest.publish import UNPUBLISHED, publish
from eventlake.ingest.queries import publish_events
from eventlake.ingest.validation import validate
from eventlake.quality.payloads import column_mismatches
from eventlake.schema import (
    LINE_FIELDS,
    MESSAGE,
    OPTIONAL_FIELDS,
    PENDING_EVENT,
    STATUS_BY_TYPE,
    schemas_match,
)
from eventlake.sources import dataset
from eventlake.sources.registry import (
    SCHEMAS,
    Contract,
    ContractField,
    IncompatibleSchema,
    event_fields,
    get_latest_contract,
    register,
)
from eventlake.sources.topic import FolderTopic, from_kafka_records, open_topic
from tests.rows import column, event, create_df, collect_by_key

CONTRACT = Contract(7, 3, event_fields())


def expected_message(row: dict, contract: Contract) -> dict | None:
    has_required_fields = all(
        value is not None or name in LINE_FIELDS + OPTIONAL_FIELDS
        for name, value in row.items()
    )
    if (
        not has_required_fields
        or row["event_type"] not in STATUS_BY_TYPE
        or not math.isfinite(row["price"] or 0)
    ):
        return None
    return {
        **{
            name: value
            for name, value in row.items()
            if value is not None or name in LINE_FIELDS
        },
        **{
            name: f"{row[name]:%Y-%m-%dT%H:%M:%SZ}"
            for name in ("event_time", "ingested_at")
        },
        "status": STATUS_BY_TYPE[row["event_type"]],
        "schema_id": contract.schema_id,
        "schema_version": contract.version,
    }


@pytest.mark.parametrize("data", ["large_sample_dir", "odd_dir"])
def test_published_messages_match_valid_events(spark, request, data):
    data_dir = request.getfixturevalue(data)
    contract = get_latest_contract(dataset.schema_registry(spark, data_dir))
    pending = pq.read_table(f"{data_dir}/pending_events.parquet").to_pylist()
    expected = [
        message for row in pending if (message := expected_message(row, contract))
    ]
    published = Counter()
    for row in publish_events(spark, data_dir).collect():
        fields = json.loads(row.msg_value)
        assert list(fields) == sorted(fields)
        assert json.loads(fields.pop("raw_payload")) == fields
        assert (row.msg_key, row.price, row.status) == (
            fields["event_id"],
            fields["price"],
            fields["status"],
        )
        published[frozenset(fields.items())] += 1
    assert 0 < len(expected) < len(pending)
    assert published == Counter(frozenset(message.items()) for message in expected)


def test_published_events_satisfy_contract_and_round_trip_unchanged(
    spark, warehouse, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path))
    pending = [
        event("view", at=0.9),
        {**event("paid", "order_paid", quantity=2, voucher_code="TEN"), "price": 10.25},
    ]
    publish(create_df(spark, pending, PENDING_EVENT), CONTRACT, topic, warehouse)
    assert validate(topic.read(), CONTRACT, warehouse).isEmpty()
    landed_df = landed_rows(topic.read())
    assert collect_by_key(landed_df, "event_id", "status", "price") == {
        "view": ("viewed", None),
        "paid": ("paid", 10.25),
    }
    assert column_mismatches(landed_df).isEmpty()


def test_invalid_events_are_quarantined_with_all_validation_errors(
    spark, warehouse, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path))
    pending = [
        event("fine"),
        event("loud", "PAGE_VIEW", device=None),
        {**event("endless"), "price": math.inf},
    ]
    publish(create_df(spark, pending, PENDING_EVENT), CONTRACT, topic, warehouse)
    assert column(topic.read(), "msg_key") == ["fine"]
    assert collect_by_key(warehouse.read(UNPUBLISHED), "event_id", "problems") == {
        "loud": "missing_device,unknown_event_type",
        "endless": "price_not_finite",
    }


def test_nothing_is_published_without_registered_schema(spark, warehouse, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    publish(create_df(spark, [event("fine")], PENDING_EVENT), None, topic, warehouse)
    assert topic.read().isEmpty()
    assert column(warehouse.read(UNPUBLISHED), "problems") == ["no_registered_schema"]


def test_folder_topic_stores_keys_and_values_with_unique_partition_offsets(
    spark, warehouse, tmp_path
):
    topic = open_topic(spark, str(tmp_path / "topic"))
    for event_id in "ab":
        publish(
            create_df(spark, [event(event_id)], PENDING_EVENT),
            CONTRACT,
            topic,
            warehouse,
        )
    partition_offsets = collect_by_key(
        topic.read().dropna(), "msg_key", "topic_partition", "topic_offset"
    )
    assert partition_offsets["a"] != partition_offsets["b"]
    assert spark.read.parquet(topic.path).columns == ["msg_key", "msg_value"]


def test_kafka_client_options_are_forwarded_but_hidden_from_repr(spark):
    # The credentials are dummy values.
    topic = open_topic(
        spark,
        "kafka://a.invalid:9092/events",
        {"group.id": "loader", "sasl.jaas.config": "made-up"},
    )
    expected_options = {
        "group.id": "loader",
        "sasl.jaas.config": "made-up",
        "bootstrap.servers": "a.invalid:9092",
    }
    assert topic.connection_options() == {
        f"kafka.{name}": value for name, value in expected_options.items()
    }
    assert (
        topic.connection_options().items() < topic.source_options().items()
        and "made-up" not in repr(topic)
    )


def test_declared_fields_match_sample_registry(spark, sample_dir):
    assert set(event_fields()) == set(
        get_latest_contract(dataset.schema_registry(spark, sample_dir)).fields
    )


def test_register_adds_version_only_on_change_and_reuses_schema_ids(warehouse):
    registry = warehouse.table(SCHEMAS)
    base_fields = [
        field for field in event_fields() if field.name not in OPTIONAL_FIELDS
    ]
    contracts = [
        register(registry, base_fields),
        register(registry, base_fields),
        register(registry, base_fields, "replayed-value"),
        register(registry, event_fields()),
    ]
    assert [(contract.schema_id, contract.version) for contract in contracts] == [
        (1, 1),
        (1, 1),
        (1, 1),
        (2, 2),
    ]
    assert get_latest_contract(registry.read()) == contracts[-1]


def test_register_rejects_backward_incompatible_schema(warehouse):
    registry = warehouse.table(SCHEMAS)
    size_field = ContractField("size", "enum", True, ("small", "large"))
    register(registry, [size_field])
    for change in (
        {"nullable": False},
        {"symbols": ("small",)},
        {"kind": "int"},
        {"name": "new", "nullable": False},
    ):
        with pytest.raises(IncompatibleSchema):
            register(registry, [replace(size_field, **change)])
    assert registry.read().count() == 1


def test_kafka_records_are_converted_to_message_schema(spark):
    records_df = spark.sql(
        "SELECT 2 AS partition, 9L AS offset, TIMESTAMP '2025-03-09 02:30:00.123Z' AS timestamp, "
        "binary('k') AS key, binary('é') AS value"
    )
    messages_df = from_kafka_records(records_df)
    assert schemas_match(messages_df.schema, MESSAGE)
    assert messages_df.first() == (
        2,
        9,
        datetime(2025, 3, 9, 2, 30, 0, 123_000),
        "k",
        "é",
    )


def test_kafka_url_specifies_bootstrap_servers_and_topic(spark):
    # The hosts are placeholders; no connection is made.
    assert open_topic(
        spark, "kafka://a.invalid:9092,b.invalid:9092/events"
    ).source_options() == {
        "kafka.bootstrap.servers": "a.invalid:9092,b.invalid:9092",
        "subscribe": "events",
        "startingOffsets": "earliest",
    }
    with pytest.raises(ValueError):
        open_topic(spark, "kafka://a.invalid:9092")
