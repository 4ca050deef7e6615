"""Test imports, corrections, erasure, history, quality checks and lake maintenance against hand-computed results."""

import json
from datetime import timedelta
from decimal import Decimal

import pytest

from eventlake.functions.time import DAY, HOUR
from eventlake.ingest.importing import REJECTED_ROWS, import_rows
from eventlake.ingest.landing import REJECTS, land_batch, prepare_messages
from eventlake.ingest.mending import correction_outcomes, replay_corrections
from eventlake.ingest.validation import count_invalid
from eventlake.lake.checkpoints import Checkpoint
from eventlake.lake.export import Exporter, ExportJob
from eventlake.lake.maintenance import maintain
from eventlake.lake.origins import ExportSource
from eventlake.lake.reconcile import Windows, reconcile
from eventlake.lake.tables import import_lake_table, to_lake
from eventlake.plans import build, history
from eventlake.plans.erasure import erase_users
from eventlake.plans.incremental import refresh_layers
from eventlake.quality.checks import parse_checks, run_checks
from eventlake.runtime import create_small_df
from eventlake.schema import (
    CHECKPOINT,
    MESSAGE_CORRECTION,
    PENDING_EVENT,
    REQUIRED_COLUMNS,
)
from eventlake.sources.registry import SCHEMAS, ContractField, register_all
from eventlake.sources.warehouse import (
    BRONZE,
    CHECKPOINTS,
    GOLD_REVENUE,
    LANDING,
    Warehouse,
)
from tests.comparison import to_multiset
from tests.faults import run_with_injected_failures
from tests.rows import (
    make_payload,
    column,
    event,
    create_df,
    collect_by_key,
    create_messages_df,
    timestamp_at,
)


def get_table_states(warehouse: Warehouse) -> dict:
    return {table.spec.name: table.state() for table in warehouse.stored_tables()}


def test_import_casts_columns_by_name_and_rejects_incomplete_rows(spark, warehouse):
    prices = {"half": 1.005, "negative": -2.675, "nan": float("nan"), "huge": 1e16}
    rows = [
        {**event(event_id, "Unknown ", at=0.9), "price": price, "campaign_id": "c"}
        for event_id, price in prices.items()
    ]
    import_rows(
        warehouse,
        create_df(
            spark, [*rows, event("", user_id=None, ingested_at=None)], PENDING_EVENT
        ),
    )
    assert collect_by_key(
        warehouse.read(LANDING),
        "event_id",
        "price",
        "event_time",
        "event_type",
        "status",
    ) == {
        "half": (Decimal("1.01"), timestamp_at(0), "Unknown ", None),
        "negative": (Decimal("-2.68"), timestamp_at(0), "Unknown ", None),
        "nan": (None, timestamp_at(0), "Unknown ", None),
        "huge": (None, timestamp_at(0), "Unknown ", None),
    }
    assert collect_by_key(
        warehouse.read(REJECTED_ROWS), "event_id", "null_columns"
    ) == {"": "user_id,ingested_at"}


def test_writes_reject_nulls_in_required_columns(spark, warehouse):
    warehouse.table(LANDING).append(create_df(spark, [event("a")]))
    for column_name in REQUIRED_COLUMNS:
        with pytest.raises(Exception, match=f"takes no null {column_name}"):
            warehouse.open(LANDING.name).append(
                create_df(spark, [event("b"), {**event("c"), column_name: None}])
            )
    with pytest.raises(Exception, match="takes no null source_table"):
        warehouse.table(CHECKPOINTS).replace(
            create_df(spark, [{"job_name": "job"}], CHECKPOINT)
        )
    assert column(warehouse.read(LANDING), "event_id") == ["a"]


def test_corrected_message_is_ingested_exactly_once_despite_replay_failures(
    spark, warehouse
):
    land_batch(
        warehouse,
        prepare_messages(
            create_messages_df(
                spark,
                [
                    make_payload(event_id='"sound"'),
                    None,
                    "{",
                    make_payload(user_id=None),
                ],
            )
        ),
    )
    first_payload = make_payload(event_id='"first"')
    second_payload = make_payload(event_id='"second"')
    attempts = [
        (1, "[]", 1),
        (1, first_payload, 2),
        (1, second_payload, 3),
        (2, "{", 4),
        (2, None, 5),
        (0, second_payload, 6),
        (9, second_payload, 7),
    ]
    corrections_df = create_small_df(
        spark, [(0, *attempt) for attempt in attempts], MESSAGE_CORRECTION
    )
    assert (
        run_with_injected_failures(
            warehouse, lambda reopened: replay_corrections(reopened, corrections_df)
        )
        == 3
    )
    states_before = get_table_states(warehouse)
    replay_corrections(warehouse, corrections_df)
    assert get_table_states(warehouse) == states_before
    assert column(warehouse.read(LANDING), "event_id") == ["first", "sound"]
    assert column(warehouse.read(REJECTS), "topic_offset") == [2, 3]
    assert collect_by_key(
        correction_outcomes(warehouse, corrections_df),
        "topic_offset",
        "outcome",
        "mend_id",
        "reason",
        "event_id",
    ) == {
        1: ("landed", 2, None, "first"),
        2: ("still_rejected", 5, "no_value", None),
        3: ("not_mended", None, "required_field", None),
    }


def test_erasure_restores_other_users_older_record_with_same_event_id(spark, warehouse):
    retained_events = [
        event("shared", "order_paid", at=-DAY, price="7", user_id="bob"),
        event("like", user_id="Ann"),
    ]
    landing_df = create_df(
        spark,
        [
            *retained_events,
            event("shared", "order_paid", price="9"),
            event("own", "order_cancelled", at=60),
        ],
    )
    warehouse.table(LANDING).append(landing_df)
    lake_table = import_lake_table(warehouse, to_lake(landing_df))
    layer_tables = refresh_layers(warehouse)
    assert (
        run_with_injected_failures(
            warehouse, lambda reopened: erase_users(reopened, ["ann"])
        )
        >= 4
    )
    assert collect_by_key(
        warehouse.read(GOLD_REVENUE), "metric_minute", "gross_revenue"
    ) == {timestamp_at(-DAY): 7}
    rebuilt_tables = build.build(
        Warehouse.scratch(spark), create_df(spark, retained_events)
    )
    assert [to_multiset(table.read()) for table in layer_tables] == [
        to_multiset(table.read()) for table in rebuilt_tables
    ]
    for table in (warehouse.table(LANDING), lake_table, *layer_tables[:2]):
        assert column(spark.read.parquet(table.home.path), "user_id") == ["Ann", "bob"]
    states_before = get_table_states(warehouse)
    erase_users(warehouse, ["ann", "nobody"])
    refresh_layers(warehouse)
    assert get_table_states(warehouse) == states_before


def test_history_ignores_duplicates_but_adds_version_for_reverted_content(spark):
    deliveries = [(0, "1"), (5, "1"), (9, "2"), (9, None)]
    deliveries += [(HOUR, "2"), (2 * HOUR, "2"), (2 * HOUR + 1, "1"), (DAY, None)]
    versions_df = history.build_event_versions(
        create_df(
            spark,
            [
                event("e", stamped=ingest_time, price=price)
                for ingest_time, price in deliveries
            ],
        )
    )
    assert collect_by_key(
        versions_df, "version_number", "price", "valid_from", "valid_to"
    ) == {
        1: (1, timestamp_at(0), timestamp_at(9)),
        2: (2, timestamp_at(9), timestamp_at(2 * HOUR + 1)),
        3: (1, timestamp_at(2 * HOUR + 1), timestamp_at(DAY)),
        4: (None, timestamp_at(DAY), None),
    }
    assert [
        column(history.as_of(versions_df, timestamp_at(seconds)), "price")
        for seconds in (-1, 8, 9)
    ] == [[], [1], [2]]


def test_check_error_does_not_block_other_checks(spark):
    check_configs = [
        ("events", "device", "accepted_values", {"values": ["web"]}),
        ("events", "nowhere", "not_null", {}),
        ("missing", "event_id", "unique", {}),
        (
            "events",
            "event_time",
            "freshness",
            {"warn_after_minutes": 1, "error_after_minutes": 2},
        ),
        ("events", "ingested_at", "freshness", {"warn_after_minutes": 1}),
    ]
    config_keys = ("table_name", "column_name", "check_name")
    checks = parse_checks(
        json.dumps(
            [dict(zip(config_keys, config), **config[-1]) for config in check_configs]
        )
    )
    tables = {
        "events": create_df(
            spark,
            [
                event("a", stamped=60, device=device)
                for device in ("web", "Web", "Web", None)
            ],
        )
    }
    assert collect_by_key(
        run_checks(spark, tables.__getitem__, timestamp_at(120), checks),
        "column_name",
        "observed",
        "status",
    ) == {
        "device": (1, "fail"),
        "nowhere": (None, "error"),
        "event_id": (None, "error"),
        "event_time": (120, "warn"),
        "ingested_at": (60, "pass"),
    }


@pytest.mark.parametrize(
    "rest",
    [
        '"accepted_values"',
        '"unique", "values": []',
        '"positive"',
        '"freshness", "warn_after_minutes": 500',
    ],
)
def test_rejects_invalid_check_config(rest):
    with pytest.raises(ValueError):
        parse_checks(
            f'[{{"table_name": "t", "column_name": "c", "check_name": {rest}}}]'
        )


def test_schema_registrations_are_processed_sequentially(spark, warehouse):
    int_field = ContractField("n", "int", False)
    double_field = ContractField("n", "double", False)
    enum_field = ContractField("kind", "enum", True, ("a", "b"))
    string_field = ContractField("note", "string", False)
    requests = [
        ("one", [int_field, enum_field]),
        ("one", [double_field]),
        ("one", [ContractField("kind", "enum", True, ("b", "a")), int_field]),
        ("one", [int_field]),
        ("one", [double_field, string_field]),
        ("One", [double_field]),
        ("two", [string_field]),
    ]
    results = register_all(warehouse.table(SCHEMAS), requests)
    assert [
        (outcome, contract and contract.schema_id, latest_version)
        for outcome, contract, latest_version, _ in results
    ] == [
        ("registered", 1, 1),
        ("registered", 2, 2),
        ("existing", 1, 2),
        ("refused", None, 2),
        ("refused", None, 2),
        ("registered", 2, 1),
        ("registered", 3, 1),
    ]
    assert warehouse.read(SCHEMAS).count() == 4
    messages_df = create_messages_df(
        spark, ['{"n": 1}', '{"n": 1.5}', '{"n": 1, "kind": "c", "note": ""}', None]
    )
    assert count_invalid(
        messages_df,
        [[int_field, enum_field], [double_field], [double_field, string_field], []],
    ) == [3, 1, 3, 1]


def test_maintenance_repairs_and_exports_windows_from_checkpoint(spark, warehouse):
    def create_events_df(*minutes: int):
        return create_df(spark, [event("e", at=60 * minute) for minute in minutes])

    job = ExportJob(window_minutes=15)
    source_df = create_events_df(-90, -20, -5, 2, 16, 31, 32, 46)
    lake_table = import_lake_table(
        warehouse, to_lake(create_events_df(-20, -5, -5, 40))
    )
    exporter = Exporter(warehouse, {BRONZE.name: ExportSource(source_df)})
    exporter.checkpoints.save(
        [
            Checkpoint(
                *job.key, None, timestamp_at(120), "SUCCESS", None, timestamp_at(0)
            )
        ]
    )
    assert sorted(maintain(exporter, job).drop("window_end").collect()) == [
        (timestamp_at(-28 * 60), "kept", 1, 0, 0, 1, timestamp_at(32 * 60)),
        (timestamp_at(-13 * 60), "repaired", 2, 0, 1, 1, timestamp_at(32 * 60)),
        (timestamp_at(2 * 60), "exported", 0, 2, 0, 2, timestamp_at(32 * 60)),
        (timestamp_at(17 * 60), "exported", 0, 1, 0, 1, timestamp_at(32 * 60)),
    ]
    assert to_multiset(lake_table.read()) == to_multiset(
        to_lake(create_events_df(-20, -5, 2, 16, 31, 40))
    )
    states_before = get_table_states(warehouse)
    assert (
        set(column(maintain(exporter, job), "action")) == {"kept"}
        and get_table_states(warehouse) == states_before
    )
    hourly_diff_df = reconcile(
        source_df, lake_table.read(), Windows(timedelta(hours=1))
    )
    assert collect_by_key(
        hourly_diff_df, "window_start", "missing_rows", "surplus_rows"
    ) == {timestamp_at(-HOUR): (0, 0), timestamp_at(0): (2, 1)}


def test_run_all_applies_window_length_to_every_job_and_targets_are_case_sensitive(
    spark, warehouse
):
    exporter = Exporter(
        warehouse,
        {BRONZE.name: ExportSource(create_df(spark, [event("a"), event("b", at=599)]))},
    )
    targets = ["lakehouse.t", "lakehouse.T"]
    checkpoints = [
        Checkpoint(
            "job",
            BRONZE.name,
            target,
            None,
            timestamp_at(0),
            "SUCCESS",
            None,
            timestamp_at(0),
        )
        for target in targets
    ]
    exporter.checkpoints.save(checkpoints)
    exporter.run_all(window_minutes=10)
    assert [
        column(warehouse.open(target).read(), "event_id") for target in targets
    ] == [["a", "b"]] * 2
