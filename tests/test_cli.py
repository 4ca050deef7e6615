"""End-to-end CLI tests, from event ingestion to lake export."""

import subprocess
import sys
from collections.abc import Callable
from pathlib import Path

import pytest

from eventlake.cli import main
from eventlake.cli.context import FAILED, INVALID, OK
from eventlake.cli.reports import REPORTS
from eventlake.lake.tables import lake_spec
from eventlake.plain_sql import load_statement
from eventlake.plans.incremental import QUARANTINE
from eventlake.runtime import run_concurrently
from eventlake.schema import PENDING_EVENT
from eventlake.sources.warehouse import (
    GOLD_FUNNEL,
    GOLD_REVENUE,
    LANDING,
    SILVER,
    Warehouse,
)
from eventlake.streaming.monitoring import MESSAGE_HEALTH
from eventlake.streaming.visits import VISITS
from tests.comparison import assert_matches_sql
from tests.rows import column, event, create_df, collect_by_key, timestamp_at


def make_cli_runner(warehouse: Warehouse) -> Callable[[str], int]:
    return lambda cmd: main(
        [
            "--warehouse",
            warehouse.root.path,
            "--prefix",
            warehouse.catalog.prefix,
            *cmd.split(),
        ]
    )


@pytest.fixture(scope="module")
def built(spark, sample_dir) -> Warehouse:
    """Return a warehouse built from the sample raw events."""
    warehouse = Warehouse.scratch(spark)
    import_cmd = f"import --events {sample_dir}/raw_events.parquet"
    assert (
        list(
            map(
                make_cli_runner(warehouse),
                ["bootstrap", import_cmd, import_cmd, "build"],
            )
        )
        == [OK] * 4
    )
    return warehouse


@pytest.fixture
def topic(spark, warehouse, tmp_path) -> str:
    """Publish a page view and a payment with a later price update, and return the --topic option."""
    payments = [
        {**event("paid", "order_paid", 5, ingested_at), "price": price}
        for ingested_at, price in ((5, 10.0), (400, 12.5))
    ]
    create_df(spark, [event("view"), *payments], PENDING_EVENT).write.parquet(
        f"{tmp_path}/pending"
    )
    run = make_cli_runner(warehouse)
    topic_option = f"--topic {tmp_path}/topic"
    publish_cmd = f"publish --events {tmp_path}/pending {topic_option}"
    assert [run(publish_cmd), run("register"), run(publish_cmd)] == [FAILED, OK, OK]
    return topic_option


def test_run_command_is_idempotent(warehouse, topic):
    run = make_cli_runner(warehouse)
    assert run(f"run {topic}") == run(f"run {topic}") == OK
    assert warehouse.read(LANDING).count() == 3
    assert collect_by_key(
        warehouse.read(GOLD_REVENUE), "metric_minute", "gross_revenue"
    ) == {timestamp_at(0): 12.5}


def test_topic_can_be_inspected_loaded_and_streamed(warehouse, topic, capsys):
    run = make_cli_runner(warehouse)
    commands = [
        "peek",
        "validate",
        "messages nulled",
        "messages shapes",
        "load",
        "progress",
    ]
    commands += ["stream visits", "stream health"]
    assert {cmd: run(f"{cmd} {topic}") for cmd in commands} == dict.fromkeys(
        commands, OK
    )
    assert "lag_messages" in capsys.readouterr().out
    assert column(warehouse.read(VISITS), "event_count") == [2]
    assert sum(column(warehouse.read(MESSAGE_HEALTH), "messages")) == 3
    assert run("refresh") == run("backfill") == OK
    assert collect_by_key(warehouse.read(SILVER), "event_id", "campaign_id") == {
        "view": None,
        "paid": None,
    }


def test_lake_can_be_exported_reconciled_and_repaired(spark, warehouse):
    run = make_cli_runner(warehouse)
    lake = warehouse.table(lake_spec())
    warehouse.table(LANDING).append(
        create_df(spark, [event("a"), event("b", at=300), event("c", at=600)])
    )
    assert run("build") == run("export --enabled --catch-up") == OK
    assert column(lake.read(), "event_id") == ["a", "b"]
    assert (
        run("export --enabled")
        == run("export --enabled --all-jobs")
        == run("checkpoints")
        == OK
    )
    lake.append(lake.read().filter("event_id = 'b'"))
    assert [run(cmd) for cmd in ("reconcile", "compact", "repair", "reconcile")] == [
        FAILED,
        OK,
        OK,
        OK,
    ]
    assert column(lake.read(), "event_id") == ["a", "b", "c"]


def test_disabled_export_succeeds_without_writing(tmp_path):
    command = [
        sys.executable,
        "-m",
        "eventlake",
        "--warehouse",
        str(tmp_path),
        "export",
    ]
    assert (
        subprocess.run(command, cwd=Path(__file__).parent.parent, timeout=60).returncode
        == OK
    )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "line, code",
    [
        ("export --enabled --window-minutes 0", INVALID),
        ("export --enabled --target events", INVALID),
        ("load --topic kafka://", INVALID),
        ("load --topic anywhere --batch-rows 0", INVALID),
        ("export --enabled", FAILED),
        ("build", FAILED),
        ("test", FAILED),
    ],
)
def test_invalid_settings_and_missing_tables_fail_without_writing(
    warehouse, line, code
):
    assert make_cli_runner(warehouse)(line) == code
    assert warehouse.root.names() == []


def test_freshness_fails_only_after_two_hours(spark, warehouse, capsys):
    warehouse.table(LANDING).append(create_df(spark, [event("a")]))
    expected_by_age = {
        1800: (OK, "pass"),
        1801: (OK, "warn"),
        7200: (OK, "warn"),
        7201: (FAILED, "error"),
    }
    for age, (code, status) in expected_by_age.items():
        assert (
            make_cli_runner(warehouse)(
                f"freshness --at {timestamp_at(age + 3600).isoformat()}+01:00"
            )
            == code
        )
        assert status in capsys.readouterr().out


def test_invalid_rows_fail_data_tests_and_gated_build_unless_quarantined(
    spark, warehouse
):
    warehouse.table(LANDING).append(
        create_df(spark, [event("a"), event("b", "refund")])
    )
    expected_codes = {
        "build --gated": FAILED,
        "build": OK,
        "test": FAILED,
        "build --gated --quarantine": OK,
    }
    assert {
        cmd: make_cli_runner(warehouse)(cmd) for cmd in expected_codes
    } == expected_codes


def test_refresh_resumes_from_build_and_keeps_quarantining(spark, warehouse):
    run = make_cli_runner(warehouse)
    landing = warehouse.table(LANDING)
    landing.append(create_df(spark, [event("a"), event("b", "refund")]))
    assert run("build --quarantine --gated") == OK
    states_after_build = [table.state() for table in warehouse.stored_tables()]
    assert (
        run("refresh") == OK
        and [table.state() for table in warehouse.stored_tables()] == states_after_build
    )
    landing.append(create_df(spark, [event("c"), event("d", "refund")]))
    assert run("refresh") == run("test") == OK
    assert column(warehouse.read(SILVER), "event_id") == ["a", "c"]
    assert column(warehouse.read(QUARANTINE), "event_id") == ["b", "d"]


def test_silver_stream_feeds_reports(spark, warehouse, topic, tmp_path):
    run = make_cli_runner(warehouse)
    assert (
        run(f"stream silver {topic}")
        == run(f"report dashboard --output {tmp_path}/dashboard")
        == OK
    )
    assert (
        sum(column(spark.read.parquet(f"{tmp_path}/dashboard"), "gross_revenue"))
        == 12.5
    )
    assert (
        run(f"load {topic}")
        == run(f"progress {topic} --output {tmp_path}/progress")
        == OK
    )
    assert column(
        spark.read.parquet(f"{tmp_path}/progress/batches"), "loaded_rows"
    ) == [3]


def test_checks_history_maintenance_and_erasure_run_on_stored_tables(
    spark, warehouse, tmp_path
):
    warehouse.table(LANDING).append(
        create_df(spark, [event("a"), event("a", at=900, user_id="bob")])
    )
    settings = '[{"table_name": "bronze_events", "column_name": "event_id", "check_name": "unique"}]'
    (tmp_path / "checks").write_text(settings)
    at_option = f"--at {timestamp_at(1000).isoformat()}"
    expected_codes = {
        "build": OK,
        f"check {at_option}": OK,
        f"check {at_option} --settings {tmp_path}/checks": FAILED,
        f"freshness {at_option} --warn-after-minutes 1 --error-after-minutes 1": FAILED,
        "history": OK,
        f"history --as-of {timestamp_at(5).isoformat()} --output {tmp_path}/then": OK,
        "maintain --window-minutes 15": OK,
        "reconcile --window-minutes 15": OK,
        f"checkpoints --window-minutes 15 --output {tmp_path}/backlog": OK,
        "erase bob": OK,
    }
    assert {
        cmd: make_cli_runner(warehouse)(cmd) for cmd in expected_codes
    } == expected_codes
    assert column(spark.read.parquet(f"{tmp_path}/backlog"), "last_success_end") == [
        timestamp_at(900)
    ]
    assert column(spark.read.parquet(f"{tmp_path}/then"), "user_id") == ["ann"]
    assert column(warehouse.read(SILVER), "user_id") == ["ann"]


def test_import_is_idempotent_and_tables_are_queryable_by_name(
    spark, built, sample_dir, tmp_path
):
    query = (
        f"SELECT {', '.join(GOLD_FUNNEL.schema.names)} FROM fresh_{GOLD_FUNNEL.name}"
    )
    assert (
        main(
            [
                "--warehouse",
                built.root.path,
                "--prefix",
                "fresh_",
                "sql",
                query,
                "--output",
                f"{tmp_path}/o",
            ]
        )
        == OK
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/o"),
        sample_dir,
        load_statement("gold_conversion_funnel"),
    )
    assert_matches_sql(built.read(LANDING), sample_dir, "SELECT * FROM raw_events")


def test_all_reports_run_on_stored_layers(spark, built, sample_dir, tmp_path):
    exit_codes = run_concurrently(
        spark,
        make_cli_runner(built),
        [f"report {name} --output {tmp_path}/{name}" for name in REPORTS],
    )
    assert dict(zip(REPORTS, exit_codes)) == dict.fromkeys(REPORTS, OK)
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/sessions"),
        sample_dir,
        load_statement("session_summary"),
    )


def test_audits_and_models_run_on_stored_layers(built, sample_dir, tmp_path, capsys):
    registry_option = f"--registry {sample_dir}/schema_registry.parquet"
    model_option = f"--model {tmp_path}/model"
    expected_output = {
        "counts": "distinct_event_ids",
        "latest": "gold_conversion_funnel",
        f"payloads versions {registry_option}": "current",
        f"payloads members {registry_option}": "shipping_city",
        "reach --update": "approx_week_users",
        "forecast --start 2025-03-07": "forecast_revenue",
        f"predict order-cancellation {model_option} --train-before 2025-03-07": "data_split",
        f"predict order-cancellation {model_option}": "score",
        "rerun-check": "differing_rows",
        "superseded": "dwh/silver_events",
    }
    for cmd, text in expected_output.items():
        assert make_cli_runner(built)(cmd) == OK, cmd
        assert text in capsys.readouterr().out, cmd
