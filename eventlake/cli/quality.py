"""Commands for data quality checks and profiling of the warehouse and its source topic."""

from pathlib import Path

from eventlake.cli.context import Context, add_command, checking_settings, utc_time
from eventlake.functions.time import utc_now
from eventlake.ingest.inspection import nulled_values
from eventlake.ingest.landing import prepare_messages
from eventlake.lake.tables import lake_spec
from eventlake.plans import build
from eventlake.plans.evolution import count_message_shapes
from eventlake.plans.layers import GOLD_MODELS
from eventlake.quality import checks, payloads, profile
from eventlake.quality.freshness import FreshnessThresholds, check_freshness
from eventlake.runtime import union_all
from eventlake.schema import OPTIONAL_FIELDS
from eventlake.sources.warehouse import BRONZE, LANDING, SILVER

_LAYERS = {"raw": LANDING, "bronze": BRONZE, "silver": SILVER}


def run_tests(context: Context) -> int:
    """Run the declared data tests on bronze and silver. Fails if any test fails."""
    return context.verdict(
        build.run_declared_tests(context.warehouse), "status = 'fail'"
    )


def run_freshness(context: Context) -> int:
    """Check the age of the latest landing row. By default, warns after 30 minutes and fails after 120."""
    settings = context.settings
    with checking_settings():
        thresholds = FreshnessThresholds(
            settings.warn_after_minutes, settings.error_after_minutes
        )
    freshness_df = check_freshness(
        context.warehouse.read(LANDING), [settings.at or utc_now()], thresholds
    )
    return context.verdict(freshness_df, "status = 'error'")


def run_checks(context: Context) -> int:
    """Run the data tests and freshness checks from a settings file, or the defaults. Fails if any check fails."""
    settings = context.settings
    warehouse = context.warehouse
    with checking_settings():
        check_specs = (
            checks.parse_checks(settings.file.read_text("utf-8"))
            if settings.file
            else checks.DEFAULT_CHECKS
        )
    now = settings.at or utc_now()
    results_df = checks.run_checks(
        context.spark, lambda name: warehouse.find(name).read(), now, check_specs
    )
    return context.verdict(results_df, "status IN ('fail', 'error')")


def run_rerun_check(context: Context) -> int:
    """Rebuild twice to check idempotency. Fails on any difference, or on duplicate keys downstream of bronze."""
    quarantine = bool(context.warehouse.table(BRONZE).mark(build.QUARANTINE.name))
    report_df = build.check_idempotency(
        context.warehouse, *build.read_landing_snapshot(context.warehouse, quarantine)
    )
    return context.verdict(
        report_df,
        f"differing_rows > 0 OR repeated_keys > 0 AND table_name <> '{BRONZE.short_name}'",
    )


def run_counts(context: Context) -> None:
    """Count rows and distinct event IDs per layer and ingestion date."""
    layer_dfs = {
        name: context.warehouse.table(spec).read()
        for name, spec in {**_LAYERS, "lake": lake_spec()}.items()
    }
    context.present(
        profile.count_rows_by_layer(layer_dfs).orderBy("ingest_date", "layer")
    )


def run_latest(context: Context) -> None:
    """Show the latest rows of each layer and the latest minutes of each gold table."""
    warehouse = context.warehouse
    limit = context.settings.rows
    events_df = union_all(
        profile.get_latest_rows(warehouse.read(spec), name, limit)
        for name, spec in _LAYERS.items()
    )
    context.present(events_df.orderBy("layer", "place"), "events")
    gold_dfs = {
        model.spec.short_name: warehouse.read(model.spec) for model in GOLD_MODELS
    }
    context.present(profile.get_latest_minutes(gold_dfs, limit), "minutes")


def run_payloads(context: Context) -> None:
    """Show the schema versions used by producers, or the field drift in their payloads."""
    landing_df = context.warehouse.read(LANDING)
    if context.settings.aspect == "versions":
        context.present(
            payloads.count_version_usage(
                landing_df, context.registry, context.settings.subject
            )
        )
    else:
        context.present(payloads.detect_field_drift(landing_df, context.contract))


def run_messages(context: Context) -> None:
    """Show numeric values that would be loaded as null, or load outcomes for messages with optional fields."""
    messages_df = context.topic.read()
    if context.settings.aspect == "nulled":
        context.present(nulled_values(messages_df))
    else:
        context.present(
            count_message_shapes(prepare_messages(messages_df, keep=OPTIONAL_FIELDS))
        )


def add_commands(subparsers) -> None:
    add_command(subparsers, "test", run_tests, output=True)
    freshness_parser = add_command(subparsers, "freshness", run_freshness, output=True)
    freshness_parser.add_argument(
        "--warn-after-minutes", type=int, default=FreshnessThresholds.warn_after_minutes
    )
    freshness_parser.add_argument(
        "--error-after-minutes",
        type=int,
        default=FreshnessThresholds.error_after_minutes,
    )
    check_parser = add_command(subparsers, "check", run_checks, output=True)
    check_parser.add_argument(
        "--settings", dest="file", type=Path, help="a JSON list of checks"
    )
    for parser in (freshness_parser, check_parser):
        parser.add_argument("--at", type=utc_time, help="default: now")
    add_command(subparsers, "rerun-check", run_rerun_check, output=True)
    add_command(subparsers, "counts", run_counts, output=True)
    add_command(subparsers, "latest", run_latest, output=True).add_argument(
        "--rows", type=int, default=10
    )
    payloads_parser = add_command(
        subparsers, "payloads", run_payloads, registry=True, output=True
    )
    payloads_parser.add_argument("aspect", choices=["versions", "members"])
    messages_parser = add_command(
        subparsers, "messages", run_messages, topic=True, output=True
    )
    messages_parser.add_argument("aspect", choices=["nulled", "shapes"])
