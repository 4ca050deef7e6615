"""Commands that build and query the warehouse."""

from eventlake.cli.context import OK, Context, add_command, utc_time
from eventlake.ingest.importing import import_rows
from eventlake.plans import build, erasure, history, incremental, silver
from eventlake.plans.bootstrap import bootstrap, describe_catalog
from eventlake.plans.layers import GOLD_MODELS
from eventlake.runtime import create_small_df
from eventlake.sources.folder import Folder
from eventlake.sources.warehouse import BRONZE
from eventlake.streaming.load import DEFAULT_LIMITS, run_load

_GOLD_BY_NAME = {model.spec.short_name: model for model in GOLD_MODELS}


def run_bootstrap(context: Context) -> None:
    """Create the databases, the landing table and the checkpoint table if they do not exist."""
    bootstrap(context.warehouse)
    context.present(describe_catalog(context.warehouse))


def run_import(context: Context) -> None:
    """Import Parquet rows into the landing table, quarantining any missing a required value. Idempotent per path."""
    path = Folder(context.spark, context.settings.events).path
    import_rows(
        context.warehouse,
        context.spark.read.parquet(path),
        {f"files {path}": "imported"},
    )


def run_build(context: Context) -> int:
    """Rebuild bronze, silver and gold from the landing table."""
    settings = context.settings
    warehouse = context.warehouse
    gold_models = [
        _GOLD_BY_NAME[name] for name in dict.fromkeys(settings.gold or _GOLD_BY_NAME)
    ]
    landing_df, marks = build.read_landing_snapshot(warehouse, settings.quarantine)
    if settings.gated:
        outcomes_df = create_small_df(
            context.spark,
            build.gated_build(warehouse, landing_df, gold_models, marks),
            build.OUTCOME_COLUMNS,
        )
        return context.verdict(outcomes_df, "outcome <> 'built'")
    context.present(
        build.compute_control_totals(
            build.build(warehouse, landing_df, gold_models, marks)
        )
    )
    return OK


def run_refresh(context: Context) -> None:
    """Incrementally refresh bronze, silver and gold from new landing rows."""
    incremental.refresh_layers(context.warehouse)


def run_main_path(context: Context) -> int:
    """Run the pipeline end to end: bootstrap, load a topic, rebuild and test. Fails if any test fails."""
    topic = context.topic
    warehouse = context.warehouse
    results_df = build.run_pipeline(
        warehouse, lambda: run_load(topic.stream(DEFAULT_LIMITS), warehouse)
    )
    return context.verdict(results_df, "status = 'fail'")


def run_backfill(context: Context) -> None:
    """Promote the optional payload fields to silver columns and backfill all historical rows."""
    silver.backfill_optional_fields(context.warehouse)


def run_history(context: Context) -> None:
    """Rebuild the event version history or, with --as-of, query it for a point-in-time snapshot of silver."""
    warehouse = context.warehouse
    as_of_time = context.settings.as_of
    if as_of_time:
        context.present(
            history.as_of(warehouse.read(history.EVENT_HISTORY), as_of_time)
        )
    else:
        history.rebuild_history(warehouse, warehouse.read(BRONZE))


def run_erase(context: Context) -> None:
    """Erase users from every stored table with a user_id column, and recompute silver and gold without them."""
    erasure.erase_users(context.warehouse, context.settings.users)


def run_sql(context: Context) -> None:
    """Run a Spark SQL query on the warehouse's tables."""
    context.warehouse.attach()
    context.present(context.spark.sql(context.settings.query))


def run_superseded(context: Context) -> None:
    """List the paths no longer referenced by any table. Run only while no job is writing."""
    for table in context.warehouse.stored_tables():
        for path in table.superseded():
            print(path)


def add_commands(subparsers) -> None:
    add_command(subparsers, "bootstrap", run_bootstrap, output=True)
    add_command(subparsers, "import", run_import).add_argument(
        "--events", required=True, help="Parquet path"
    )
    build_parser = add_command(subparsers, "build", run_build, output=True)
    build_parser.add_argument(
        "--gold",
        action="append",
        choices=_GOLD_BY_NAME,
        help="only this gold table; repeatable",
    )
    build_parser.add_argument(
        "--gated",
        action="store_true",
        help="test each layer and stop at one that fails",
    )
    build_parser.add_argument(
        "--quarantine",
        action="store_true",
        help="set aside rows that fail a bronze test",
    )
    add_command(subparsers, "refresh", run_refresh)
    add_command(subparsers, "run", run_main_path, topic=True, output=True)
    add_command(subparsers, "backfill", run_backfill)
    add_command(subparsers, "history", run_history, output=True).add_argument(
        "--as-of", type=utc_time
    )
    add_command(subparsers, "erase", run_erase).add_argument(
        "users", nargs="+", metavar="user_id"
    )
    add_command(subparsers, "sql", run_sql, output=True).add_argument("query")
    add_command(subparsers, "superseded", run_superseded)
