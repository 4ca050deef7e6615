"""Commands for lake export and table maintenance."""

import logging
from datetime import timedelta

from eventlake.cli.context import FAILED, OK, Context, add_command, checking_settings
from eventlake.lake import compaction, maintenance, reconcile
from eventlake.lake.checkpoints import KEY_COLUMNS, backlog
from eventlake.lake.export import WINDOW_MINUTES, Exporter, ExportJob, export_once
from eventlake.lake.origins import stored_source
from eventlake.lake.tables import DEFAULT_TARGET
from eventlake.runtime import materialise
from eventlake.sources.table import Table
from eventlake.sources.warehouse import BRONZE, CHECKPOINTS, SILVER, Warehouse

log = logging.getLogger(__name__)

_MEGABYTE = 1024 * 1024


def _existing_layer_tables(warehouse: Warehouse) -> list[Table]:
    return [table for table in map(warehouse.table, (BRONZE, SILVER)) if table.exists()]


def _exporter(warehouse: Warehouse, job: ExportJob) -> Exporter:
    tables = [*_existing_layer_tables(warehouse), warehouse.open(job.source_table)]
    return Exporter(
        warehouse, {table.spec.name: stored_source(table) for table in tables}
    )


def _window(context: Context) -> timedelta:
    with checking_settings():
        return ExportJob(window_minutes=context.settings.window_minutes).window


def run_export(context: Context) -> int:
    """Export the next window of a table to the lake. Does nothing unless --enabled is given."""
    settings = context.settings
    if not settings.enabled:
        log.info("The lake export is not enabled")
        return OK
    with checking_settings():
        job = ExportJob(
            settings.job,
            settings.source,
            settings.target,
            settings.window_minutes,
            settings.recreate_on_mismatch,
        )
    exporter = _exporter(context.warehouse, job)
    if settings.catch_up:
        exporter.catch_up(job)
    elif settings.all_jobs:
        exporter.run_all([job], job.window_minutes)
    elif export_once(exporter, job):
        return FAILED
    log.info("%s holds %d rows", job.target_table, exporter.lake(job).read().count())
    return OK


def run_checkpoints(context: Context) -> None:
    """Show each export job's checkpoint and its lag behind the source."""
    source_dfs = {
        spec.name: context.warehouse.table(spec).read() for spec in (BRONZE, SILVER)
    }
    backlog_df = backlog(
        context.warehouse.read(CHECKPOINTS), source_dfs, _window(context)
    )
    context.present(backlog_df.orderBy(*KEY_COLUMNS))


def run_reconcile(context: Context) -> int:
    """List the windows in which a lake table differs from its source. Fails if there are any."""
    source, target = map(
        context.warehouse.open, (context.settings.source, context.settings.target)
    )
    windows = reconcile.Windows(_window(context))
    out_of_sync_df = materialise(
        reconcile.reconcile(source.read(), target.read(), windows).filter("NOT in_sync")
    )
    context.present(out_of_sync_df.orderBy("window_start"))
    return OK if out_of_sync_df.isEmpty() else FAILED


def run_repair(context: Context) -> None:
    """Re-export the windows in which a lake table differs from its source."""
    source, target = map(
        context.warehouse.open, (context.settings.source, context.settings.target)
    )
    comparison_df = reconcile.repair(
        source.read(), target, reconcile.Windows(_window(context))
    )
    log.info("Repaired %d windows", comparison_df.filter("NOT in_sync").count())


def run_maintain(context: Context) -> None:
    """Export a job's backlog, then reconcile and repair its lake table, all with the same window size."""
    settings = context.settings
    with checking_settings():
        job = ExportJob(
            settings.job, settings.source, settings.target, settings.window_minutes
        )
    context.present(
        maintenance.maintain(_exporter(context.warehouse, job), job).orderBy(
            "window_start"
        )
    )


def run_compact(context: Context) -> None:
    """Compact a table's small files into a few sorted files per day."""
    compaction.compact(
        context.warehouse.open(context.settings.table),
        context.settings.file_mb * _MEGABYTE,
    )


def add_commands(subparsers) -> None:
    export_parser = add_command(subparsers, "export", run_export)
    export_parser.add_argument("--enabled", action="store_true")
    export_parser.add_argument(
        "--recreate-on-mismatch",
        action="store_true",
        help="start a target with another schema afresh, empty",
    )
    scope_group = export_parser.add_mutually_exclusive_group()
    scope_group.add_argument(
        "--catch-up",
        action="store_true",
        help="export every complete window that is due",
    )
    scope_group.add_argument(
        "--all-jobs",
        action="store_true",
        help="also export a window for every registered job",
    )
    checkpoints_parser = add_command(
        subparsers, "checkpoints", run_checkpoints, output=True
    )
    reconcile_parser = add_command(subparsers, "reconcile", run_reconcile, output=True)
    repair_parser = add_command(subparsers, "repair", run_repair)
    maintain_parser = add_command(subparsers, "maintain", run_maintain, output=True)
    for parser in (export_parser, maintain_parser):
        parser.add_argument("--job", default=ExportJob.job_name)
    for parser in (
        export_parser,
        checkpoints_parser,
        reconcile_parser,
        repair_parser,
        maintain_parser,
    ):
        parser.add_argument("--window-minutes", type=int, default=WINDOW_MINUTES)
    for parser in (export_parser, reconcile_parser, repair_parser, maintain_parser):
        parser.add_argument("--source", default=BRONZE.name)
        parser.add_argument("--target", default=DEFAULT_TARGET)
    compact_parser = add_command(subparsers, "compact", run_compact)
    compact_parser.add_argument("--table", default=DEFAULT_TARGET)
    compact_parser.add_argument(
        "--file-mb", type=int, default=compaction.TARGET_FILE_BYTES // _MEGABYTE
    )
