"""Incremental refresh of silver and gold, producing the same result as a full rebuild."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.measures import EVENT_TYPE_BY_COUNT_COLUMN, money_sum, sums
from eventlake.functions.time import date_of
from eventlake.plans.layers import (
    ADDITIVE_METRICS,
    GOLD_MODELS,
    GoldModel,
    aggregate_minute_metrics,
    to_bronze,
)
from eventlake.plans.silver import (
    LINEAGE_MARK,
    MINUTE_CHANGES,
    get_lineage,
    merge_into_silver,
    rebuild_silver,
    silver_table,
)
from eventlake.quality.data_tests import get_declared_tests, fails_any_test
from eventlake.runtime import run_concurrently, collect_control_rows, union_all
from eventlake.schema import EVENT, MINUTE_METRICS
from eventlake.sources.spec import TableSpec
from eventlake.sources.table import Marks, Table
from eventlake.sources.warehouse import BRONZE, LANDING, Warehouse

QUARANTINE = TableSpec(
    "dwh.quarantined_events", "Normalised rows kept out of bronze by its tests", EVENT
)
MINUTE_TOTALS = TableSpec(
    "meta.minute_totals",
    "The additive figures behind the gold tables",
    MINUTE_METRICS,
    dated_by="metric_minute",
    listed=False,
)

_LAST_UPDATE_MARK = "last update"


def landing_marks(warehouse: Warehouse, quarantine: bool) -> Marks:
    """Return the checkpoint marks for an up-to-date layer: the landing append count and the quarantine setting."""
    return {
        LANDING.name: warehouse.open(LANDING.name).state().appends,
        QUARANTINE.name: quarantine,
    }


def refresh_layers(warehouse: Warehouse) -> list[Table]:
    """Propagate rows landed since the last build or refresh to bronze, silver and gold, and return those tables.

    Rows that fail a bronze test are quarantined if the last build used quarantine. A table is rebuilt once if it
    has no landing checkpoint, or if compaction has combined processed appends with unprocessed ones.
    """
    landing = warehouse.table(LANDING)
    bronze = warehouse.table(BRONZE)
    silver = silver_table(warehouse)
    quarantine = bool(bronze.mark(QUARANTINE.name))
    marks = landing_marks(warehouse, quarantine)
    compacted_through = landing.state().mixed
    is_invalid = fails_any_test(
        get_declared_tests(BRONZE.short_name) if quarantine else []
    )

    def read_new_rows(table: Table) -> DataFrame | None:
        checkpoint = table.mark(LANDING.name)
        can_resume = (
            checkpoint is not None
            and checkpoint >= compacted_through
            and table.mark(QUARANTINE.name) == quarantine
        )
        return (
            to_bronze(landing.read_appends(checkpoint, marks[LANDING.name]))
            if can_resume
            else None
        )

    quarantine_targets = (
        [(warehouse.table(QUARANTINE), is_invalid)] if quarantine else []
    )
    for table, predicate in [*quarantine_targets, (bronze, ~is_invalid)]:
        if (new_rows := read_new_rows(table)) is None:
            table.replace(
                to_bronze(landing.read_appends(None, marks[LANDING.name])).filter(
                    predicate
                ),
                marks,
            )
        else:
            table.append(new_rows.filter(predicate), marks)
    if (new_rows := read_new_rows(silver)) is None:
        rebuild_silver(warehouse, bronze.read(), marks)
    else:
        merge_into_silver(warehouse, new_rows.filter(~is_invalid), marks)
    return [bronze, silver, *refresh_gold(warehouse)]


def refresh_gold(
    warehouse: Warehouse, models: Sequence[GoldModel] = GOLD_MODELS
) -> list[Table]:
    """Sync the gold tables with the silver table, rewriting only the days whose metrics changed.

    Each table records the silver lineage it reflects, so an interrupted refresh is completed by the next
    run, and a refresh with no new data is a no-op.
    """
    totals = warehouse.table(MINUTE_TOTALS)
    _update_totals(totals, silver_table(warehouse), warehouse.table(MINUTE_CHANGES))
    marks = {LINEAGE_MARK: totals.mark(LINEAGE_MARK)}
    last_update = totals.mark(_LAST_UPDATE_MARK)

    def refresh_model(model: GoldModel) -> Table:
        table = warehouse.table(model.spec)
        if last_update and table.mark(LINEAGE_MARK) == last_update["from"]:
            metrics = totals.read(_list_parts_for_days(totals, last_update["days"]))
            table.exchange(
                _list_parts_for_days(table, last_update["days"]),
                model.from_figures(metrics),
                marks,
            )
        elif not table.has(marks):
            table.replace(model.from_figures(totals.read()), marks)
        return table

    return run_concurrently(warehouse.spark, refresh_model, models)


def _list_parts_for_days(table: Table, days: list[str]) -> list[str]:
    return table.parts(on_days=lambda day: day.isoformat() in days)


def _update_totals(totals: Table, silver: Table, changes: Table) -> None:
    """Apply pending merge deltas to the totals without scanning silver, or recompute the totals after a rebuild."""
    applied_lineage, (build_id, merge_count) = totals.mark(LINEAGE_MARK), get_lineage(
        silver
    )
    marks = {LINEAGE_MARK: [build_id, merge_count]}
    if applied_lineage is None or applied_lineage[0] != build_id:
        totals.replace(aggregate_minute_metrics(silver.read()), marks)
    elif applied_lineage[1] < merge_count:
        pending_deltas = changes.read().filter(
            (F.col("build") == build_id)
            & F.col("merge").between(applied_lineage[1] + 1, merge_count)
        )
        days = [
            row[0].isoformat()
            for row in collect_control_rows(
                pending_deltas.select(date_of("metric_minute")).distinct()
            )
        ]
        affected_parts = _list_parts_for_days(totals, days)
        metrics = (
            union_all([totals.read(affected_parts), pending_deltas])
            .groupBy("metric_minute")
            .agg(*sums(*ADDITIVE_METRICS))
        )
        update_marks = {_LAST_UPDATE_MARK: {"from": applied_lineage, "days": days}}
        totals.exchange(
            affected_parts,
            metrics.filter(F.col("event_count") > 0),
            {**marks, **update_marks},
        )
    if changes.parts():
        changes.replace(None)


def diff_gold_metrics(old_gold: DataFrame, new_gold: DataFrame) -> DataFrame:
    """Return one row per minute and metric that differs between two ``gold_side_by_side`` snapshots."""
    metrics = [*EVENT_TYPE_BY_COUNT_COLUMN, "gross_revenue"]
    snapshots = [
        old_gold.unpivot("metric_minute", metrics, "metric", "old_value"),
        new_gold.unpivot("metric_minute", metrics, "metric", "new_value"),
    ]
    return (
        union_all(snapshots)
        .groupBy("metric_minute", "metric")
        .agg(
            money_sum("old_value").alias("old_value"),
            money_sum("new_value").alias("new_value"),
        )
        .filter(F.col("old_value") != F.col("new_value"))
    )
