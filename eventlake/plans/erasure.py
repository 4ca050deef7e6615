"""Erase user data from the stored tables and restate silver and gold accordingly."""

from collections.abc import Collection

from pyspark.sql import functions as F

from eventlake.operators.prefilter import KeyFilter
from eventlake.plans.incremental import refresh_gold
from eventlake.plans.silver import restate_silver, silver_table
from eventlake.runtime import run_concurrently, staged
from eventlake.sources.table import Table
from eventlake.sources.warehouse import BRONZE, SILVER, Warehouse


def erase_users(warehouse: Warehouse, user_ids: Collection[str]) -> None:
    """Delete rows whose ``user_id`` exactly matches one of ``user_ids`` from every table with that column.

    Only files with matching rows are rewritten. An event deleted from silver is replaced by its highest-ranked
    remaining duplicate in bronze, if any, and the delta is applied to gold. Each step derives its work from the
    current table state, so a rerun completes an interrupted erasure and is otherwise a no-op.

    Payloads are not searched. Replaced files are removed from the tables but remain in the warehouse's
    ``_superseded`` folder until a retention job deletes them.
    """
    should_erase = F.coalesce(F.col("user_id").isin(list(user_ids)), F.lit(False))

    def erase_from_table(table: Table) -> None:
        if files := table.files_of(lambda df: df.filter(should_erase)):
            table.publish(
                table.write(table.read(files).filter(~should_erase), distributed=True),
                files,
            )

    user_tables = [
        table
        for table in warehouse.stored_tables()
        if "user_id" in table.spec.schema.names
    ]
    run_concurrently(
        warehouse.spark,
        erase_from_table,
        [table for table in user_tables if table.spec.name != SILVER.name],
    )
    silver = silver_table(warehouse)
    if not silver.exists():
        return
    with staged(
        silver.read().filter(should_erase).select("event_id")
    ) as affected_event_ids:
        if not affected_event_ids.isEmpty():
            event_filter = KeyFilter(affected_event_ids, "event_id")
            restate_silver(
                warehouse,
                event_filter,
                event_filter.matching(warehouse.table(BRONZE).read()),
            )
    refresh_gold(warehouse)
