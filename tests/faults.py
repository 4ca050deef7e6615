"""Fault injection helpers for testing job recovery."""

from collections.abc import Callable
from itertools import count

from eventlake.sources.table import Table
from eventlake.sources.warehouse import Warehouse

_INJECTED_FAILURE_MESSAGE = "made-up stop"


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse with only its persisted state, as a new process would."""
    return Warehouse(warehouse.spark, warehouse.root.path, warehouse.catalog.prefix)


def run_with_injected_failures(
    warehouse: Warehouse, job: Callable[[Warehouse], object]
) -> int:
    """Fail a job after its first commit to each table, restarting until it completes. Return the failure count."""
    initial_versions = {
        table.spec.name: table.state().version for table in warehouse.stored_tables()
    }
    changed_tables = set()

    def register_or_fail(table: Table) -> None:
        name = table.spec.name
        if (
            table.state().version > initial_versions.get(name, 0)
            and name not in changed_tables
        ):
            changed_tables.add(name)
            raise OSError(_INJECTED_FAILURE_MESSAGE)
        warehouse.catalog.show(table)

    for failure_count in count():
        reopened = reopen_warehouse(warehouse)
        reopened.catalog.show = register_or_fail
        try:
            job(reopened)
            return failure_count
        except Exception as error:
            if _INJECTED_FAILURE_MESSAGE not in str(error):
                raise
