"""Schema and storage layout of lake tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.schema import LAKE_EVENT
from eventlake.sources.spec import TableSpec, in_ranges
from eventlake.sources.table import Table
from eventlake.sources.warehouse import Warehouse, storage_name

DEFAULT_TARGET = "lakehouse.raw_events"
LAKE_ORDER = ("ingested_at", "event_id")


def _in_lake_order(rows: DataFrame) -> DataFrame:
    return in_ranges(rows, LAKE_ORDER)


def lake_spec(name: str = DEFAULT_TARGET) -> TableSpec:
    """Return the spec of a lake table, partitioned by ingestion date and sorted by ingestion time and event id."""
    return TableSpec(
        storage_name(name),
        "Exported events, ordered by ingestion time",
        LAKE_EVENT,
        dated_by="ingested_at",
        distribute=_in_lake_order,
        sort_by=LAKE_ORDER,
    )


def to_lake(events: DataFrame) -> DataFrame:
    """Project events onto the lake schema, casting the price to the nearest double."""
    return events.select(*LAKE_EVENT.names).withColumn(
        "price", F.col("price").cast("double")
    )


def import_lake_table(
    warehouse: Warehouse, rows: DataFrame, spec: TableSpec | None = None
) -> Table:
    """Copy the rows of an existing lake into the warehouse, without a shuffle."""
    table = warehouse.table(spec or lake_spec())
    table.publish(table.write(rows, distributed=True))
    return table
