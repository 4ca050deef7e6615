"""Export sources. Each source type reads a single window without a full table scan."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.time import at, truncate_to_minute, within
from eventlake.operators.prefilter import selective_join
from eventlake.plans.layers import filter_identifiable, latest_deliveries
from eventlake.runtime import materialise
from eventlake.sources.spec import parse_partition_date
from eventlake.sources.table import Table


class ExportSource:
    """A source backed by a DataFrame of events. Window bounds are pushed down to the Parquet scan."""

    def __init__(self, rows: DataFrame):
        self.rows = rows

    def between(self, start: datetime, end: datetime) -> DataFrame:
        return self.rows.filter(within("ingested_at", start, end))

    def extent(self) -> tuple[datetime | None, datetime | None]:
        """Return the earliest and latest ingestion times, truncated to the minute; both None if the source is empty."""
        bounds = self.rows.agg(F.min("ingested_at"), F.max("ingested_at")).first()
        return tuple(
            timestamp and truncate_to_minute(timestamp) for timestamp in bounds
        )


class DatedSource(ExportSource):
    """A source backed by a table partitioned by ingestion date, read with partition pruning."""

    def __init__(self, table: Table):
        self.table = table
        partition_dates = {parse_partition_date(folder) for folder in table.parts()} - {
            None
        }
        boundary_dates = (
            {min(partition_dates), max(partition_dates)} if partition_dates else set()
        )
        super().__init__(table.read(table.parts(on_days=boundary_dates.__contains__)))

    def between(self, start: datetime, end: datetime) -> DataFrame:
        folders = self.table.parts(
            on_days=lambda day: day is not None and start.date() <= day <= end.date()
        )
        return self.table.read(folders).filter(within("ingested_at", start, end))


class DeduplicatedSource(ExportSource):
    """A source that deduplicates bronze rows into silver rows one window at a time rather than all at once."""

    def between(self, start: datetime, end: datetime) -> DataFrame:
        deliveries = super().between(start, end)
        later_ids = (
            filter_identifiable(self.rows)
            .filter(F.col("ingested_at") >= at(end))
            .select("event_id")
        )
        superseded_ids = selective_join(
            later_ids, deliveries.select("event_id"), "event_id", "left_semi"
        ).distinct()
        return materialise(
            latest_deliveries(deliveries).join(superseded_ids, "event_id", "left_anti")
        )


def stored_source(table: Table) -> ExportSource:
    """Return the most efficient export source for the table's partitioning."""
    return (
        DatedSource(table)
        if table.spec.dated_by == "ingested_at"
        else ExportSource(table.read())
    )
