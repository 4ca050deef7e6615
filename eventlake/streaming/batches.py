"""Shared streaming utilities for exactly-once micro-batches and table-backed state.

Most jobs must accept arbitrarily late data, so a watermark could never expire their state.
They store it in date-partitioned warehouse tables instead, and each batch reads only the partitions it touches.
"""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventlake.functions.time import date_of
from eventlake.operators.prefilter import selective_join
from eventlake.runtime import cached, collect_control_rows
from eventlake.sources.spec import TableSpec
from eventlake.sources.table import Marks, Table
from eventlake.sources.warehouse import Warehouse

_HIGH_WATERMARK_KEY = "clock"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_shuffle_partitions_lock = threading.Lock()


@dataclass(frozen=True)
class Batch:
    """A micro-batch and its commit markers. Writes committed with ``marks`` are skipped on replay."""

    rows: DataFrame
    marks: Marks


def create_checkpointed_writer(
    stream: DataFrame, warehouse: Warehouse, job_name: str, every_seconds: int | None
) -> DataStreamWriter:
    """Create a stream writer that resumes from the job's checkpoint.

    ``every_seconds`` is the trigger interval. If it is None, the query processes the available data and stops.
    """
    writer = stream.writeStream.option(
        "checkpointLocation", warehouse.stream_folder(job_name)
    )
    if every_seconds is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{every_seconds} seconds")


def start_foreach_batch(
    job_name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    table_specs: Sequence[TableSpec],
    process_batch: Callable[[Batch], None],
    every_seconds: int | None,
    output_mode: str = "append",
    keep: Callable[[DataFrame], AbstractContextManager[DataFrame]] = cached,
) -> StreamingQuery:
    """Create any missing target tables and start a query that passes each micro-batch to ``process_batch``.

    ``keep`` materializes each batch, so the source is read once regardless of the number of target tables. Files
    superseded by a batch are not deleted until the next one starts, which gives in-flight readers time to finish.
    """
    target_tables = [warehouse.table(spec).create() for spec in table_specs]

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids restart when a checkpoint is reset, so include the query id to keep markers unique.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        for table in target_tables:
            table.discard_superseded()
        with keep(batch_df) as materialized_df:
            process_batch(
                Batch(materialized_df, {f"stream {job_name}": f"{query_id}/{batch_id}"})
            )

    writer = create_checkpointed_writer(stream, warehouse, job_name, every_seconds)
    return writer.outputMode(output_mode).foreachBatch(on_batch).start()


@contextmanager
def state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Set the number of state stores for streams first started in this block. Each store commits on every batch."""
    with _shuffle_partitions_lock:
        previous_count = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, count)
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, previous_count)


@contextmanager
def first_sightings(seen: Table, batch: Batch) -> Iterator[tuple[DataFrame, set[date]]]:
    """Yield the batch's events, deduplicated within and across batches, and the dates the batch touches.

    The new events are committed to ``seen`` only if the block exits without an error.
    """
    events = batch.rows.select(*seen.spec.schema.names)
    batch_dates = {
        row[0]
        for row in collect_control_rows(
            events.select(date_of(seen.spec.dated_by)).distinct()
        )
    }
    new_events = events.distinct()
    if existing_partitions := seen.parts(on_days=batch_dates.__contains__):
        seen_events = selective_join(
            seen.read(existing_partitions),
            events.select("event_id"),
            "event_id",
            "left_semi",
        )
        new_events = new_events.join(seen_events, events.columns, "left_anti")
    staging_dirs = seen.write(new_events)
    yield seen.read(staging_dirs), batch_dates
    seen.publish(staging_dirs, marks=batch.marks)


def read_high_watermark(table: Table) -> datetime:
    """Return the latest timestamp the job has seen in its stream, or ``datetime.min`` if none is stored."""
    return datetime.fromisoformat(
        table.mark(_HIGH_WATERMARK_KEY) or datetime.min.isoformat()
    )


def with_high_watermark(marks: Marks, high_watermark: datetime) -> Marks:
    """Add a high watermark to a batch's commit markers, for ``read_high_watermark`` to return once committed."""
    return {**marks, _HIGH_WATERMARK_KEY: high_watermark.isoformat()}
