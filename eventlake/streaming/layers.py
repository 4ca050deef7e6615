"""Streaming updates from the landing table to silver, gold and the lake. Rows may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from eventlake.functions.time import date_of
from eventlake.lake.tables import to_lake
from eventlake.operators.prefilter import selective_join
from eventlake.plans.incremental import MINUTE_TOTALS, refresh_gold
from eventlake.plans.layers import GOLD_MODELS, filter_identifiable, to_bronze
from eventlake.plans.silver import MINUTE_CHANGES, merge_into_silver, silver_table
from eventlake.runtime import PARQUET_OPTIONS, materialise, staged
from eventlake.schema import COUNT, EVENT, LAKE_EVENT, extend_schema, select_fields
from eventlake.sources.spec import TableSpec
from eventlake.sources.warehouse import SILVER, Warehouse
from eventlake.streaming.batches import (
    Batch,
    create_checkpointed_writer,
    start_foreach_batch,
)

DELIVERY_COUNTS = TableSpec(
    "dwh.delivery_counts",
    "How often each batch of the silver stream delivered each event",
    extend_schema(
        select_fields(EVENT, "event_id"),
        ("deliveries", COUNT, "Deliveries in one batch, exact repeats included"),
    ),
)

_STREAMED_LAKE_PATH = "lakehouse/streamed_events"
_STREAMED_LAKE_SCHEMA = extend_schema(
    LAKE_EVENT, ("ingest_date", DateType(), "Date of ingested_at")
)


def start_silver_upsert(
    landed: DataFrame, warehouse: Warehouse, every_seconds: int | None = None
) -> StreamingQuery:
    """Upsert each batch into silver and append its per-event delivery counts to a separate table."""
    table_specs = [silver_table(warehouse).spec, DELIVERY_COUNTS]

    def process_batch(batch: Batch) -> None:
        merge_into_silver(warehouse, batch.rows, batch.marks)
        counts = (
            filter_identifiable(batch.rows)
            .groupBy("event_id")
            .agg(F.count("*").alias("deliveries"))
        )
        warehouse.table(DELIVERY_COUNTS).append(counts, batch.marks)

    return start_foreach_batch(
        "silver",
        to_bronze(landed),
        warehouse,
        table_specs,
        process_batch,
        every_seconds,
        keep=staged,
    )


def counted_silver(warehouse: Warehouse) -> DataFrame:
    """Return silver with each event's total ``deliveries`` from the stream, defaulting to one."""
    counts = (
        warehouse.read(DELIVERY_COUNTS)
        .groupBy("event_id")
        .agg(F.sum("deliveries").alias("deliveries"))
    )
    duplicate_counts = materialise(counts.filter("deliveries > 1"))
    return selective_join(
        warehouse.read(SILVER), duplicate_counts, "event_id", "left"
    ).fillna({"deliveries": 1})


def start_gold_refresh(
    landed: DataFrame, warehouse: Warehouse, every_seconds: int | None = None
) -> StreamingQuery:
    """Merge each batch into silver and refresh gold, retracting the contributions of superseded deliveries."""
    table_specs = [
        silver_table(warehouse).spec,
        MINUTE_CHANGES,
        MINUTE_TOTALS,
        *(model.spec for model in GOLD_MODELS),
    ]

    def process_batch(batch: Batch) -> None:
        merge_into_silver(warehouse, batch.rows, batch.marks)
        refresh_gold(warehouse)

    return start_foreach_batch(
        "gold",
        to_bronze(landed),
        warehouse,
        table_specs,
        process_batch,
        every_seconds,
        keep=staged,
    )


def start_lake_export(
    landed: DataFrame, warehouse: Warehouse, every_seconds: int | None = None
) -> StreamingQuery:
    """Append rows to the lake on arrival, so that rows with old timestamps cannot miss their export window.

    Spark's built-in file sink commits each batch exactly once, partitioned by ingest date.
    """
    lake_events = to_lake(to_bronze(landed)).withColumn(
        "ingest_date", date_of("ingested_at")
    )
    return create_checkpointed_writer(
        lake_events, warehouse, "lake", every_seconds
    ).start(
        (warehouse.root / _STREAMED_LAKE_PATH).path,
        format="parquet",
        partitionBy="ingest_date",
        **PARQUET_OPTIONS
    )


def read_streamed_lake(warehouse: Warehouse) -> DataFrame:
    """Read the rows committed by ``start_lake_export``."""
    return warehouse.spark.read.schema(_STREAMED_LAKE_SCHEMA).parquet(
        (warehouse.root / _STREAMED_LAKE_PATH).path
    )
