"""Streaming jobs that read a dataset's files in place. Each returns the job's final stored output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.time import at
from eventlake.ingest.landing import (
    LOAD_LOG,
    REJECTS,
    batch_metrics,
    partition_progress,
)
from eventlake.ingest.mending import correction_outcomes, replay_corrections
from eventlake.runtime import broadcast_if_small, materialise
from eventlake.schema import COUNT
from eventlake.sources import dataset
from eventlake.sources.warehouse import LANDING, Warehouse
from eventlake.streaming import alerts, monitoring
from eventlake.streaming.load import DEFAULT_LIMITS, run_load

# Default time at which the load is paused, in broker time.
PAUSED_AT = datetime(2025, 3, 10, 12)


def _read_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset.message_stream(spark, data_dir, DEFAULT_LIMITS.file_bytes)


def _load_into_warehouse(messages: DataFrame) -> Warehouse:
    warehouse = Warehouse.scratch(messages.sparkSession)
    run_load(messages, warehouse)
    return warehouse


def stream_load_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the messages into an empty landing table, restarting after the first batch, and return that table."""
    warehouse = Warehouse.scratch(spark)
    messages = _read_topic_stream(spark, data_dir)
    run_load(messages, warehouse, max_batches=1)
    run_load(messages, warehouse)
    return warehouse.read(LANDING)


def load_progress(
    spark: SparkSession, data_dir: str, paused_at: datetime = PAUSED_AT
) -> DataFrame:
    """Load each partition up to its last message before ``paused_at``, and report its offset, row count and lag."""
    messages = dataset.topic_messages(spark, data_dir)
    received = messages.filter(F.col("broker_time") < at(paused_at))
    cutoff_offsets = broadcast_if_small(
        materialise(
            received.groupBy("topic_partition").agg(F.max("topic_offset").alias("cut"))
        )
    )
    consumed = (
        _read_topic_stream(spark, data_dir)
        .join(cutoff_offsets, "topic_partition")
        .filter("topic_offset <= cut")
        .drop("cut")
    )
    return partition_progress(_load_into_warehouse(consumed).read(LOAD_LOG), messages)


def load_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the messages, and report the rows, bytes, duration and throughput of each committed batch."""
    return batch_metrics(
        _load_into_warehouse(_read_topic_stream(spark, data_dir)).read(LOAD_LOG)
    )


def rejects_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the messages, replay the corrections twice, and report the outcome of every rejected message."""
    warehouse = _load_into_warehouse(_read_topic_stream(spark, data_dir))
    corrections = dataset.mended_messages(spark, data_dir)
    for _ in range(2):
        replay_corrections(warehouse, corrections)
    tables = {"landing_rows": LANDING, "quarantine_rows": REJECTS}
    row_counts = {
        name: F.lit(warehouse.read(spec).count()).cast(COUNT)
        for name, spec in tables.items()
    }
    return correction_outcomes(warehouse, corrections).withColumns(row_counts)


def stream_cancellation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sliding windows of new and cancelled orders, with their alerts."""
    warehouse = Warehouse.scratch(spark)
    alerts.start_cancellation_alerts(
        dataset.event_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.read(alerts.CANCELLATION_WINDOWS)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejections, key mismatches, unknown types and delays per ten-minute window of messages."""
    warehouse = Warehouse.scratch(spark)
    monitoring.start_quality_monitor(
        dataset.message_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.read(monitoring.MESSAGE_HEALTH)
