"""Readers for a dataset: a directory with one ``<table>.parquet`` file or subdirectory per input table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventlake import schema

# Default maximum input size per micro-batch. Jobs can override it.
TRIGGER_BYTES = 256 * 1024 * 1024


def _read_table(
    spark: SparkSession, data_dir: str, table: str, table_schema: StructType
) -> DataFrame:
    return spark.read.schema(table_schema).parquet(f"{data_dir}/{table}.parquet")


def _read_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    table_schema: StructType,
    trigger_bytes: int,
) -> DataFrame:
    # The streaming file source accepts a single file only as a glob pattern, so wrap the name in braces.
    reader = spark.readStream.schema(table_schema).option(
        "maxBytesPerTrigger", trigger_bytes
    )
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table, which has one row per event delivery."""
    return _read_table(spark, data_dir, "raw_events", schema.EVENT)


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic messages that have not been ingested yet."""
    return _read_table(spark, data_dir, "topic_messages", schema.MESSAGE)


def pending_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shop's source events that have not been published yet."""
    return _read_table(spark, data_dir, "pending_events", schema.PENDING_EVENT)


def lake_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake table written by previous exports."""
    return _read_table(spark, data_dir, "lake_events", schema.LAKE_EVENT)


def job_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export job checkpoints."""
    return _read_table(spark, data_dir, "job_checkpoints", schema.CHECKPOINT)


def schema_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the registered message schemas."""
    return _read_table(spark, data_dir, "schema_registry", schema.REGISTRY)


def mended_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read operator-submitted corrections for rejected messages."""
    return _read_table(spark, data_dir, "mended_messages", schema.MESSAGE_CORRECTION)


def schema_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read schema registration requests from producers."""
    return _read_table(spark, data_dir, "schema_requests", schema.SCHEMA_REQUEST)


def event_stream(
    spark: SparkSession, data_dir: str, trigger_bytes: int = TRIGGER_BYTES
) -> DataFrame:
    """Read ``raw_events`` as a stream. File order is not guaranteed."""
    return _read_stream(spark, data_dir, "raw_events", schema.EVENT, trigger_bytes)


def message_stream(
    spark: SparkSession, data_dir: str, trigger_bytes: int = TRIGGER_BYTES
) -> DataFrame:
    """Read ``topic_messages`` as a stream. File order is not guaranteed."""
    return _read_stream(
        spark, data_dir, "topic_messages", schema.MESSAGE, trigger_bytes
    )
