"""Message topics backed by Kafka or a directory of Parquet files."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.runtime import PARQUET_OPTIONS
from eventlake.schema import MESSAGE

# Small enough that a batch of the default size is spread over several tasks.
MESSAGES_PER_FILE = 25_000

# Rough estimates for compressed messages, used only to size a trigger. The load measures actual batch sizes.
_COMPRESSION_RATIO = 12
_STORED_MESSAGE_BYTES = 64


@dataclass(frozen=True)
class BatchLimits:
    """Per-batch limits for the continuous load: by default 10 seconds, 200,001 rows and 100 MB of messages."""

    seconds: int = 10
    rows: int = 200_001
    bytes: int = 100 * 1024 * 1024

    def __post_init__(self) -> None:
        if min(self.seconds, self.rows, self.bytes) < 1:
            raise ValueError(f"batch limits must be positive: {self}")

    @property
    def file_bytes(self) -> int:
        """The estimated on-disk size of a full batch."""
        return min(
            self.bytes // _COMPRESSION_RATIO + 1, self.rows * _STORED_MESSAGE_BYTES
        )


class Topic(Protocol):
    """A log of keyed messages with the columns of ``schema.MESSAGE``."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(self, limits: BatchLimits) -> DataFrame:
        """Stream messages from the earliest offset, limiting the size of each trigger."""

    def send(self, messages: DataFrame) -> None:
        """Append rows of ``msg_key`` and ``msg_value`` to the topic."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by immutable Parquet files, each added atomically.

    Messages exported from a log keep their partition and offset. For messages with only a key and a value, these
    are derived from the file name and row index, and the broker time is the file's modification time.
    """

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        return _fill_missing_positions(
            self.spark.read.schema(MESSAGE).parquet(self.path, recursiveFileLookup=True)
        )

    def stream(self, limits: BatchLimits) -> DataFrame:
        reader = self.spark.readStream.schema(MESSAGE).option(
            "maxBytesPerTrigger", limits.file_bytes
        )
        return _fill_missing_positions(
            reader.parquet(self.path, recursiveFileLookup=True)
        )

    def send(self, messages: DataFrame) -> None:
        records = messages.select("msg_key", "msg_value")
        records.write.options(
            **PARQUET_OPTIONS, maxRecordsPerFile=MESSAGES_PER_FILE
        ).parquet(self.path, mode="append")


def _fill_missing_positions(messages: DataFrame) -> DataFrame:
    defaults = {
        "topic_partition": F.xxhash64("_metadata.file_name"),
        "topic_offset": F.col("_metadata.row_index"),
        "broker_time": _to_utc_ntz("_metadata.file_modification_time"),
    }
    return messages.withColumns(
        {name: F.coalesce(name, default) for name, default in defaults.items()}
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package.

    ``client_options``, such as ``group.id``, ``client.id`` or credentials, are passed to consumers and producers.
    """

    spark: SparkSession
    servers: str
    name: str
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def connection_options(self) -> dict[str, str]:
        options = {**self.client_options, "bootstrap.servers": self.servers}
        return {f"kafka.{name}": value for name, value in options.items()}

    def source_options(self) -> dict[str, str]:
        return {
            **self.connection_options(),
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.source_options())
        )

    def stream(self, limits: BatchLimits) -> DataFrame:
        reader = self.spark.readStream.option("maxOffsetsPerTrigger", limits.rows)
        return from_kafka_records(reader.load(format="kafka", **self.source_options()))

    def send(self, messages: DataFrame) -> None:
        records = messages.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        records.write.save(format="kafka", topic=self.name, **self.connection_options())


def _to_utc_ntz(timestamp_col: str) -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.unix_micros(timestamp_col) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to the message schema."""
    return records.select(
        F.col("partition").cast("long").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        _to_utc_ntz("timestamp").alias("broker_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def open_topic(
    spark: SparkSession, address: str, client_options: Mapping[str, str] | None = None
) -> Topic:
    """Open a topic from a ``kafka://host:port[,host:port]/name`` address or a directory path."""
    if not address.startswith("kafka://"):
        return FolderTopic(spark, address)
    servers, _, name = address.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://servers/topic, got {address!r}")
    return KafkaTopic(spark, servers, name, client_options or {})
