"""Monitors incoming messages for data quality issues and out-of-order events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType

from eventlake.functions.time import seconds_between
from eventlake.ingest.parsing import is_accepted, parse_messages
from eventlake.operators.ranking import max_row_per_key
from eventlake.operators.running import with_running_aggregate
from eventlake.runtime import union_all
from eventlake.schema import (
    ALLOWED_DELAY_SECONDS,
    COUNT,
    EVENT_TYPES,
    MESSAGE_POSITION,
    TEXT,
    TIME,
    build_schema,
)
from eventlake.sources.spec import TableSpec
from eventlake.sources.warehouse import Warehouse
from eventlake.streaming.batches import Batch, start_foreach_batch, state_partitions

_OFFSETS_PER_BLOCK = 65_536
_HEALTH_STATE_PARTITIONS = 2

MESSAGE_HEALTH = TableSpec(
    "meta.message_health",
    "What was wrong with the messages of each ten minutes",
    build_schema(
        ("window_start", TIME, "Start of the ten minutes, by the log's clock"),
        ("messages", COUNT, "Messages received"),
        ("rejected", COUNT, "Messages that cannot land"),
        ("reject_rate", DoubleType(), "Rejected over received"),
        ("wrong_keys", COUNT, "Accepted messages whose key is not their event id"),
        ("unknown_types", COUNT, "Accepted messages of an unknown event type"),
        ("delayed", COUNT, "Accepted messages stamped later than allowed"),
    ),
)
LATE_MESSAGES = TableSpec(
    "ods.late_messages",
    "Messages whose event lies well behind the newest one before them in their partition",
    build_schema(
        ("topic_partition", COUNT, "Partition of the message log"),
        ("topic_offset", COUNT, "Position within the partition"),
        ("event_id", TEXT, "The late event"),
        ("event_time", TIME, "When it happened"),
        ("newest_before", TIME, "Greatest event time at a lower offset"),
        ("seconds_behind", COUNT, "Difference of the two times"),
    ),
)
PARTITION_HIGH_WATERMARKS = TableSpec(
    "meta.partition_clocks",
    "The newest event time seen in each partition",
    build_schema(
        ("topic_partition", COUNT, "Partition of the message log"),
        ("event_time", TIME, "Its newest event"),
    ),
    listed=False,
)


def compute_message_health(messages: DataFrame) -> DataFrame:
    """Compute health metrics per ten-minute window of broker time, for streaming or batch input."""
    accepted = is_accepted()
    delayed = seconds_between("event_time", "ingested_at") > ALLOWED_DELAY_SECONDS
    return (
        parse_messages(messages)
        .groupBy(F.window("broker_time", "10 minutes"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(~accepted).alias("rejected"),
            F.count_if(
                accepted & ~F.col("msg_key").eqNullSafe(F.col("event_id"))
            ).alias("wrong_keys"),
            F.count_if(accepted & ~F.lower("event_type").isin(*EVENT_TYPES)).alias(
                "unknown_types"
            ),
            F.count_if(accepted & delayed).alias("delayed"),
        )
        .withColumns(
            {
                "window_start": F.col("window.start"),
                "reject_rate": F.col("rejected") / F.col("messages"),
            }
        )
        .select(*MESSAGE_HEALTH.schema.names)
    )


def start_quality_monitor(
    messages: DataFrame, warehouse: Warehouse, every_seconds: int | None = None
) -> StreamingQuery:
    """Start a stream that updates the health table. Spark's state store suffices, as it grows by 144 rows a day.

    Window counts only increase, so of the stored and updated rows, the one with more messages is the latest.
    This makes replaying a batch idempotent.
    """

    def process_batch(batch: Batch) -> None:
        health_table = warehouse.table(MESSAGE_HEALTH)
        health_table.replace(
            max_row_per_key(
                health_table.read().unionByName(batch.rows),
                ["window_start"],
                ["messages"],
            )
        )

    stream = compute_message_health(messages)
    with state_partitions(messages.sparkSession, _HEALTH_STATE_PARTITIONS):
        return start_foreach_batch(
            "health",
            stream,
            warehouse,
            [MESSAGE_HEALTH],
            process_batch,
            every_seconds,
            "update",
        )


def find_out_of_order_events(events: DataFrame) -> DataFrame:
    """Return events that lag their partition's high watermark beyond the allowed delay. Null offsets sort first."""
    events_with_watermark = with_running_aggregate(
        events,
        F.max,
        {"newest_before": F.col("event_time")},
        keys=["topic_partition"],
        block=F.floor(F.col("topic_offset") / _OFFSETS_PER_BLOCK),
        order=["topic_offset"],
        include_own_row=False,
    )
    events_with_lag = events_with_watermark.withColumn(
        "seconds_behind", seconds_between("event_time", "newest_before")
    )
    return events_with_lag.filter(F.col("seconds_behind") > ALLOWED_DELAY_SECONDS)


def start_late_messages(
    messages: DataFrame, warehouse: Warehouse, every_seconds: int | None = None
) -> StreamingQuery:
    """Append late messages to ``LATE_MESSAGES``. Batches must arrive in offset order within each partition."""

    def process_batch(batch: Batch) -> None:
        watermarks_table = warehouse.table(PARTITION_HIGH_WATERMARKS)
        events = union_all([watermarks_table.read(), batch.rows])
        warehouse.table(LATE_MESSAGES).append(
            find_out_of_order_events(events), batch.marks
        )
        watermarks_table.replace(
            events.groupBy("topic_partition").agg(
                F.max("event_time").alias("event_time")
            )
        )

    stream = (
        parse_messages(messages)
        .filter(is_accepted())
        .select(*MESSAGE_POSITION, "event_id", "event_time")
    )
    return start_foreach_batch(
        "late",
        stream,
        warehouse,
        [LATE_MESSAGES, PARTITION_HIGH_WATERMARKS],
        process_batch,
        every_seconds,
    )
