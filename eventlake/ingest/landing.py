"""Writes a batch of messages: valid events to the landing table, rejects to quarantine, and counts to the load log."""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from eventlake.functions.json import canonical_text, variant_schema, with_json_members
from eventlake.functions.measures import or_zero, sums
from eventlake.functions.time import at, utc_now
from eventlake.ingest.parsing import is_accepted, parse_messages
from eventlake.runtime import broadcast_if_small
from eventlake.schema import (
    COUNT,
    EVENT_COLUMNS,
    MESSAGE,
    MESSAGE_POSITION,
    TEXT,
    TIME,
    build_schema,
    extend_schema,
    select_fields,
)
from eventlake.sources.spec import TableSpec
from eventlake.sources.table import Marks
from eventlake.sources.warehouse import LANDING, Warehouse

REJECTION_COLUMNS = (
    ("reason", TEXT, "no_value, not_object or required_field"),
    ("bad_fields", TEXT, "The required fields that are missing or unusable"),
)
REJECTS = TableSpec(
    "ods.rejected_messages",
    "Messages that could not be landed, unchanged, so that they can be mended and sent again",
    extend_schema(
        select_fields(MESSAGE, *MESSAGE_POSITION, "msg_key", "msg_value"),
        *REJECTION_COLUMNS,
    ),
    distribute=lambda df: df.hint("rebalance"),
)
LOAD_LOG = TableSpec(
    "meta.load_log",
    "What each committed batch of the load took from each partition",
    build_schema(
        ("batch_id", COUNT, "Number of the batch"),
        ("topic_partition", COUNT, "Partition of the message log"),
        ("first_offset", COUNT, "Lowest offset consumed"),
        ("last_offset", COUNT, "Highest offset consumed"),
        ("loaded_rows", COUNT, "Messages landed"),
        ("rejected_rows", COUNT, "Messages set aside"),
        ("message_bytes", COUNT, "Size of the message bodies"),
        ("committed_at", TIME, "When the batch was stored, in UTC"),
        (
            "duration_seconds",
            DoubleType(),
            "Time taken to parse and store the whole batch",
        ),
    ),
)
LOAD_TABLES = (LANDING, REJECTS, LOAD_LOG)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that fail parsing, with the rejection reason."""
    return parse_messages(messages).filter(~is_accepted()).select(*REJECTS.schema.names)


def prepare_messages(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse messages for ``land_batch``. Only rejects retain their body; fields in ``keep`` are added as JSON text."""
    with_extra_fields = (
        with_json_members(messages, "msg_value", variant_schema(keep), "kept")
        if keep
        else messages
    )
    return parse_messages(with_extra_fields).select(
        *MESSAGE_POSITION,
        *EVENT_COLUMNS,
        "reason",
        "bad_fields",
        "msg_key",
        F.when(~is_accepted(), F.col("msg_value")).alias("msg_value"),
        F.octet_length("msg_value").alias("message_bytes"),
        *[canonical_text(F.col("kept")[name]).alias(name) for name in keep],
    )


def land_batch(
    warehouse: Warehouse, prepared: DataFrame, marks: Marks | None = None
) -> None:
    """Write one cached or materialized batch. The load log is written last, so a logged batch is complete."""
    start_time = time.monotonic()
    load_log = warehouse.table(LOAD_LOG)
    warehouse.table(LANDING).append(prepared.filter(is_accepted()), marks)
    warehouse.table(REJECTS).append(prepared.filter(~is_accepted()), marks)
    log_entries = prepared.groupBy("topic_partition").agg(
        F.lit(load_log.state().appends).cast(COUNT).alias("batch_id"),
        F.min("topic_offset").alias("first_offset"),
        F.max("topic_offset").alias("last_offset"),
        F.count_if(is_accepted()).alias("loaded_rows"),
        F.count("reason").alias("rejected_rows"),
        or_zero(F.sum("message_bytes")).alias("message_bytes"),
        at(utc_now()).alias("committed_at"),
        F.lit(time.monotonic() - start_time).alias("duration_seconds"),
    )
    load_log.append(log_entries, marks)


def partition_progress(load_log: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the committed offset, loaded and rejected row counts, and consumer lag for each partition.

    Offsets have gaps, so lag is computed by counting messages in the topic rather than subtracting offsets.
    """
    committed = load_log.groupBy("topic_partition").agg(
        F.max("last_offset").alias("committed_offset"),
        *sums("loaded_rows", "rejected_rows"),
    )
    is_consumed = F.col("topic_offset") <= F.col("committed_offset")
    return (
        messages.join(broadcast_if_small(committed), "topic_partition", "left")
        .groupBy("topic_partition")
        .agg(
            F.max("committed_offset").alias("committed_offset"),
            F.max("topic_offset").alias("end_offset"),
            or_zero(F.max("loaded_rows")).alias("loaded_rows"),
            or_zero(F.max("rejected_rows")).alias("rejected_rows"),
            (F.count("*") - F.count_if(is_consumed)).alias("lag_messages"),
        )
    )


def batch_metrics(load_log: DataFrame) -> DataFrame:
    """Return the row counts, bytes, duration and throughput of each committed batch."""
    batches = load_log.groupBy("batch_id", "committed_at", "duration_seconds").agg(
        F.count("*").alias("partitions"),
        *sums("loaded_rows", "rejected_rows", "message_bytes"),
    )
    message_count = F.col("loaded_rows") + F.col("rejected_rows")
    return batches.withColumns(
        {
            "rows_per_second": F.try_divide(message_count, "duration_seconds"),
            "bytes_per_second": F.try_divide("message_bytes", "duration_seconds"),
        }
    )
