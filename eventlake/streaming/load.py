"""Continuous load from a topic into the landing table."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict
from itertools import islice

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions.measures import or_zero
from eventlake.ingest.landing import LOAD_LOG, LOAD_TABLES, land_batch, prepare_messages
from eventlake.operators.running import with_running_aggregate
from eventlake.runtime import PARQUET_OPTIONS, brief_scratch_folder
from eventlake.schema import MESSAGE_POSITION
from eventlake.sources.topic import BatchLimits
from eventlake.sources.warehouse import LANDING, Warehouse
from eventlake.streaming.batches import Batch, start_foreach_batch

DEFAULT_LIMITS = BatchLimits()

_BATCH_SPLIT_MARK = "load cut"
_OFFSETS_PER_BLOCK = 16_384
# At this parallelism, a full batch of the default size has about 3,000 messages per task.
_MAX_PARSING_TASKS = 64


class _Paused(Exception):
    """Raised to stop a load mid-trigger, leaving the trigger uncommitted so that the next load resumes it."""


def start_load(
    messages: DataFrame,
    warehouse: Warehouse,
    limits: BatchLimits = DEFAULT_LIMITS,
    follow: bool = False,
    max_batches: float = math.inf,
) -> StreamingQuery:
    """Ingest each message exactly once, quarantining rejected messages without failing the stream.

    A committed batch exceeds the limits only if it consists of a single oversized message. Sources cannot guarantee
    this, since they limit only by whole files or offset counts, so an oversized trigger is committed in
    several batches. The load resumes from its checkpoint and stops once it has caught up, unless
    ``follow`` is set.
    """
    landing = warehouse.table(LANDING)
    load_log = warehouse.table(LOAD_LOG)
    last_batch = load_log.state().appends + max_batches

    def process_trigger(trigger: Batch) -> None:
        # On replay, split the trigger using its original limits and resume from the last batch it started.
        split_state = (
            landing.mark(_BATCH_SPLIT_MARK)
            if landing.has(trigger.marks)
            else {"limits": asdict(limits), "batch": 0}
        )
        with _split_into_batches(
            trigger.rows, BatchLimits(**split_state["limits"])
        ) as batches:
            for batch_index, batch_df in islice(
                enumerate(batches), split_state["batch"], None
            ):
                if load_log.state().appends >= last_batch:
                    raise _Paused
                land_batch(
                    warehouse,
                    batch_df,
                    {
                        **trigger.marks,
                        _BATCH_SPLIT_MARK: {**split_state, "batch": batch_index},
                    },
                )

    prepared = prepare_messages(_repartition_for_parsing(messages))
    return start_foreach_batch(
        "load",
        prepared,
        warehouse,
        LOAD_TABLES,
        process_trigger,
        limits.seconds if follow else None,
    )


def run_load(
    messages: DataFrame,
    warehouse: Warehouse,
    limits: BatchLimits = DEFAULT_LIMITS,
    **options,
) -> None:
    """Start a load and block until it finishes or pauses after committing ``max_batches``."""
    try:
        start_load(messages, warehouse, limits, **options).awaitTermination()
    except StreamingQueryException as exc:
        if f"{__name__}.{_Paused.__name__}" not in str(exc):
            raise


def _repartition_for_parsing(messages: DataFrame) -> DataFrame:
    """Repartition messages before parsing, since sources create only one task per file or topic partition."""
    num_partitions = min(
        int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _MAX_PARSING_TASKS,
    )
    return messages.repartition(num_partitions, *MESSAGE_POSITION)


@contextmanager
def _split_into_batches(
    prepared: DataFrame, limits: BatchLimits
) -> Iterator[Iterator[DataFrame]]:
    """Split messages into batches within the limits, in partition and offset order."""
    message_bytes = or_zero("message_bytes")
    row_count, total_bytes, max_message_bytes = prepared.agg(
        F.count("*"), or_zero(F.sum(message_bytes)), F.max(message_bytes)
    ).first()
    if row_count <= limits.rows and total_bytes <= limits.bytes:
        yield iter([prepared])
        return
    is_oversized = (message_bytes > limits.bytes // 2).cast("int")
    running_totals = with_running_aggregate(
        prepared,
        F.sum,
        {
            "rows_so_far": F.lit(1),
            "bytes_so_far": message_bytes,
            "outsized_so_far": is_oversized,
        },
        keys=[],
        block=F.struct(
            "topic_partition", F.floor(F.col("topic_offset") / _OFFSETS_PER_BLOCK)
        ),
        order=[*MESSAGE_POSITION, F.xxhash64(*prepared.columns)],
        include_own_row=True,
    )
    # Messages are assigned by starting byte, so leave headroom for the last one. Oversized ones get their own batch.
    stride_bytes = limits.bytes - min(max_message_bytes, limits.bytes // 2)
    batch_id = (
        F.floor((F.col("rows_so_far") - 1) / limits.rows)
        + F.floor((F.col("bytes_so_far") - message_bytes) / stride_bytes)
        + (2 * F.col("outsized_so_far") - is_oversized)
    )
    with brief_scratch_folder(prepared.sparkSession, "batches") as temp_dir:
        batches_dir = temp_dir / "cut"
        reader = prepared.sparkSession.read.schema(prepared.schema)
        batched_messages = running_totals.select(
            *prepared.columns, batch_id.alias("batch")
        )
        batched_messages.write.options(**PARQUET_OPTIONS).parquet(
            batches_dir.path, partitionBy="batch"
        )
        partition_names = sorted(
            batches_dir.visible_names(), key=lambda name: (len(name), name)
        )
        yield (reader.parquet(f"{batches_dir.path}/{name}") for name in partition_names)
