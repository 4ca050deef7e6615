"""Commands that publish, inspect and consume messages."""

import math

from eventlake.cli.context import FAILED, OK, Context, add_command, checking_settings
from eventlake.ingest import archive, inspection, landing, mending, publish, validation
from eventlake.ingest.parsing import landed_rows
from eventlake.runtime import collect_control_rows, create_small_df
from eventlake.schema import MESSAGE_CORRECTION, PENDING_EVENT, SCHEMA_REQUEST
from eventlake.sources.registry import (
    EVENT_SUBJECT,
    SCHEMAS,
    event_fields,
    parse_contract_fields,
    register_all,
)
from eventlake.sources.topic import BatchLimits
from eventlake.streaming import (
    alerts,
    layers,
    load,
    monitoring,
    on_time,
    payments,
    visits,
)
from eventlake.streaming.load import DEFAULT_LIMITS

_EVENT_STREAMS = {
    "silver": layers.start_silver_upsert,
    "gold": layers.start_gold_refresh,
    "lake": layers.start_lake_export,
    "alerts": alerts.start_cancellation_alerts,
    "visits": visits.start_user_visits,
    "payments": payments.start_payment_match,
}
_MESSAGE_STREAMS = {
    "health": monitoring.start_quality_monitor,
    "late": monitoring.start_late_messages,
}


def _limits(context: Context) -> BatchLimits:
    settings = context.settings
    with checking_settings():
        return BatchLimits(
            settings.batch_seconds, settings.batch_rows, settings.batch_bytes
        )


def run_register(context: Context) -> int:
    """Register the event schema, or the schemas requested by producers. Fails if any is rejected."""
    settings = context.settings
    schemas_table = context.warehouse.table(SCHEMAS)
    requests = [(settings.subject, event_fields())]
    if settings.requests:
        rows = collect_control_rows(
            context.spark.read.schema(SCHEMA_REQUEST)
            .parquet(settings.requests)
            .orderBy("request_id")
        )
        requests = [
            (row.subject, parse_contract_fields(row.schema_fields)) for row in rows
        ]
    outcomes = [
        (subject, outcome, contract and contract.schema_id, latest, ",".join(stricter))
        for (subject, _), (outcome, contract, latest, stricter) in zip(
            requests, register_all(schemas_table, requests)
        )
    ]
    result_schema = "subject string, outcome string, schema_id bigint, latest_version int, stricter_fields string"
    return context.verdict(
        create_small_df(context.spark, outcomes, result_schema), "outcome = 'refused'"
    )


def run_publish(context: Context) -> int:
    """Add schema metadata to pending events, validate and publish them. Fails if no schema is registered."""
    pending_df = context.spark.read.schema(PENDING_EVENT).parquet(
        context.settings.events
    )
    publish.publish(pending_df, context.contract, context.topic, context.warehouse)
    return OK if context.contract else FAILED


def run_validate(context: Context) -> None:
    """Validate a topic's messages against the registered contract and split them into valid and invalid."""
    violations_df = validation.validate(
        context.topic.read(), context.contract, context.warehouse
    )
    context.present(
        violations_df.groupBy("field_name", "violation")
        .count()
        .orderBy("field_name", "violation")
    )


def run_peek(context: Context) -> None:
    """Show the first and last messages of every partition."""
    context.present(
        inspection.peek(context.topic.read()).orderBy(
            "topic_partition", "side", "place"
        )
    )


def run_load(context: Context) -> None:
    """Load a topic into the landing table, resuming from the last committed offsets."""
    limits = _limits(context)
    settings = context.settings
    messages_df = context.topic.stream(limits)
    load.run_load(
        messages_df,
        context.warehouse,
        limits,
        follow=settings.follow,
        max_batches=settings.max_batches,
    )


def run_mend(context: Context) -> None:
    """Replay corrected quarantined messages into the landing table and show each rejected message's outcome."""
    corrections_df = context.spark.read.schema(MESSAGE_CORRECTION).parquet(
        context.settings.mends
    )
    mending.replay_corrections(context.warehouse, corrections_df)
    context.present(mending.correction_outcomes(context.warehouse, corrections_df))


def run_progress(context: Context) -> None:
    """Show the load's offset and lag per partition, and metrics for its latest batches."""
    log_df = context.warehouse.table(landing.LOAD_LOG).read()
    context.present(
        landing.partition_progress(log_df, context.topic.read()).orderBy(
            "topic_partition"
        ),
        "partitions",
    )
    context.present(
        landing.batch_metrics(log_df).orderBy("committed_at", ascending=False),
        "batches",
    )


def run_replay(context: Context) -> None:
    """Replay an archive of JSON Lines files into the landing table."""
    archive.replay_archive(context.warehouse, context.settings.archive)


def run_stream(context: Context) -> None:
    """Run one of the streaming jobs on a topic."""
    job = context.settings.job
    limits = _limits(context)
    trigger_seconds = limits.seconds if context.settings.follow else None
    messages_df = context.topic.stream(limits)
    if job in _MESSAGE_STREAMS:
        _MESSAGE_STREAMS[job](
            messages_df, context.warehouse, trigger_seconds
        ).awaitTermination()
    elif job == "on-time":
        on_time.publish_on_time_minutes(
            landed_rows(messages_df), context.warehouse, trigger_seconds
        )
    else:
        _EVENT_STREAMS[job](
            landed_rows(messages_df), context.warehouse, trigger_seconds
        ).awaitTermination()


def add_commands(subparsers) -> None:
    register_parser = add_command(subparsers, "register", run_register, output=True)
    register_parser.add_argument("--subject", default=EVENT_SUBJECT)
    register_parser.add_argument(
        "--requests", help="Parquet path of senders' schemas to register instead"
    )
    publish_parser = add_command(
        subparsers, "publish", run_publish, topic=True, registry=True
    )
    publish_parser.add_argument(
        "--events", required=True, help="Parquet path of the pending events"
    )
    add_command(
        subparsers, "validate", run_validate, topic=True, registry=True, output=True
    )
    add_command(subparsers, "peek", run_peek, topic=True, output=True)
    load_parser = add_command(subparsers, "load", run_load, topic=True)
    load_parser.add_argument(
        "--max-batches", type=int, default=math.inf, help="pause after so many batches"
    )
    stream_parser = add_command(subparsers, "stream", run_stream, topic=True)
    stream_parser.add_argument(
        "job", choices=[*_EVENT_STREAMS, "on-time", *_MESSAGE_STREAMS]
    )
    for parser in (load_parser, stream_parser):
        parser.add_argument(
            "--follow", action="store_true", help="keep running after catching up"
        )
        parser.add_argument("--batch-seconds", type=int, default=DEFAULT_LIMITS.seconds)
        parser.add_argument("--batch-rows", type=int, default=DEFAULT_LIMITS.rows)
        parser.add_argument("--batch-bytes", type=int, default=DEFAULT_LIMITS.bytes)
    add_command(subparsers, "progress", run_progress, topic=True, output=True)
    add_command(subparsers, "mend", run_mend, output=True).add_argument(
        "--mends", required=True, help="Parquet path"
    )
    add_command(subparsers, "replay", run_replay).add_argument(
        "--archive", required=True
    )
