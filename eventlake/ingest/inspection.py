"""Inspects messages without loading them into the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.json import variant_schema, json_type, with_json_members
from eventlake.ingest.parsing import is_accepted, parse_messages
from eventlake.operators.ranking import top_n_per_key
from eventlake.runtime import broadcast_if_small, materialise, union_all
from eventlake.schema import MESSAGE_POSITION


def peek(messages_df: DataFrame, first_n: int = 5, last_n: int = 1) -> DataFrame:
    """Return the first and last messages of each partition, unparsed. Only offsets are sorted, not payloads."""
    offsets_df = messages_df.select(*MESSAGE_POSITION)
    ranking_by_side = {
        "first": (F.asc("topic_offset"), first_n),
        "last": (F.desc("topic_offset"), last_n),
    }
    selected_offsets_df = union_all(
        top_n_per_key(offsets_df, ["topic_partition"], [sort_order], limit).withColumn(
            "side", F.lit(side)
        )
        for side, (sort_order, limit) in ranking_by_side.items()
    )
    return messages_df.join(
        broadcast_if_small(materialise(selected_offsets_df)), list(MESSAGE_POSITION)
    ).select(
        "topic_partition",
        "side",
        "place",
        "topic_offset",
        "broker_time",
        "msg_key",
        "msg_value",
    )


def nulled_values(messages_df: DataFrame) -> DataFrame:
    """Find quantities and prices that are present in the payload but cast to null, silently changing revenue."""
    cast_failed = {
        name: F.isnull(name) & F.isnotnull(f"members.{name}")
        for name in ("quantity", "price")
    }
    affected_df = parse_messages(messages_df).filter(
        is_accepted() & (cast_failed["quantity"] | cast_failed["price"])
    )
    json_types = [
        F.when(failed, json_type(F.col("sent")[name])).alias(name)
        for name, failed in cast_failed.items()
    ]
    return (
        with_json_members(affected_df, "msg_value", variant_schema(cast_failed), "sent")
        .select(
            *MESSAGE_POSITION,
            "event_id",
            F.lower("event_type").alias("event_type"),
            *json_types,
        )
        .unpivot(
            [*MESSAGE_POSITION, "event_id", "event_type"],
            list(cast_failed),
            "column_name",
            "json_type",
        )
        .dropna(subset="json_type")
        .select(*MESSAGE_POSITION, "column_name", "event_id", "event_type", "json_type")
    )
