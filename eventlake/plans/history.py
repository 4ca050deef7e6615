"""SCD Type 2 event history with validity intervals, for point-in-time queries of silver."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlake.functions.time import HOUR, at, period_number
from eventlake.plans.layers import deduplicate_by
from eventlake.schema import (
    COUNT,
    EVENT,
    EVENT_COLUMNS,
    TIME,
    build_schema,
    extend_schema,
    select_fields,
)
from eventlake.sources.spec import TableSpec
from eventlake.sources.table import Table
from eventlake.sources.warehouse import Warehouse

CONTENT_COLUMNS = tuple(
    name
    for name in EVENT_COLUMNS
    if name not in ("event_id", "ingested_at", "raw_payload")
)

_KEY_FIELDS = [
    EVENT["event_id"],
    *build_schema(("version_number", COUNT, "Counts an event's versions from 1")),
]
EVENT_HISTORY = TableSpec(
    "dwh.event_history",
    "Each content that an event has had, and when silver held it",
    extend_schema(
        StructType([*_KEY_FIELDS, *select_fields(EVENT, *CONTENT_COLUMNS)]),
        ("valid_from", TIME, "Stamp of the delivery that brought this content"),
        (
            "valid_to",
            TIME,
            "Stamp of the next version, excluded; null for the current one",
        ),
    ),
    dated_by="valid_from",
)


def build_event_versions(bronze: DataFrame) -> DataFrame:
    """Deduplicate by event ID and ingestion time, then start a new version whenever the content changes.

    Changes are detected within hourly partitions, and only the hourly summaries are sorted across an event's
    full history. This limits task skew when a producer keeps sending the same ID.
    """
    snapshots = deduplicate_by(
        bronze, ["event_id", "ingested_at"], CONTENT_COLUMNS
    ).select(
        "event_id",
        period_number("ingested_at", HOUR).alias("hour"),
        F.col("ingested_at").alias("valid_from"),
        F.struct(*CONTENT_COLUMNS).alias("content"),
    )
    hour_window = Window.partitionBy("event_id", "hour").orderBy("valid_from")
    # The flag is null for the first row of each hour, which must be compared with the preceding hour instead.
    flagged = snapshots.withColumn(
        "changed", F.col("content") != F.lag("content").over(hour_window)
    )
    hourly_summary = flagged.groupBy("event_id", "hour").agg(
        F.min(F.struct("valid_from", "content")).alias("first"),
        F.max_by("content", "valid_from").alias("last_content"),
        F.count_if("changed").alias("changes"),
        F.min(F.when(F.col("changed"), F.col("valid_from"))).alias("first_change"),
    )
    event_window = Window.partitionBy("event_id").orderBy("hour")
    flagged_hours = hourly_summary.withColumn(
        "opens",
        ~F.col("first.content").eqNullSafe(F.lag("last_content").over(event_window)),
    )
    version_count = F.col("changes") + F.col("opens").cast("int")
    first_valid_from = F.when(F.col("opens"), F.col("first.valid_from")).otherwise(
        F.col("first_change")
    )
    hourly_offsets = flagged_hours.filter(version_count > 0).select(
        "event_id",
        "hour",
        "opens",
        (F.sum(version_count).over(event_window) - version_count).alias(
            "earlier_versions"
        ),
        F.lead(first_valid_from).over(event_window).alias("next_version"),
    )
    versions = flagged.join(hourly_offsets, ["event_id", "hour"]).filter(
        F.coalesce("changed", "opens")
    )
    return versions.select(
        "event_id",
        (F.col("earlier_versions") + F.row_number().over(hour_window)).alias(
            "version_number"
        ),
        "content.*",
        "valid_from",
        F.coalesce(F.lead("valid_from").over(hour_window), "next_version").alias(
            "valid_to"
        ),
    )


def rebuild_history(warehouse: Warehouse, bronze: DataFrame) -> Table:
    return warehouse.table(EVENT_HISTORY).replace(build_event_versions(bronze))


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the content of silver based on the deliveries ingested at or before ``timestamp``."""
    still_valid = F.isnull("valid_to") | (F.col("valid_to") > at(timestamp))
    return history.filter((F.col("valid_from") <= at(timestamp)) & still_valid).select(
        "event_id", *CONTENT_COLUMNS
    )
