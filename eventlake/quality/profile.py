"""Data profiling: column statistics, duplicate IDs, row counts and latest rows."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.measures import or_zero
from eventlake.functions.time import MINUTE, at, date_of, period_number
from eventlake.operators.multiset import row_hashes
from eventlake.operators.ranking import top_n_per_key
from eventlake.plans.layers import filter_identifiable, latest_deliveries
from eventlake.runtime import create_small_df, union_all
from eventlake.schema import EVENT_COLUMNS, TEXT_WIDTHS

_DELIVERIES_PER_SCAN = 1000


def column_profile(rows: DataFrame) -> DataFrame:
    """Compute null and exact distinct counts per column, plus empty and padded counts and max bytes for strings.

    All columns share one scan and one shuffle. Partial aggregation shuffles a frequent value only once per task.
    """
    string_values = F.array(*[F.col(name).cast("string") for name in rows.columns])
    counts_df = (
        rows.select(F.posexplode(string_values).alias("position", "value"))
        .groupBy("position", "value")
        .count()
    )
    value = F.col("value")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")))

    stats_df = counts_df.groupBy("position").agg(
        F.sum("count").alias("row_count"),
        count_where(value.isNull()).alias("null_count"),
        F.count(value).alias("distinct_count"),
        count_where(value == "").alias("empty_count"),
        count_where(value.startswith(" ") | value.endswith(" ")).alias("padded_count"),
        F.max(F.octet_length(value)).cast("long").alias("max_bytes"),
    )
    columns_df = create_small_df(
        rows.sparkSession,
        [
            (position, name, dtype == "string")
            for position, (name, dtype) in enumerate(rows.dtypes)
        ],
        "position int, column_name string, is_text boolean",
    )
    return columns_df.join(stats_df, "position", "left").select(
        "column_name",
        *[
            or_zero(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ],
        *[
            F.when(F.col("is_text"), or_zero(name)).alias(name)
            for name in ("empty_count", "padded_count")
        ],
        F.when(F.col("is_text"), F.col("max_bytes")).alias("max_bytes"),
    )


def width_overflows(
    rows: DataFrame, widths: Mapping[str, int] = TEXT_WIDTHS
) -> DataFrame:
    """Count values over each string column's byte limit. Parquet accepts them, but they would overflow a VARCHAR."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(width).alias("allowed_bytes"),
            F.max(F.octet_length(name)).alias("max_bytes"),
            F.count_if(F.octet_length(name) > width).alias("oversized_rows"),
        )
        for name, width in widths.items()
    ]
    return rows.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def repeated_ids(bronze: DataFrame) -> DataFrame:
    """Return duplicate event IDs with statistics on how their deliveries differ.

    Rows are reduced to 128-bit hashes that are also part of the shuffle key, which spreads a hot key across tasks.
    """
    hashes = row_hashes(bronze.select(*EVENT_COLUMNS))
    group_columns = ["event_id", "event_type", "event_time", "ingested_at"]
    versions_df = bronze.withColumns(hashes).groupBy(*group_columns, *hashes).count()
    stats_df = versions_df.groupBy(
        "event_id", "event_type", period_number("event_time", MINUTE).alias("minute")
    ).agg(
        F.sum("count").alias("deliveries"),
        F.count("*").alias("distinct_rows"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    # Each ID now has one row per event type and minute, so the remaining steps can all partition by event_id.
    return (
        stats_df.withColumn(
            "all_deliveries", F.sum("deliveries").over(Window.partitionBy("event_id"))
        )
        .filter(F.col("all_deliveries") > 1)
        .groupBy("event_id")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum("distinct_rows").alias("distinct_rows"),
            F.count_distinct("event_type").alias("distinct_types"),
            F.count_distinct("minute").alias("distinct_minutes"),
            F.min("first_ingested_at").alias("first_ingested_at"),
            F.max("last_ingested_at").alias("last_ingested_at"),
        )
    )


def count_rows_by_layer(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and exact distinct event IDs by layer and ingestion date. Layer totals have a null date."""
    return union_all(
        _count_layer_rows(df).select(F.lit(name).alias("layer"), "*")
        for name, df in layers.items()
    )


def _count_layer_rows(rows: DataFrame) -> DataFrame:
    """Compute daily and total counts. The total counts IDs on their first date to avoid a second distinct count."""
    id_counts_df = rows.groupBy("event_id", date_of("ingested_at").alias("day")).count()
    is_first_day = (
        F.row_number().over(Window.partitionBy("event_id").orderBy("day")) == 1
    )
    daily_counts_df = (
        id_counts_df.withColumn("new_id", F.when(is_first_day, F.col("event_id")))
        .groupBy("day")
        .agg(
            F.sum("count").alias("rows"),
            F.count("event_id").alias("ids"),
            F.count("new_id").alias("new_ids"),
        )
    )
    daily_and_total = F.stack(F.lit(2), "day", "ids", F.lit(None), "new_ids").alias(
        "ingest_date", "ids"
    )
    zero_total_df = create_small_df(
        rows.sparkSession, [(0, 0)], "rows bigint, ids bigint"
    )
    return (
        union_all([daily_counts_df.select("rows", daily_and_total), zero_total_df])
        .groupBy("ingest_date")
        .agg(F.sum("rows").alias("row_count"), F.sum("ids").alias("distinct_event_ids"))
    )


def get_latest_rows(events_df: DataFrame, layer: str, limit: int) -> DataFrame:
    """Return a layer's most recently ingested rows, ranked from 1."""
    selected_df = events_df.select(
        "event_id", "event_type", "event_time", "ingested_at"
    )
    sort_keys = [F.desc("ingested_at"), "event_id", "event_type", F.desc("event_time")]
    latest_df = (
        selected_df.orderBy(*sort_keys).limit(limit).withColumn("layer", F.lit(layer))
    )
    return top_n_per_key(latest_df, ["layer"], sort_keys, limit).select(
        "layer", "place", *selected_df.columns
    )


def get_latest_silver_rows(bronze: DataFrame, limit: int) -> DataFrame:
    """Return the silver rows that ``get_latest_rows`` would select, deduplicating only those ``limit`` IDs.

    The IDs come from the latest deliveries. Another scan is needed only when heavily duplicated IDs fill a batch.
    """
    ingested_at_by_id: dict[str, datetime] = {}
    while len(ingested_at_by_id) < limit:
        remaining_df = (
            filter_identifiable(bronze)
            .filter(~F.col("event_id").isin(*ingested_at_by_id))
            .select("event_id", "ingested_at")
        )
        latest_rows = remaining_df.orderBy(F.desc("ingested_at"), "event_id").take(
            _DELIVERIES_PER_SCAN
        )
        for event_id, ingested_at in latest_rows:
            ingested_at_by_id.setdefault(event_id, ingested_at)
        if len(latest_rows) < _DELIVERIES_PER_SCAN:
            break
    is_recent = F.col("ingested_at") >= at(
        min(ingested_at_by_id.values(), default=datetime.max)
    )
    return latest_deliveries(
        bronze.filter(
            is_recent & F.col("event_id").isin(list(ingested_at_by_id)[:limit])
        )
    )


def get_latest_minutes(tables: Mapping[str, DataFrame], limit: int) -> DataFrame:
    """Union the latest ``limit`` minutes of each gold table, filling missing columns with nulls."""
    return union_all(
        df.orderBy(F.desc("metric_minute"))
        .limit(limit)
        .select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
