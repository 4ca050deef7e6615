"""DataFrame transformations for the bronze, silver and gold layers."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from eventlake.functions.measures import (
    EVENT_TYPE_BY_COUNT_COLUMN,
    cancellation_rate,
    is_type,
    or_zero,
    revenue,
    type_counts,
)
from eventlake.functions.time import MINUTE, period_number, period_start
from eventlake.operators.prefilter import flag_candidates
from eventlake.operators.ranking import max_row_per_key
from eventlake.runtime import union_all
from eventlake.schema import (
    EVENT,
    EVENT_COLUMNS,
    FUNNEL_COUNTS,
    MINUTE_METRICS,
    ORDER_COUNTS,
)
from eventlake.sources import dataset
from eventlake.sources.spec import TableSpec
from eventlake.sources.warehouse import (
    GOLD_CANCELLATION,
    GOLD_FUNNEL,
    GOLD_REVENUE,
    Warehouse,
)

# Normalisation applied to bronze columns after casting them to their declared types.
_NORMALISATION_EXPRS = {
    **dict.fromkeys(
        ("event_type", "status", "payment_method", "device", "source"), "lower({})"
    ),
    **dict.fromkeys(("order_id", "product_id"), "nullif({}, '')"),
    "currency": "upper({})",
}

# Deduplication keeps the delivery that sorts highest on these columns. The timestamps take precedence; the
# other columns only break ties deterministically, so that reruns, merges and streams all pick the same row.
_TIMESTAMP_COLUMNS = ("ingested_at", "event_time")
DEDUP_ORDER = tuple(
    dict.fromkeys((*_TIMESTAMP_COLUMNS, "raw_payload", *EVENT_COLUMNS[1:]))
)

NON_PAYLOAD_COLUMNS = tuple(name for name in EVENT_COLUMNS if name != "raw_payload")
GOLD_INPUT_COLUMNS = ("event_type", "event_time", "quantity", "price")
ADDITIVE_METRICS = tuple(MINUTE_METRICS.names[1:])
GOLD_COLUMNS = (*FUNNEL_COUNTS, "gross_revenue", *ORDER_COUNTS, "cancellation_rate")


def _normalise_field(field: StructField) -> str:
    cast_expr = f"try_cast({field.name} AS {field.dataType.simpleString()})"
    return f"{_NORMALISATION_EXPRS.get(field.name, '{}').format(cast_expr)} AS {field.name}"


def to_bronze(landed: DataFrame) -> DataFrame:
    """Normalise the types and case of landed event columns, without filtering or shuffling rows."""
    input_columns = set(landed.columns)
    return landed.selectExpr(
        *[_normalise_field(field) for field in EVENT if field.name in input_columns]
    )


def filter_identifiable(bronze: DataFrame) -> DataFrame:
    """Return the deliveries eligible for silver: those with a non-null ``event_id`` and ``event_time``."""
    return bronze.filter(
        F.col("event_id").isNotNull() & F.col("event_time").isNotNull()
    )


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep the entire latest row for each event, since a redelivery may change its type, user or minute."""
    return max_row_per_key(filter_identifiable(deliveries), ["event_id"], DEDUP_ORDER)


def to_silver(bronze: DataFrame, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Return the event ID, timestamps and requested ``columns`` of a stored table's ``latest_deliveries``."""
    return (
        latest_deliveries(bronze)
        if "raw_payload" in columns
        else deduplicate_by(bronze, ["event_id"], columns)
    )


def deduplicate_by(
    bronze: DataFrame, keys: Sequence[Column | str], columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, returning the event ID, timestamps and requested ``columns`` of the latest delivery."""
    return max_row_per_key(
        with_tiebreaks(bronze, columns), keys, [*_TIMESTAMP_COLUMNS, "tiebreak"]
    ).drop("tiebreak")


def with_tiebreaks(bronze: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the event ID, timestamps, ``columns`` and a usually null ``tiebreak`` for the deduplication shuffle.

    The payload and remaining columns are needed only when deliveries share an ID and timestamps but differ in a
    requested column. A column-pruned scan finds these ties, so that only they shuffle the full row.
    """
    selected_columns = [
        name
        for name in EVENT_COLUMNS
        if name in ("event_id", *_TIMESTAMP_COLUMNS, *columns)
    ]
    deliveries = filter_identifiable(bronze)
    key_hash = F.xxhash64("event_id", *_TIMESTAMP_COLUMNS)
    content_hash = F.expr(
        "xxhash64({})".format(
            ", ".join(f"{name}, isnull({name})" for name in selected_columns)
        )
    )
    ties = (
        deliveries.groupBy(key_hash.alias("digest"))
        .agg((F.min(content_hash) < F.max(content_hash)).alias("differ"))
        .filter("differ")
    )
    tiebreak = F.expr(
        f"IF(tied, struct({', '.join(DEDUP_ORDER[len(_TIMESTAMP_COLUMNS) :])}), NULL) AS tiebreak"
    )
    return flag_candidates(deliveries, key_hash, ties, "tied").select(
        *selected_columns, tiebreak
    )


def silver_ingestion_times(bronze: DataFrame) -> DataFrame:
    """Compute silver's ``event_id`` and ``ingested_at`` columns without shuffling full rows."""
    return (
        filter_identifiable(bronze)
        .groupBy("event_id")
        .agg(F.max("ingested_at").alias("ingested_at"))
    )


def derive_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a dataset's bronze rows without writing a table."""
    return to_bronze(dataset.raw_events(spark, data_dir))


def derive_silver(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = NON_PAYLOAD_COLUMNS
) -> DataFrame:
    """Derive the requested columns of a dataset's silver rows without writing a table."""
    return to_silver(derive_bronze(spark, data_dir), columns)


def aggregate_minute_metrics(events: DataFrame) -> DataFrame:
    """Compute all additive metrics for each minute with at least one event."""
    return (
        events.groupBy(period_number("event_time", MINUTE).alias("minute"))
        .agg(
            F.count("*").alias("event_count"),
            *type_counts(*EVENT_TYPE_BY_COUNT_COLUMN),
            revenue().alias("gross_revenue"),
        )
        .withColumn("metric_minute", period_start("minute", MINUTE))
        .select(*MINUTE_METRICS.names)
    )


@dataclass(frozen=True)
class GoldModel:
    """A gold table of selected per-minute metrics, limited to minutes where any column in ``counts`` is non-zero."""

    spec: TableSpec
    counts: tuple[str, ...]

    def from_figures(self, metrics: DataFrame) -> DataFrame:
        derived_columns = {
            "paid_event_count": F.col("order_paid_count"),
            "cancellation_rate": cancellation_rate(),
        }
        has_events = sum(F.col(name) for name in self.counts) > 0
        return (
            metrics.filter(has_events)
            .withColumns(derived_columns)
            .select(*self.spec.schema.names)
        )

    def from_silver(self, silver: DataFrame) -> DataFrame:
        if "event_count" not in self.counts:
            silver = silver.filter(
                is_type(*[EVENT_TYPE_BY_COUNT_COLUMN[name] for name in self.counts])
            )
        return self.from_figures(aggregate_minute_metrics(silver))


REVENUE_MODEL = GoldModel(GOLD_REVENUE, ("order_paid_count",))
CANCELLATION_MODEL = GoldModel(GOLD_CANCELLATION, ORDER_COUNTS)
FUNNEL_MODEL = GoldModel(GOLD_FUNNEL, ("event_count",))
GOLD_MODELS = (REVENUE_MODEL, CANCELLATION_MODEL, FUNNEL_MODEL)


def gold_side_by_side(warehouse: Warehouse) -> DataFrame:
    """Combine the three stored gold tables into one row per minute, filling missing metrics with zero."""
    combined = union_all(warehouse.read(model.spec) for model in GOLD_MODELS)
    return combined.groupBy("metric_minute").agg(
        *[or_zero(F.max(name)).alias(name) for name in GOLD_COLUMNS]
    )
