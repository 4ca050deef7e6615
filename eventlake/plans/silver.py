"""Silver table maintenance: full rebuilds, upserts and backfills of optional fields."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlake.functions.measures import sums
from eventlake.operators.prefilter import KeyFilter, selective_join, split_candidates
from eventlake.operators.upsert import KeyedUpsert, find_conflicting_keys
from eventlake.plans.evolution import with_optional_fields
from eventlake.plans.layers import (
    ADDITIVE_METRICS,
    DEDUP_ORDER,
    filter_identifiable,
    latest_deliveries,
    aggregate_minute_metrics,
)
from eventlake.runtime import materialise, staged, union_all
from eventlake.schema import (
    COUNT,
    EVENT,
    EVENT_COLUMNS,
    MINUTE_METRICS,
    OPTIONAL,
    TEXT,
    extend_schema,
    schemas_match,
)
from eventlake.sources.spec import TableSpec
from eventlake.sources.table import Marks, Table, collect_file_names
from eventlake.sources.warehouse import SILVER, Warehouse

WIDE_SILVER = replace(SILVER, schema=StructType(EVENT.fields + OPTIONAL.fields))
MINUTE_CHANGES = TableSpec(
    "meta.minute_changes",
    "By how much each merge into silver changed the figures of a minute, until gold has followed",
    extend_schema(
        MINUTE_METRICS,
        ("build", TEXT, "The rebuild before the merge"),
        ("merge", COUNT, "Number of the merge"),
    ),
    listed=False,
)

# Identifies a version of silver by the ID of its last rebuild and the number of merges since.
LINEAGE_MARK = "silver lineage"


def silver_table(warehouse: Warehouse) -> Table:
    """Return the silver table with its stored schema. Once added, optional columns survive rebuilds and merges."""
    stored_schema = warehouse.table(SILVER).stored_schema()
    return warehouse.table(
        WIDE_SILVER if schemas_match(stored_schema, WIDE_SILVER.schema) else SILVER
    )


def _align_to_silver_schema(silver: Table, events: DataFrame) -> DataFrame:
    return with_optional_fields(events) if silver.spec == WIDE_SILVER else events


def get_lineage(silver: Table) -> list:
    return silver.mark(LINEAGE_MARK) or ["empty", 0]


def rebuild_silver(
    warehouse: Warehouse, bronze: DataFrame, marks: Marks | None = None
) -> Table:
    """Overwrite silver with the latest deliveries in bronze. A single shuffle buckets each day's files by event ID."""
    silver = silver_table(warehouse)
    marks = {**(marks or {}), LINEAGE_MARK: [uuid.uuid4().hex, 0]}
    return silver.replace(
        _align_to_silver_schema(silver, latest_deliveries(bronze)), marks
    )


def merge_into_silver(
    warehouse: Warehouse, bronze_batch: DataFrame, marks: Marks | None = None
) -> None:
    """Upsert a stored or cached batch. Stale deliveries never overwrite newer rows, so the merge is idempotent.

    A single scan of the IDs finds events with more than one row. Rows with no key conflict skip deduplication.
    """
    silver = silver_table(warehouse)
    deliveries = filter_identifiable(bronze_batch)
    if silver.has(marks):
        return
    with staged(
        find_conflicting_keys(silver, deliveries, "event_id")
    ) as conflicting_keys:
        files = collect_file_names(conflicting_keys)
        existing, unaffected = split_candidates(
            silver.read(files), "event_id", conflicting_keys
        )
        conflicts, inserts = (
            _align_to_silver_schema(silver, df)
            for df in split_candidates(deliveries, "event_id", conflicting_keys)
        )
        latest = latest_deliveries(existing.unionByName(conflicts)).unionByName(inserts)
        _commit(warehouse, files, unaffected, latest, marks or {})


def restate_silver(
    warehouse: Warehouse, event_ids: KeyFilter, bronze: DataFrame
) -> None:
    """Discard the silver rows for ``event_ids`` and recompute them from the given bronze deliveries."""
    silver = silver_table(warehouse)
    upsert = KeyedUpsert(silver, event_ids)
    _commit(
        warehouse,
        upsert.files,
        upsert.others,
        latest_deliveries(_align_to_silver_schema(silver, bronze)),
        {},
    )


def _commit(
    warehouse: Warehouse,
    old_files: list[str],
    unaffected: DataFrame,
    latest: DataFrame,
    marks: Marks,
) -> None:
    """Record the per-minute metric deltas, then replace ``old_files`` with the ``unaffected`` and ``latest`` rows.

    The deltas are the new files' aggregates minus the old files', which needs only a few columns and no join.
    """
    silver = silver_table(warehouse)
    changes = warehouse.table(MINUTE_CHANGES)
    build_id, merge_count = get_lineage(silver)
    lineage = [build_id, merge_count + 1]
    lineage_columns = {
        "build": F.lit(build_id),
        "merge": F.lit(merge_count + 1).cast(COUNT),
    }
    new_files = silver.write(unaffected.unionByName(silver.spec.regrouped(latest)))
    added, removed = (
        aggregate_minute_metrics(silver.read(parts)) for parts in (new_files, old_files)
    )
    retractions = removed.withColumns({name: -F.col(name) for name in ADDITIVE_METRICS})
    deltas = (
        added.union(retractions).groupBy("metric_minute").agg(*sums(*ADDITIVE_METRICS))
    )
    nonzero_deltas = deltas.filter(
        " OR ".join(f"{name} != 0" for name in ADDITIVE_METRICS)
    ).withColumns(lineage_columns)
    # A merge interrupted before committing to silver leaves orphaned deltas under the same merge number.
    is_retry = changes.mark(LINEAGE_MARK) == lineage
    orphaned_files = (
        changes.files_of(lambda df: df.filter(F.col("merge") == merge_count + 1))
        if is_retry
        else []
    )
    changes.publish(
        changes.write(nonzero_deltas), orphaned_files, {LINEAGE_MARK: lineage}
    )
    silver.publish(new_files, old_files, {**marks, LINEAGE_MARK: lineage})


def backfill_optional_fields(warehouse: Warehouse) -> Table:
    """Add the optional fields to the silver table and backfill all rows, in one pass without a shuffle."""
    backfilled = with_optional_fields(warehouse.read(SILVER))
    table = warehouse.table(WIDE_SILVER)
    return table.replace(backfilled, table.state().marks)


def with_merge_actions(
    before: DataFrame, bronze_batch: DataFrame, after: DataFrame
) -> DataFrame:
    """Label each post-merge silver row as 'inserted', 'updated' or 'unchanged' by the batch.

    Full rows are compared only for IDs present in both the pre-merge table and the batch.
    """
    incoming = filter_identifiable(bronze_batch)
    sort_key = F.struct(*DEDUP_ORDER)
    matched = materialise(
        selective_join(before, incoming.select("event_id"), "event_id", "left_semi")
    )
    redelivered = selective_join(
        incoming, matched.select("event_id"), "event_id", "left_semi"
    )
    merge_inputs = [
        incoming.select("event_id"),
        matched.select("event_id", sort_key.alias("stored")),
        redelivered.select("event_id", sort_key.alias("new")),
    ]
    latest = (
        union_all(merge_inputs)
        .groupBy("event_id")
        .agg(F.max("stored").alias("stored"), F.max("new").alias("new"))
    )
    action = F.when(F.isnull("stored"), "inserted").when(
        F.col("new") > F.col("stored"), "updated"
    )
    changes = materialise(
        latest.select("event_id", action.alias("merge_action")).dropna()
    )
    return selective_join(after, changes, "event_id", "left").select(
        *EVENT_COLUMNS,
        F.coalesce("merge_action", F.lit("unchanged")).alias("merge_action"),
    )
