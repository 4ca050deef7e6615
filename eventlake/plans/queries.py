"""Entry points that run warehouse builds on a dataset. Each writes to its own scratch warehouse."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.ingest.landing import land_batch, prepare_messages
from eventlake.ingest.parsing import landed_rows
from eventlake.lake.tables import import_lake_table
from eventlake.operators import multiset
from eventlake.plans import (
    build,
    erasure,
    evolution,
    history,
    incremental,
    layers,
    silver,
)
from eventlake.plans.bootstrap import bootstrap, describe_catalog
from eventlake.plans.layers import (
    derive_bronze,
    gold_side_by_side,
    derive_silver,
    to_bronze,
)
from eventlake.runtime import (
    run_concurrently,
    materialise,
    create_small_df,
    staged,
    union_all,
)
from eventlake.schema import OPTIONAL_FIELDS
from eventlake.sources import dataset
from eventlake.sources.warehouse import BRONZE, CHECKPOINTS, LANDING, SILVER, Warehouse
from eventlake.streaming.load import DEFAULT_LIMITS, run_load

# Default user IDs to erase.
ERASED_USERS = ("user_7", "user_101", "user_125", "user_99")


def _build_silver_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    silver.rebuild_silver(warehouse, derive_bronze(spark, data_dir))
    return warehouse


def _materialise_gold(
    spark: SparkSession, data_dir: str, model: layers.GoldModel
) -> DataFrame:
    metrics = model.from_silver(
        derive_silver(spark, data_dir, layers.GOLD_INPUT_COLUMNS)
    )
    return Warehouse.scratch(spark).table(model.spec).replace(metrics).read()


def _load_bronze_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialise(to_bronze(landed_rows(dataset.topic_messages(spark, data_dir))))


def warehouse_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap and populate the landing and checkpoint tables, rerun the bootstrap, and list the catalog."""
    warehouse = Warehouse.scratch(spark)
    bootstrap(warehouse)
    warehouse.table(LANDING).append(dataset.raw_events(spark, data_dir))
    warehouse.table(CHECKPOINTS).append(dataset.job_checkpoints(spark, data_dir))
    bootstrap(warehouse)
    return describe_catalog(warehouse)


def bronze_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze table: every landed row with normalised types and case."""
    return (
        Warehouse.scratch(spark)
        .table(BRONZE)
        .replace(derive_bronze(spark, data_dir))
        .read()
    )


def silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table: the latest delivery of each event."""
    return _build_silver_warehouse(spark, data_dir).read(SILVER)


def gold_revenue_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of payments and gross revenue per minute."""
    return _materialise_gold(spark, data_dir, layers.REVENUE_MODEL)


def gold_order_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of created and cancelled order lines and the cancellation rate per minute."""
    return _materialise_gold(spark, data_dir, layers.CANCELLATION_MODEL)


def gold_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of views, cart additions, checkouts and payments per minute."""
    return _materialise_gold(spark, data_dir, layers.FUNNEL_MODEL)


def warehouse_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all five tables, and report their control totals."""
    return build.compute_control_totals(
        build.build(Warehouse.scratch(spark), dataset.raw_events(spark, data_dir))
    )


def warehouse_gated_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a quality-gated build on 'all' landed rows, and another on the 'clean' rows that pass the bronze tests."""

    def run_build(run_name: str) -> list[tuple]:
        warehouse, landed = Warehouse.scratch(spark), dataset.raw_events(
            spark, data_dir
        )
        if run_name == "clean":
            landed = build.quarantine_invalid_rows(warehouse, landed)
        return [(run_name, *result) for result in build.gated_build(warehouse, landed)]

    results = [
        row
        for rows in run_concurrently(spark, run_build, ["all", "clean"])
        for row in rows
    ]
    return create_small_df(spark, results, f"run_name string, {build.OUTCOME_COLUMNS}")


def rerun_safety_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the same warehouse twice to check idempotency, and that keys are unique downstream of bronze."""
    return build.check_idempotency(
        Warehouse.scratch(spark), dataset.raw_events(spark, data_dir)
    )


def topic_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from messages to tested gold tables, and return the combined gold metrics."""
    warehouse = Warehouse.scratch(spark)
    messages = dataset.message_stream(spark, data_dir, DEFAULT_LIMITS.file_bytes)
    build.run_pipeline(warehouse, lambda: run_load(messages, warehouse))
    return gold_side_by_side(warehouse)


def schema_evolution_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from messages with old and new schemas, and count the landed and recoverable rows per schema.

    Every table enforces its declared schema on write, so the build itself is part of the check.
    """
    warehouse = Warehouse.scratch(spark)
    messages = materialise(
        prepare_messages(dataset.topic_messages(spark, data_dir), keep=OPTIONAL_FIELDS)
    )
    land_batch(warehouse, messages)
    build.build(warehouse, warehouse.read(LANDING))
    return evolution.count_message_shapes(messages)


def evolved_columns_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the optional payload fields as silver columns, and return them for each event."""
    wide_silver = silver.backfill_optional_fields(
        _build_silver_warehouse(spark, data_dir)
    )
    return wide_silver.read().select(
        "event_id", "event_type", "event_time", *OPTIONAL_FIELDS
    )


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the messages into the silver table, and return each row with its merge action."""
    warehouse = _build_silver_warehouse(spark, data_dir)
    batch = _load_bronze_batch(spark, data_dir)
    silver.merge_into_silver(warehouse, batch)
    return silver.with_merge_actions(
        warehouse.table(SILVER).last_replaced(), batch, warehouse.read(SILVER)
    )


def warehouse_incremental_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from the landed rows, land the messages, refresh all five tables, and report control totals."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table(LANDING).append(dataset.raw_events(spark, data_dir))
    incremental.refresh_layers(warehouse)
    with staged(prepare_messages(dataset.topic_messages(spark, data_dir))) as messages:
        land_batch(warehouse, messages)
    return build.compute_control_totals(incremental.refresh_layers(warehouse))


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the messages to the silver and gold tables, and return every gold metric that changed."""
    warehouse = _build_silver_warehouse(spark, data_dir)
    incremental.refresh_gold(warehouse)
    old_gold = materialise(gold_side_by_side(warehouse))
    silver.merge_into_silver(warehouse, _load_bronze_batch(spark, data_dir))
    incremental.refresh_gold(warehouse)
    return incremental.diff_gold_metrics(old_gold, gold_side_by_side(warehouse))


def event_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history table: every version of each event with its validity interval."""
    return history.rebuild_history(
        Warehouse.scratch(spark), derive_bronze(spark, data_dir)
    ).read()


def user_erasure(
    spark: SparkSession, data_dir: str, users: Collection[str] = ERASED_USERS
) -> DataFrame:
    """Populate the landing table, the lake and all layers, erase ``users``, and count the changed rows per table."""
    warehouse = Warehouse.scratch(spark)
    landing = warehouse.table(LANDING)
    lake = import_lake_table(warehouse, dataset.lake_events(spark, data_dir))
    landing.append(dataset.raw_events(spark, data_dir))
    tables = [landing, lake, *incremental.refresh_layers(warehouse)]
    fingerprints_before = run_concurrently(
        spark,
        lambda table: materialise(multiset.compute_fingerprints(table.read())),
        tables,
    )
    erasure.erase_users(warehouse, users)
    return union_all(
        multiset.compare(before, multiset.compute_fingerprints(table.read())).select(
            F.lit(table.spec.name).alias("table_name"),
            F.col("left_rows").alias("rows_before"),
            F.col("left_only").alias("removed_rows"),
            F.col("right_only").alias("added_rows"),
            F.col("right_rows").alias("rows_after"),
        )
        for table, before in zip(tables, fingerprints_before)
    )
