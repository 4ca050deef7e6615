"""Entry points for running data quality tests, audits and profiles on a dataset."""

from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from eventlake.plans.layers import (
    GOLD_INPUT_COLUMNS,
    GOLD_MODELS,
    REVENUE_MODEL,
    derive_bronze,
    aggregate_minute_metrics,
    derive_silver,
    silver_ingestion_times,
)
from eventlake.quality import checks, data_tests, freshness, payloads, profile
from eventlake.runtime import materialise, union_all
from eventlake.sources import dataset
from eventlake.sources.registry import get_latest_contract
from eventlake.sources.warehouse import BRONZE, SILVER

# Default freshness check times, fixed so that results are reproducible.
CHECK_TIMES = (
    datetime(2025, 3, 10, 0, 15),
    datetime(2025, 3, 10, 1),
    datetime(2025, 3, 10, 3),
)
EXAMPLE_CHECKS = Path(__file__).with_name("example_checks.json")


def warehouse_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared data tests on bronze and silver."""
    return data_tests.evaluate_declared(
        {
            BRONZE.short_name: derive_bronze(spark, data_dir),
            SILVER.short_name: derive_silver(spark, data_dir, ["event_id"]),
        }
    )


def configured_quality_checks(
    spark: SparkSession,
    data_dir: str,
    settings: Path = EXAMPLE_CHECKS,
    now: datetime = CHECK_TIMES[0],
) -> DataFrame:
    """Run the checks from a config file on the landing, lake, silver and revenue tables."""
    tables = {
        "raw_events": dataset.raw_events(spark, data_dir),
        "lake_events": dataset.lake_events(spark, data_dir),
        SILVER.short_name: derive_silver(spark, data_dir),
        REVENUE_MODEL.spec.short_name: REVENUE_MODEL.from_silver(
            derive_silver(spark, data_dir, GOLD_INPUT_COLUMNS)
        ),
    }
    return checks.run_checks(
        spark,
        tables.__getitem__,
        now,
        checks.parse_checks(settings.read_text(encoding="utf-8")),
    )


def business_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows that violate each cross-field business rule."""
    return data_tests.business_rule_failures(derive_bronze(spark, data_dir))


def source_freshness(
    spark: SparkSession, data_dir: str, checked_at: Sequence[datetime] = CHECK_TIMES
) -> DataFrame:
    """Check the freshness of the landing table at each of the given times."""
    return freshness.check_freshness(dataset.raw_events(spark, data_dir), checked_at)


def freshness_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every interval in which the freshness check would have warned or failed."""
    return freshness.outages(dataset.raw_events(spark, data_dir))


def ingest_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ingestion delay by day and device."""
    return freshness.delay_profile(derive_bronze(spark, data_dir))


def schema_version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the schema versions that producers use each day, validated against the registry."""
    return payloads.count_version_usage(
        dataset.raw_events(spark, data_dir), dataset.schema_registry(spark, data_dir)
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every payload field and JSON type to detect schema drift."""
    contract = get_latest_contract(dataset.schema_registry(spark, data_dir))
    return payloads.detect_field_drift(dataset.raw_events(spark, data_dir), contract)


def payload_column_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List mismatches between the landing table's columns and each row's payload."""
    return payloads.column_mismatches(dataset.raw_events(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the landing table."""
    return profile.column_profile(dataset.raw_events(spark, data_dir))


def column_width_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landing table values that exceed their column's byte limit."""
    return profile.width_overflows(dataset.raw_events(spark, data_dir))


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every event ID that was delivered more than once."""
    return profile.repeated_ids(derive_bronze(spark, data_dir))


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row and distinct event ID counts by ingestion date across landing, bronze, silver and lake."""
    bronze_df = derive_bronze(spark, data_dir)
    return profile.count_rows_by_layer(
        {
            "raw": dataset.raw_events(spark, data_dir),
            "bronze": bronze_df,
            "silver": silver_ingestion_times(bronze_df),
            "lake": dataset.lake_events(spark, data_dir),
        }
    )


def latest_events_by_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ten rows from the landing table and the latest five each from bronze and silver."""
    bronze_df = derive_bronze(spark, data_dir)
    return union_all(
        [
            profile.get_latest_rows(dataset.raw_events(spark, data_dir), "raw", 10),
            profile.get_latest_rows(bronze_df, "bronze", 5),
            profile.get_latest_rows(
                profile.get_latest_silver_rows(bronze_df, 5), "silver", 5
            ),
        ]
    )


def latest_gold_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ten minutes of each gold table."""
    metrics_df = materialise(
        aggregate_minute_metrics(derive_silver(spark, data_dir, GOLD_INPUT_COLUMNS))
    )
    return profile.get_latest_minutes(
        {
            model.spec.short_name: model.from_figures(metrics_df)
            for model in GOLD_MODELS
        },
        10,
    )
