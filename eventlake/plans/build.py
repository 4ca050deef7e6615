"""Full rebuilds of the bronze, silver and gold layers, with their data quality checks."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.measures import money_sum, or_zero, revenue
from eventlake.operators import multiset
from eventlake.plans.bootstrap import bootstrap
from eventlake.plans.incremental import QUARANTINE, landing_marks, refresh_gold
from eventlake.plans.layers import GOLD_MODELS, GoldModel, to_bronze
from eventlake.plans.silver import rebuild_silver
from eventlake.quality.data_tests import (
    TEST_RESULTS,
    get_declared_tests,
    evaluate,
    evaluate_declared,
    fails_any_test,
)
from eventlake.runtime import run_concurrently, union_all
from eventlake.schema import MONEY
from eventlake.sources.table import Marks, Table
from eventlake.sources.warehouse import BRONZE, LANDING, SILVER, Warehouse

EVENT_LAYERS = (BRONZE, SILVER)


class Outcome(NamedTuple):
    """The result of a gated build for one table: 'built', 'failed' or 'skipped'."""

    table_name: str
    outcome: str
    row_count: int | None = None
    failed_tests: int | None = None


OUTCOME_COLUMNS = (
    "table_name string, outcome string, row_count bigint, failed_tests int"
)


def _write_layers(
    warehouse: Warehouse,
    landing_df: DataFrame,
    gold_models: Sequence[GoldModel],
    marks: Marks | None,
) -> Iterator[list[Table]]:
    """Rebuild each layer from the stored upstream layer, yielding its tables before starting the next."""
    bronze = warehouse.table(BRONZE).replace(to_bronze(landing_df), marks)
    yield [bronze]
    yield [rebuild_silver(warehouse, bronze.read(), marks)]
    yield refresh_gold(warehouse, gold_models)


def build(
    warehouse: Warehouse,
    landing_df: DataFrame,
    gold_models: Sequence[GoldModel] = GOLD_MODELS,
    marks: Marks | None = None,
) -> list[Table]:
    """Rebuild the selected gold tables and their upstream layers, and return the tables written."""
    return [
        table
        for layer in _write_layers(warehouse, landing_df, gold_models, marks)
        for table in layer
    ]


def gated_build(
    warehouse: Warehouse,
    landing_df: DataFrame,
    gold_models: Sequence[GoldModel] = GOLD_MODELS,
    marks: Marks | None = None,
) -> list[Outcome]:
    """Rebuild like ``build``, but test each layer and skip downstream layers if a test fails."""
    specs = [*EVENT_LAYERS, *(model.spec for model in gold_models)]
    outcomes = {spec.short_name: Outcome(spec.short_name, "skipped") for spec in specs}
    for layer in _write_layers(warehouse, landing_df, gold_models, marks):
        layer_outcomes = run_concurrently(warehouse.spark, _test_table, layer)
        outcomes.update({outcome.table_name: outcome for outcome in layer_outcomes})
        if any(outcome.failed_tests for outcome in layer_outcomes):
            break
    return list(outcomes.values())


def _test_table(table: Table) -> Outcome:
    name, df = table.spec.short_name, table.read()
    tests = get_declared_tests(name)
    failed_count = (
        evaluate(df, tests).filter(F.col("status") == "fail").count() if tests else 0
    )
    return Outcome(
        name, "failed" if failed_count else "built", df.count(), failed_count
    )


def quarantine_invalid_rows(
    warehouse: Warehouse, landing_df: DataFrame, marks: Marks | None = None
) -> DataFrame:
    """Write rows that would fail a bronze test to the quarantine table, and return the valid rows."""
    bronze_df = to_bronze(landing_df)
    is_invalid = fails_any_test(get_declared_tests(BRONZE.short_name))
    warehouse.table(QUARANTINE).replace(bronze_df.filter(is_invalid), marks)
    return bronze_df.filter(~is_invalid)


def read_landing_snapshot(
    warehouse: Warehouse, quarantine: bool = False
) -> tuple[DataFrame, Marks]:
    """Return a landing table snapshot for a build, and the marks from which an incremental refresh resumes."""
    marks = landing_marks(warehouse, quarantine)
    landing_df = warehouse.table(LANDING).read_appends(None, marks[LANDING.name])
    return (
        quarantine_invalid_rows(warehouse, landing_df, marks)
        if quarantine
        else landing_df
    ), marks


def run_declared_tests(warehouse: Warehouse) -> DataFrame:
    """Test the stored bronze and silver tables, and write the outcomes to the results table."""
    outcomes = evaluate_declared(
        {spec.short_name: warehouse.read(spec) for spec in EVENT_LAYERS}
    )
    return warehouse.table(TEST_RESULTS).replace(outcomes).read()


def run_pipeline(warehouse: Warehouse, load_landing: Callable[[], object]) -> DataFrame:
    """Bootstrap the warehouse, load the landing table, rebuild all layers, and return the test results."""
    bootstrap(warehouse)
    load_landing()
    landing_df, marks = read_landing_snapshot(warehouse)
    build(warehouse, landing_df, marks=marks)
    return run_declared_tests(warehouse)


def compute_control_totals(tables: Sequence[Table]) -> DataFrame:
    """Return each table's row count, event count and revenue for reconciliation across layers."""

    def compute_table_totals(table: Table) -> DataFrame:
        df = table.read()
        if "event_id" in df.columns:
            event_count = F.count("*")
            gross_revenue = revenue()
        else:
            event_count = or_zero(
                F.sum(
                    sum(F.col(name) for name in df.columns if name.endswith("_count"))
                )
            )
            gross_revenue = (
                money_sum("gross_revenue")
                if "gross_revenue" in df.columns
                else F.lit(None).cast(MONEY)
            )
        return df.agg(
            F.lit(table.spec.name).alias("table_name"),
            F.count("*").alias("row_count"),
            event_count.alias("event_count"),
            gross_revenue.alias("gross_revenue"),
        )

    return union_all(map(compute_table_totals, tables))


def check_idempotency(
    warehouse: Warehouse, landing_df: DataFrame, marks: Marks | None = None
) -> DataFrame:
    """Build twice in the same warehouse and count the differing rows and duplicate keys per table."""
    build(warehouse, landing_df, marks=marks)
    return compare_with_last_build(build(warehouse, landing_df, marks=marks))


def compare_with_last_build(tables: Sequence[Table]) -> DataFrame:
    """Compare newly rebuilt tables with their previous versions."""

    def compare_table(table: Table) -> DataFrame:
        before = table.last_replaced()
        after = table.read()
        key = "event_id" if "event_id" in after.columns else "metric_minute"
        differences = multiset.compare(before, after).select(
            F.col("left_rows").alias("first_rows"),
            F.col("right_rows").alias("second_rows"),
            (F.col("left_only") + F.col("right_only")).alias("differing_rows"),
        )
        duplicate_counts = (
            after.groupBy(key)
            .count()
            .agg(F.count_if(F.col("count") > 1).alias("repeated_keys"))
        )
        metrics = union_all([differences, duplicate_counts])
        table_name = F.lit(table.spec.short_name).alias("table_name")
        return metrics.agg(
            table_name, *[F.max(column).alias(column) for column in metrics.columns]
        )

    return union_all(map(compare_table, tables))
