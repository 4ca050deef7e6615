"""Declarative column-level data tests and cross-field business rules for events."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.labels import lookup
from eventlake.functions.measures import is_type, or_zero
from eventlake.runtime import union_all
from eventlake.schema import (
    COUNT,
    CURRENCIES,
    DEVICES,
    EVENT_TYPES,
    PAYMENT_METHODS,
    SOURCES,
    STATUS_BY_TYPE,
    STATUSES,
    TEXT,
    build_schema,
)
from eventlake.sources.spec import TableSpec

TEST_RESULTS = TableSpec(
    "meta.data_test_results",
    "Outcome of each declared data test in the latest run",
    build_schema(
        ("table_name", TEXT, "Tested table"),
        ("column_name", TEXT, "Tested column"),
        ("test_name", TEXT, "not_null, unique or accepted_values"),
        ("failures", COUNT, "Null rows, repeated values or unaccepted values"),
        ("failing_rows", COUNT, "Rows that offend"),
        ("status", TEXT, "pass or fail"),
    ),
)


@dataclass(frozen=True)
class DataTest:
    """A ``not_null``, ``unique`` or ``accepted_values`` test. Null values fail only ``not_null``."""

    table: str
    column: str
    kind: str
    accepted: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.kind not in ("not_null", "unique", "accepted_values"):
            raise ValueError(f"unknown kind of test: {self.kind!r}")

    def suspects(self) -> Column:
        """Return a predicate for failing rows or, for ``unique``, the candidate rows to check for duplicates."""
        value = F.col(self.column)
        if self.kind == "not_null":
            return value.isNull()
        if self.kind == "accepted_values":
            return value.isNotNull() & ~value.isin(*self.accepted)
        return value.isNotNull()


DECLARED_TESTS = (
    DataTest("bronze_events", "event_id", "not_null"),
    DataTest("bronze_events", "event_type", "accepted_values", EVENT_TYPES),
    DataTest("bronze_events", "event_time", "not_null"),
    DataTest("bronze_events", "status", "accepted_values", STATUSES),
    DataTest("silver_events", "event_id", "unique"),
    DataTest("silver_events", "event_id", "not_null"),
)


def get_declared_tests(table_name: str) -> list[DataTest]:
    return [test for test in DECLARED_TESTS if test.table == table_name]


def fails_any_test(tests: Sequence[DataTest]) -> Column:
    """Return a predicate for rows that fail any row-level test, ignoring ``unique`` tests."""
    return reduce(
        or_, [test.suspects() for test in tests if test.kind != "unique"], F.lit(False)
    )


def evaluate(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Run a table's tests in one scan and return one result row per test, even if other tests fail."""
    candidate_exprs = [
        F.struct(
            F.when(test.suspects(), index).alias("test"),
            F.col(test.column).cast("string").alias("value"),
        )
        for index, test in enumerate(tests)
    ]
    candidate_counts = (
        df.select(F.inline(F.array(*candidate_exprs)))
        .dropna(subset="test")
        .groupBy("test", "value")
        .count()
    )

    def build_result(index: int, test: DataTest) -> Column:
        is_failure = (F.col("test") == index) & (
            F.col("count") > (1 if test.kind == "unique" else 0)
        )
        failing_rows = or_zero(F.sum(F.when(is_failure, F.col("count"))))
        return F.struct(
            F.lit(test.table).alias("table_name"),
            F.lit(test.column).alias("column_name"),
            F.lit(test.kind).alias("test_name"),
            (failing_rows if test.kind == "not_null" else F.count_if(is_failure)).alias(
                "failures"
            ),
            failing_rows.alias("failing_rows"),
        )

    results = candidate_counts.agg(
        F.array(
            *[build_result(*indexed_test) for indexed_test in enumerate(tests)]
        ).alias("outcomes")
    )
    return results.select(F.inline("outcomes")).withColumn(
        "status", _status("failures")
    )


def evaluate_declared(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run the declared tests for each named table."""
    return union_all(
        evaluate(df, get_declared_tests(name)) for name, df in tables.items()
    )


def _status(failures_column: str) -> Column:
    return F.when(F.col(failures_column) == 0, "pass").otherwise("fail")


def _null_exactly_for(
    event_types: Sequence[str], first_column: str, second_column: str
) -> Column:
    expect_null = is_type(*event_types)
    return (F.isnull(first_column) == expect_null) & (
        F.isnull(second_column) == expect_null
    )


def business_rule_failures(bronze: DataFrame) -> DataFrame:
    """Count the violations of each business rule among events of a known type."""
    rules = {
        "status_fits": F.col("status") == lookup(STATUS_BY_TYPE, F.col("event_type")),
        "ids_fit": _null_exactly_for(["page_view"], "order_id", "product_id"),
        "amounts_fit": _null_exactly_for(
            ["page_view", "checkout_started"], "quantity", "price"
        ),
        "currency_known": F.col("currency").isin(*CURRENCIES),
        "payment_method_known": F.col("payment_method").isin(*PAYMENT_METHODS),
        "device_known": F.col("device").isin(*DEVICES),
        "source_known": F.col("source").isin(*SOURCES),
    }
    result_exprs = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count("*").alias("checked_rows"),
            (F.count("*") - F.count_if(predicate)).alias("failing_rows"),
        )
        for name, predicate in rules.items()
    ]
    return (
        bronze.filter(is_type(*EVENT_TYPES))
        .agg(F.array(*result_exprs).alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumn("status", _status("failing_rows"))
    )
