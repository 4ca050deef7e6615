"""Landing table freshness checks, outage detection and ingestion delay profiling."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.measures import or_zero
from eventlake.functions.time import (
    MINUTE,
    SECOND,
    WEEK,
    at,
    date_of,
    floor_to,
    period_number,
    seconds_between,
)
from eventlake.operators.quantiles import quantile, with_cumulative_counts
from eventlake.operators.running import with_running_aggregate
from eventlake.schema import ALLOWED_DELAY_SECONDS


@dataclass(frozen=True)
class FreshnessThresholds:
    """Warning and error thresholds for the time since a table last received a row."""

    warn_after_minutes: int = 30
    error_after_minutes: int = 120

    def __post_init__(self) -> None:
        if not 0 < self.warn_after_minutes <= self.error_after_minutes:
            raise ValueError(
                f"the limits must be positive, and the warning must not come after the error: {self}"
            )

    def status(self, seconds_column: str) -> Column:
        """Classify a column of elapsed seconds as 'pass', 'warn' or 'error'. Null is an error."""
        seconds = F.col(seconds_column)
        pass_case = F.when(seconds <= self.warn_after_minutes * MINUTE, "pass")
        return pass_case.when(
            seconds <= self.error_after_minutes * MINUTE, "warn"
        ).otherwise("error")


def check_freshness(
    landed: DataFrame,
    check_times: Sequence[datetime],
    limits: FreshnessThresholds = FreshnessThresholds(),
) -> DataFrame:
    """Return the latest row's age and freshness status at each check time. An empty table gets the status 'error'."""
    return (
        landed.agg(F.max("ingested_at").alias("max_ingested_at"))
        .select(
            F.explode(F.array(*map(at, check_times))).alias("checked_at"),
            "max_ingested_at",
        )
        .withColumn(
            "age_seconds",
            seconds_between(floor_to("max_ingested_at", SECOND), "checked_at"),
        )
        .withColumn("status", limits.status("age_seconds"))
    )


def outages(
    landed: DataFrame, limits: FreshnessThresholds = FreshnessThresholds()
) -> DataFrame:
    """Return every past ingestion gap that exceeded the warning or error threshold.

    Such a gap cannot fit inside one period as long as the warning threshold, so only the first and last
    ingestion timestamps of each period need to be sorted.
    """
    periods = landed.groupBy(
        period_number("ingested_at", limits.warn_after_minutes * MINUTE).alias("period")
    ).agg(
        floor_to(F.min("ingested_at"), SECOND).alias("gap_end"),
        floor_to(F.max("ingested_at"), SECOND).alias("last_stamp"),
    )
    gaps = with_running_aggregate(
        periods,
        F.max,
        {"gap_start": F.col("last_stamp")},
        keys=[],
        block=period_number("gap_end", WEEK),
        order=["period"],
        include_own_row=False,
    )
    return (
        gaps.select(
            "gap_start",
            "gap_end",
            seconds_between("gap_start", "gap_end").alias("gap_seconds"),
        )
        .filter(F.col("gap_seconds") > limits.warn_after_minutes * MINUTE)
        .withColumn("status", limits.status("gap_seconds"))
    )


def delay_profile(bronze: DataFrame) -> DataFrame:
    """Compute early and late row counts and exact ingestion delay percentiles per ingestion date and device."""
    delay = period_number("ingested_at", SECOND) - period_number("event_time", SECOND)
    histogram = bronze.groupBy(
        date_of("ingested_at").alias("ingest_date"), "device", delay.alias("value")
    ).agg(F.count("*").alias("frequency"))

    def count_rows_where(condition: Column) -> Column:
        return or_zero(F.sum(F.when(condition, F.col("frequency"))))

    return (
        with_cumulative_counts(
            histogram, ["ingest_date", "device"], block=F.floor(F.col("value") / WEEK)
        )
        .groupBy("ingest_date", "device")
        .agg(
            F.sum("frequency").alias("row_count"),
            count_rows_where(F.col("value") < 0).alias("early_rows"),
            count_rows_where(F.col("value") > ALLOWED_DELAY_SECONDS).alias("late_rows"),
            *[
                quantile(Fraction(percent, 100)).alias(f"p{percent}_seconds")
                for percent in (50, 95, 99)
            ],
            F.max("value").alias("max_seconds"),
        )
    )
