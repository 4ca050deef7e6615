"""Detects and repairs windows in which a lake table differs from its source."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.time import date_of, floor_to, within
from eventlake.lake.export import WINDOW_MINUTES
from eventlake.lake.tables import to_lake
from eventlake.operators import multiset
from eventlake.runtime import broadcast_if_small, collect_control_rows, materialise
from eventlake.sources.table import Table


@dataclass(frozen=True)
class Windows:
    """Tumbling ingestion-time windows of a fixed ``length``, extending in both directions from ``anchor``."""

    length: timedelta = timedelta(minutes=WINDOW_MINUTES)
    anchor: datetime = datetime.min

    def start_of(self, timestamp: datetime) -> datetime:
        return timestamp - (timestamp - self.anchor) % self.length

    def start(self) -> Column:
        """Return the start of each row's window."""
        offset = F.expr(
            f"INTERVAL {(self.anchor - datetime.min) % self.length // timedelta.resolution} MICROSECONDS"
        )
        return (
            floor_to(F.col("ingested_at") - offset, int(self.length.total_seconds()))
            + offset
        )

    def spanning(self, df: DataFrame) -> Column:
        """Return a predicate covering the first through the last window present in ``df``."""
        min_ts, max_ts = df.agg(F.min("ingested_at"), F.max("ingested_at")).first()
        return (
            within(
                "ingested_at",
                self.start_of(min_ts),
                self.start_of(max_ts) + self.length,
            )
            if min_ts
            else F.lit(False)
        )


def compare_windows(
    expected: DataFrame, lake: DataFrame, windows: Windows
) -> DataFrame:
    """Count source rows, lake rows, and the lake's missing and surplus rows per window."""
    return multiset.compare(
        expected, lake, by={"window_start": windows.start()}
    ).select(
        "window_start",
        F.col("left_rows").alias("source_rows"),
        F.col("right_rows").alias("lake_rows"),
        F.col("left_only").alias("missing_rows"),
        F.col("right_only").alias("surplus_rows"),
        (F.col("left_only") + F.col("right_only") == 0).alias("in_sync"),
    )


def reconcile(
    source: DataFrame, lake: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """Compare a lake with its source, window by window, over the range that the lake covers."""
    return compare_windows(
        to_lake(source.filter(windows.spanning(lake))), lake, windows
    )


def flag_faulty(
    df: DataFrame, comparison: DataFrame, flag_col: str, windows: Windows = Windows()
) -> DataFrame:
    """Add a boolean column flagging rows ingested in a window that ``comparison`` reports as out of sync."""
    out_of_sync = broadcast_if_small(
        comparison.filter(~F.col("in_sync")).select("window_start")
    )
    joined = df.join(out_of_sync, windows.start() == F.col("window_start"), "left")
    return joined.select(*df.columns, F.isnotnull("window_start").alias(flag_col))


def repair(
    source: DataFrame,
    lake: Table,
    windows: Windows = Windows(),
    predicate: Column | None = None,
) -> DataFrame:
    """Re-export out-of-sync windows, and return the pre-repair comparison of all windows.

    ``predicate`` selects the rows to check, by default from the lake's first window through its last. Only daily
    partitions with an out-of-sync window are rewritten. They are reconciled again before being published.
    """
    predicate = windows.spanning(lake.read()) if predicate is None else predicate
    expected = to_lake(source.filter(predicate))
    comparison = materialise(
        compare_windows(expected, lake.read().filter(predicate), windows)
    )
    inclusive_end = F.expr(
        f"window_start + INTERVAL {windows.length // timedelta.resolution - 1} MICROSECONDS"
    )
    dates = F.explode(F.sequence(date_of("window_start"), date_of(inclusive_end)))
    if days := {
        row[0]
        for row in collect_control_rows(
            comparison.filter("NOT in_sync").select(dates).distinct()
        )
    }:
        old_parts = lake.parts(on_days=days.__contains__)
        expected = expected.filter(date_of("ingested_at").isin(*days))
        combined = (
            lake.read(old_parts)
            .withColumn("again", F.lit(False))
            .union(expected.withColumn("again", F.lit(True)))
        )
        new_parts = lake.write(
            flag_faulty(combined, comparison, "faulty", windows).filter(
                "again = faulty"
            ),
            distributed=True,
        )
        if (
            not compare_windows(
                expected, lake.read(new_parts).filter(predicate), windows
            )
            .filter("NOT in_sync")
            .isEmpty()
        ):
            raise RuntimeError(
                f"{lake.spec.name} would still differ from its source, so it stays as it was"
            )
        lake.publish(new_parts, old_parts)
    return comparison
