"""Sessionise events into time spans separated by inactivity gaps."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.measures import sums
from eventlake.functions.time import period_number, plus_seconds


def aggregate_to_spans(
    events: DataFrame,
    key: str,
    time_column: str,
    gap_seconds: int,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Aggregate events into one span (``start``, ``end``, measures) per key and ``gap_seconds`` time bucket.

    A bucket cannot contain a gap longer than ``gap_seconds``. Pre-aggregating leaves ``merge_spans`` at most
    one row per key and bucket to sort, regardless of event volume.
    """
    return (
        events.groupBy(key, period_number(time_column, gap_seconds).alias("_period"))
        .agg(
            F.min(time_column).alias("start"),
            F.max(time_column).alias("end"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
        .drop("_period")
    )


def merge_spans(spans: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap_seconds`` apart, summing all other columns."""
    measures = [name for name in spans.columns if name not in (key, "start", "end")]
    window = Window.partitionBy(key).orderBy("start")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_after_pause", F.col("start") > plus_seconds(max_previous_end, gap_seconds)
        )
        .withColumn("_pauses", F.count_if("_after_pause").over(window))
        .groupBy(key, "_pauses")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *sums(*measures))
        .drop("_pauses")
    )
