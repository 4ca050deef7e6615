"""Exact quantiles without collecting a group's values in a single task."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.operators.running import with_running_aggregate


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], block: Column
) -> DataFrame:
    """Add the cumulative count and group total that ``quantile`` needs to a histogram.

    ``histogram`` has one row per group and distinct ``value``, with its ``frequency``. ``block`` assigns
    values to ordered ranges, as required by ``with_running_aggregate``. Null keys also form groups.
    """
    grouped = histogram.withColumn("_group", F.struct(*keys))
    cumulative_counts = with_running_aggregate(
        grouped,
        F.sum,
        {"_reached": F.col("frequency")},
        keys=["_group"],
        block=block,
        order=["value"],
        include_own_row=True,
    )
    totals = grouped.groupBy("_group").agg(F.sum("frequency").alias("_total"))
    return cumulative_counts.join(totals, "_group").drop("_group")


def quantile(share: Fraction) -> Column:
    """Return an aggregate expression for the smallest value whose cumulative fraction is at least ``share``."""
    meets_threshold = (
        F.col("_reached") * share.denominator >= F.col("_total") * share.numerator
    )
    return F.min(F.when(meets_threshold, F.col("value")))
