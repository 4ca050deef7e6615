"""As-of join: match each row with the nearest earlier or later row of another table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.time import HOUR, period_number, plus_seconds
from eventlake.operators.running import with_running_aggregate
from eventlake.runtime import union_all


def asof_join(
    left: DataFrame,
    right: DataFrame,
    *,
    keys: Sequence[str],
    time: str,
    tolerance_seconds: int,
    forward: bool = False,
) -> DataFrame:
    """Add a ``match`` struct to each left row with the nearest right row on the same join keys, or null.

    The match is the latest right row at or before the left timestamp (with ``forward``, the earliest at or
    after it), within ``tolerance_seconds``. It contains the right row's timestamp and other non-key columns.
    Timestamp ties are broken by the greatest values of those columns, or the least with ``forward``.

    To avoid a range join, both sides are aggregated to one row per key and timestamp. A running min or max
    propagates the nearest match, which is then equi-joined back to the left side.
    """
    nearest_agg = F.min if forward else F.max
    value_columns = [name for name in right.columns if name not in (*keys, time)]
    combined = union_all(
        [
            right.select(*keys, time, F.struct(time, *value_columns).alias("match")),
            left.select(*keys, time, F.lit(True).alias("_wanted")),
        ]
    )
    timeline = (
        combined.dropna(subset=[*keys, time])
        .groupBy(*keys, time)
        .agg(nearest_agg("match").alias("match"), F.max("_wanted").alias("_wanted"))
    )
    hour = period_number(time, HOUR)
    filled = with_running_aggregate(
        timeline,
        nearest_agg,
        {"match": F.col("match")},
        keys=keys,
        block=-hour if forward else hour,
        order=[F.desc(time) if forward else F.asc(time)],
        include_own_row=True,
    )
    within_tolerance = F.col("match")[time].between(
        plus_seconds(time, -tolerance_seconds), plus_seconds(time, tolerance_seconds)
    )
    matches = filled.filter(F.col("_wanted") & within_tolerance).drop("_wanted")
    return left.join(matches, [*keys, time], "left")
