"""Running aggregates over keys with too many rows for a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.runtime import union_all


def with_running_aggregate(
    df: DataFrame,
    aggregate: Callable[[str], Column],
    values: Mapping[str, Column],
    *,
    keys: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
    include_own_row: bool,
) -> DataFrame:
    """Add a running aggregate column for each of ``values``, partitioned by ``keys``.

    A plain window would sort each key in a single task. Instead, ``block``, which must be non-decreasing in
    ``order``, sub-partitions each key. Each block is seeded with one row that aggregates all preceding blocks,
    so a window partition holds either one block or one row per block. ``aggregate`` must be able to merge its
    own partial results, like ``min``, ``max`` and ``sum``. The input is read twice.
    """
    blocked_df = df.withColumns({**values, "_block": block})
    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        blocked_df.groupBy(*keys, "_block")
        .agg(*[aggregate(name).alias(name) for name in values])
        .withColumns(
            {name: aggregate(name).over(preceding_blocks_window) for name in values}
        )
        .dropna("all", subset=list(values))
    )
    within_block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_own", *order)
        .rowsBetween(
            Window.unboundedPreceding, Window.currentRow if include_own_row else -1
        )
    )
    return (
        union_all(
            [
                blocked_df.withColumn("_own", F.lit(True)),
                prefix_aggregates.withColumn("_own", F.lit(False)),
            ]
        )
        .withColumns(
            {name: aggregate(name).over(within_block_window) for name in values}
        )
        .filter("_own")
        .drop("_own", "_block")
    )
