"""Select the top-ranked rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, with a 1-based row number in ``place``.

    Spark plans a filtered ``row_number`` as a group limit on both sides of the shuffle. Each task therefore
    shuffles at most ``n`` rows per key, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def max_row_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_columns: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_columns`` values for each key, treating nulls as lowest."""
    return top_n_per_key(
        df, keys, [F.desc_nulls_last(name) for name in order_columns], 1
    ).drop("place")
