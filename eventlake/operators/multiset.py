"""Multiset comparison of tables: duplicates are counted and nulls compare as equal.

Each row is represented by two independent 64-bit hashes, so a comparison shuffles a 16-byte fingerprint
regardless of row width. The probability of any collision among a trillion distinct rows is about 1e-15.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.measures import or_zero

_HASH_COLUMNS = ("_first_hash", "_second_hash")


def row_hashes(df: DataFrame) -> dict[str, Column]:
    """Return the two row hash expressions, keyed by column name."""
    # Spark's hash skips nulls, so null flags are needed to detect a value moving to an adjacent null column.
    hash_inputs = [*df.columns, *map(F.isnull, df.columns)]
    return {
        name: F.xxhash64(F.lit(seed), *hash_inputs)
        for seed, name in enumerate(_HASH_COLUMNS)
    }


def compute_fingerprints(df: DataFrame) -> DataFrame:
    """Return a compact fingerprint of each row for later comparison."""
    return df.withColumns(row_hashes(df)).select(*_HASH_COLUMNS)


def _union_with_hashes(left: DataFrame, right: DataFrame) -> DataFrame:
    combined = left.withColumn("_left", F.lit(True)).unionByName(
        right.withColumn("_left", F.lit(False))
    )
    return combined.withColumns(row_hashes(left))


def compare(
    left: DataFrame, right: DataFrame, by: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count total rows (``left_rows``, ``right_rows``) and unmatched rows (``left_only``, ``right_only``).

    Returns one row per group of the named expressions in ``by``, or a single row if there are none.
    Duplicates are aggregated before the shuffle, so they do not cause skew.
    """
    by = by or {}
    row_counts = (
        _union_with_hashes(left, right)
        .groupBy(*_HASH_COLUMNS, *[expr.alias(name) for name, expr in by.items()])
        .agg(
            F.count_if("_left").alias("_in_left"),
            F.count_if(~F.col("_left")).alias("_in_right"),
        )
    )
    count_diff = F.col("_in_left") - F.col("_in_right")
    return row_counts.groupBy(*by).agg(
        or_zero(F.sum("_in_left")).alias("left_rows"),
        or_zero(F.sum("_in_right")).alias("right_rows"),
        or_zero(F.sum(F.greatest(count_diff, F.lit(0)))).alias("left_only"),
        or_zero(F.sum(F.greatest(-count_diff, F.lit(0)))).alias("right_only"),
    )


def same_checksum(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two tables have the same row count and row hash sums.

    No input rows are shuffled, so this is a cheap way to verify a copy.
    """
    sign = F.when(F.col("_left"), 1).otherwise(-1)
    hash_sums = [
        F.sum(F.col(name).cast("decimal(20,0)") * sign) for name in _HASH_COLUMNS
    ]
    return not any(_union_with_hashes(left, right).agg(F.sum(sign), *hash_sums).first())
