"""Salt hot keys to handle join skew that Spark does not mitigate automatically.

Spark splits a skewed join only if both sides come directly from a shuffle. This excludes a side that was just
aggregated by the join key, the usual pattern for joining group aggregates back to their rows. Spark also
detects skew by compressed size, which understates partitions with many identical rows.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.runtime import create_small_df

ROWS_PER_PART = 100_000

# Any key beyond this limit accounts for less than 0.01% of rows and is joined without salting.
_MAX_HOT_KEYS = 10_000
_SAMPLES_PER_SALT = 100

# Maps each hot key's hash to its number of salt buckets.
HotKeys = Mapping[int, int]


def estimate_hot_keys(keys: DataFrame) -> HotKeys:
    """Sample ``keys`` to find those too frequent for one task. Errors affect load balance, not correctness."""
    sample_fraction = min(1.0, _SAMPLES_PER_SALT / ROWS_PER_PART)
    sample_counts = (
        keys.sample(fraction=sample_fraction, seed=0)
        .groupBy(F.xxhash64(*keys.columns).alias("digest"))
        .count()
    )
    salt_counts = sample_counts.select(
        "digest", (F.col("count") / (sample_fraction * ROWS_PER_PART)).alias("parts")
    )
    hot_keys = (
        salt_counts.filter("parts > 1").orderBy(F.desc("parts")).take(_MAX_HOT_KEYS)
    )
    return {digest: math.ceil(num_salts) for digest, num_salts in hot_keys}


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join to a lookup table with few rows per key, salting hot keys to avoid skew.

    Supports ``inner``, ``left``, ``left_semi`` and ``left_anti`` joins. Each row of a hot key is assigned a
    salt bucket, and the key's lookup rows are replicated to all its buckets. If ``hot`` is not provided,
    estimating the hot keys takes an extra pass over ``rows``.
    """
    hot = estimate_hot_keys(rows.select(*keys)) if hot is None else hot
    if not hot:
        return rows.join(lookup, list(keys), how)
    salt_counts = F.broadcast(
        create_small_df(rows.sparkSession, hot.items(), "_digest bigint, _parts bigint")
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.join(
            salt_counts, F.xxhash64(*keys) == F.col("_digest"), "left"
        ).fillna({"_parts": 1})

    salt = F.pmod(F.xxhash64(*rows.columns, F.spark_partition_id()), "_parts")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    salted_rows = with_salt_count(rows).select(*rows.columns, salt.alias("_salt"))
    replicated_lookup = with_salt_count(lookup).select(
        *lookup.columns, all_salts.alias("_salt")
    )
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
