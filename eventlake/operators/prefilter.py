"""Prefilter a wide table with a Bloom-style filter so that most rows avoid a shuffle.

Hashes of the relevant keys set bits in a fixed-size bitmap, whose non-zero words are broadcast. A row whose
bit is unset cannot match. A false positive only passes an extra row to the exact step that follows, so the
bitmap affects performance but never correctness.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.operators.skew import estimate_hot_keys, salted_join
from eventlake.runtime import fits_broadcast, union_all

# At most 32 MB including word indexes. The false positive rate is about 5% at seven million keys.
BITMAP_WORDS = 2**21


def flag_candidates(
    rows: DataFrame, digest: Column, digests: DataFrame, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, which is false only if the row's ``digest`` is definitely not in ``digests.digest``."""

    def word_index(hash_value: Column) -> Column:
        return F.pmod(F.shiftright(hash_value, 6), F.lit(BITMAP_WORDS))

    def bit_mask(hash_value: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("long"), hash_value.bitwiseAND(63).cast("int")
        )

    bitmap = digests.groupBy(word_index(F.col("digest")).alias("_word")).agg(
        F.bit_or(bit_mask(F.col("digest"))).alias("_bits")
    )
    joined = rows.join(
        F.broadcast(bitmap), word_index(digest) == F.col("_word"), "left"
    )
    is_candidate = F.coalesce(
        F.col("_bits").bitwiseAND(bit_mask(digest)) != 0, F.lit(False)
    )
    return joined.withColumn(flag_column, is_candidate).drop("_word", "_bits")


def split_candidates(rows: DataFrame, key: str, digests: DataFrame) -> list[DataFrame]:
    """Split rows into those whose key hash may be in ``digests.digest`` and the rest. Equal keys stay together."""
    flagged = flag_candidates(rows, F.xxhash64(key), digests, "_candidate")
    return [
        flagged.filter(F.col("_candidate") == is_candidate).drop("_candidate")
        for is_candidate in (True, False)
    ]


def selective_join(
    rows: DataFrame, partners: DataFrame, key: str, how: str, small: bool | None = None
) -> DataFrame:
    """Perform a ``left``, ``left_semi`` or ``left_anti`` join optimised for a low match rate.

    ``partners`` is broadcast if it is ``small``, which is measured when not specified. Otherwise only rows
    that may have a match are shuffled.
    """
    if fits_broadcast(partners) if small is None else small:
        return rows.join(F.broadcast(partners), key, how)
    candidates, unmatched = split_candidates(
        rows, key, partners.select(F.xxhash64(key).alias("digest"))
    )
    lookup = partners if how == "left" else partners.select(key).distinct()
    joined = salted_join(
        candidates, lookup, [key], how, estimate_hot_keys(rows.select(key))
    )
    return joined if how == "left_semi" else union_all([joined, unmatched])


class KeyFilter:
    """A reusable filter on the keys of a stored or cached DataFrame. The broadcast size check runs only once."""

    def __init__(self, rows: DataFrame, key: str):
        self._keys, self._key = rows.select(key), key
        self._small = fits_broadcast(self._keys)

    def matching(self, rows: DataFrame) -> DataFrame:
        return selective_join(rows, self._keys, self._key, "left_semi", self._small)

    def others(self, rows: DataFrame) -> DataFrame:
        return selective_join(rows, self._keys, self._key, "left_anti", self._small)
