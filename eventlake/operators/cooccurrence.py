"""Find frequent item pairs exactly, without enumerating all pairs in every basket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.operators.skew import salted_join
from eventlake.runtime import materialise

_ITEMS_PER_TILE = 256


def find_frequent_pairs(basket_items: DataFrame) -> DataFrame:
    """Return the item pairs that co-occur in at least two baskets.

    ``basket_items`` must contain distinct, non-null (``basket``, ``item``) rows and is read several times.
    The result has ``item_a`` < ``item_b``, their co-occurrence count ``together``, and the per-item basket
    counts ``baskets_a`` and ``baskets_b``.

    Uses prefix filtering from set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006). Each item's largest
    basket is excluded from candidate generation. Items that share two baskets still co-occur in the smaller
    one, while the largest basket overall, and any that shares few items with a larger one, generates few or
    no pairs. Only the smaller of a pair's two excluded baskets can contain both items, so one lookup
    completes the count.
    """
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    items_with_size = salted_join(basket_items, basket_sizes, ["basket"])
    item_stats = materialise(
        items_with_size.groupBy("item")
        .agg(
            F.count("*").alias("baskets"),
            F.max(F.struct("size", "basket")).alias("withheld"),
        )
        .filter(F.col("baskets") > 1)
    )
    prefix_items = items_with_size.join(item_stats, "item").filter(
        (F.col("basket") != F.col("withheld.basket")) & (F.col("size") > 1)
    )
    candidates = _count_cooccurrences(prefix_items.select("basket", "item", "size"))
    for side in "ab":
        side_stats = item_stats.withColumnsRenamed(
            {name: f"{name}_{side}" for name in item_stats.columns}
        )
        candidates = candidates.join(side_stats, f"item_{side}")
    keyed_candidates = candidates.withColumns(
        {
            "basket": F.least("withheld_a", "withheld_b")["basket"],
            "item": F.when(
                F.col("withheld_a") < F.col("withheld_b"), F.col("item_b")
            ).otherwise(F.col("item_a")),
        }
    )
    return (
        keyed_candidates.join(
            basket_items.withColumn("found", F.lit(1)), ["basket", "item"], "left"
        )
        .withColumn("together", F.col("count") + F.coalesce("found", F.lit(0)))
        .filter(F.col("together") > 1)
        .select("item_a", "item_b", "together", "baskets_a", "baskets_b")
    )


def _count_cooccurrences(basket_items: DataFrame) -> DataFrame:
    """Count the baskets containing each item pair. Large baskets are tiled to spread the self-join across tasks."""
    num_tiles = F.ceil(F.col("size") / _ITEMS_PER_TILE)
    left = basket_items.select(
        "basket",
        F.pmod(F.xxhash64("item"), num_tiles).alias("tile"),
        F.col("item").alias("item_a"),
    )
    all_tiles = F.explode(F.sequence(F.lit(0), num_tiles - 1))
    right = basket_items.select(
        "basket", all_tiles.alias("tile"), F.col("item").alias("item_b")
    )
    return (
        left.join(right, ["basket", "tile"])
        .filter("item_a < item_b")
        .groupBy("item_a", "item_b")
        .count()
    )
