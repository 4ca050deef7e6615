"""Connected components of a graph represented as a DataFrame of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.operators.skew import HotKeys, estimate_hot_keys, salted_join
from eventlake.runtime import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its ``component``. The minimum nodes themselves are omitted.

    ``edges`` has two columns of the same type; direction, duplicates and self-loops are ignored. Alternates
    the large-star and small-star steps of Kiveris et al. (2014), which never increase the edge count and
    converge in a logarithmic number of iterations, even on long chains. Neighbours of high-degree nodes are
    handled with ``min`` aggregations and salted joins, and are never collected.
    """
    src, dst = edges.columns
    oriented_edges = materialise(
        _orient_edges(edges.select(F.greatest(src, dst), F.least(src, dst)))
    )
    while not _is_star_forest(oriented_edges):
        hot_keys = estimate_hot_keys(_explode_endpoints(oriented_edges).select("node"))
        oriented_edges = materialise(
            _small_star(_large_star(oriented_edges, hot_keys), hot_keys)
        )
    return oriented_edges.toDF("node", "component")


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("high", "low").filter("high > low").distinct()


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.select(F.posexplode(F.array("low", "high")).alias("points", "node"))


def _with_min_neighbour(
    edges: DataFrame, endpoint: str, hot_keys: HotKeys
) -> DataFrame:
    """Add ``lowest``, the minimum out-neighbour of each edge's ``endpoint``, or null if it has none."""
    min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    return salted_join(
        edges,
        min_neighbours.withColumnRenamed("node", endpoint),
        [endpoint],
        "left",
        hot_keys,
    )


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "low", hot_keys).select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    return _orient_edges(
        _with_min_neighbour(edges, "high", hot_keys).select(
            F.explode(F.array("high", "low")), "lowest"
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is a leaf with one outgoing edge or a root with only incoming edges."""
    degrees = (
        _explode_endpoints(edges)
        .groupBy("node")
        .agg(F.sum("points").alias("outgoing"), F.count("*").alias("edges"))
    )
    return degrees.filter("outgoing > 0 AND edges > 1").isEmpty()
