"""Assigns documents to shards by consistent hashing with bounded loads (Mirrokni et al., 2018).

Every shard has many virtual nodes on a ring of 64-bit hashes. A document maps to the first node clockwise
from the hash of its id, skipping nodes whose shard is full. All documents in an arc share the same probe
sequence, so overflow is resolved on per-arc counts, whose number does not depend on corpus size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.arrays import GOLDEN_GAMMA, mix64
from eventlake.llm.corpus import deduplicate_by_id
from eventlake.runtime import create_small_df

SHARDS = 24
VIRTUAL_NODES = 512

_ASSIGNMENT_SCHEMA = (
    "arc int, first_rank bigint, end_rank bigint, shard int, first_slot bigint"
)


class HashRing:
    """Virtual nodes sorted clockwise by hash. Adding a shard does not move existing nodes."""

    def __init__(self, num_shards: int, virtual_nodes: int):
        shard, replica = np.divmod(
            np.arange(num_shards * virtual_nodes, dtype=np.uint64), virtual_nodes
        )
        points = mix64(mix64((shard << 32 | replica) + GOLDEN_GAMMA)).view(np.int64)
        order = np.argsort(points)
        self.points = points[order]
        self.shards = shard[order].astype(np.int64)

    def arcs(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of the first node clockwise from each hash."""
        return (np.searchsorted(self.points, hashes) % len(self.points)).astype(
            np.int32
        )

    def admissions(
        self, arc_counts: dict[int, int], capacities: list[int]
    ) -> Iterator[tuple[int, ...]]:
        """Yield assignments that map rank ranges of each arc to a shard and starting slot.

        Each pass routes pending documents to the next node whose shard has free slots. An oversubscribed shard
        accepts the same fraction from every arc and is then full, so there is at most one pass per shard.
        """
        pending, free_slots = dict(sorted(arc_counts.items())), list(capacities)
        while pending:
            open_nodes = np.flatnonzero(np.array(free_slots)[self.shards])
            arcs = np.array(list(pending))
            target_shards = self.shards[
                open_nodes[np.searchsorted(open_nodes, arcs) % len(open_nodes)]
            ]
            for shard in np.unique(target_shards).tolist():
                source_arcs = arcs[target_shards == shard].tolist()
                demand = sum(pending[arc] for arc in source_arcs)
                for arc in source_arcs:
                    num_assigned = (
                        pending[arc] * min(free_slots[shard], demand) // demand
                    )
                    first_rank = arc_counts[arc] - pending[arc]
                    if num_assigned:
                        yield arc, first_rank, first_rank + num_assigned, shard, capacities[
                            shard
                        ] - free_slots[
                            shard
                        ]
                    demand -= pending[arc]
                    pending[arc] -= num_assigned
                    free_slots[shard] -= num_assigned
            pending = {arc: count for arc, count in pending.items() if count}


def assign_shards(
    docs: DataFrame,
    num_shards: int = SHARDS,
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add each document's ``shard`` and its ``slot``, a contiguous 0-based index within the shard.

    Without ``slack``, shard row counts differ by at most one. With it, no shard holds more than
    ``1 + slack`` times the mean, rounded up, and fewer documents move when shards or documents are added.
    Only ids are hashed, so duplicate texts are distributed like any other documents.

    Rows with a null id are dropped and rows are deduplicated by id. Existing ``shard`` and ``slot`` columns are
    replaced; all other columns are preserved, including nulls. Empty input returns no rows.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack must not be negative"
        )
    ring = HashRing(num_shards, virtual_nodes)

    @F.arrow_udf("int")
    def lookup_arc(hashes: pa.Array) -> pa.Array:
        return pa.array(ring.arcs(hashes.to_numpy()))

    id_hash = F.xxhash64(F.col("doc_id").cast("bigint"))
    unique_docs = deduplicate_by_id(docs.drop("shard", "slot"))
    docs_with_arcs = unique_docs.select(
        F.struct("*").alias("row"),
        id_hash.alias("point"),
        lookup_arc(id_hash).alias("arc"),
    )
    arc_counts = dict(docs_with_arcs.groupBy("arc").count().collect())
    num_docs = sum(arc_counts.values())
    balanced_capacities = [
        (num_docs + num_shards - 1 - shard) // num_shards for shard in range(num_shards)
    ]
    capacities = (
        [math.ceil((1 + slack) * num_docs / num_shards)] * num_shards
        if slack
        else balanced_capacities
    )
    assignments = F.broadcast(
        create_small_df(
            docs.sparkSession,
            ring.admissions(arc_counts, capacities),
            _ASSIGNMENT_SCHEMA,
        )
    )
    rank = F.row_number().over(Window.partitionBy("arc").orderBy(F.desc("point"))) - 1
    assigned = (
        docs_with_arcs.withColumn("rank", rank)
        .join(assignments, "arc")
        .filter("rank >= first_rank AND rank < end_rank")
    )
    return assigned.select(
        "row.*", "shard", F.expr("first_slot + rank - first_rank").alias("slot")
    )
