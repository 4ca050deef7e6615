"""Test consistent hashing: shard balance, clockwise overflow and limited data movement when resharding."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlake.llm.sharding import HashRing, assign_shards
from tests.llm.corpora import make_edge_case_texts, collect_by_doc_id


def create_duplicate_documents_df(spark, count: int):
    return spark.range(count).selectExpr("id * 7 AS doc_id", "'the same text' AS text")


def compute_shard_loads(rows) -> Counter:
    loads = Counter(row.shard for row in rows)
    expected_slots = {(shard, slot) for shard in loads for slot in range(loads[shard])}
    assert {(row.shard, row.slot) for row in rows} == expected_slots
    return loads


@pytest.mark.parametrize("count", [5, 5003])
def test_shards_are_balanced_with_contiguous_slots(spark, count):
    loads = compute_shard_loads(
        assign_shards(create_duplicate_documents_df(spark, count)).collect()
    )
    assert loads.total() == count and {loads[shard] for shard in range(24)} == {
        count // 24,
        count // 24 + 1,
    }


def test_clockwise_overflow_skips_only_full_shards(spark):
    assigned_df = assign_shards(
        create_duplicate_documents_df(spark, 2000), 8, slack=0.1, virtual_nodes=2
    )
    rows = assigned_df.withColumn("point", F.xxhash64("doc_id")).collect()
    ring = HashRing(8, 2)
    loads = compute_shard_loads(rows)
    skipped_shards = set()
    for row in rows:
        probe_order = np.roll(
            ring.shards, -np.searchsorted(ring.points, row.point)
        ).tolist()
        skipped_shards.update(probe_order[: probe_order.index(row.shard)])
    assert skipped_shards and {loads[shard] for shard in skipped_shards} == {
        max(loads.values())
    } == {275}


@pytest.mark.parametrize("slack, most_moved", [(0.0, 0.10), (0.25, 0.05)])
def test_adding_a_shard_reassigns_few_documents(spark, slack, most_moved):
    before, after = (
        collect_by_doc_id(
            assign_shards(
                create_duplicate_documents_df(spark, 50_000), num_shards, slack
            )
        )
        for num_shards in (24, 25)
    )
    assert sum(
        before[doc_id].shard != after[doc_id].shard for doc_id in before
    ) < most_moved * len(before)


def test_edge_case_assignments_are_unique_and_independent_of_partitioning(
    awkward, no_documents
):
    assignments = collect_by_doc_id(assign_shards(awkward, 3))
    assert {
        doc_id: row.text for doc_id, row in assignments.items()
    } == make_edge_case_texts()
    assert (
        sorted(compute_shard_loads(assignments.values()).values()) == [5, 5, 6]
        and assignments[0]["rank"] == "extra"
    )
    assert collect_by_doc_id(assign_shards(awkward.repartition(1), 3)) == assignments
    assert assign_shards(no_documents).isEmpty()
