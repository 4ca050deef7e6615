"""Aggregates n-gram statistics over a corpus, stored as sorted hash arrays.

Each block of documents range-partitions its sorted n-gram hashes, with their local statistics, across shards.
A shard merges the arrays, sums the statistics, and replies to each block with the totals in the order of that
block's array. A block sends each n-gram once, so even a hot n-gram adds at most one entry per block to its shard.
Nothing is pruned, and no task ever holds the whole model.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventlake.llm.arrays import (
    from_binary,
    row_indices,
    row_sums,
    run_offsets,
    to_binary,
)
from eventlake.llm.corpus import Columns, arrow_schema

REQUEST_SCHEMA = "block bigint, language string, shard bigint, hashes binary, small binary, large binary"
# Summary of the n-grams a block owns: counts of counts (1 to 4), the number with a nonzero count, and their total.
TALLIES = ("once", "twice", "thrice", "four_times", "types", "total")

_REPLY_SCHEMA = (
    "block bigint, language string, shard bigint, small binary, large binary, "
    + ", ".join(f"{name} bigint" for name in TALLIES)
)
_OVERFLOW_MARKER = 255


def build_requests(
    block: pa.Table,
    hashes: np.ndarray,
    statistics: np.ndarray,
    num_shards: int,
    shard_range: range,
) -> Columns:
    """Build a block's requests to the shards in ``shard_range``. ``statistics`` has one row per hash, count first."""
    shard_ids = ((hashes >> 32) * num_shards >> 32).view(np.int64)
    selected = slice(*np.searchsorted(shard_ids, [shard_range.start, shard_range.stop]))
    offsets = run_offsets(shard_ids[selected])
    num_rows = len(offsets) - 1
    return {
        "block": pa.repeat(block["block"][0], num_rows),
        "language": pa.repeat(block["language"][0], num_rows),
        "shard": shard_ids[selected][offsets[:-1]],
        "hashes": to_binary(hashes[selected], offsets),
        **_pack_counts(statistics[selected], offsets),
    }


def answer(requests: DataFrame) -> DataFrame:
    """Aggregate by shard and return one reply per request. Exactly one block containing an n-gram is marked its owner."""
    schema = arrow_schema(_REPLY_SCHEMA)

    def merge_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        hashes, offsets = from_binary(table["hashes"], np.uint64)
        sort_order = np.argsort(hashes, kind="stable")
        group_offsets = run_offsets(hashes[sort_order])
        group_ids = np.empty_like(sort_order)
        is_owner = np.zeros(len(sort_order), bool)
        group_ids[sort_order] = row_indices(group_offsets)
        is_owner[sort_order[group_offsets[:-1]]] = True
        totals = np.add.reduceat(
            _unpack_counts(table, len(hashes))[sort_order], group_offsets[:-1]
        )[group_ids]
        owned_counts = totals[:, 0] * is_owner
        summary_inputs = (
            owned_counts == 1,
            owned_counts == 2,
            owned_counts == 3,
            owned_counts == 4,
            owned_counts > 0,
            owned_counts,
        )
        totals[:, 0] = 2 * totals[:, 0] + is_owner
        key_columns = {name: table[name] for name in ("block", "language", "shard")}
        summary_columns = {
            name: row_sums(values, offsets)
            for name, values in zip(TALLIES, summary_inputs)
        }
        return pa.table(
            {**key_columns, **_pack_counts(totals, offsets), **summary_columns}, schema
        )

    return requests.groupBy("shard").applyInArrow(merge_shard, _REPLY_SCHEMA)


def read_replies(replies: pa.Table, num_ngrams: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the corpus-wide statistics for each of a block's n-grams, and a mask of those the block owns."""
    totals = _unpack_counts(replies.sort_by("shard"), num_ngrams)
    is_owner = totals[:, 0] % 2 == 1
    totals[:, 0] //= 2
    return totals, is_owner


def _pack_counts(statistics: np.ndarray, offsets: np.ndarray) -> Columns:
    """Pack counts into one byte each, since nearly all fit. The rest get an overflow marker and are stored separately."""
    values = statistics.ravel()
    offsets = offsets * statistics.shape[1]
    overflow_indices = np.flatnonzero(values >= _OVERFLOW_MARKER)
    return {
        "small": to_binary(
            np.minimum(values, _OVERFLOW_MARKER).astype(np.uint8), offsets
        ),
        "large": to_binary(
            values[overflow_indices], np.searchsorted(overflow_indices, offsets)
        ),
    }


def _unpack_counts(table: pa.Table, num_ngrams: int) -> np.ndarray:
    values = from_binary(table["small"])[0].astype(np.int64)
    values[values == _OVERFLOW_MARKER] = from_binary(table["large"], np.int64)[0]
    return values.reshape(num_ngrams, -1)
