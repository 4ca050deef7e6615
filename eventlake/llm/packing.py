"""Packs documents into training sequences by minimum bin slack (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so bin packing runs on the length histogram, which has at most
``capacity`` rows regardless of corpus size. Spark then assigns each piece to a sequence and offset.
"""

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.arrays import (
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    to_binary,
)
from eventlake.llm.corpus import Columns, materialize, map_slices, select_texts
from eventlake.llm.tokens import DocumentEncoder
from eventlake.operators.running import with_running_aggregate
from eventlake.runtime import create_small_df

CAPACITY = 1024

_BLOCKS_PER_LENGTH = 256
_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)
_PLACEMENT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, each bigint, first_offset bigint"


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    capacity: int = CAPACITY,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize documents, split those longer than ``capacity``, and pack the pieces into sequences.

    Each output row has ``doc_id``, the index ``piece``, the ``start`` and ``length`` of its token ids in the
    document, the ``ids_crc32`` of those ids as little-endian 32-bit integers, ``sequence_id`` and ``offset``.
    Only a document's first piece may be shorter than ``capacity``. ``with_ids`` adds the ``ids`` in the same
    binary format, for ``assemble_sequences``.

    A null or empty text yields one piece containing the end token. Rows with a null id are dropped, rows are
    deduplicated by id, other columns are ignored, and empty input returns no rows.
    """

    def tokenize_and_split(batch: pa.RecordBatch) -> Columns:
        ids, doc_offsets = encoder(batch["text"])
        piece_counts = -(-np.diff(doc_offsets) // capacity)
        doc_idx = row_indices(lengths_to_offsets(piece_counts))
        piece_idx = concat_ranges(0, piece_counts)
        piece_offsets = np.append(
            0,
            doc_offsets[doc_idx + 1]
            - (piece_counts[doc_idx] - 1 - piece_idx) * capacity,
        )
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx,
            "start": piece_offsets[:-1] - doc_offsets[doc_idx],
            "length": np.diff(piece_offsets),
            "ids_crc32": [
                zlib.crc32(ids[start:end])
                for start, end in zip(piece_offsets, piece_offsets[1:])
            ],
            "ids": to_binary(ids, piece_offsets),
        }

    schema = f"{_PIECE_SCHEMA}, ids binary" if with_ids else _PIECE_SCHEMA
    return pack_pieces(
        materialize(
            map_slices(
                select_texts(docs), tokenize_and_split, schema, size=encoder.batch_bytes
            )
        ),
        capacity,
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to materialized pieces that have ``doc_id``, ``piece`` and ``length``."""
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    placements = F.broadcast(
        create_small_df(
            pieces.sparkSession,
            _plan_placements(length_counts, capacity),
            _PLACEMENT_SCHEMA,
        )
    )
    ranked = with_running_aggregate(
        pieces,
        F.sum,
        {"rank": F.lit(1)},
        keys=["length"],
        block=F.pmod(F.xxhash64("doc_id"), F.lit(_BLOCKS_PER_LENGTH)),
        order=["doc_id", "piece"],
        include_own_row=True,
    )
    assigned = ranked.join(placements, "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned.select(
        *pieces.columns,
        F.expr("first_sequence + (rank - first_rank) DIV each").alias("sequence_id"),
        F.expr("first_offset + (rank - first_rank) % each * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus the ``doc_ids`` and ``offsets`` for an attention mask."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def bin_patterns(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Pack a length histogram into bins, yielding each pattern of lengths and the number of bins that use it.

    Each bin starts with the longest remaining piece, so short pieces stay available to fill the gaps that long
    ones leave. A best-fit combination stays optimal while its pieces last, so its bins are emitted together.
    """
    remaining = Counter(length_counts)
    while remaining:
        longest = Counter([max(remaining)])
        pattern = longest + fullest_combination(
            remaining - longest, capacity - max(remaining)
        )
        num_bins = min(
            remaining[length] // per_bin for length, per_bin in pattern.items()
        )
        remaining -= Counter(
            {length: per_bin * num_bins for length, per_bin in pattern.items()}
        )
        yield pattern, num_bins


def fullest_combination(length_counts: Mapping[int, int], free_space: int) -> Counter:
    """Return the lengths with the largest sum that fits in ``free_space``, avoiding the shortest pieces on ties.

    Solves subset sum with a bitset: bit ``s`` of ``reachable`` is set if some of the pieces so far sum to ``s``.
    """
    reachable = 1
    capacity_mask = (2 << free_space) - 1
    steps = []
    for length in sorted(
        (length for length in length_counts if length <= free_space), reverse=True
    ):
        for _ in range(min(length_counts[length], free_space // length)):
            steps.append((length, reachable))
            reachable |= (reachable << length) & capacity_mask
        if reachable >> free_space:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def _plan_placements(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield a placement row for each length in each pattern, with the 1-based rank range of its pieces."""
    next_rank = dict.fromkeys(length_counts, 1)
    sequence_id = 0
    for pattern, num_bins in bin_patterns(length_counts, capacity):
        offset = 0
        for length, per_bin in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + per_bin * num_bins, sequence_id, per_bin, offset
            next_rank[length] += per_bin * num_bins
            offset += per_bin * length
        sequence_id += num_bins
