"""Tests that bin fill matches brute force and that documents can be reconstructed from their packed pieces."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlake.llm.packing import (
    assemble_sequences,
    bin_patterns,
    fullest_combination,
    pack_documents,
    pack_pieces,
)
from tests.llm.corpora import make_edge_case_texts


def sequence_lengths(pieces: list) -> list[int]:
    length_by_sequence = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == length_by_sequence[piece.sequence_id]
        length_by_sequence[piece.sequence_id] += piece.length
    return list(length_by_sequence.values())


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        remaining = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=None,
        )
        if remaining is not None:
            remaining_capacities.remove(remaining)
        remaining_capacities.append(
            (capacity if remaining is None else remaining) - length
        )
    return len(remaining_capacities)


@settings(max_examples=200)
@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_fullest_combination_matches_brute_force(lengths, capacity):
    selected = fullest_combination(Counter(lengths), capacity)
    subset_sums = {
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    }
    assert selected <= Counter(lengths) and sum(selected.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


def test_minimum_slack_uses_fewer_bins_than_best_fit():
    lengths = [5, 4, 3, 3, 3, 2]
    assert (
        sum(num_bins for _, num_bins in bin_patterns(Counter(lengths), 10)),
        best_fit_decreasing(lengths, 10),
    ) == (2, 3)


def test_bin_patterns_cover_all_pieces_with_bounded_pattern_count():
    rng = random.Random(0)
    length_counts = {length: rng.randrange(1, 10**9) for length in range(1, 1025)}
    patterns = list(bin_patterns(length_counts, 1024))
    packed_counts = Counter()
    for pattern, num_bins in patterns:
        assert sum(pattern.elements()) <= 1024
        packed_counts.update(
            {
                length: count_per_bin * num_bins
                for length, count_per_bin in pattern.items()
            }
        )
    assert packed_counts == length_counts and len(patterns) < 2048


def test_documents_round_trip_through_packed_sequences(awkward, encoder, plain_ids):
    packed = pack_documents(awkward, encoder, capacity=256, with_ids=True)
    pieces = packed.collect()
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    reconstructed = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.piece):
        sequence = sequences[piece.sequence_id]
        token_ids = np.frombuffer(sequence.ids, "<u4")[
            piece.offset : piece.offset + piece.length
        ]
        assert (piece.start, piece.ids_crc32) == (
            len(reconstructed[piece.doc_id]),
            zlib.crc32(token_ids),
        )
        assert (piece.doc_id, piece.offset) in zip(sequence.doc_ids, sequence.offsets)
        assert piece.length == 256 or piece.piece == 0
        reconstructed[piece.doc_id] += token_ids.tolist()
    assert reconstructed == {
        doc_id: plain_ids(text) for doc_id, text in make_edge_case_texts().items()
    }
    assert max(sequence_lengths(pieces)) == 256
    assert len(sequences) <= best_fit_decreasing(
        [piece.length for piece in pieces], 256
    )


def test_packs_skewed_lengths_with_minimal_padding(spark):
    pieces = spark.range(6000).selectExpr(
        "id AS doc_id", "0 AS piece", "IF(id % 3 > 0, 7, 1 + id % 61) AS length"
    )
    lengths = sequence_lengths(pack_pieces(pieces, 64).collect())
    assert max(lengths) == 64 and len(lengths) <= 1.01 * sum(lengths) / 64
    with pytest.raises(ValueError):
        pack_pieces(pieces, 60)


def test_empty_input_produces_no_pieces(no_documents, encoder):
    assert pack_documents(no_documents, encoder).isEmpty()
