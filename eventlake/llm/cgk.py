"""Finds passages within a small edit distance by locality-sensitive hashing of their CGK embeddings.

The embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence: each step emits the
current word and advances only if a pseudorandom bit derived from the step and the word is set. Two sequences lose
alignment at an edit and realign by chance, so a small edit distance becomes a small Hamming distance. A
signature samples a few steps of one walk; sequences that share any of many signatures are then compared exactly.

Words are 64-bit hashes, with 0 used as padding.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from eventlake.llm.arrays import (
    GOLDEN_GAMMA,
    merge_ranges,
    mix64,
    row_indices_at,
    concat_ranges,
    window_hashes,
)

MAX_WORDS = 64

_SAMPLED_STEPS = 3
_GRAM = 3
_PROBES = 400
_WALKS_PER_TRIAL = 32
_WINDOW_BATCH_SIZE = 512


def signatures(windows: np.ndarray, walks: range) -> np.ndarray:
    """Compute one signature per row of words and per walk id in ``walks``."""
    num_windows, width = windows.shape
    seeds = mix64((np.array(walks, np.uint64) << 8 | width) * GOLDEN_GAMMA)
    draws = mix64(
        seeds
        + np.arange(1, 2 * width + _SAMPLED_STEPS + 1, dtype=np.uint64)[:, None]
        * GOLDEN_GAMMA
    )
    multipliers = draws[_SAMPLED_STEPS:] | 1
    sampled_steps = draws[:_SAMPLED_STEPS] % (2 * width)
    words = np.pad(windows, ((0, 0), (0, 1))).ravel()
    positions = np.tile(np.arange(num_windows) * (width + 1), (len(walks), 1))
    keys = np.repeat(seeds[:, None], num_windows, axis=1)
    for step, multiplier in enumerate(multipliers):
        emitted = words[positions]
        is_sampled = (sampled_steps == step).any(axis=0)
        keys[is_sampled] = keys[is_sampled] * GOLDEN_GAMMA + emitted[is_sampled]
        emitted *= multiplier[:, None]
        positions += (emitted >> 63).view(np.int64)
    return keys.T


def walks_needed(length: int, num_edits: int, recall: float) -> int:
    """Estimate the number of walks needed to reach ``recall`` on random passages with ``num_edits`` random edits."""
    rng = np.random.default_rng([length, num_edits])
    originals = rng.integers(1, 1 << 64, (_PROBES, length + num_edits), np.uint64)
    edited = originals
    columns = np.arange(length + num_edits)
    for _ in range(num_edits):
        position = rng.integers(length, size=(_PROBES, 1))
        shift = rng.integers(-1, 2, (_PROBES, 1))
        shifted = np.take_along_axis(
            edited,
            np.clip(columns + shift * (columns >= position), 0, columns[-1]),
            axis=1,
        )
        edited = np.where(
            (columns == position) & (shift < 1),
            rng.integers(1, 1 << 64, shifted.shape, np.uint64),
            shifted,
        )
    missed, num_walks = np.arange(_PROBES), 0
    # Target half the allowed miss rate as a safety margin, because the sample is small.
    while len(missed) > (1 - recall) / 2 * _PROBES:
        walks = range(num_walks, num_walks + _WALKS_PER_TRIAL)
        missed = missed[
            (
                signatures(originals[missed, :length], walks)
                != signatures(edited[missed, :length], walks)
            ).all(1)
        ]
        num_walks = walks.stop
    return num_walks


def edit_distances(passages: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Return the minimum edit distance between each passage and any contiguous span of its paired region."""
    columns = np.arange(regions.shape[1] + 1, dtype=np.int16)
    costs = np.zeros((len(regions), len(columns)), np.int16)
    for words in passages.T:
        next_costs = costs + 1
        np.minimum(
            next_costs[:, 1:],
            costs[:, :-1] + (regions != words[:, None]),
            out=next_costs[:, 1:],
        )
        costs = np.minimum.accumulate(next_costs - columns, axis=1) + columns
    return costs.min(axis=1)


class _FixedLengthIndex:
    """LSH index over passages of equal length, backed by a sorted array of signatures."""

    def __init__(
        self,
        passage_ids: list[int],
        passages: np.ndarray,
        max_edits: int,
        recall: float,
    ):
        self.numbers = np.array(passage_ids)
        self.passages = passages
        self.edits = max_edits
        self.size = passages.shape[1]
        self.walks = range(walks_needed(self.size, max_edits, recall))
        keys = signatures(passages, self.walks).ravel()
        order = np.argsort(keys)
        self.keys, self.rows = keys[order], (order // len(self.walks)).astype(np.int32)

    def window_starts(
        self, hit_positions: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the start positions of windows that share enough trigrams with the passages to be candidates.

        An edit changes at most three trigrams, so pruning the other windows causes no false negatives.
        """
        min_hits = self.size - _GRAM + 1 - _GRAM * self.edits
        if min_hits < 1:
            return np.arange(offsets[-1])
        last_hits = hit_positions[min_hits - 1 :]
        dense_idx = np.flatnonzero(
            last_hits - hit_positions[: len(last_hits)] <= self.size - _GRAM
        )
        first_hits = hit_positions[dense_idx]
        min_starts = np.maximum(
            last_hits[dense_idx] + _GRAM - self.size,
            offsets[row_indices_at(offsets, first_hits)],
        )
        starts, ends = merge_ranges(min_starts, first_hits + 1)
        return concat_ranges(starts, ends - starts)

    def matches(
        self, words: np.ndarray, offsets: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return verified matches for the given windows as (text index, passage index, distance) rows."""

        def gather_windows(
            text_idx: np.ndarray, window_starts: np.ndarray, width: int
        ) -> np.ndarray:
            positions = window_starts[:, None] + np.arange(width)
            in_bounds = (positions >= offsets[text_idx, None]) & (
                positions < offsets[text_idx + 1, None]
            )
            return words.take(positions, mode="clip") * in_bounds

        text_idx = row_indices_at(offsets, starts)
        keys = signatures(
            gather_windows(text_idx, starts, self.size), self.walks
        ).ravel()
        lo = np.searchsorted(self.keys, keys)
        hi = np.searchsorted(self.keys, keys, "right")
        window_idx = np.repeat(np.arange(len(keys)) // len(self.walks), hi - lo)
        row_idx = self.rows[concat_ranges(lo, hi - lo)]
        # Verify neighbouring windows together, against one region that covers every span starting near them.
        block_starts = starts - (starts - offsets[text_idx]) % self.size
        block_starts, row_idx = np.divmod(
            np.unique(block_starts[window_idx] * len(self.passages) + row_idx),
            len(self.passages),
        )
        text_idx = row_indices_at(offsets, block_starts)
        distances = edit_distances(
            self.passages[row_idx],
            gather_windows(text_idx, block_starts - self.size, 4 * self.size),
        )
        return np.column_stack([text_idx, self.numbers[row_idx], distances])[
            distances <= self.edits
        ]


class PassageIndex:
    """Fuzzy-match index over passages of at most 64 words, allowing edits to up to ``edit_percent`` of the words."""

    def __init__(self, passages: list[np.ndarray], edit_percent: int, recall: float):
        ids_by_length: dict[int, list[int]] = {}
        for passage_id, passage in enumerate(passages):
            ids_by_length.setdefault(len(passage), []).append(passage_id)
        self.groups = [
            _FixedLengthIndex(
                ids,
                np.array([passages[i] for i in ids]),
                length * edit_percent // 100,
                recall,
            )
            for length, ids in ids_by_length.items()
        ]
        ngrams = [window_hashes(passage, _GRAM) for passage in passages]
        length_bits = np.array(
            [1 << len(passage) - 1 for passage in passages], np.uint64
        )
        unique_ngrams, ngram_idx = np.unique(
            np.concatenate([np.zeros(0, np.uint64), *ngrams]), return_inverse=True
        )
        self.grams = pd.Index(unique_ngrams)
        self.gram_sizes = np.zeros(len(unique_ngrams), np.uint64)
        np.bitwise_or.at(
            self.gram_sizes,
            ngram_idx,
            np.repeat(length_bits, [len(hashes) for hashes in ngrams]),
        )

    def search(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield (text index, passage index, edit distance) rows. A passage may match a text more than once."""
        ngram_idx = self.grams.get_indexer(window_hashes(words, _GRAM))
        hits = np.flatnonzero(ngram_idx >= 0)
        hits = hits[hits + _GRAM <= offsets[row_indices_at(offsets, hits) + 1]]
        length_masks = self.gram_sizes[ngram_idx[hits]]
        for group in self.groups:
            starts = group.window_starts(
                hits[length_masks >> group.size - 1 & 1 == 1], offsets
            )
            for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
                yield group.matches(
                    words,
                    offsets,
                    starts[batch_start : batch_start + _WINDOW_BATCH_SIZE],
                )
