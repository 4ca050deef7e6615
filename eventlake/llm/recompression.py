"""Selects a symbol for each text window by recompression (Jez, 2015), so that equal windows get the same symbol.

Each round replaces every run of equal symbols with one symbol (block compression), then partitions the alphabet
into left and right symbols and replaces every left-right pair (pair compression). A symbol's name and side come
from a hash of its content, so all tasks agree on them without sharing a dictionary.

Near a substring's boundaries, symbols depend on the surrounding context. Each symbol therefore tracks the range
of words it depends on. A symbol is interior to a window that contains this whole range, and then appears at the
same offset in every occurrence of that window.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from eventlake.llm.arrays import GOLDEN_GAMMA, mix64, run_start_mask

_MAX_ROUNDS = 32
_LENGTH_BITS = 6


@dataclass
class Symbols:
    """Symbol ``i`` covers the words from ``edges[i]`` to ``edges[i + 1]`` and depends on the words from
    ``firsts[i]`` to ``lasts[i]`` inclusive. Both ``firsts`` and ``lasts`` are non-decreasing.
    """

    names: np.ndarray
    edges: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray

    def with_runs_named(self, words: np.ndarray) -> "Symbols":
        # One word of context is enough to distinguish a neighbour, unless both share their first or last word.
        first_words = words[self.edges[:-1]]
        last_words = words[self.edges[1:] - 1]
        boundaries = self.edges[1:-1]
        firsts = self.firsts.copy()
        lasts = self.lasts.copy()
        firsts[1:] = np.where(
            last_words[1:] == last_words[:-1],
            self.firsts[:-1],
            np.minimum(firsts[1:], boundaries - 1),
        )
        lasts[:-1] = np.where(
            first_words[1:] == first_words[:-1],
            self.lasts[1:],
            np.maximum(lasts[:-1], boundaries),
        )
        run_offsets = np.flatnonzero(np.append(run_start_mask(self.names), True))
        names = self.names[run_offsets[:-1]]
        run_lengths = np.diff(run_offsets)
        repeated = np.flatnonzero(run_lengths > 1)
        names[repeated] = mix64(names[repeated] + run_lengths[repeated].view(np.uint64))
        return Symbols(
            names,
            self.edges[run_offsets],
            firsts[run_offsets[:-1]],
            lasts[run_offsets[1:] - 1],
        )

    def with_pairs_named(self, round_number: int) -> "Symbols":
        is_left = self.names & np.uint64(1 << round_number) != 0
        offsets = np.flatnonzero(
            np.concatenate([[True], ~is_left[:-1] | is_left[1:], [True]])
        )
        starts = offsets[:-1]
        names = self.names[starts]
        paired = np.flatnonzero(np.diff(offsets) > 1)
        depends_on_next = is_left[starts]
        names[paired] = mix64(
            names[paired] * GOLDEN_GAMMA + self.names[starts[paired] + 1]
        )
        # Pairing depends on the next symbol for a left symbol, and on the previous one for a right symbol.
        firsts = self.firsts.take(starts - ~depends_on_next, mode="clip")
        lasts = self.lasts.take(starts + depends_on_next, mode="clip")
        return Symbols(names, self.edges[offsets], firsts, lasts)


def rounds(words: np.ndarray) -> Iterator[Symbols]:
    """Yield the symbols after each recompression round. Each round reduces their number by about a quarter."""
    positions = np.arange(len(words) + 1)
    symbols = Symbols(
        words,
        positions,
        positions[:-1].astype(np.int32),
        positions[:-1].astype(np.int32),
    )
    for round_number in range(_MAX_ROUNDS):
        symbols = symbols.with_runs_named(words).with_pairs_named(round_number)
        yield symbols


def window_symbols(words: np.ndarray, width: int, min_words: int) -> np.ndarray:
    """Return an id for the longest interior symbol of each window of ``width`` word hashes.

    The id is 0 if no interior symbol covers at least ``min_words`` words. Adjacent windows usually share an id.
    """
    # The padding represents unknown surrounding context and belongs to no window.
    padded = np.pad(words, 1)
    # An entry in level k applies to the 2**k windows starting at its position; two entries cover any range.
    sparse_table = np.zeros((width.bit_length(), len(padded)), np.uint64)
    for symbols in rounds(padded):
        lengths = np.diff(symbols.edges)
        fits_window = symbols.lasts - symbols.firsts < width
        if not fits_window.any():
            break
        candidates = np.flatnonzero(fits_window & (lengths >= min_words))
        priority = np.minimum(lengths[candidates], (1 << _LENGTH_BITS) - 1).view(
            np.uint64
        )
        symbol_ids = (
            priority << 64 - _LENGTH_BITS | symbols.names[candidates] >> _LENGTH_BITS
        )
        start = np.maximum(symbols.lasts[candidates] - width + 1, 0)
        end = symbols.firsts[candidates] + 1
        level = np.log2(end - start).astype(np.int64)
        for position in (start, end - (1 << level)):
            np.maximum.at(
                sparse_table.reshape(-1), level * len(padded) + position, symbol_ids
            )
    for level in range(len(sparse_table) - 1, 0, -1):
        half_span = 1 << level - 1
        parent = sparse_table[level]
        child = sparse_table[level - 1]
        np.maximum(child, parent, out=child)
        np.maximum(child[half_span:], parent[:-half_span], out=child[half_span:])
    return sparse_table[0, 1 : max(len(words) - width + 2, 1)]
