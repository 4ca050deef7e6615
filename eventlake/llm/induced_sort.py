"""External-memory suffix array construction by induced sorting (SA-IS), after Nong, Zhang and Chan (2009) and
Bingmann, Fischer and Osipov (2013).

A suffix is *S-type* if it is smaller than the next suffix and *L-type* otherwise. An S-type suffix preceded by an
L-type one is *LMS* (leftmost S-type). Once the LMS suffixes are sorted, an ascending scan of a priority queue sorts
the L-type suffixes and a descending scan sorts the S-type ones. The LMS suffixes are sorted by recursing on a
reduced text, at most half as long, with one symbol for each. Every level also tracks each suffix's longest common
prefix (LCP) with its predecessor, in bytes.

Every array that grows with the text is allocated from a ``Workspace`` and processed in chunks.
"""

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from eventlake.llm.arrays import (
    lengths_to_offsets,
    row_sums,
    run_offsets,
    concat_ranges,
)

_UNKNOWN = -1
_MAX_POP_SIZE = 1 << 15

# Sorted suffixes and, if tracked, the LCP of each with its predecessor, in bytes.
Run = tuple[np.ndarray, np.ndarray | None]


@dataclass(frozen=True)
class Workspace:
    """Allocates zero-filled arrays. If ``folder`` is set, those over ``piece`` items are memory-mapped there.

    The backing files are anonymous, so they are deleted when the array is released or the process exits.
    """

    folder: str | None
    piece: int = 1 << 18

    def array(self, size: int, dtype: type) -> np.ndarray:
        if self.folder is None or size <= self.piece:
            return np.zeros(size, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    def pieces(self, size: int) -> list[slice]:
        return [
            slice(start, min(start + self.piece, size))
            for start in range(0, size, self.piece)
        ]


def sort_suffixes(text: np.ndarray, max_lcp: int, workspace: Workspace) -> Run:
    """Return the suffix array and LCP array of a text, with LCP values capped at ``max_lcp``.

    ``text`` holds positive 16-bit symbols followed by ``max_lcp`` zeros, the first of which is sorted as the sentinel.
    """
    return _Level(
        text[: len(text) - max_lcp + 1],
        int(text.max()) + 1,
        None,
        _SuffixComparator(text, max_lcp),
        workspace,
    ).sort()


class _SuffixComparator:
    """Compares suffixes directly to compute the LCP values that cannot be induced."""

    def __init__(self, text: np.ndarray, max_lcp: int):
        self.cap = max_lcp
        self.windows = sliding_window_view(text, max_lcp)
        self.index = np.int32 if len(text) < 1 << 30 else np.int64

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp = np.full(len(left), self.cap)
        pending = np.arange(len(left))
        offset = 0
        while len(pending) and offset < self.cap:
            windows = self.windows[:, offset : 4 * offset + 24]
            mismatches = windows[left[pending]] != windows[right[pending]]
            first_mismatch = mismatches.argmax(axis=1)
            has_mismatch = (first_mismatch > 0) | mismatches[:, 0]
            lcp[pending[has_mismatch]] = offset + first_mismatch[has_mismatch]
            pending = pending[~has_mismatch]
            offset = 4 * offset + 24
        return lcp


class _SuffixQueue:
    """A bucket priority queue of suffixes and their LCP values, FIFO within each priority.

    Bucket sizes are known in advance, so each priority appends to its own region of a single array,
    and popping reads that array sequentially.
    """

    def __init__(self, bucket_sizes: np.ndarray, with_lcp: bool, workspace: Workspace):
        self.tails, total = bucket_sizes, 0
        for chunk in workspace.pieces(len(bucket_sizes)):
            offsets = lengths_to_offsets(bucket_sizes[chunk]) + total
            self.tails[chunk], total = offsets[:-1], int(offsets[-1])
        self.suffixes = workspace.array(total, bucket_sizes.dtype)
        self.filled = workspace.array(total, bool)
        self.prefixes = workspace.array(total, np.int16) if with_lcp else None

    def push(
        self, priorities: np.ndarray, suffixes: np.ndarray, lcp: np.ndarray | None
    ) -> None:
        """Append suffixes sorted by priority. The first of each priority has a new predecessor, so its LCP is unknown."""
        offsets = run_offsets(priorities)
        buckets = priorities[offsets[:-1]]
        counts = offsets[1:] - offsets[:-1]
        slots = (self.tails[buckets] - offsets[:-1]).repeat(counts) + np.arange(
            len(suffixes)
        )
        self.tails[buckets] += counts
        self.suffixes[slots], self.filled[slots] = suffixes, True
        if self.prefixes is not None:
            lcp[offsets[:-1]] = _UNKNOWN
            self.prefixes[slots] = lcp

    def pops(self) -> Iterator[slice]:
        """Yield successive slices of filled slots. No later push can insert ahead of a yielded slice."""
        head, lookahead = 0, 256
        while head < len(self.filled):
            window = self.filled[head : head + lookahead]
            count = int(window.argmin()) or len(window)
            yield slice(head, head + count)
            head = head + count
            lookahead = min(4 * count + 256, _MAX_POP_SIZE)


class _Level:
    """One SA-IS recursion level, over a text that ends in a unique 0 sentinel.

    ``origins`` maps each position to its position in the top-level text, and ``rising`` marks the S-type suffixes.
    """

    def __init__(
        self,
        text: np.ndarray,
        alphabet_size: int,
        origins: np.ndarray | None,
        comparator: _SuffixComparator,
        workspace: Workspace,
    ):
        self.text = text
        self.alphabet = alphabet_size
        self.origins = origins
        self.prefixes = comparator
        self.workspace = workspace
        self.index = comparator.index
        self.rising = workspace.array(len(text), bool)
        self.rising[-1] = True
        for chunk in reversed(workspace.pieces(len(text) - 1)):
            symbols = text[chunk]
            next_symbols = text[1:][chunk]
            run_ends = np.flatnonzero(np.append(symbols != next_symbols, True))
            is_s_type = np.append(symbols < next_symbols, self.rising[chunk.stop])[
                run_ends
            ]
            self.rising[chunk] = np.repeat(is_s_type, np.diff(run_ends, prepend=-1))[
                :-1
            ]
        self.run_starts = workspace.array(len(text), self.index)
        for chunk in workspace.pieces(len(text) - 1):
            starts = np.where(
                text[1:][chunk] != text[chunk],
                np.r_[chunk] + 1,
                self.run_starts[chunk.start],
            )
            self.run_starts[1:][chunk] = np.maximum.accumulate(starts)

    def sort(self) -> Run:
        lms_positions = self._valleys()
        reduced_text, alphabet_size = self._name(lms_positions)
        origins = self.workspace.array(len(lms_positions), self.index)
        chunks = self.workspace.pieces(len(lms_positions))
        for chunk in chunks:
            origins[chunk] = self._origin(lms_positions[chunk])
        if alphabet_size < len(lms_positions):
            order, lcp = _Level(
                reduced_text, alphabet_size, origins, self.prefixes, self.workspace
            ).sort()
        else:
            order, lcp = self.workspace.array(
                alphabet_size, self.index
            ), self.workspace.array(alphabet_size, np.int16)
            for chunk in chunks:
                order[reduced_text[chunk]] = np.r_[chunk]
            for chunk in chunks:
                lcp[chunk] = self.prefixes.common(
                    origins[order[np.r_[chunk] - 1]], origins[order[chunk]]
                )
        descending_suffixes, lcp = self._induce(
            ((lms_positions[order[chunk]], lcp[chunk]) for chunk in chunks), True
        )
        ascending_lcp = self.workspace.array(len(lcp), np.int16)
        ascending_lcp[1:] = lcp[:0:-1]
        return descending_suffixes[::-1], ascending_lcp

    def _origin(self, suffixes: np.ndarray) -> np.ndarray:
        return suffixes if self.origins is None else self.origins[suffixes]

    def _is_valley(self, suffixes: np.ndarray) -> np.ndarray:
        return (self.rising[suffixes] & ~self.rising[suffixes - 1]) | (
            suffixes == len(self.text) - 1
        )

    def _valleys(self) -> np.ndarray:
        lms_positions = self.workspace.array(len(self.text) // 2 + 1, self.index)
        count = 0
        for chunk in self.workspace.pieces(len(self.text)):
            chunk_lms = chunk.start + np.flatnonzero(self._is_valley(np.r_[chunk]))
            lms_positions[count : count + len(chunk_lms)] = chunk_lms
            count += len(chunk_lms)
        return lms_positions[:count]

    def _name(self, lms_positions: np.ndarray) -> tuple[np.ndarray, int]:
        """Dense-rank the LMS substrings, and return the reduced text and its alphabet size."""
        lms_lookup = self.workspace.array(len(self.text) // 2 + 1, self.index)
        reduced_text = self.workspace.array(len(lms_positions), self.index)
        chunks = self.workspace.pieces(len(lms_positions))
        for chunk in chunks:
            lms_lookup[lms_positions[chunk] // 2] = np.r_[chunk]
        order = self._induce(((lms_positions[chunk], None) for chunk in chunks), False)[
            0
        ][-2::-1]
        prev_index, rank = len(lms_positions) - 1, 0
        for chunk in self.workspace.pieces(len(order)):
            lms_indices = np.append(
                prev_index, lms_lookup[order[chunk][self._is_valley(order[chunk])] // 2]
            )
            starts = lms_positions[lms_indices]
            lengths = lms_positions.take(lms_indices + 1, mode="clip") - starts + 1
            compare_lengths = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
            positions = concat_ranges(starts[1:], compare_lengths)
            mismatches = (
                self.text[positions]
                != self.text[positions - np.repeat(np.diff(starts), compare_lengths)]
            )
            ranks = rank + lengths_to_offsets(
                (compare_lengths == 0)
                | (row_sums(mismatches, lengths_to_offsets(compare_lengths)) > 0)
            )
            reduced_text[lms_indices], prev_index, rank = (
                ranks,
                lms_indices[-1],
                int(ranks[-1]),
            )
        return reduced_text, rank + 1

    def _induce(self, lms_runs: Iterator[Run], with_lcp: bool) -> Run:
        """Induce all suffixes from runs of LMS suffixes, and return them in descending order."""
        ascending_queue = self._queue(False, with_lcp)
        for suffixes, lcp in lms_runs:
            self._pass_on(
                ascending_queue, False, (suffixes, lcp), np.arange(len(suffixes)), 0
            )
        self._sweep(ascending_queue, False)
        descending_queue = self._queue(True, with_lcp)
        sentinel = np.array([len(self.text) - 1])
        descending_queue.push(
            self._priorities(sentinel, True), sentinel, np.zeros(1, np.int16)
        )
        for chunk in reversed(self.workspace.pieces(len(ascending_queue.suffixes))):
            suffixes = ascending_queue.suffixes[chunk][::-1]
            lcp = (
                np.roll(ascending_queue.prefixes[chunk][::-1], 1) if with_lcp else None
            )
            self._pass_on(
                descending_queue,
                True,
                (suffixes, lcp),
                np.flatnonzero(~self.rising[suffixes]),
                0,
            )
        self._sweep(descending_queue, True)
        return descending_queue.suffixes, descending_queue.prefixes

    def _priorities(self, suffixes: np.ndarray | slice, descending: bool) -> np.ndarray:
        """Return priorities that order suffixes by first symbol, with L-type smaller than S-type on ties."""
        priorities = 2 * self.text[suffixes] + self.rising[suffixes]
        return 2 * self.alphabet - 1 - priorities if descending else priorities

    def _queue(self, descending: bool, with_lcp: bool) -> _SuffixQueue:
        bucket_sizes = self.workspace.array(2 * self.alphabet, self.index)
        for chunk in self.workspace.pieces(len(self.text)):
            priorities = self._priorities(chunk, descending)
            queued = (
                priorities
                if descending
                else priorities[~self.rising[chunk] | self._is_valley(np.r_[chunk])]
            )
            np.add.at(bucket_sizes, queued, self.index(1))
        return _SuffixQueue(bucket_sizes, with_lcp, self.workspace)

    def _sweep(self, queue: _SuffixQueue, descending: bool) -> None:
        """Pop each suffix and push the one starting a symbol earlier if it is L-type (ascending) or S-type (descending)."""
        unrolled_symbol = None
        for popped in queue.pops():
            suffixes = queue.suffixes[popped].astype(np.int64)
            lcp = None
            if queue.prefixes is not None:
                lcp = queue.prefixes[popped]
                unknown = (lcp == _UNKNOWN).nonzero()[0]
                predecessors = queue.suffixes[unknown + (popped.start - 1)]
                lcp[unknown] = self.prefixes.common(
                    self._origin(predecessors), self._origin(suffixes[unknown])
                )
            source_indices = (
                (self.rising[suffixes - 1] == descending) & (suffixes > 0)
            ).nonzero()[0]
            symbol = int(self.text[suffixes[0]])
            if (
                symbol == unrolled_symbol
                or symbol == self.text[suffixes[-1]]
                and self._unroll(queue, descending, popped)
            ):
                unrolled_symbol = symbol
                source_indices = source_indices[
                    self.text[suffixes[source_indices] - 1] != symbol
                ]
            self._pass_on(queue, descending, (suffixes, lcp), source_indices, 1)

    def _unroll(self, queue: _SuffixQueue, descending: bool, popped: slice) -> bool:
        """Push, in one batch, everything a bucket's last suffixes induce within their runs of a repeated symbol.

        Repetitive text has long runs at some recursion level, which would otherwise take one pop per symbol.
        """
        suffixes = queue.suffixes[popped]
        priority = self._priorities(suffixes[:1], descending)
        lengths = suffixes - self.run_starts[suffixes]
        at_bucket_tail = (
            self.rising[suffixes[0]] == descending
            and queue.tails[priority[0]] == popped.stop
        )
        if not (at_bucket_tail and 0 < lengths.sum() <= self.workspace.piece):
            return False
        shifts = concat_ranges(1, lengths)
        induced = (suffixes.repeat(lengths) - shifts)[shifts.argsort(kind="stable")]
        queue.push(
            priority.repeat(len(shifts)), induced, np.full(len(shifts), _UNKNOWN)
        )
        return True

    def _pass_on(
        self,
        queue: _SuffixQueue,
        descending: bool,
        run: Run,
        source_indices: np.ndarray,
        shift: int,
    ) -> None:
        """Push the suffixes that start ``shift`` symbols before those at ``source_indices`` in a run.

        The LCP of two in the same bucket is the byte length of those symbols plus the minimum LCP between their sources.
        """
        if not len(source_indices):
            return
        sources, lcp = run
        priorities = self._priorities(sources[source_indices] - shift, descending)
        order = priorities.argsort(kind="stable")
        source_indices = source_indices[order]
        suffixes = sources[source_indices] - shift
        if lcp is not None:
            range_min = np.minimum.reduceat(
                np.concatenate([lcp[1:], lcp[:1]]), source_indices
            )
            prepended_bytes = self._origin(suffixes + shift) - self._origin(suffixes)
            lcp = np.minimum(
                np.concatenate([range_min[-1:], range_min[:-1]]) + prepended_bytes,
                self.prefixes.cap,
            )
        queue.push(priorities[order], suffixes, lcp)
