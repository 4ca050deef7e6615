"""Splits a batch of texts into words and hashes them without creating a Python object per word."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventlake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    from_binary,
    mix64,
    concat_ranges,
)


def not_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data != 32) & (data - 9 > 4)


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters, ASCII digits and all bytes of non-ASCII characters."""
    return ((data | 32) - ord("a") < 26) | (data - ord("0") < 10) | (data > 127)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


class TokenizedTexts:
    """A batch of non-null texts split into words.

    ``data`` holds the texts, each followed by a line feed, at the offsets in ``text_bounds``. Word ``i`` is
    ``data[starts[i]:ends[i]]``, and ``bounds`` delimits the word indices of each text.
    """

    def __init__(
        self,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = not_blank,
    ):
        self.data, self.text_bounds = from_binary(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte(self.data), prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lanes = sliding_uint64(self.data)
        lengths = self.ends - self.starts

        def hash_lane(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                lanes[starts] << (64 - 8 * np.minimum(remaining, 8)).view(np.uint64)
            )

        hashes = (
            hash_lane(self.starts, lengths) + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        extra_lanes = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_lanes)
        offsets = 8 * concat_ranges(1, extra_lanes)
        tail_hashes = mix64(
            hash_lane(self.starts[word_idx] + offsets, lengths[word_idx] - offsets)
            + offsets.view(np.uint64)
        )
        hashes[long_word_idx] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(extra_lanes)[:-1]
        )
        return hashes
