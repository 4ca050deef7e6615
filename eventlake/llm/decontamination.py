"""Finds documents that contain a benchmark item, allowing for word substitutions, insertions and deletions."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.arrays import (
    lengths_to_offsets,
    row_indices_at,
    row_sums,
    run_offsets,
    concat_ranges,
    window_hashes,
)
from eventlake.llm.cgk import MAX_WORDS, PassageIndex
from eventlake.llm.corpus import Columns, materialize, map_slices, select_texts
from eventlake.llm.words import TokenizedTexts, alphanumeric

BENCHMARK_BLOCK_BYTES = 4 << 20

_BATCH_BYTES = 4 << 20
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}\p{Yi}]"
_NON_ASCII_PUNCTUATION = r"[^\p{L}\p{M}\p{N}\x00-\x7f]"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_percent: int = 15,
    recall: float = 0.99,
    min_words: int = 8,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
    min_chars: int = 12,
) -> DataFrame:
    """Return each matching ``doc_id`` and ``item_id`` pair with its minimum word-level edit ``distance``.

    Matching ignores case, whitespace and punctuation; in scripts without spaces, each character is a word. A document
    matches an item if one of its spans differs from the item by at most ``edit_percent`` edits per hundred words.
    Every match is verified. Exact copies are always found, and copies at the edit limit are found with
    probability ``recall``.

    Items longer than 64 words also match on partial leaks: any 64 consecutive words can match exactly, and passages
    with 50% overlap can also match with edits. Items with fewer than ``min_words`` words must match exactly, and
    are skipped as inconclusive unless their words total at least ``min_chars`` characters.

    The documents are not shuffled. The benchmark (``item_id``, ``text``) is sent to the tasks in blocks of about
    ``block_bytes``, and the documents are scanned once per block.

    Null and empty texts never match. Documents are deduplicated by id, and those with a null id are dropped.
    Items with the same id, including null, are reported together. Other columns are ignored, and the result is
    empty if either input is empty.
    """
    if not (0 < recall < 1 and 0 <= edit_percent <= 50 and min_words > 0):
        raise ValueError(
            "recall must lie between 0 and 1, edit_percent from 0 to 50, and min_words above 0"
        )
    texts, all_matches = select_texts(docs), None
    for items in _iter_benchmark_blocks(benchmark, block_bytes):
        words = _tokenize(items["text"].combine_chunks())
        item_words = np.split(words.hashes(), words.bounds[1:-1])
        item_passages = [
            _split_passages(item) if len(item) >= min_words else []
            for item in item_words
        ]
        item_ids = items["item_id"].combine_chunks()
        fuzzy_index = PassageIndex(
            [passage for passages in item_passages for passage in passages],
            edit_percent,
            recall,
        )
        indexes = [
            (
                fuzzy_index,
                item_ids.take(
                    np.repeat(
                        np.arange(len(item_passages)),
                        [len(passages) for passages in item_passages],
                    )
                ),
            )
        ]
        char_counts = row_sums(
            alphanumeric(words.data) & (words.data >> 6 != 2), words.text_bounds
        )
        needs_exact_index = (words.counts > MAX_WORDS) | (
            (words.counts < min_words) & (char_counts >= min_chars)
        )
        widths = np.minimum(words.counts, MAX_WORDS) * needs_exact_index
        for width in np.unique(widths[widths > 0]).tolist():
            item_idx = np.flatnonzero(widths == width)
            indexes.append(
                (
                    _ExactIndex([item_words[i] for i in item_idx], width),
                    item_ids.take(item_idx),
                )
            )
        matches = materialize(_find_matches(texts, indexes))
        all_matches = (
            matches if all_matches is None else all_matches.unionByName(matches)
        )
    return all_matches.groupBy("doc_id", "item_id").agg(
        F.min("distance").alias("distance")
    )


class _ExactIndex:
    """Exact-match index over every n-gram of ``width`` words in the given items."""

    def __init__(self, items: list[np.ndarray], width: int):
        self.words = np.concatenate(items)
        self.bounds = lengths_to_offsets([len(item) for item in items])
        self.width = width
        unique_starts = [
            np.unique(window_hashes(item, width), return_index=True)[1]
            for item in items
        ]
        starts = np.concatenate(
            [
                offset + item_starts
                for offset, item_starts in zip(self.bounds, unique_starts)
            ]
        )
        hashes = window_hashes(self.words, width)[starts]
        order = np.argsort(hashes)
        self.starts = starts[order]
        self.runs = run_offsets(hashes[order])
        self.hashes = pd.Index(np.unique(hashes))

    def search(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield (text index, item index, distance) rows. The distance is always 0."""
        run_idx = self.hashes.get_indexer(window_hashes(words, self.width))
        hits = np.flatnonzero(run_idx >= 0)
        hits = hits[hits + self.width <= offsets[row_indices_at(offsets, hits) + 1]]
        hits = hits[
            np.unique(
                row_indices_at(offsets, hits) << 32 | run_idx[hits], return_index=True
            )[1]
        ]
        lo = self.runs[run_idx[hits]]
        hi = self.runs[run_idx[hits] + 1]
        text_pos = np.repeat(hits, hi - lo)
        item_pos = self.starts[concat_ranges(lo, hi - lo)]
        is_match = np.logical_and.reduce(
            [words[text_pos + i] == self.words[item_pos + i] for i in range(self.width)]
        )
        pairs = np.unique(
            (
                row_indices_at(offsets, text_pos) << 32
                | row_indices_at(self.bounds, item_pos)
            )[is_match]
        )
        yield np.column_stack([pairs >> 32, pairs & 0xFFFFFFFF, np.zeros_like(pairs)])


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), f"({_UNSPACED_SCRIPTS})|{_NON_ASCII_PUNCTUATION}", r" \1 "
    )
    return TokenizedTexts(normalized, alphanumeric)


def _split_passages(item: np.ndarray) -> list[np.ndarray]:
    """Split an item evenly into chunks of at most 64 words, plus a same-length passage across each boundary."""
    chunks = np.array_split(item, -(-len(item) // MAX_WORDS))
    return chunks + [
        np.append(left, right)[len(left) // 2 :][: len(left)]
        for left, right in zip(chunks, chunks[1:])
    ]


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items = benchmark.select(
        F.col("item_id").cast("bigint"), F.col("text").cast("string")
    ).where("text != ''")
    num_blocks = (
        1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    )
    for block_id in range(num_blocks):
        yield items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).distinct().toArrow()


def _find_matches(
    texts: DataFrame, indexes: list[tuple[PassageIndex | _ExactIndex, pa.Array]]
) -> DataFrame:
    item_ids = pa.concat_arrays([ids for _, ids in indexes])
    id_offsets = lengths_to_offsets([len(ids) for _, ids in indexes])

    def search_batch(batch: pa.RecordBatch) -> Columns:
        words = _tokenize(batch["text"])
        hashes = words.hashes()
        matches = [np.zeros((0, 3), np.int64)]
        for (index, _), offset in zip(indexes, id_offsets):
            matches += [
                rows + [0, offset, 0] for rows in index.search(hashes, words.bounds)
            ]
        text_idx, passage_idx, distances = np.vstack(matches).T
        return {
            "doc_id": batch["doc_id"].take(text_idx),
            "item_id": item_ids.take(passage_idx),
            "distance": distances,
        }

    return map_slices(
        texts,
        search_batch,
        "doc_id bigint, item_id bigint, distance int",
        size=_BATCH_BYTES,
    )
