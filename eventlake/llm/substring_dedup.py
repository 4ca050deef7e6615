"""Removes long passages that already appear in an earlier document.

Recompression assigns each window of words a high-level symbol shared by identical windows. Adjacent windows with
the same symbol form a segment, and only segments are shuffled. A segment whose symbol appears in no other document
cannot be a duplicate. The rest are verified by word fingerprints: first as whole segments, which resolves any
number of exact copies, and then window by window for the first document containing each distinct segment.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.arrays import (
    lengths_to_offsets,
    from_structs,
    merge_row_ranges,
    mix64,
    row_indices,
    range_mask,
    row_sums,
    run_offsets,
    concat_ranges,
    to_binary,
    to_structs,
    window_hashes,
)
from eventlake.llm.corpus import (
    SPANS,
    Columns,
    Store,
    join_annotations,
    materialize,
    map_slices,
    scratch_tables,
    select_texts,
)
from eventlake.llm.recompression import window_symbols
from eventlake.llm.words import TokenizedTexts
from eventlake.operators.skew import salted_join

WINDOW_WORDS = 50

# Shorter symbols match by chance so often that the window's own fingerprint is a better key.
_MIN_SYMBOL_WORDS = 4
_BATCH_BYTES = 256 << 10
_SEGMENT_SCHEMA = "doc_id bigint, first int, windows int, fingerprint bigint"
_RESULT_SCHEMA = (
    f"doc_id bigint, n_words bigint, n_removed bigint, spans {SPANS}, text string"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, single_spaces: bool = False
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched against the input,
    so the first document keeps a passage, and duplicates within one document are retained. Returns ``n_words``,
    ``n_removed``, the removed ``spans`` in words, and the remaining ``text`` for each document. Words are removed
    with their trailing whitespace; with ``single_spaces``, the remaining words are joined by one space instead.

    Null text is treated as empty, and no words are removed from text shorter than a window. Rows with a null id
    are dropped, ids are deduplicated, other columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = select_texts(docs)
    with scratch_tables(docs.sparkSession) as store:
        candidates = store(
            _filter_shared_segments(store(_extract_segments(texts, window)), store)
        )
        segments = store(_with_first_doc(candidates, store))
        first_occurrences = _filter_shared_segments(
            segments.filter("holder IS NULL OR doc_id = holder"), store
        )
        windows = store(
            _drop_unique_windows(
                join_annotations(texts, _group_by_document(first_occurrences)), window
            )
        )
        annotated = segments.drop("symbol").unionByName(_with_first_doc(windows, store))
        duplicates = materialize(
            _group_by_document(annotated.filter("doc_id > holder"))
        )
    return _remove_duplicate_spans(
        join_annotations(texts, duplicates, "left"), window, single_spaces
    )


def _extract_segments(texts: DataFrame, window: int) -> DataFrame:
    def segment_batch(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(batch["text"])
        hashes = words.hashes()
        window_counts = np.maximum(words.counts - window + 1, 0)
        starts = concat_ranges(words.bounds[:-1], window_counts)
        doc_idx = row_indices(lengths_to_offsets(window_counts))
        fingerprints = mix64(window_hashes(hashes, window)[starts])
        symbols = window_symbols(hashes, window, _MIN_SYMBOL_WORDS)[starts]
        symbols = np.where(symbols == 0, fingerprints, symbols)
        offsets = run_offsets(symbols, doc_idx)
        segment_starts = offsets[:-1]
        return {
            "doc_id": batch["doc_id"].take(doc_idx[segment_starts]),
            "first": starts[segment_starts] - words.bounds[doc_idx[segment_starts]],
            "windows": np.diff(offsets),
            "fingerprint": row_sums(fingerprints, offsets, np.uint64).view(np.int64),
            "symbol": symbols[segment_starts].view(np.int64),
        }

    return map_slices(
        texts, segment_batch, f"{_SEGMENT_SCHEMA}, symbol bigint", size=_BATCH_BYTES
    )


def _first_doc_per_shared_key(segments: DataFrame, key: str, store: Store) -> DataFrame:
    """Return each ``key`` value found in multiple documents, with the smallest document id as ``holder``."""
    doc_id_ranges = segments.groupBy(key).agg(
        F.min("doc_id").alias("holder"), F.max("doc_id").alias("last")
    )
    return store(doc_id_ranges.filter("holder < last").drop("last"))


def _filter_shared_segments(segments: DataFrame, store: Store) -> DataFrame:
    return salted_join(
        segments,
        _first_doc_per_shared_key(segments, "symbol", store).select("symbol"),
        ["symbol"],
        "left_semi",
    )


def _with_first_doc(segments: DataFrame, store: Store) -> DataFrame:
    return salted_join(
        segments,
        _first_doc_per_shared_key(segments, "fingerprint", store),
        ["fingerprint"],
        "left",
    )


def _group_by_document(segments: DataFrame) -> DataFrame:
    return segments.groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "windows")).alias("stretches")
    )


def _drop_unique_windows(annotated_docs: DataFrame, window: int) -> DataFrame:
    def fingerprint_windows(batch: pa.RecordBatch) -> Columns:
        words, (doc_idx, segments) = TokenizedTexts(batch["text"]), from_structs(
            batch["stretches"]
        )
        starts = concat_ranges(segments["first"], segments["windows"])
        doc_idx = np.repeat(doc_idx, segments["windows"])
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "first": starts,
            "windows": np.ones(len(starts), np.int32),
            "fingerprint": window_hashes(words.hashes(), window)[
                words.bounds[doc_idx] + starts
            ].view(np.int64),
        }

    return map_slices(annotated_docs, fingerprint_windows, _SEGMENT_SCHEMA)


def _remove_duplicate_spans(
    annotated_docs: DataFrame, window: int, single_spaces: bool
) -> DataFrame:
    def remove_spans(batch: pa.RecordBatch) -> Columns:
        words, (doc_idx, segments) = TokenizedTexts(batch["text"]), from_structs(
            batch["stretches"]
        )
        doc_idx, start, length = merge_row_ranges(
            doc_idx, segments["first"], segments["windows"] + window - 1
        )
        first_word = words.bounds[doc_idx] + start
        keep_idx = np.flatnonzero(
            ~range_mask(first_word, first_word + length, len(words.starts))
        )
        keep_offsets = np.searchsorted(keep_idx, words.bounds)
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_removed": words.counts - np.diff(keep_offsets),
            "spans": to_structs(doc_idx, len(batch), start=start, length=length),
            "text": (
                _join_words(words, keep_idx, keep_offsets)
                if single_spaces
                else _remove_word_ranges(
                    words, doc_idx, first_word, first_word + length
                )
            ),
        }

    return map_slices(annotated_docs, remove_spans, _RESULT_SCHEMA)


def _join_words(
    words: TokenizedTexts, keep_idx: np.ndarray, keep_offsets: np.ndarray
) -> pa.Array:
    data = words.data.copy()
    starts = words.starts[keep_idx]
    ends = words.ends[keep_idx] + 1
    data[words.ends] = ord(" ")
    ends[keep_offsets[1:][np.diff(keep_offsets) > 0] - 1] -= 1
    return to_binary(
        data[range_mask(starts, ends, len(data))],
        lengths_to_offsets(ends - starts)[keep_offsets],
    ).view(pa.string())


def _remove_word_ranges(
    words: TokenizedTexts,
    doc_idx: np.ndarray,
    first_word: np.ndarray,
    end_word: np.ndarray,
) -> pa.Array:
    next_starts = np.append(words.starts, len(words.data))[end_word]
    keep_mask = ~range_mask(
        words.starts[first_word],
        np.minimum(next_starts, words.text_bounds[doc_idx + 1]),
        len(words.data),
    )
    keep_mask[words.text_bounds[1:] - 1] = False
    return to_binary(
        words.data[keep_mask],
        lengths_to_offsets(row_sums(keep_mask, words.text_bounds)),
    ).view(pa.string())
