"""Uses suffix arrays to remove every long byte string that occurs more than once in a corpus.

A suffix array only finds duplicates within its own shard, so identical strings must be co-located:

1. Each string's *anchor* (minimizer) is the minimum hash of its half-length substrings. Identical strings share
   an anchor, as do long runs of adjacent strings. An anchor that occurs once cannot belong to a duplicate.
2. Every other anchor gets a partition key, ``home``, derived from one of its locations. Adjacent anchors usually
   get the same key, so a duplicated passage is shuffled intact, and identical passages are sent only once.
3. Passages are hash-partitioned into shards by that key. Each shard is suffix-sorted by external induced sorting,
   and two adjacent suffixes with a long enough common prefix mark a duplicate.
"""

from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    from_structs,
    merge_row_ranges,
    mix64,
    range_mask,
    row_indices_at,
    row_sums,
    run_offsets,
    run_start_mask,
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
    arrow_schema,
    materialize,
    map_slices,
    scratch_tables,
    select_texts,
)
from eventlake.llm.induced_sort import Workspace, sort_suffixes
from eventlake.llm.words import sliding_uint64
from eventlake.operators.skew import salted_join
from eventlake.runtime import brief_scratch_folder

MIN_REPEAT_BYTES = 400
SHARD_BYTES = 4 << 20

_SHARD_SKEW_FACTOR = 2
_STRINGS_PER_PASSAGE = 4096
_BUCKET_BYTES = 1 << 14
_ANCHOR_BATCH_BYTES = 64 << 10
_SEPARATOR = 257
_REPEATS_SCHEMA = "passage binary, offset int, strings int"
_RESULT_SCHEMA = (
    f"doc_id bigint, n_bytes bigint, n_removed bigint, spans {SPANS}, kept binary"
)


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    shard_bytes: int = SHARD_BYTES,
    spill_folder: str | None = None,
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs at another position in the corpus.

    Occurrences may be in the same document and may overlap; all of them are removed. Substrings never cross
    document boundaries. Returns ``n_bytes``, ``n_removed``, the removed ``spans`` and the ``kept`` bytes for each
    document. ``kept`` is binary because a span may end inside a multi-byte character.

    ``shard_bytes`` controls task size and does not affect the result. The sort spills its queues to
    ``spill_folder``, which must be accessible on every executor. It defaults to the shared scratch folder if that
    is on a mounted filesystem; on any other storage, shards are sorted in memory unless a folder is given.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Rows with a null id are
    dropped, ids are deduplicated, other columns are ignored, and empty input returns no rows.
    """
    if not 8 <= length < 1 << 15:
        raise ValueError("length must lie from 8 to 32767")
    texts = select_texts(docs)
    spark = docs.sparkSession
    with scratch_tables(spark) as store, brief_scratch_folder(
        spark, "queues"
    ) as scratch:
        passages, distinct_passages = _build_balanced_passages(
            texts, length, _SHARD_SKEW_FACTOR * shard_bytes, store
        )
        # Skip the sort for keys whose passages all have copies: every string in them is a known duplicate.
        key_stats = distinct_passages.groupBy("home").agg(
            F.min("copies").alias("fewest"), F.sum("bytes").alias("load")
        )
        keys_to_sort = store(key_stats.filter("fewest = 1"))
        num_shards = (
            1 + (keys_to_sort.agg(F.sum("load")).first()[0] or 0) // shard_bytes
        )
        mount_path = (
            scratch.path.removeprefix("file:")
            if urlsplit(scratch.path).scheme == "file"
            else None
        )
        shards = distinct_passages.join(keys_to_sort, "home", "left_semi").repartition(
            num_shards, "home"
        )
        exact_copies = distinct_passages.filter("copies > 1").selectExpr(
            "passage", "0 AS offset", f"bytes - {length - 1} AS strings"
        )
        matches = store(
            _find_repeats(
                shards, length, Workspace(spill_folder or mount_path)
            ).unionByName(exact_copies)
        )
        occurrences = salted_join(
            passages.select("passage", "doc_id", "start"), matches, ["passage"]
        )
        duplicate_run = F.struct(
            (F.col("start") + F.col("offset")).alias("first"), "strings"
        )
        duplicates = materialize(
            occurrences.groupBy("doc_id").agg(
                F.collect_list(duplicate_run).alias("repeats")
            )
        )
    return _remove_duplicate_spans(join_annotations(texts, duplicates, "left"), length)


def _build_balanced_passages(
    texts: DataFrame, length: int, max_bytes_per_key: int, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return all passages that may contain a duplicate, and the distinct ones with their ``copies`` count.

    Widely quoted text appears in many different contexts, which would skew its partition key. For skewed keys,
    each full string becomes its own anchor, which strips the context and leaves identical passages.
    """

    def deduplicate(passages: DataFrame) -> DataFrame:
        groups = passages.groupBy("home", "passage", "bytes")
        return store(
            groups.agg(F.first("text").alias("text"), F.count("*").alias("copies"))
        )

    full_texts = texts.withColumn("start", F.lit(0))
    passages = store(
        _extract_passages(
            texts,
            store(_find_anchor_runs(full_texts, length, max(8, length // 2))),
            length,
            store,
        )
    )
    distinct_passages = deduplicate(passages)
    skewed_keys = store(
        distinct_passages.groupBy("home")
        .agg(F.sum("bytes").alias("load"))
        .filter(F.col("load") > max_bytes_per_key)
    )
    if skewed_keys.isEmpty():
        return passages, distinct_passages
    skewed_passages = salted_join(passages, skewed_keys, ["home"], "left_semi").hint(
        "rebalance", "doc_id"
    )
    reanchored = store(
        _extract_passages(
            texts,
            store(_find_anchor_runs(skewed_passages, length, length)),
            length,
            store,
        )
    )
    return (
        passages.join(skewed_keys, "home", "left_anti").unionByName(reanchored),
        distinct_passages.join(skewed_keys, "home", "left_anti").unionByName(
            deduplicate(reanchored)
        ),
    )


def _find_anchor_runs(passages: DataFrame, length: int, ngram_size: int) -> DataFrame:
    """Find runs of ``strings`` sharing an ``anchor``, with each run's ``first`` offset and anchor ``occurrences``."""

    def find_anchors(batch: pa.RecordBatch) -> Columns:
        data, offsets = from_binary(batch["text"])
        min_hashes = ngram_hashes = window_hashes(
            mix64(sliding_uint64(data)), ngram_size, reach=8
        )
        width = ngram_size
        while width < length:
            step = min(width - ngram_size + 1, length - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
        boundaries = np.unique(
            np.concatenate(
                [np.flatnonzero(run_start_mask(min_hashes)), offsets, start_limits]
            )
        )
        row_idx = row_indices_at(offsets, boundaries[:-1])
        in_bounds = boundaries[:-1] < start_limits[row_idx]
        starts = boundaries[:-1][in_bounds]
        ends = boundaries[1:][in_bounds]
        row_idx = row_idx[in_bounds]
        # If a string starts with its anchor and the next string has the same anchor, that is a new occurrence.
        anchor_positions = np.flatnonzero(ngram_hashes[: len(min_hashes)] == min_hashes)
        return {
            "doc_id": batch["doc_id"].take(row_idx),
            "first": starts - offsets[row_idx] + batch["start"].to_numpy()[row_idx],
            "strings": ends - starts,
            "anchor": min_hashes[starts].view(np.int64),
            "occurrences": 1
            + np.searchsorted(anchor_positions, ends - 1)
            - np.searchsorted(anchor_positions, starts),
        }

    schema = "doc_id bigint, first int, strings int, anchor bigint, occurrences int"
    return map_slices(passages, find_anchors, schema, size=_ANCHOR_BATCH_BYTES)


def _extract_passages(
    texts: DataFrame, anchor_runs: DataFrame, length: int, store: Store
) -> DataFrame:
    """Extract the ``text`` of each run of strings sharing a ``home`` key; ``passage`` is a hash of text and key."""

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        (data, offsets), (doc_idx, runs) = from_binary(batch["text"]), from_structs(
            batch["stretches"]
        )
        group_offsets = run_offsets(
            doc_idx,
            runs["home"],
            runs["first"] - lengths_to_offsets(runs["strings"])[:-1],
        )
        string_counts = row_sums(runs["strings"], group_offsets)
        passage_counts = -(-string_counts // _STRINGS_PER_PASSAGE)
        first_run = np.repeat(group_offsets[:-1], passage_counts)
        relative_starts = concat_ranges(0, passage_counts) * _STRINGS_PER_PASSAGE
        starts = runs["first"][first_run] + relative_starts
        partition_keys = runs["home"][first_run]
        sizes = (
            np.minimum(
                np.repeat(string_counts, passage_counts) - relative_starts,
                _STRINGS_PER_PASSAGE,
            )
            + length
            - 1
        )
        passages = [
            data[start : start + size].tobytes()
            for start, size in zip(offsets[doc_idx[first_run]] + starts, sizes)
        ]
        return {
            "home": partition_keys,
            "passage": [
                xxhash.xxh3_128_digest(*pair)
                for pair in zip(passages, partition_keys.view(np.uint64).tolist())
            ],
            "doc_id": batch["doc_id"].take(doc_idx[first_run]),
            "start": starts,
            "bytes": sizes,
            "text": passages,
        }

    location_hash = F.xxhash64("doc_id", F.floor(F.col("first") / _BUCKET_BYTES))
    anchors = anchor_runs.groupBy("anchor").agg(
        F.min(location_hash).alias("home"), F.sum("occurrences").alias("total")
    )
    keyed_runs = salted_join(
        anchor_runs.drop("occurrences"),
        store(anchors.filter("total > 1").drop("total")),
        ["anchor"],
    )
    sorted_runs = F.sort_array(
        F.collect_list(F.struct("first", "strings", "home"))
    ).alias("stretches")
    schema = (
        "home bigint, passage binary, doc_id bigint, start int, bytes int, text binary"
    )
    return map_slices(
        join_annotations(texts, keyed_runs.groupBy("doc_id").agg(sorted_runs)),
        extract_batch,
        schema,
    )


def _find_repeats(shards: DataFrame, length: int, workspace: Workspace) -> DataFrame:
    """Suffix-sort each partition and return the runs of duplicate ``strings`` in passages that occur only once."""
    schema = arrow_schema(_REPEATS_SCHEMA)

    def sort_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = workspace.array(length, np.uint16)
        size = 0
        metadata_batches = []
        for batch in batches:
            data, offsets = from_binary(batch["text"])
            symbols = np.insert(data + np.uint16(1), offsets[1:], _SEPARATOR)
            if size + len(symbols) + length > len(text):
                text, old_text = (
                    workspace.array(2 * size + len(symbols) + length, np.uint16),
                    text,
                )
                text[:size] = old_text[:size]
            text[size : size + len(symbols)] = symbols
            size += len(symbols)
            metadata_batches.append(
                batch.drop_columns("text").take(np.arange(len(batch)))
            )
        if not metadata_batches:
            return
        passages = pa.concat_batches(metadata_batches)
        offsets = lengths_to_offsets(passages["bytes"].to_numpy() + 1)
        is_unique = passages["copies"].to_numpy() == 1
        suffixes, lcp = sort_suffixes(text[: size + length], length, workspace)
        is_duplicate = workspace.array(size + 1, bool)
        for chunk in workspace.pieces(size + 1):
            match_idx = chunk.start + np.flatnonzero(lcp[chunk] == length)
            is_duplicate[suffixes[match_idx]] = is_duplicate[
                suffixes[match_idx - 1]
            ] = True
        for rows in np.split(
            np.arange(len(passages)), run_offsets(offsets[:-1] // workspace.piece)[1:-1]
        ):
            bounds = offsets[rows[0] : rows[-1] + 2]
            in_bounds = range_mask(
                bounds[:-1] - bounds[0],
                bounds[1:] - bounds[0] - length,
                bounds[-1] - bounds[0],
            )
            match_mask = (
                in_bounds
                & is_duplicate[bounds[0] : bounds[-1]]
                & np.repeat(is_unique[rows], np.diff(bounds))
            )
            starts, ends = (
                (bounds[0] + np.flatnonzero(np.diff(match_mask, prepend=False)))
                .reshape(-1, 2)
                .T
            )
            row_idx = row_indices_at(offsets, starts)
            matches = {
                "passage": passages["passage"].take(row_idx),
                "offset": starts - offsets[row_idx],
                "strings": ends - starts,
            }
            yield pa.record_batch(matches, schema)

    return shards.mapInArrow(sort_shard, _REPEATS_SCHEMA)


def _remove_duplicate_spans(annotated_docs: DataFrame, length: int) -> DataFrame:
    def remove_spans(batch: pa.RecordBatch) -> Columns:
        (data, offsets), (doc_idx, duplicates) = from_binary(
            batch["text"]
        ), from_structs(batch["repeats"])
        doc_idx, start, size = merge_row_ranges(
            doc_idx, duplicates["first"], duplicates["strings"] + length - 1
        )
        removed_counts = row_sums(
            size, np.searchsorted(doc_idx, np.arange(len(offsets)))
        )
        remove_mask = range_mask(
            offsets[doc_idx] + start, offsets[doc_idx] + start + size, len(data)
        )
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "n_removed": removed_counts,
            "spans": to_structs(doc_idx, len(batch), start=start, length=size),
            "kept": to_binary(
                data[~remove_mask], offsets - lengths_to_offsets(removed_counts)
            ),
        }

    return map_slices(annotated_docs, remove_spans, _RESULT_SCHEMA)
