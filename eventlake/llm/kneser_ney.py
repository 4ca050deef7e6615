"""Scores documents with an interpolated modified Kneser-Ney model (Chen and Goodman, 1998) of their own corpus.

Each language has its own model, trained on all its documents. Scoring is leave-one-out: a word's own occurrence
is removed from the counts, since gibberish would otherwise predict itself. Counting runs from the highest order
down, because an order's continuation counts and context totals derive from the distinct n-grams of the order above.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    from_binary,
    mix64,
    row_indices,
    row_indices_at,
)
from eventlake.llm.corpus import (
    BATCH_BYTES,
    Columns,
    arrow_schema,
    materialize,
    map_slices,
    scratch_tables,
    slice_batches,
)
from eventlake.llm.ngram_counts import (
    REQUEST_SCHEMA,
    TALLIES,
    answer,
    read_replies,
    build_requests,
)
from eventlake.llm.words import TokenizedTexts, alphanumeric
from eventlake.runtime import broadcast_if_small, union_all

BLOCK_WORDS = 1_500_000

# Discounts for n-gram counts of 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

_WORDS_PER_BATCH = 50_000
_BLOCK_SCHEMA = "block bigint, language string, words bigint, doc_ids binary, vocabulary binary, tokens binary"
_SCORE_SCHEMA = (
    "doc_id bigint, language string, length int, n_scored bigint, "
    "surprisal double, squared_surprisal double, novelty double, unaided_surprisal double"
)


def score_texts(
    texts: DataFrame,
    order: int = 2,
    num_passes: int = 5,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Score rows of ``doc_id``, ``text`` and ``language``. All three must be non-null, and ``doc_id`` unique.

    Returns one row per document and ``length`` up to ``order``, scored by the model truncated to that n-gram length.
    Words without a letter or digit are skipped. Over the remaining ``n_scored`` words, each row sums the
    ``surprisal`` in nats, its square, and the ``novelty``: the inverse corpus count of each highest-order n-gram.
    ``unaided_surprisal`` uses a word's context only if the n-gram repeats within the document, and the unigram
    score otherwise, so that near duplicates cannot make the model memorize a text.

    The large shuffles are split into ``num_passes`` passes, only one of which uses shuffle storage at a time.
    ``block_words`` bounds per-task memory. Neither setting affects the scores.
    """
    if order < 2:
        raise ValueError("the order must be at least 2")
    with scratch_tables(texts.sparkSession) as store:
        blocks = store(_build_blocks(texts, block_words))
        num_shards = 1 + (blocks.agg(F.sum("words")).first()[0] or 0) // block_words
        num_passes = min(num_passes, num_shards)
        shard_ranges = [
            range(num_shards * i // num_passes, num_shards * (i + 1) // num_passes)
            for i in range(num_passes)
        ]
        model = {
            order: store(
                *[
                    answer(_highest_order_requests(blocks, order, num_shards, shards))
                    for shards in shard_ranges
                ]
            )
        }
        for length in range(order - 1, 0, -1):
            with scratch_tables(texts.sparkSession) as store_requests:
                request_fn = _lower_order_requests(length, num_shards)
                requests = store_requests(
                    *_cogroup_by_block(
                        blocks,
                        model[length + 1],
                        request_fn,
                        REQUEST_SCHEMA,
                        num_passes,
                    )
                )
                requests_by_pass = [
                    requests.filter(
                        F.col("shard").between(shards.start, shards.stop - 1)
                    )
                    for shards in shard_ranges
                ]
                model[length] = store(*map(answer, requests_by_pass))
        replies = union_all(
            df.withColumn("length", F.lit(length)) for length, df in model.items()
        )
        sums = replies.groupBy("language", "length").agg(
            *[F.sum(name).alias(name) for name in TALLIES]
        )
        language_stats = sums.groupBy("language").agg(
            F.sort_array(F.collect_list(F.struct("length", *TALLIES))).alias("all")
        )
        stats_lookup = broadcast_if_small(
            store(language_stats.select("language", F.to_json("all").alias("tallies")))
        )
        return materialize(
            *_cogroup_by_block(
                blocks.join(stats_lookup, "language"),
                replies,
                _score_block,
                _SCORE_SCHEMA,
                num_passes,
            )
        )


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams seen exactly 1, 2, 3 and 4 times."""
    if min(n1, n2, n3, n4) > 0:
        scale = n1 / (n1 + 2 * n2)
        discounts = [
            1 - 2 * scale * n2 / n1,
            2 - 3 * scale * n3 / n2,
            3 - 4 * scale * n4 / n3,
        ]
        if min(discounts) > 0:
            return np.array([0.0, *discounts])
    return np.array(FALLBACK_DISCOUNTS)


def _build_blocks(texts: DataFrame, block_words: int) -> DataFrame:
    """Pack documents into single-language blocks, each as a start token and its words in the block's own vocabulary."""
    schema = arrow_schema(_BLOCK_SCHEMA)

    def pack_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = defaultdict(dict)
        buffer_sizes = defaultdict(int)
        total_buffered = 0
        for batch in slice_batches(batches, "text", BATCH_BYTES):
            words = TokenizedTexts(batch["text"])
            is_scored = np.logical_or.reduceat(alphanumeric(words.data), words.starts)
            hashes = np.split(
                words.hashes()[is_scored],
                lengths_to_offsets(is_scored)[words.bounds[1:-1]],
            )
            for doc_id, language, doc_hashes in zip(
                batch["doc_id"].to_pylist(), batch["language"].to_pylist(), hashes
            ):
                buffers[language][doc_id] = doc_hashes.copy()
                buffer_sizes[language] += len(doc_hashes) + 1
                total_buffered += len(doc_hashes) + 1
                if (
                    buffer_sizes[language] >= block_words
                    or total_buffered >= 3 * block_words
                ):
                    flush_language = max(buffer_sizes, key=buffer_sizes.get)
                    total_buffered -= buffer_sizes.pop(flush_language)
                    yield pa.RecordBatch.from_pylist(
                        [_encode_block(flush_language, buffers.pop(flush_language))],
                        schema,
                    )
        for language, documents in buffers.items():
            yield pa.RecordBatch.from_pylist(
                [_encode_block(language, documents)], schema
            )

    return texts.mapInArrow(pack_documents, _BLOCK_SCHEMA)


def _encode_block(language: str, documents: dict[int, np.ndarray]) -> dict:
    """Dictionary-encode a block. Id 0 is the start token; frequent words get low ids so the byte planes compress well."""
    encoded = pa.array(np.concatenate(list(documents.values()))).dictionary_encode()
    indices = encoded.indices.to_numpy()
    by_frequency = np.argsort(-np.bincount(indices), kind="stable")
    token_ids = np.empty(len(by_frequency), "<u4")
    token_ids[by_frequency] = np.arange(1, len(token_ids) + 1)
    tokens = np.insert(
        token_ids[indices],
        lengths_to_offsets([len(words) for words in documents.values()])[:-1],
        0,
    )
    vocabulary = np.insert(encoded.dictionary.to_numpy()[by_frequency], 0, 0)
    return {
        "block": min(documents),
        "language": language,
        "words": len(tokens),
        "doc_ids": np.array(list(documents), np.int64).tobytes(),
        "vocabulary": mix64(
            vocabulary + np.uint64(xxhash.xxh3_64_intdigest(language.encode()))
        ).tobytes(),
        "tokens": zstandard.compress(
            tokens.view(np.uint8).reshape(-1, 4).T.tobytes(), 1
        ),
    }


@dataclass
class _Order:
    """A block's distinct n-grams of one length as sorted ``hashes``. ``at`` indexes the n-gram ending at each token."""

    hashes: np.ndarray
    at: np.ndarray

    def parts(self, lower_order: "_Order") -> tuple[np.ndarray, np.ndarray]:
        """Return the lower-order indices of each n-gram's context (last word dropped) and suffix (first word dropped)."""
        positions = np.empty(len(self.hashes), np.int32)
        positions[self.at] = np.arange(len(self.at), dtype=np.int32)
        return lower_order.at[positions - 1], lower_order.at[positions]

    def repeated(self, doc_offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens whose n-gram occurs more than once in the same document."""
        _, inverse, counts = np.unique(
            row_indices(doc_offsets) << 32 | self.at,
            return_inverse=True,
            return_counts=True,
        )
        return (counts > 1)[inverse]


class _Block:
    def __init__(self, row: pa.Table | pa.RecordBatch):
        byte_planes = np.frombuffer(
            zstandard.decompress(row["tokens"][0].as_py()), np.uint8
        )
        self.tokens = np.stack(byte_planes.reshape(4, -1), axis=1).view("<u4").ravel()
        self.vocabulary = from_binary(row["vocabulary"], np.uint64)[0]
        self.starts = np.flatnonzero(self.tokens == 0)

    def ngrams(self, length: int) -> np.ndarray:
        """Hash the n-gram ending at each token, left-padding each document with start tokens."""
        hashes = word_hashes = self.vocabulary[self.tokens]
        for _ in range(length - 1):
            hashes = mix64(np.roll(hashes, 1) * GOLDEN_GAMMA + word_hashes)
            hashes[self.starts] = self.vocabulary[0]
        return hashes

    def order(self, length: int) -> _Order:
        hashes, inverse = np.unique(
            self.ngrams(length) if length > 1 else self.vocabulary, return_inverse=True
        )
        return _Order(
            hashes,
            (
                inverse.astype(np.int32)
                if length > 1
                else inverse.astype(np.int32)[self.tokens]
            ),
        )


def _highest_order_requests(
    blocks: DataFrame, length: int, num_shards: int, shard_range: range
) -> DataFrame:
    def count_ngrams(row: pa.RecordBatch) -> Columns:
        block = _Block(row)
        hashes, counts = np.unique(block.ngrams(length), return_counts=True)
        counts[np.searchsorted(hashes, block.vocabulary[0])] = 0
        return build_requests(row, hashes, counts[:, None], num_shards, shard_range)

    return map_slices(blocks, count_ngrams, REQUEST_SCHEMA, "tokens", size=1)


def _lower_order_requests(
    length: int, num_shards: int
) -> Callable[[pa.Table, pa.Table], Columns]:
    """Return a function that builds requests with each lower-order n-gram's statistics: its continuation count
    (distinct left extensions), the sum of its right extensions' counts, and how many of those are 1, 2 and 3+.
    """

    def derive_requests(row: pa.Table, replies: pa.Table) -> Columns:
        block = _Block(row)
        higher_order = block.order(length + 1)
        lower_order = block.order(length)
        totals, is_owner = read_replies(replies, len(higher_order.hashes))
        owned = np.flatnonzero(is_owner & (totals[:, 0] > 0))
        counts, (context, suffix) = totals[owned, 0], (
            part[owned] for part in higher_order.parts(lower_order)
        )
        statistics = np.zeros(5 * len(lower_order.hashes), np.int64)
        np.add.at(statistics, 5 * suffix, 1)
        np.add.at(statistics, 5 * context + 1, counts)
        np.add.at(statistics, 5 * context + 1 + np.minimum(counts, 3), 1)
        return build_requests(
            row,
            lower_order.hashes,
            statistics.reshape(-1, 5),
            num_shards,
            range(num_shards),
        )

    return derive_requests


def _score_block(row: pa.Table, replies: pa.Table) -> Columns:
    block = _Block(row)
    order_stats = json.loads(row["tallies"][0].as_py())
    orders = [block.order(stats["length"]) for stats in order_stats]
    lengths = replies["length"].to_numpy()
    model = [
        read_replies(replies.filter(lengths == n), len(order.hashes))[0]
        for n, order in enumerate(orders, 1)
    ]
    word_positions = np.flatnonzero(block.tokens)
    doc_offsets = np.append(block.starts, len(block.tokens))
    is_repeated = [order.repeated(doc_offsets) for order in orders[1:]]
    sums = np.zeros((4, len(orders), len(block.starts)))
    for positions in np.array_split(
        word_positions, 1 + len(word_positions) // _WORDS_PER_BATCH
    ):
        doc_indices = row_indices_at(doc_offsets, positions)
        novelty = 1 / model[-1][orders[-1].at[positions], 0]
        for n in range(1, len(orders) + 1):
            surprisal = -np.log(
                _probabilities(
                    positions,
                    orders[:n],
                    model[:n],
                    order_stats[:n],
                    np.ones(len(positions), bool),
                )
            )
            if n == 1:
                unaided_surprisal = unigram_surprisal = surprisal
            else:
                unaided_surprisal = np.where(
                    is_repeated[n - 2][positions], surprisal, unigram_surprisal
                )
            for total, values in zip(
                sums[:, n - 1], (surprisal, surprisal**2, novelty, unaided_surprisal)
            ):
                np.add.at(total, doc_indices, values)
    return {
        "doc_id": np.tile(from_binary(row["doc_ids"], np.int64)[0], len(orders)),
        "language": pa.repeat(row["language"][0], sums[0].size),
        "length": np.repeat(np.arange(len(orders)) + 1, len(block.starts)),
        "n_scored": np.tile(np.diff(doc_offsets) - 1, len(orders)),
        **dict(
            zip(
                ("surprisal", "squared_surprisal", "novelty", "unaided_surprisal"),
                sums.reshape(4, -1),
            )
        ),
    }


def _probabilities(
    positions: np.ndarray,
    orders: list[_Order],
    model: list[np.ndarray],
    order_stats: list[dict],
    held_out: np.ndarray,
) -> np.ndarray:
    """Return the probability of the word at each position, after removing ``held_out`` occurrences from the counts."""
    stats = order_stats[-1]
    counts = model[-1][orders[-1].at[positions], 0]
    discounts = estimate_discounts(
        stats["once"], stats["twice"], stats["thrice"], stats["four_times"]
    )
    if len(orders) > 1:
        context = model[-2][orders[-2].at[positions - 1]]
        total, n1, n2, n3_plus = context.T[1:]
        backoff_prob = _probabilities(
            positions,
            orders[:-1],
            model[:-1],
            order_stats[:-1],
            held_out & (counts == 1),
        )
    else:
        total = stats["total"]
        n1 = stats["once"]
        n2 = stats["twice"]
        n3_plus = stats["types"] - n1 - n2
        backoff_prob = 1 / (stats["types"] + 1)
    remaining = counts - held_out
    total = total - held_out
    discount = discounts[np.minimum(remaining, 3)]
    backoff_mass = (
        discounts[1] * n1
        + discounts[2] * n2
        + discounts[3] * n3_plus
        - discounts[np.minimum(counts, 3)]
        + discount
    )
    return np.where(
        total > 0,
        (remaining - discount + backoff_mass * backoff_prob) / np.maximum(total, 1),
        backoff_prob,
    )


def _cogroup_by_block(
    blocks: DataFrame,
    replies: DataFrame,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
    num_passes: int,
) -> list[DataFrame]:
    """Cogroup each block with its replies and apply ``func``, returning one DataFrame per pass."""
    output_schema = arrow_schema(schema)
    pass_id = F.pmod(F.xxhash64("block"), F.lit(num_passes))

    def process_block(row: pa.Table, block_replies: pa.Table) -> pa.Table:
        return pa.table(dict(func(row, block_replies)), output_schema)

    sides = [
        [side.filter(pass_id == i).groupBy("block") for side in (blocks, replies)]
        for i in range(num_passes)
    ]
    return [
        left.cogroup(right).applyInArrow(process_block, schema) for left, right in sides
    ]
