"""Rejects documents that are too short, too repetitive, or outside their language's perplexity band."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.arrays import (
    GOLDEN_GAMMA,
    merge_ranges,
    row_indices,
    row_sums,
    run_start_mask,
    concat_ranges,
    window_hashes,
)
from eventlake.llm.corpus import (
    Columns,
    materialize,
    map_slices,
    scratch_tables,
    select_texts,
)
from eventlake.llm.kneser_ney import score_texts
from eventlake.llm.words import TokenizedTexts
from eventlake.operators.skew import salted_join
from eventlake.runtime import broadcast_if_small

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

_MODEL_KEY = ["language", "length"]
_STATISTICS_SCHEMA = "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


@dataclass(frozen=True)
class PerplexityBand:
    """Accepted log-perplexity range for a language, relative to the distribution of its documents.

    The lower bound is ``lower_share`` of the median. The upper bound is the median plus ``upper_spreads`` times
    the distance to the nearer quartile, and corresponds to at least ``upper_factor`` times the median perplexity.
    An outlier must cross a bound by more than ``standard_errors`` of its mean, which is noisy for short documents.
    """

    lower_share: float = 0.1
    upper_spreads: float = 3.0
    upper_factor: float = 2.0
    standard_errors: float = 2.0


def evaluate_quality(
    docs: DataFrame, band: PerplexityBand = PerplexityBand(), order: int = 2
) -> DataFrame:
    """Return each document's ``text_statistics``, ``perplexity`` and ``kept`` flag.

    ``base_failed`` flags fewer than 20 words, or more than 30% of the words in repeated windows. ``outside``
    is ``low`` or ``high`` for perplexity below or above the band, and null otherwise. A document is kept if it
    passes both checks. ``order`` is the model's n-gram order. Lower orders have bands too: duplicates do not
    change their counts, so low-quality text cannot pass by being repeated.

    Each distinct text per language is counted and scored once, and its exact duplicates share the result. Near
    duplicates do lower each other's perplexity, so a text is ``low`` only if it is also below the band without
    their contribution.

    A null or empty text has no words and null perplexity, and fails. A null or missing ``lang`` is treated as a
    separate language. Rows with a null id are dropped, rows are deduplicated by id, other columns are ignored,
    and empty input returns no rows.
    """
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None)
    texts = select_texts(docs, F.coalesce(lang, F.lit("")).alias("language"))
    duplicates = _find_exact_duplicates(texts)
    distinct_texts = texts.join(broadcast_if_small(duplicates), "doc_id", "left_anti")
    scores = (
        score_texts(distinct_texts, order)
        .filter("n_scored > 0")
        .withColumn("mean", F.expr("surprisal / n_scored"))
    )
    margin = band.standard_errors * F.expr(
        "sqrt(greatest(squared_surprisal / n_scored - mean * mean, 0) / n_scored)"
    )
    adjusted_mean = F.greatest("mean", F.expr("unaided_surprisal / n_scored"))
    outlier_label = F.when(adjusted_mean + margin < F.col("lower"), "low").when(
        F.col("mean") - margin > F.col("upper"), "high"
    )
    labelled = salted_join(
        scores, materialize(_perplexity_thresholds(scores, band)), _MODEL_KEY
    ).withColumn("outside", outlier_label)
    results = labelled.groupBy("doc_id").agg(
        F.round(F.exp(F.max_by("mean", "length")), 3).alias("perplexity"),
        F.max_by("outside", F.when(F.isnotnull("outside"), F.col("length"))).alias(
            "outside"
        ),
    )
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    statistics = text_statistics(texts)
    return statistics.join(
        _shared(materialize(results), duplicates), "doc_id", "left"
    ).select(
        *statistics.columns,
        base_failed.alias("base_failed"),
        (~base_failed & F.col("outside").isNull()).alias("kept"),
        "perplexity",
        "outside",
    )


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Map each duplicate's ``doc_id`` to ``first``, the lowest id with the same text and language."""
    dedup_key = ["language", "digest"]
    with scratch_tables(texts.sparkSession) as store:
        digests = store(
            texts.select(
                "doc_id", "language", F.unhex(F.sha2("text", 256)).alias("digest")
            )
        )
        groups = digests.groupBy(*dedup_key).agg(
            F.min("doc_id").alias("first"), F.count("*").alias("members")
        )
        members = salted_join(digests, store(groups.filter("members > 1")), dedup_key)
        return materialize(members.filter("doc_id != first").select("doc_id", "first"))


def _shared(results: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return ``results`` plus a row for each duplicate, copied from its canonical document."""
    propagated = salted_join(
        duplicates, results.withColumnRenamed("doc_id", "first"), ["first"]
    )
    return results.unionByName(propagated.drop("first"))


def _perplexity_thresholds(scores: DataFrame, band: PerplexityBand) -> DataFrame:
    """Compute the band's bounds per language and n-gram order from a histogram of document scores.

    Documents are weighted by n-gram novelty, so a large cluster of near duplicates, which the model has
    memorized, counts as about one document and cannot skew the band.
    """
    weight = F.sum(F.ceil(1e6 * F.col("novelty") / F.col("n_scored"))).alias("weight")
    histogram = scores.groupBy(*_MODEL_KEY, F.round("mean", 2).alias("bin")).agg(weight)
    quartiles = histogram.groupBy(*_MODEL_KEY).agg(
        F.percentile("bin", [0.25, 0.5, 0.75], F.col("weight")).alias("at")
    )
    q1, median, q3 = (F.col("at")[i] for i in range(3))
    upper_margin = F.greatest(
        band.upper_spreads * F.least(median - q1, q3 - median),
        F.lit(math.log(band.upper_factor)),
    )
    return quartiles.select(
        *_MODEL_KEY,
        (band.lower_share * median).alias("lower"),
        (median + upper_margin).alias("upper"),
    )


def text_statistics(texts: DataFrame) -> DataFrame:
    """Count each text's words, code points in words, symbols, non-blank lines that duplicate an earlier line,
    and words covered by an 8-gram that occurs more than once in the text."""

    def compute_statistics(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(batch["text"])

        def count_per_text(byte_mask: np.ndarray) -> np.ndarray:
            return np.diff(
                np.searchsorted(np.flatnonzero(byte_mask), words.text_bounds)
            )

        return {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "word_chars": row_sums(words.ends - words.starts, words.bounds)
            - count_per_text(words.data >> 6 == 2),
            "n_symbols": count_per_text(
                np.logical_or.reduce([words.data == symbol for symbol in SYMBOLS])
            ),
            "n_dup_lines": _count_repeated_lines(batch["text"]),
            "n_repeat_words": _count_repeated_words(words),
        }

    return map_slices(
        texts.select("doc_id", "text"), compute_statistics, _STATISTICS_SCHEMA
    )


def _count_repeated_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())).to_numpy() > 0
    )
    line_ids = lines.flatten().dictionary_encode().indices.to_numpy()
    text_idx = lines.value_parent_indices().to_numpy()
    pairs = np.sort((text_idx << 32 | line_ids)[is_non_blank])
    return np.bincount(pairs[~run_start_mask(pairs)] >> 32, minlength=len(texts))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    )
    salted_hashes = (
        words.hashes() + row_indices(words.bounds).view(np.uint64) * GOLDEN_GAMMA
    )
    window_ids = (
        pa.array(window_hashes(salted_hashes, REPEAT_WINDOW)[window_starts])
        .dictionary_encode()
        .indices.to_numpy()
    )
    repeat_starts = window_starts[np.bincount(window_ids)[window_ids] > 1]
    span_starts, span_ends = merge_ranges(repeat_starts, repeat_starts + REPEAT_WINDOW)
    return np.diff(
        np.searchsorted(
            concat_ranges(span_starts, span_ends - span_starts), words.bounds
        )
    )
