"""Test perplexity scores against a leave-one-out reference model, and filtering by perplexity thresholds."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventlake.llm.kneser_ney import FALLBACK_DISCOUNTS, estimate_discounts, score_texts
from eventlake.llm.quality import evaluate_quality, text_statistics
from eventlake.runtime import create_small_df
from tests.llm.corpora import (
    make_edge_case_texts,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    words,
)


def count_ngrams(ngrams: list[tuple]) -> list[Counter]:
    """Return counts by ascending n-gram order: continuation counts for lower orders, raw counts for the highest."""
    counts_by_order = [Counter(ngrams)]
    for _ in ngrams[0][1:]:
        counts_by_order.insert(0, Counter(ngram[1:] for ngram in counts_by_order[0]))
    return counts_by_order


def leave_one_out_surprisals(
    texts: dict[int, list[str]], order: int
) -> dict[int, float]:
    padded = {doc_id: [None] * (order - 1) + text for doc_id, text in texts.items()}
    occurrences = [
        (doc_id, tuple(padded[doc_id][i : i + order]))
        for doc_id in texts
        for i in range(len(texts[doc_id]))
    ]
    ngrams = [ngram for _, ngram in occurrences]
    surprisals = dict.fromkeys(texts, 0.0)
    corpus_counts = count_ngrams(ngrams)
    discounts = [
        estimate_discounts(*[Counter(counts.values())[count] for count in (1, 2, 3, 4)])
        for counts in corpus_counts
    ]
    for index, (doc_id, ngram) in enumerate(occurrences):
        probability = 1 / (len(corpus_counts[0]) + 1)
        for length, (counts, discount) in enumerate(
            zip(count_ngrams(ngrams[:index] + ngrams[index + 1 :]), discounts), 1
        ):
            ngram_count = counts[ngram[-length:]]
            if context_counts := [
                count
                for other, count in counts.items()
                if other[:-1] == ngram[-length:-1]
            ]:
                backoff_mass = sum(discount[min(count, 3)] for count in context_counts)
                probability = (
                    ngram_count
                    - discount[min(ngram_count, 3)]
                    + backoff_mass * probability
                ) / sum(context_counts)
        surprisals[doc_id] -= math.log(probability)
    return surprisals


def generate_markov_text(
    language: str, seed: int, num_words: int, num_successors: int
) -> str:
    """Generate text in a synthetic language from a Markov chain with ``num_successors`` successors per word."""
    rng = random.Random(seed)
    state = seed % 300
    tokens = []
    for _ in range(num_words):
        state = (state * 17 + 1 + rng.randrange(num_successors)) % 300
        tokens.append(f"{language}{state}")
    return " ".join(tokens)


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx([0, 0.5, 1.4, 2.0])
    assert (
        tuple(estimate_discounts(5, 0, 0, 0))
        == tuple(estimate_discounts(1, 1, 50, 1))
        == FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize("order, waves, block_words", [(2, 1, 10_000), (3, 2, 150)])
def test_scores_match_leave_one_out_reference(spark, order, waves, block_words):
    rng = random.Random(order)
    vocabulary = words("vocabulary", 120)
    weights = [1 / rank for rank in range(1, 121)]
    texts = {
        doc_id: rng.choices(vocabulary, weights, k=rng.choice([0, 1, 2, 40, 90]))
        for doc_id in range(40)
    }
    texts |= {40: texts[2], 41: ["echo"] * 300}
    docs_df = create_documents_df(
        spark, {doc_id: " | ".join(text) for doc_id, text in texts.items()}
    )
    docs_df = docs_df.select("doc_id", "text", F.expr("string(doc_id % 2) AS language"))
    scores = collect_by_doc_id(
        score_texts(docs_df, order, waves, block_words).filter(F.col("length") == order)
    )
    expected = {}
    for language in (0, 1):
        language_texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id % 2 == language
        }
        expected |= leave_one_out_surprisals(language_texts, order)
    assert {doc_id: row.surprisal for doc_id, row in scores.items()} == pytest.approx(
        expected
    )
    assert all(row.n_scored == len(texts[doc_id]) for doc_id, row in scores.items())


def test_perplexity_thresholds_are_per_language_and_robust_to_duplicates(spark):
    low_entropy = {
        doc_id: generate_markov_text("a", doc_id, 150, 4) for doc_id in range(200)
    }
    # Synthetic low-quality text: shuffled valid words, and boilerplate made of out-of-vocabulary words.
    low_quality = {500: " ".join(random.Random(0).sample(low_entropy[0].split(), 150))}
    low_quality |= dict.fromkeys(
        range(600, 1100), " ".join(f"stock{i}" for i in range(100))
    )
    high_entropy = {
        doc_id: generate_markov_text("b", doc_id, 150, 60) for doc_id in range(200, 400)
    }
    # Synthetic spam that is fully predictable.
    repetitive = {501: "buy now " * 300}
    results = collect_by_doc_id(
        evaluate_quality(
            create_documents_df(
                spark, low_entropy | low_quality | repetitive, "a"
            ).union(create_documents_df(spark, high_entropy, "b"))
        )
    )
    assert all(results[doc_id].kept for doc_id in low_entropy | high_entropy)
    assert {
        (results[doc_id].base_failed, results[doc_id].kept) for doc_id in low_quality
    } == {(False, False)}
    assert (results[500].outside, results[600].outside, results[501].outside) == (
        "high",
        "high",
        "low",
    )
    perplexity = {doc_id: row.perplexity for doc_id, row in results.items()}
    assert min(map(perplexity.get, high_entropy)) > 10 * max(
        map(perplexity.get, low_entropy)
    )


def generate_large_vocabulary_texts() -> dict[int, str]:
    """Generate texts with a vocabulary so large that duplicates of one text dominate the counts of its words."""
    return {doc_id: generate_text(doc_id, 60) for doc_id in range(1000)}


def test_duplicates_do_not_affect_results_and_share_one_result_per_language(spark):
    texts = generate_large_vocabulary_texts()
    duplicate_ids = range(1000, 1500)
    baseline = collect_by_doc_id(evaluate_quality(create_documents_df(spark, texts)))
    docs_df = create_documents_df(
        spark, texts | dict.fromkeys(duplicate_ids, texts[7])
    ).union(create_documents_df(spark, {-1: texts[7]}, "de"))
    results = collect_by_doc_id(evaluate_quality(docs_df))
    assert baseline[7].kept and {results[doc_id][1:] for doc_id in duplicate_ids} == {
        baseline[7][1:]
    }
    assert {doc_id: results[doc_id] for doc_id in texts} == baseline
    assert results[-1].perplexity != baseline[7].perplexity


@pytest.mark.parametrize("ending", ["", " page{}"])
def test_pipeline_keeps_one_copy_of_heavily_duplicated_text(spark, tmp_path, ending):
    texts = generate_large_vocabulary_texts()
    duplicates = {
        doc_id: texts[7] + ending.format(doc_id) for doc_id in range(1000, 1500)
    }
    create_documents_df(spark, texts | duplicates).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_small_df(spark, [], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert (
        collect_by_doc_id(corpus_pipeline.run(spark, str(tmp_path))).keys()
        == texts.keys()
    )


def test_text_statistics_match_hand_computed_values(spark):
    texts = {
        1: "é#\n \né#\n \né# \n<🙂>|\né#",
        2: "a b c d e f g h x a b c d e f g h y",
        3: "o " * 9,
        4: "o " * 8,
    }
    assert sorted(text_statistics(create_documents_df(spark, texts)).collect()) == [
        (1, 5, 12, 7, 2, 0),
        (2, 18, 18, 0, 0, 16),
        (3, 9, 9, 0, 0, 9),
        (4, 8, 8, 0, 0, 0),
    ]


def test_base_rules_at_boundary_values(spark):
    repeated_prefix = f"{generate_text('twice', 15)} {generate_text('twice', 15)} "
    texts = {
        1: generate_text(1, 19),
        2: generate_text(2, 20),
        3: repeated_prefix + generate_text(3, 70),
        4: repeated_prefix + generate_text(4, 69),
    }
    results = collect_by_doc_id(
        evaluate_quality(create_documents_df(spark, texts).drop("lang"))
    )
    assert {doc_id for doc_id, row in results.items() if row.base_failed} == {1, 4}


def test_handles_edge_cases_and_empty_input(awkward, no_documents):
    results = collect_by_doc_id(evaluate_quality(awkward))
    assert results.keys() == make_edge_case_texts().keys()
    assert results[-1][1:] == results[1][1:] == (0, 0, 0, 0, 0, True, False, None, None)
    assert (
        results[7].n_words == 30_000
        and results[7].kept
        and results[8].n_repeat_words == 900
    )
    assert evaluate_quality(no_documents).isEmpty()
