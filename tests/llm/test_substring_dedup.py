"""Test that identical windows map to the same symbol and that substring deduplication matches brute force."""

import random
import re

import numpy as np
import pytest

from eventlake.llm.arrays import mix64
from eventlake.llm.recompression import window_symbols
from eventlake.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    make_edge_case_texts,
    collect_by_doc_id,
    create_documents_df,
    words,
)


def brute_force_dedup(texts: dict, window: int) -> dict:
    first_doc_by_window, result = {}, {}
    for doc_id, text in sorted(texts.items()):
        doc_words, removed = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for start in range(len(doc_words) - window + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(doc_words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed.update(range(start, start + window))
        result[doc_id] = (
            len(doc_words),
            removed,
            " ".join(word for i, word in enumerate(doc_words) if i not in removed),
        )
    return result


def outcome(docs_df, window: int) -> dict:
    rows = collect_by_doc_id(
        remove_repeated_passages(docs_df, window, single_spaces=True)
    )
    removed = {
        doc_id: {
            start + offset for start, length in row.spans for offset in range(length)
        }
        for doc_id, row in rows.items()
    }
    assert all(row.n_removed == len(removed[doc_id]) for doc_id, row in rows.items())
    return {
        doc_id: (row.n_words, removed[doc_id], row.text) for doc_id, row in rows.items()
    }


@pytest.mark.parametrize("alphabet", [2, 3, 10, 5000])
@pytest.mark.parametrize("width", [12, 50])
def test_identical_windows_map_to_same_symbol_regardless_of_context(alphabet, width):
    rng = np.random.default_rng(alphabet)
    source = np.repeat(
        rng.integers(1, alphabet + 1, 300, np.uint64),
        rng.choice([1] * 12 + [2, 3, 9], 300),
    )
    symbol_by_window = {}
    for _ in range(10):
        text = mix64(
            np.concatenate(
                [source[start : start + 80] for start in rng.integers(0, 350, 20)]
            )
        )
        for start, symbol in enumerate(window_symbols(text, width, 1)):
            assert symbol == symbol_by_window.setdefault(
                text[start : start + width].tobytes(), symbol
            )


def test_few_distinct_symbols_cover_nearly_all_windows():
    symbols = window_symbols(mix64(np.arange(1, 50_000, dtype=np.uint64)), 50, 4)
    assert len(set(symbols)) < len(symbols) / 10 and (symbols == 0).mean() < 0.001


@pytest.mark.parametrize("window", [3, 50])
def test_deduplication_matches_brute_force(spark, window):
    rng, texts = random.Random(window), {}
    sources = [
        words("source", 400),
        ["la"] * 400,
        ["to", "and", "fro"] * 130,
        rng.choices("ab", k=400),
    ]
    for doc_id in rng.sample(range(1000), 150):
        starts = [rng.randrange(300) for _ in range(rng.randrange(4))]
        passages = [
            rng.choice(sources)[start : start + rng.choice([20, 49, 50, 51, 90])]
            for start in starts
        ]
        texts[doc_id] = " ".join(
            word
            for passage in passages
            for word in words(rng.random(), rng.randrange(3)) + passage
        )
    texts |= dict.fromkeys(range(2000, 2100), " ".join(words("crowd", 70)))
    assert outcome(create_documents_df(spark, texts), window) == brute_force_dedup(
        texts, window
    )


def test_keeps_passage_in_first_document_and_preserves_whitespace(spark):
    texts = {1: "a b c\n a b c ", 2: " x\ty a  b c\nz a b c\n", 3: "A b c"}
    rows = collect_by_doc_id(
        remove_repeated_passages(create_documents_df(spark, texts), window=3)
    )
    assert {doc_id: row.text for doc_id, row in rows.items()} == {
        **texts,
        2: " x\ty z ",
    }
    assert rows[2].spans == [(2, 3), (6, 3)]


def test_handles_edge_cases_and_empty_input(awkward, no_documents):
    assert outcome(awkward, 50) == brute_force_dedup(make_edge_case_texts(), 50)
    assert remove_repeated_passages(no_documents).isEmpty()
