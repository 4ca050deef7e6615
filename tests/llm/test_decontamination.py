"""Tests that benchmark leaks are detected at the target recall, with edit distances matching brute force."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlake.llm.cgk import edit_distances
from eventlake.llm.decontamination import find_leaks
from eventlake.runtime import create_small_df
from tests.llm.corpora import (
    make_edge_case_texts,
    create_documents_df,
    generate_text,
    words,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def min_edit_distance(item: list, text: list) -> int:
    costs = [0] * (len(text) + 1)
    for item_word in item:
        prev_costs, costs = costs, [costs[0] + 1]
        for pos, text_word in enumerate(text):
            costs.append(
                min(
                    prev_costs[pos] + (item_word != text_word),
                    prev_costs[pos + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def apply_random_edits(
    item: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    """Return a copy of the item with random word deletions, insertions and substitutions."""
    item = list(item)
    for _ in range(num_edits):
        pos, (num_removed, num_added) = rng.randrange(len(item)), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        item[pos : pos + num_removed] = words(rng.random(), num_added)
    return item


def collect_leak_distances(docs, benchmark, **options) -> dict:
    return {
        (row.doc_id, row.item_id): row.distance
        for row in find_leaks(docs, benchmark, **options).collect()
    }


@settings(max_examples=200)
@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=8),
    st.lists(st.integers(1, 3), min_size=1, max_size=15),
)
def test_edit_distances_match_brute_force(item, text):
    assert edit_distances(np.array([item]), np.array([text])) == min_edit_distance(
        item, text
    )


def test_detects_leaks_only_within_edit_distance_threshold(spark):
    rng = random.Random(1)
    items = {size: words(("item", size), size) for size in (8, 14, 20, 33, 47, 64)}
    texts, expected = {}, {}
    for doc_id in range(900):
        size = rng.choice(list(items))
        leak = apply_random_edits(
            items[size], size * 15 // 100 + (3 if doc_id % 4 == 0 else 0), rng
        )
        text = (
            words(doc_id, rng.choice([0, 1, 30]))
            + leak
            + words(-doc_id - 1, rng.choice([0, 1, 30]))
        )
        texts[doc_id], distance = " ".join(text), min_edit_distance(items[size], text)
        if distance <= size * 15 // 100:
            expected[doc_id, size] = distance
    benchmark = create_small_df(
        spark,
        [(size, " ".join(item)) for size, item in items.items()],
        BENCHMARK_SCHEMA,
    )
    actual = collect_leak_distances(create_documents_df(spark, texts), benchmark)
    assert (
        actual.items() <= expected.items() and len(actual) >= 0.99 * len(expected) > 650
    )
    assert (
        collect_leak_distances(
            create_documents_df(spark, texts, partitions=1), benchmark, block_bytes=700
        )
        == actual
    )


def test_matching_ignores_case_and_punctuation_and_respects_document_boundaries(spark):
    short_item = words("short", 20)
    long_item = words("long", 150)
    texts = {
        1: "Before: " + ",\n".join(short_item).upper() + "!after",
        2: " ".join(words(2, 30) + short_item[:10]),
        3: " ".join(short_item[10:] + words(3, 30)),
        4: " ".join(long_item[45:105]),
        5: "it is so",
    }
    benchmark = create_small_df(
        spark,
        [(1, " ".join(short_item)), (2, " ".join(long_item)), (3, "it is so")],
        BENCHMARK_SCHEMA,
    )
    adjacent_docs = (
        create_documents_df(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    )
    assert collect_leak_distances(adjacent_docs, benchmark) == {(1, 1): 0, (4, 2): 0}


def test_detects_short_items_and_items_without_spaces(spark):
    items = [
        (1, "Who painted the harbour?"),
        (2, "小镇的图书馆每天早上几点开门"),
        (3, "Lighthousekeeper"),
    ]
    texts = {
        1: "They asked “who painted the harbour” twice",
        2: f"他问我{items[1][1]}我不知道",
        3: "the lighthousekeeper, who painted",
        4: "the harbour, and who painted a harbour",
    }
    adjacent_docs = (
        create_documents_df(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    )
    assert collect_leak_distances(
        adjacent_docs, create_small_df(spark, items, BENCHMARK_SCHEMA)
    ) == {(1, 1): 0, (2, 2): 0, (3, 3): 0}


def test_detects_excerpts_of_long_item_at_any_offset(spark):
    item = words("long", 128)
    excerpts = {start: item[start : start + 64] for start in range(65)} | {
        100: item[14:114]
    }
    edited_excerpts = {101: item[30:64] + ["other"] + item[65:98]}
    texts = {
        doc_id: " ".join(words(doc_id, 9) + leak)
        for doc_id, leak in (excerpts | edited_excerpts).items()
    }
    benchmark = create_small_df(
        spark, [(1, " ".join(item)), (2, generate_text("other", 128))], BENCHMARK_SCHEMA
    )
    assert collect_leak_distances(create_documents_df(spark, texts), benchmark) == {
        (doc_id, 1): 0 for doc_id in excerpts
    } | {(101, 1): 1}


def test_handles_edge_case_documents_and_items(spark, awkward, no_documents):
    duplicated_text = generate_text("copied", 30)
    suffix_text = " ".join(make_edge_case_texts()[7].split()[-12:])
    items = [
        (1, duplicated_text),
        (1, duplicated_text),
        (None, suffix_text),
        (2, None),
        (3, ""),
        (4, "?!"),
        (5, "again " * 10),
    ]
    benchmark = create_small_df(spark, items, BENCHMARK_SCHEMA)
    assert collect_leak_distances(awkward, benchmark).keys() == {
        (4, 1),
        (5, 1),
        (6, 1),
        (7, None),
        (8, 5),
    }
    assert not collect_leak_distances(
        no_documents, benchmark
    ) and not collect_leak_distances(awkward, benchmark.limit(0))
