"""Test induced suffix sorting against a naive sort, and byte-level deduplication against brute force."""

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlake.llm.induced_sort import Workspace, sort_suffixes
from eventlake.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    make_edge_case_texts,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
)

PHRASES = st.lists(
    st.tuples(st.lists(st.integers(1, 3), max_size=12), st.integers(1, 9)), max_size=6
)


def brute_force_dedup(texts: dict, length: int) -> dict:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[i : i + length]
        for data in encoded.values()
        for i in range(len(data) - length + 1)
    )
    result = {}
    for doc_id, data in encoded.items():
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"\1" * length
        spans = [
            (run.start(), len(run[0])) for run in re.finditer(b"\1+", duplicate_mask)
        ]
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        result[doc_id] = doc_id, len(data), sum(duplicate_mask), spans, deduplicated
    return result


@settings(max_examples=200)
@given(PHRASES, st.sampled_from([3, 40, 400]), st.sampled_from([2, 7, 1000]))
def test_suffix_and_lcp_arrays_match_naive_sort(phrases, max_lcp, chunk_size):
    text = [symbol for phrase, repeats in phrases for symbol in phrase * repeats]
    suffix_array, lcp = sort_suffixes(
        np.array(text + [0] * max_lcp, np.uint16), max_lcp, Workspace(None, chunk_size)
    )
    expected = sorted(range(len(text) + 1), key=lambda start: text[start:])
    expected_lcp = [
        len(os.path.commonprefix([text[left:], text[right:]]))
        for left, right in zip(expected, expected[1:])
    ]
    assert suffix_array.tolist() == expected and lcp.tolist() == [
        0,
        *(min(length, max_lcp) for length in expected_lcp),
    ]


def test_external_sort_peak_memory_is_below_suffix_array_size(tmp_path):
    text = np.append(
        np.random.default_rng(0).integers(1, 5, 1_000_000), [0] * 32
    ).astype(np.uint16)
    tracemalloc.start()
    suffix_array, lcp = sort_suffixes(text, 32, Workspace(str(tmp_path), piece=4096))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < suffix_array.nbytes and not os.listdir(tmp_path)
    assert (np.sort(suffix_array) == np.arange(1_000_001)).all()
    assert (text[suffix_array[:-1] + lcp[1:]] < text[suffix_array[1:] + lcp[1:]]).all()
    for offset in range(lcp.max()):
        assert (text[suffix_array[:-1] + offset] == text[suffix_array[1:] + offset])[
            lcp[1:] > offset
        ].all()


@pytest.mark.parametrize(
    "length, shard_bytes", [(400, 1 << 22), (400, 12_000), (9, 40_000)]
)
def test_deduplication_matches_brute_force(spark, length, shard_bytes):
    rng, texts = random.Random(length), {}
    sources = [generate_text("source", 300), "é" * 2000, "to and fro " * 200]
    for doc_id in range(120):
        starts = [rng.randrange(1000) for _ in range(rng.randrange(3))]
        passages = [
            rng.choice(sources)[start : start + rng.choice([100, 380, 420, 700])]
            for start in starts
        ]
        texts[doc_id] = "".join(
            generate_text(rng.random(), rng.randrange(60)) + passage
            for passage in passages
        )
    boundary_text = generate_text("edge", 200).encode("ascii", "ignore").decode()
    repeated_text = generate_text("own", 90)
    texts |= {
        200: f"1{boundary_text[:400]}2{boundary_text[500:899]}3",
        201: f"4{boundary_text[:400]}5{boundary_text[500:899]}6",
        202: f"{repeated_text}|{repeated_text}",
    }
    texts |= {203: "q" * 401, 204: "r" * 400, 205: "xyz" * 134, 206: "uvw" * 135}
    texts |= dict.fromkeys(range(300, 360), generate_text(0, 80))
    assert collect_by_doc_id(
        remove_repeated_bytes(create_documents_df(spark, texts), length, shard_bytes)
    ) == brute_force_dedup(texts, length)


def test_handles_edge_cases_and_empty_input(awkward, no_documents):
    assert collect_by_doc_id(remove_repeated_bytes(awkward)) == brute_force_dedup(
        make_edge_case_texts(), 400
    )
    assert remove_repeated_bytes(no_documents).isEmpty()
