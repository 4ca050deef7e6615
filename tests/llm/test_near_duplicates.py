"""Tests sketch merging and estimation against theory, and duplicate groups against an all-pairs comparison."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest

from eventlake.llm.arrays import lengths_to_offsets
from eventlake.llm.near_duplicates import Similarity, group_near_duplicates
from eventlake.llm.setsketch import JointEstimate, may_reach_threshold, merge, sketch
from tests.llm.corpora import (
    make_edge_case_texts,
    collect_by_doc_id,
    create_documents_df,
    words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def compute_sketches(sets: list[np.ndarray], num_registers: int) -> np.ndarray:
    return sketch(
        np.concatenate(sets),
        lengths_to_offsets([len(elements) for elements in sets]),
        num_registers,
    )


def extract_shingles(text: str | None) -> set[tuple]:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def brute_force_duplicate_groups(texts: dict, threshold_percent: int) -> dict:
    shingles = {doc_id: extract_shingles(text) for doc_id, text in texts.items()}
    group_ids = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        if shingles[left] and 100 * len(
            shingles[left] & shingles[right]
        ) >= threshold_percent * len(shingles[left] | shingles[right]):
            min_id, max_id = sorted([group_ids[left], group_ids[right]])
            group_ids = {
                doc_id: min_id if group_id == max_id else group_id
                for doc_id, group_id in group_ids.items()
            }
    return {
        doc_id: (doc_id, len(shingles[doc_id]), group_id, group_id == doc_id)
        for doc_id, group_id in group_ids.items()
    }


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(0).integers(0, 1 << 64, 3000, np.uint64)
    sets = [elements[1:2000], elements[900:], elements[:1], elements[:0], elements]
    left, right, singleton, empty, union = compute_sketches(sets, 128)
    assert (
        (merge(merge(left, right), merge(singleton, empty)) == union).all()
        and singleton.all()
        and not empty.any()
    )


@pytest.mark.parametrize(
    "left, right, shared",
    [(185, 185, 170), (170, 200, 170), (150, 150, 100), (20, 200, 20)],
)
def test_joint_estimate_is_accurate_and_prunes_only_dissimilar_pairs(
    left, right, shared
):
    unions = np.random.default_rng(0).integers(0, 1 << 64, (1000, 200), np.uint64)
    sizes = np.full(1000, left), np.full(1000, right)
    pairs = (
        compute_sketches(list(unions[:, :left]), 120),
        compute_sketches(list(unions[:, -right:]), 120),
        *sizes,
    )
    estimate = JointEstimate(*pairs).similarity
    true_jaccard = shared / 200
    assert abs(
        estimate.mean() - true_jaccard
    ) < 0.01 and estimate.std() <= 1.05 * np.sqrt(
        true_jaccard * (1 - true_jaccard) / 120
    )
    assert may_reach_threshold(0.85, *pairs).mean() == (true_jaccard >= 0.85)


@pytest.mark.parametrize("percent, tile_shingles", [(85, 1 << 20), (80, 2000)])
def test_duplicate_groups_match_brute_force(spark, percent, tile_shingles):
    rng, texts = random.Random(percent), []
    for variant_id in range(200):
        variant = words("crowd", 110)
        for _ in range(rng.choice([1, 1, 2, 2, 3])):
            variant[rng.randrange(110)] = rng.choice(
                ["one", "Other", f"own{variant_id}"]
            )
        texts.append(variant)
    texts += [words("chain", 400)[start : start + 104] for start in range(0, 290, 7)]
    texts += [words("quoted", 60) + words(seed, 12) for seed in range(60)]
    texts += [words("at the threshold", 104)[:size] for size in (104, 4 + percent)]
    texts += [words("just below it", 104)[:size] for size in (104, 3 + percent)]
    rng.shuffle(texts)
    texts = {
        doc_id: " ".join(text) for doc_id, text in enumerate(texts + texts[:1] * 100)
    }
    groups = collect_by_doc_id(
        group_near_duplicates(
            create_documents_df(spark, texts), Similarity(percent), tile_shingles
        )
    )
    assert groups == brute_force_duplicate_groups(texts, percent)


def test_handles_edge_case_documents(awkward, no_documents):
    assert collect_by_doc_id(
        group_near_duplicates(awkward)
    ) == brute_force_duplicate_groups(make_edge_case_texts(), 80)
    assert group_near_duplicates(no_documents).isEmpty()
