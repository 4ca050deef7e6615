"""Test batched word splitting and token encoding against a regex and the tokenizer applied to each text."""

import os
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventlake.llm import tokens
from eventlake.llm.corpus import deduplicate_by_id, exclude_documents
from eventlake.llm.words import TokenizedTexts
from tests.llm.corpora import make_edge_case_texts, collect_by_doc_id, generate_text

FRAGMENTS = [
    *" \n\t\r.,'\x00\x1c\x85  ",
    "  ",
    "a",
    "Ab",
    "'s",
    "7",
    "é",
    "東",
    "🙂",
    "<|endoftext|>",
    "abcdefgh",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=6,
)


def split_into_rows(values: np.ndarray, offsets: np.ndarray) -> list[list]:
    return [row.tolist() for row in np.split(values, offsets[1:-1])]


@settings(max_examples=300)
@given(TEXTS)
def test_word_hashes_are_consistent_and_collision_free(texts):
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    tokenized = TokenizedTexts(pa.array(["sliced off", *texts])[1:])
    assert tokenized.counts.tolist() == [len(doc_words) for doc_words in expected]
    all_words = sum(expected, [])
    hashes = tokenized.hashes().tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


@settings(max_examples=500)
@given(texts=TEXTS)
def test_per_word_encoding_matches_tokenizer(encoder, plain_ids, texts):
    assert split_into_rows(*encoder(pa.array(texts))) == [
        plain_ids(text) for text in texts
    ]


def test_word_cache_eviction_preserves_token_ids(spark, plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 40)
    encoder = tokens.DocumentEncoder(spark)
    for seed in range(5):
        assert split_into_rows(*encoder(pa.array([generate_text(seed % 3, 100)]))) == [
            plain_ids(generate_text(seed % 3, 100))
        ]


def test_custom_tokenizer_encodes_full_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = tokens.DocumentEncoder(spark, path, end_id=70_000)
    texts = ["Two  Words.\nAnd more", ""]
    expected = [
        [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 70_000]
        for text in texts
    ]
    assert split_into_rows(*encoder(pa.array(texts))) == expected
    assert encoder.dtype == "<u4"


def test_deduplicates_by_id_and_preserves_columns(awkward):
    deduplicated_df = deduplicate_by_id(awkward)
    assert deduplicated_df.columns == awkward.columns
    assert {
        doc_id: row.text for doc_id, row in collect_by_doc_id(deduplicated_df).items()
    } == make_edge_case_texts()


def test_excludes_documents_with_and_without_broadcast(awkward, monkeypatch):
    for threshold in (1 << 20, 0):
        monkeypatch.setattr("eventlake.runtime.BROADCAST_BYTES", threshold)
        assert collect_by_doc_id(
            exclude_documents(awkward, awkward.filter("doc_id > 1"))
        ).keys() == {-(2**63), -1, 0, 1}
