"""Encodes texts as token ids using a ``tokenizers`` definition file."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from eventlake.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    to_binary,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2

_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 256


class DocumentEncoder:
    """Encodes documents on executors, appending ``end_id`` to each.

    The tokenizer file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``, is read once and broadcast. Each
    worker process reuses its copy across tasks, along with its cache of encoded words.
    """

    # Word cache lookups need larger batches than most other operations to be efficient.
    batch_bytes = 8 << 20

    def __init__(
        self, spark: SparkSession, path: str | None = None, end_id: int = EOS_TOKEN_ID
    ):
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text(encoding="utf-8")
        self.end_id = end_id
        self.dtype = (
            "<u2"
            if max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
            < 1 << 16
            else "<u4"
        )
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        worker_state = self._shared.value
        if "encode" not in worker_state:
            can_split_words = _supports_word_splitting(
                json.loads(worker_state["definition"])
            )
            worker_state["encode"] = (
                _CachedWordTokenizer if can_split_words else _FullTextTokenizer
            )(worker_state["definition"])
        ids, offsets = worker_state["encode"](texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def _supports_word_splitting(definition: dict) -> bool:
    """Return whether this is a plain byte-level BPE whose tokens never cross a ``_find_word_boundaries`` split."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    return (
        {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        <= pre_tokenizer.items()
        and not definition["normalizer"]
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                [
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ],
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and all(token["content"].strip("<|>").isalpha() for token in added_tokens)
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets where the byte-level regex always splits, regardless of the wider context."""
    is_visible = data - 33 < 94
    is_space = data == 32
    is_newline = data == 10
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (is_space | is_newline)[1:]
    is_boundary[1:-1] |= ((data[:-1] | 32) - ord("a") < 26) & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    is_boundary[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_visible[2:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class _FullTextTokenizer:
    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
            for text in texts.to_pylist()
        ]
        return np.concatenate(ids), lengths_to_offsets([len(row) for row in ids])


class _CachedWordTokenizer(_FullTextTokenizer):
    """Produces the same ids several times faster by caching the encoding of each distinct word."""

    def __init__(self, definition: str):
        super().__init__(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self.known = (
            pa.array([], pa.binary()),
            np.zeros(0, "<u4"),
            np.zeros(1, np.int64),
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = from_binary(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        cached_words, ids, offsets = self.known
        dict_array = pa.concat_arrays(
            [cached_words, to_binary(data, word_offsets)]
        ).dictionary_encode()
        new_ids, new_offsets = self._encode(dict_array.dictionary[len(cached_words) :])
        ids = np.concatenate([ids, new_ids])
        offsets = np.concatenate([offsets, offsets[-1] + new_offsets[1:]])
        # Words seen first tend to be the most frequent, so evict the newest entries when the cache is full.
        cache_size = (
            len(dict_array.dictionary)
            if len(dict_array.dictionary) <= _REMEMBERED_WORDS
            else _REMEMBERED_WORDS // 2
        )
        self.known = (
            dict_array.dictionary[:cache_size],
            ids[: offsets[cache_size]],
            offsets[: cache_size + 1],
        )
        word_idx = dict_array.indices.to_numpy()[len(cached_words) :]
        lengths = np.diff(offsets)[word_idx]
        return (
            ids[concat_ranges(offsets[word_idx], lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        token_ids = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].cast(pa.string()).to_pylist()
            token_ids += self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            ).ids
        ids = np.array(token_ids, "<u4")
        return ids, np.searchsorted(
            lengths_to_offsets(self.token_bytes[ids]), from_binary(words)[1]
        )
