"""Test that shards store each token exactly once, follow the keyed permutation and can be read from any slot."""

import numpy as np
import pytest

from eventlake.llm.tokens import EOS_TOKEN_ID
from eventlake.llm.training_order import (
    permute,
    read_layout,
    read_sequences,
    read_training_order,
    write_training_order,
)
from tests.llm.corpora import make_edge_case_texts, create_documents_df, generate_text


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 65_537])
def test_permutation_is_bijective(size):
    assert sorted(permute(np.arange(size), size, "key")) == list(range(size))


def test_permutation_is_pseudorandom_and_determined_by_key():
    indices = np.arange(10_000)
    perm_a = permute(indices, 10_000, "one")
    perm_b = permute(indices, 10_000, "other")
    assert (
        abs(np.corrcoef(indices, perm_a)[0, 1]) < 0.05
        and abs(np.corrcoef(perm_a[1:], perm_a[:-1])[0, 1]) < 0.05
    )
    assert (perm_a == perm_b).sum() < 10
    assert permute(indices[77:78], 10_000, "one") == perm_a[77]
    assert 10**12 < permute(indices, 10**13, "one").max() < 10**13


def test_shards_round_trip_all_documents(spark, awkward, encoder, plain_ids, tmp_path):
    output_dir = str(tmp_path / "with space")
    size_options = {"sequence_length": 100, "sequences_per_shard": 200}
    index = write_training_order(
        awkward, encoder, output_dir, "key", **size_options
    ).collect()
    expected = {
        doc_id: plain_ids(text)
        for doc_id, text in sorted(make_edge_case_texts().items())
    }
    token_stream = sum(expected.values(), [])
    layout = read_layout(output_dir)
    sequences = np.vstack(list(read_sequences(output_dir)))
    slots = permute(np.arange(layout.sequences), layout.sequences, "key")
    assert layout.tokens == len(token_stream) and len(token_stream) % 100
    assert sequences[slots].ravel().tolist() == token_stream + [EOS_TOKEN_ID] * (
        -len(token_stream) % 100
    )

    reconstructed = {doc_id: [] for doc_id in expected}
    for entry in sorted(index, key=lambda entry: entry.start):
        assert (
            entry.start == len(reconstructed[entry.doc_id])
            and entry.slot == slots[entry.sequence_id]
        )
        reconstructed[entry.doc_id] += sequences[
            entry.slot, entry.offset : entry.offset + entry.length
        ].tolist()
    assert reconstructed == expected

    shard_sizes = [
        path.stat().st_size for path in sorted((tmp_path / "with space").glob("*.bin"))
    ]
    assert len(shard_sizes) == layout.shards > 3 and set(shard_sizes[:-1]) == {
        200 * layout.stride
    }
    assert (
        np.vstack(list(read_sequences(output_dir, first_slot=333))) == sequences[333:]
    ).all()
    rows = read_training_order(spark, output_dir).collect()
    assert {row.slot: bytes(row.ids) for row in rows} == dict(
        enumerate(map(bytes, sequences))
    )


def test_output_files_are_independent_of_partition_and_wave_counts(
    spark, encoder, tmp_path
):
    texts = {doc_id: generate_text(doc_id, 40) for doc_id in [*range(30), 100, 205]}
    for num_partitions in (1, 5):
        docs_df = create_documents_df(spark, texts, partitions=num_partitions)
        write_training_order(
            docs_df,
            encoder,
            str(tmp_path / str(num_partitions)),
            "key",
            64,
            32,
            waves=num_partitions,
        )
    single_partition_files, multi_partition_files = (
        {path.name: path.read_bytes() for path in (tmp_path / name).glob("[!.]*")}
        for name in "15"
    )
    assert (
        single_partition_files == multi_partition_files
        and len(single_partition_files) > 2
    )


def test_empty_input_writes_no_shards_and_existing_output_is_rejected(
    spark, no_documents, encoder, tmp_path
):
    assert write_training_order(no_documents, encoder, str(tmp_path), "key").isEmpty()
    assert (
        read_layout(str(tmp_path)).shards == 0
        and read_training_order(spark, str(tmp_path)).isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_training_order(no_documents, encoder, str(tmp_path), "key")
