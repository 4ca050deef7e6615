"""Writes token ids as binary shards in training order.

Token ids are concatenated in ``doc_id`` order into one stream, which is split into fixed-length sequences.
A keyed permutation assigns each sequence a slot, and each range of slots is one file of fixed-stride records.
A trainer reads the files sequentially and only needs to checkpoint the next slot to resume.
"""

import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    mix64,
    row_indices,
    run_offsets,
    concat_ranges,
    to_binary,
)
from eventlake.llm.corpus import (
    Columns,
    Store,
    materialize,
    map_slices,
    scratch_tables,
    select_texts,
)
from eventlake.llm.tokens import DocumentEncoder
from eventlake.operators.running import with_running_aggregate
from eventlake.runtime import broadcast_if_small
from eventlake.sources.folder import Folder

MANIFEST_FILE = "manifest.json"

_READ_BYTES = 4 << 20
_INDEX_SCHEMA = "slot bigint, sequence_id bigint, offset bigint, doc_id bigint, start bigint, length bigint"


def permute(indices: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map ``indices`` through a permutation of ``[0, size)`` determined by ``key``.

    A Feistel network permutes the range up to the next power of four. Cycle walking reapplies it to any
    out-of-range result until that is below ``size``, which takes fewer than four steps on average.
    """
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half_bits) - 1
    subkeys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for subkey in subkeys:
            left, right = right, left ^ (mix64(right + subkey) & mask)
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= size]
    return values.view(np.int64)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read a folder of shards, stored in that folder as the manifest."""

    tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    pad_id: int
    key: str

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize


def write_training_order(
    docs: DataFrame,
    encoder: DocumentEncoder,
    folder: str,
    key: str,
    sequence_length: int = 1024,
    sequences_per_shard: int = 16_384,
    waves: int = 3,
) -> DataFrame:
    """Write shards to an empty folder, followed by their manifest, and return an index of document locations.

    The index has one row per document chunk in a sequence: the sequence's ``slot`` and its ``sequence_id``
    in the stream, the chunk's ``offset`` in the sequence, its ``doc_id``, and the ``start`` and ``length``
    of its tokens in the document. The stream's last sequence is padded with the EOS token. The output is
    deterministic given the documents and key. Shards are written in ``waves``, only one of which uses
    shuffle space at a time. Each file is renamed into place once complete, so tasks can safely run twice.

    Null or empty text encodes to just the EOS token. Rows with a null id are dropped, ids are deduplicated,
    other columns are ignored, and empty input produces a manifest with no shards.
    """
    target = Folder(docs.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{target.path} is not empty")
    target.make()
    with scratch_tables(docs.sparkSession) as store:
        encoded = store(_encode_documents(docs, encoder))
        num_tokens = encoded.agg(F.sum("length")).first()[0] or 0
        layout = ShardLayout(
            num_tokens,
            sequence_length,
            sequences_per_shard,
            encoder.dtype,
            encoder.end_id,
            key,
        )
        stream = encoded.join(
            broadcast_if_small(_compute_run_end_offsets(encoded, store)), "run"
        )
        shards = range(layout.shards)
        wave_size = max(1, -(-layout.shards // waves))
        shard_ranges = [
            shards[start : start + wave_size] for start in shards[::wave_size]
        ] or [range(1)]
        index = materialize(
            *[_write_shards(stream, layout, wave, target.path) for wave in shard_ranges]
        )
    target.write_new_text(MANIFEST_FILE, json.dumps(asdict(layout)))
    return index


def read_layout(folder: str) -> ShardLayout:
    fs, path = _resolve_filesystem(folder)
    with fs.open_input_stream(f"{path}/{MANIFEST_FILE}") as manifest:
        return ShardLayout(**json.loads(manifest.read()))


def read_sequences(
    folder: str, first_slot: int = 0, end_slot: int | None = None
) -> Iterator[np.ndarray]:
    """Read a range of slots in order, as matrices with one row per sequence. Does not require a Spark session."""
    layout, (fs, path) = read_layout(folder), _resolve_filesystem(folder)
    slot = first_slot
    end = layout.sequences if end_slot is None else min(end_slot, layout.sequences)
    while slot < end:
        shard, record_idx = divmod(slot, layout.sequences_per_shard)
        count = min(
            end - slot,
            layout.sequences_per_shard - record_idx,
            max(1, _READ_BYTES // layout.stride),
        )
        with fs.open_input_file(f"{path}/{_shard_name(shard)}") as file:
            data = file.read_at(count * layout.stride, record_idx * layout.stride)
        yield np.frombuffer(data, layout.dtype).reshape(count, layout.sequence_length)
        slot += count


def read_training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored sequence's ``slot``, ``shard``, ``byte_offset`` within the shard, and binary ``ids``."""
    folder = Folder(spark, folder).path
    layout = read_layout(folder)

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slot in chain.from_iterable(batch["id"].to_pylist() for batch in batches):
            for ids in read_sequences(folder, slot, slot + layout.sequences_per_shard):
                rows = np.arange(len(ids) + 1)
                yield pa.record_batch(
                    {
                        "slot": slot + rows[:-1],
                        "ids": to_binary(ids, rows * ids.shape[1]),
                    }
                )
                slot += len(ids)

    first_slots = spark.range(
        0, layout.sequences, layout.sequences_per_shard, max(1, layout.shards)
    )
    return first_slots.mapInArrow(read_shards, "slot bigint, ids binary").selectExpr(
        "slot",
        f"int(slot DIV {layout.sequences_per_shard}) AS shard",
        f"slot % {layout.sequences_per_shard} * {layout.stride} AS byte_offset",
        "ids",
    )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        folder if folder.startswith("/") else quote(folder, safe="/:@")
    )


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _encode_documents(docs: DataFrame, encoder: DocumentEncoder) -> DataFrame:
    """Encode each document and count the tokens from its start to the end of its ``run`` of consecutive doc ids.

    Stream offsets are only needed per run, and a table stored in ``doc_id`` order has few runs.
    """

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        (ids, offsets), doc_ids = encoder(batch["text"]), batch["doc_id"].to_numpy()
        run_bounds = run_offsets(doc_ids - np.arange(len(doc_ids)), doc_ids < 0)
        run_idx = row_indices(run_bounds)
        return {
            "run": doc_ids[run_bounds[run_idx]],
            "to_run_end": offsets[run_bounds[run_idx + 1]] - offsets[:-1],
            "doc_id": doc_ids,
            "length": np.diff(offsets),
            "ids": to_binary(ids.astype(encoder.dtype), offsets),
        }

    schema = "run bigint, to_run_end bigint, doc_id bigint, length bigint, ids binary"
    return map_slices(
        select_texts(docs), encode_batch, schema, size=encoder.batch_bytes
    )


def _compute_run_end_offsets(encoded: DataFrame, store: Store) -> DataFrame:
    """Return each run's end offset in the token stream."""
    run_lengths = encoded.groupBy("run").agg(F.sum("length").alias("length"))
    partitioned = store(
        run_lengths.repartitionByRange("run").withColumn(
            "range", F.spark_partition_id()
        )
    )
    end_offsets = with_running_aggregate(
        partitioned,
        F.sum,
        {"run_end": F.col("length")},
        keys=[],
        block=F.col("range"),
        order=["run"],
        include_own_row=True,
    )
    return store(end_offsets.select("run", "run_end"))


def _write_shards(
    stream: DataFrame, layout: ShardLayout, shards: range, folder: str
) -> DataFrame:
    """Return the index for ``shards``. Evaluating it writes them as a side effect, one shard per partition."""
    seq_len = layout.sequence_length

    def split_documents(batch: pa.RecordBatch) -> Columns:
        ids, offsets = from_binary(batch["ids"], layout.dtype)
        doc_starts = batch["run_end"].to_numpy() - batch["to_run_end"].to_numpy()
        chunk_counts = (
            (doc_starts + np.diff(offsets) - 1) // seq_len - doc_starts // seq_len + 1
        )
        doc_idx = row_indices(lengths_to_offsets(chunk_counts))
        sequence_id = concat_ranges(doc_starts // seq_len, chunk_counts)
        start = np.maximum(sequence_id * seq_len - doc_starts[doc_idx], 0)
        chunk_offsets = np.append(offsets[doc_idx] + start, len(ids))
        slot = permute(sequence_id, layout.sequences, layout.key)
        shard = slot // layout.sequences_per_shard
        chunks = {
            "slot": slot,
            "sequence_id": sequence_id,
            "offset": (doc_starts[doc_idx] + start) % seq_len,
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": start,
            "length": np.diff(chunk_offsets),
            "ids": to_binary(ids, chunk_offsets),
        }
        keep_idx = np.flatnonzero((shard >= shards.start) & (shard < shards.stop))
        return {name: values.take(keep_idx) for name, values in chunks.items()}

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        (fs, path), name = _resolve_filesystem(folder), _shard_name(
            first_batch["slot"][0].as_py() // layout.sequences_per_shard
        )
        temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as file:
            for batch in chain([first_batch], batches):
                ids, offsets = from_binary(batch["ids"], layout.dtype)
                ends = (
                    batch["sequence_id"].to_numpy() * seq_len
                    + batch["offset"].to_numpy()
                    + np.diff(offsets)
                )
                pad_positions = np.repeat(
                    offsets[1:][ends == layout.tokens], -layout.tokens % seq_len
                )
                file.write(
                    np.insert(ids, pad_positions, layout.pad_id)
                    if len(pad_positions)
                    else ids
                )
                yield batch.drop_columns("ids")
        fs.move(temp_path, f"{path}/{name}")

    partition_id = F.expr(
        f"int(slot DIV {layout.sequences_per_shard} - {shards.start})"
    )
    chunks = map_slices(
        stream, split_documents, f"{_INDEX_SCHEMA}, ids binary", "ids", _READ_BYTES
    ).repartitionById(len(shards), partition_id)
    return chunks.sortWithinPartitions("slot", "offset").mapInArrow(
        write_shard, _INDEX_SCHEMA
    )
