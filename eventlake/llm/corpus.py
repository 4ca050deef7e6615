"""Spark helpers shared by the operators: deduplication by id, size-bounded batches and scratch tables."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventlake.llm.arrays import run_offsets
from eventlake.runtime import brief_scratch_folder, broadcast_if_small, scratch_folder
from eventlake.sources.folder import Folder

# Small enough that the arrays a task derives from one batch of text fit in the CPU cache.
BATCH_BYTES = 1 << 20

SPANS = "array<struct<start: bigint, length: bigint>>"

_SCRATCH_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "2",
}
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Mapping[str, np.ndarray | pa.Array | list]
Store = Callable[..., DataFrame]


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``, and keep the row with the lexicographically greatest text per id.

    Duplicate detection reads only the ids. If there are no duplicates, the documents are not shuffled.
    """
    valid_docs = docs.where(F.col("doc_id").isNotNull())
    duplicate_ids = (
        valid_docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return valid_docs
    duplicate_ids = broadcast_if_small(materialize(duplicate_ids))
    row = F.struct("*")
    duplicates = valid_docs.join(duplicate_ids, "doc_id", "left_semi")
    deduped = duplicates.groupBy("doc_id").agg(
        F.max_by(row, F.struct("text", F.to_json(row))).alias("row")
    )
    return (
        valid_docs.join(duplicate_ids, "doc_id", "left_anti")
        .unionByName(deduped.select("row.*"))
        .select(*_quoted_columns(docs))
    )


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select a non-null ``doc_id`` and ``text``, plus any named ``extra_cols``, with one row per document."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("bigint"), text, *extra_cols)
    )


def join_annotations(
    texts: DataFrame, annotations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join texts to one annotation row per document, using a shuffle hash join to avoid sorting the texts.

    Without the hint, Spark would decide whether to broadcast the annotations from their compressed size, which is
    a poor estimate for array columns.
    """
    return texts.join(annotations.hint("shuffle_hash"), "doc_id", how)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded``, preserving all columns."""
    excluded_ids = broadcast_if_small(materialize(excluded.select("doc_id")))
    return (
        deduplicate_by_id(docs)
        .join(excluded_ids, "doc_id", "left_anti")
        .select(*_quoted_columns(docs))
    )


def _quoted_columns(df: DataFrame) -> list[str]:
    return ["`" + name.replace("`", "``") + "`" for name in df.columns]


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding about ``size`` bytes of ``column``. Oversized rows are not split."""
    for batch in batches:
        row_bytes = pc.binary_length(batch[column]).to_numpy().astype(np.int64) + 64
        offsets = run_offsets((np.cumsum(row_bytes) - row_bytes) // size)
        yield from (
            batch.slice(start, end - start) for start, end in zip(offsets, offsets[1:])
        )


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str = "text",
    size: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of each partition. Its results must not depend on the slice boundaries."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column, size):
            yield pa.record_batch(dict(func(batch)), output_schema)

    return df.mapInArrow(process_partition, schema)


def materialize(*waves: DataFrame) -> DataFrame:
    """Write a result to shared scratch storage for the lifetime of the application, and read it back."""
    return _write_waves(scratch_folder(waves[0].sparkSession, "corpus"), *waves)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    with brief_scratch_folder(spark, "corpus") as folder:
        yield partial(_write_waves, folder)


def _write_waves(folder: Folder, *waves: DataFrame) -> DataFrame:
    """Write DataFrames sequentially, cleaning up shuffle files after each, and read them back as one table."""
    conf = folder.spark.conf
    paths = [f"{folder.path}/{uuid.uuid4().hex}" for _ in waves]
    previous_setting = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        for df, path in zip(waves, paths):
            df.write.options(**_SCRATCH_OPTIONS).parquet(path)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return folder.spark.read.schema(waves[0].schema).parquet(*paths)
