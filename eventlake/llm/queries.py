"""Runs each operator with production settings on a dataset: a directory with one ``<table>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.corpus import select_texts
from eventlake.llm.decontamination import find_leaks
from eventlake.llm.near_duplicates import Similarity, group_near_duplicates
from eventlake.llm.packing import pack_documents
from eventlake.llm.quality import evaluate_quality
from eventlake.llm.secrets import train_scanner
from eventlake.llm.sharding import assign_shards
from eventlake.llm.starter_findings import starter_findings
from eventlake.llm.substring_dedup import remove_repeated_passages
from eventlake.llm.suffix_dedup import remove_repeated_bytes
from eventlake.llm.tokens import DocumentEncoder
from eventlake.llm.training_order import read_training_order, write_training_order
from eventlake.runtime import scratch_folder


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled token shards, then read them back and return one row per sequence."""
    shard_dir = scratch_folder(spark, "shards").path
    index = write_training_order(
        read_table(spark, data_dir), DocumentEncoder(spark), shard_dir, key="epoch-0"
    )
    sequence_metadata = index.groupBy("slot", "sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list("doc_id")).alias("doc_ids"),
    )
    sequences = (
        read_training_order(spark, shard_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    # Force a sort-merge join: Spark would estimate the sequence count from the shard count and broadcast them.
    return sequences.join(sequence_metadata.hint("merge"), "slot")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 1024-token sequences and return each piece's placement."""
    return pack_documents(read_table(spark, data_dir), DocumentEncoder(spark))


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards whose row counts differ by at most one."""
    doc_metadata = select_texts(read_table(spark, data_dir)).select(
        "doc_id",
        (F.octet_length("text").cast("bigint") + 8).alias("size"),
        F.crc32("text").alias("text_crc32"),
    )
    return assign_shards(doc_metadata).select(
        *doc_metadata.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and minimum edit distance."""
    docs = read_table(spark, data_dir)
    leaks_by_doc = find_leaks(docs, read_table(spark, data_dir, "benchmark")).groupBy(
        "doc_id"
    )
    leak_summary = leaks_by_doc.agg(
        F.sort_array(F.collect_list("item_id")).alias("item_ids"),
        F.min("distance").alias("distance"),
    )
    joined = select_texts(docs).join(leak_summary, "doc_id", "left")
    return joined.select(
        "doc_id",
        F.col("distance").isNotNull().alias("contaminated"),
        "item_ids",
        "distance",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linking documents that share 85% of their five-word shingles."""
    return group_near_duplicates(read_table(spark, data_dir), Similarity(percent=85))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in an earlier document; return word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir), single_spaces=True
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credentials in the documents with a random forest trained on the starter findings."""
    return train_scanner(starter_findings(spark)).find(read_table(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, perplexity and ``kept`` flag."""
    return evaluate_quality(read_table(spark, data_dir))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once; return counts and a hash of the remaining bytes."""
    return remove_repeated_bytes(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
