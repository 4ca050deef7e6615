"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the dataset directory. All but the last
preserve the document schema. Each stage's output is written to Parquet before the next stage reads it, so
losing an executor only requires recomputing part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.corpus import materialize, exclude_documents
from eventlake.llm.decontamination import find_leaks
from eventlake.llm.near_duplicates import group_near_duplicates
from eventlake.llm.packing import assemble_sequences, pack_documents
from eventlake.llm.quality import evaluate_quality
from eventlake.llm.queries import read_table
from eventlake.llm.secrets import train_scanner
from eventlake.llm.starter_findings import starter_findings
from eventlake.llm.tokens import DocumentEncoder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outside the perplexity range for their language.

    Null and empty texts are dropped. This and all later stages drop rows without an id, deduplicate by id,
    pass extra columns through regardless of their names, and return no rows for empty input.
    """
    return exclude_documents(docs, evaluate_quality(docs).filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each group with 80% five-word shingle overlap. Texts without words are all kept."""
    return exclude_documents(docs, group_near_duplicates(docs).filter("NOT kept"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return exclude_documents(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars``. No documents are dropped, and null text stays null."""
    masked = train_scanner(starter_findings(spark)).redact(docs)
    return (
        masked.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else masked
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences, returning document segments with their token ``ids``.

    Null or empty text is encoded as just the end-of-text token.
    """
    return pack_documents(docs, DocumentEncoder(spark), with_ids=True)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed segments."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack the documents of a data set."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the training sequences")
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    assemble_sequences(run(spark, args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
