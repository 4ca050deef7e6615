"""Compacts the small files left by frequent appends into a few sorted files per date partition."""

import math
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.measures import or_zero
from eventlake.functions.time import date_of
from eventlake.operators.multiset import same_checksum
from eventlake.runtime import run_concurrently
from eventlake.sources.spec import parse_partition_date, in_ranges
from eventlake.sources.table import Table

TARGET_FILE_BYTES = 128 * 1024 * 1024


@dataclass
class DayFiles:
    """The data files of one date partition and their total size."""

    files: list[str] = field(default_factory=list)
    bytes: int = 0

    def files_needed(self, target_bytes: int) -> int:
        return max(1, math.ceil(self.bytes / target_bytes))


def files_by_day(
    table: Table, below_bytes: float = math.inf
) -> dict[date | None, DayFiles]:
    """Group files smaller than ``below_bytes`` by partition date, or under None if the table has no date partitions."""
    partitions = defaultdict(DayFiles)
    listing = table.spark.read.load(
        table.create().home.path, "binaryFile", recursiveFileLookup=True
    )
    for path, size in (
        listing.select("path", "length").filter(F.col("length") < below_bytes).collect()
    ):
        folder, name = path.split("/")[-2:]
        partition = partitions[
            parse_partition_date(folder) if table.spec.dated_by else None
        ]
        partition.files.append(f"{folder}/{name}" if table.spec.dated_by else name)
        partition.bytes += size
    return dict(partitions)


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact each date partition's small files to the target size, skipping files of at least half that size.

    Each rewritten partition is verified by checksum before the new files atomically replace the
    originals, so an interruption at any point leaves the table consistent.
    """

    def rewrite_partition(partition: DayFiles) -> list[str]:
        original = table.read(partition.files)
        repartitioned = in_ranges(
            original, table.spec.sort_by, partition.files_needed(target_bytes)
        )
        written_paths = table.write(repartitioned, distributed=True)
        if not same_checksum(original, table.read(written_paths)):
            raise RuntimeError(
                f"a compacted day of {table.spec.name} differs, so the table stays as it was"
            )
        return written_paths

    candidates = files_by_day(table, below_bytes=target_bytes / 2).values()
    if fragmented := [
        partition
        for partition in candidates
        if len(partition.files) > partition.files_needed(target_bytes)
    ]:
        new_paths = [
            path
            for paths in run_concurrently(table.spark, rewrite_partition, fragmented)
            for path in paths
        ]
        table.publish(
            new_paths, [file for partition in fragmented for file in partition.files]
        )
        table.discard_superseded()


def daily_summary(lake: DataFrame) -> DataFrame:
    """Return the row count, distinct event IDs, payload bytes and first and last timestamps per ingestion date."""
    return lake.groupBy(date_of("ingested_at").alias("ingest_date")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("event_id").alias("distinct_event_ids"),
        or_zero(F.sum(F.octet_length("raw_payload"))).alias("payload_bytes"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
