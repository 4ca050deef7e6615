"""Rebuilds landing rows from JSON Lines archives when the topic no longer retains the messages."""

from pyspark.sql import functions as F

from eventlake.ingest.landing import REJECTION_COLUMNS
from eventlake.ingest.parsing import is_accepted, parse_messages
from eventlake.runtime import cached
from eventlake.schema import EVENT_COLUMNS, TEXT, build_schema
from eventlake.sources.folder import Folder
from eventlake.sources.spec import TableSpec
from eventlake.sources.warehouse import LANDING, Warehouse

REJECTED_LINES = TableSpec(
    "ods.rejected_lines",
    "Archive lines that could not be landed",
    build_schema(("raw_payload", TEXT, "The line, unchanged"), *REJECTION_COLUMNS),
)


def replay_archive(warehouse: Warehouse, path: str) -> None:
    """Load the text files under ``path`` into the landing table, treating each line as a message payload.

    The archive is assumed to be complete. Its path is recorded in the table marks, so replaying it again is a no-op.
    """
    spark = warehouse.spark
    landing_table = warehouse.table(LANDING)
    rejected_table = warehouse.table(REJECTED_LINES)
    replay_marks = {f"archive {Folder(spark, path).path}": "replayed"}
    if landing_table.has(replay_marks) and rejected_table.has(replay_marks):
        return
    lines_df = spark.read.schema("msg_value string").text(
        path, recursiveFileLookup=True
    )
    parsed_df = parse_messages(lines_df).withColumn("raw_payload", F.col("msg_value"))
    with cached(parsed_df.select(*EVENT_COLUMNS, "reason", "bad_fields")) as cached_df:
        landing_table.append(cached_df.filter(is_accepted()), replay_marks)
        rejected_table.append(cached_df.filter(~is_accepted()), replay_marks)
