"""Spark runtime helpers: scratch directories, lineage truncation, size checks and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventlake.sources.folder import Folder

BROADCAST_BYTES = 32 * 1024 * 1024
CONTROL_ROWS = 100_000
_ROW_OVERHEAD_BYTES = 32
_MAX_CONCURRENT_ACTIONS = 8

_ID_COLUMNS = ("event_id", "msg_key", "user_id", "session_id", "order_id", "product_id")
_JSON_COLUMNS = ("raw_payload", "msg_value")
_HIGH_CARDINALITY_COLUMNS = (
    *_ID_COLUMNS,
    "event_time",
    "ingested_at",
    "price",
    *_JSON_COLUMNS,
)

# Dictionary encoding saves little space on high-cardinality columns and no filter uses min/max statistics on JSON
# columns, so both only slow down writes. Limiting the row group size lets multiple tasks read one file.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.row.count.limit": "100000",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    **{
        f"parquet.enable.dictionary#{name}": "false"
        for name in _HIGH_CARDINALITY_COLUMNS
    },
    **{f"parquet.column.statistics.enabled#{name}": "false" for name in _JSON_COLUMNS},
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def _get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a local session may go without that setting: on a cluster, a machine's own temporary folder
    would be invisible to the other executors and lost with it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventlake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir)


def _unique_name(purpose: str) -> str:
    return f"eventlake-{purpose}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return _get_checkpoint_folder(spark).make_temporary(_unique_name(purpose))


@contextmanager
def brief_scratch_folder(spark: SparkSession, purpose: str) -> Iterator[Folder]:
    """A new folder under ``spark.checkpoint.dir`` that is removed as soon as the block ends."""
    checkpoint_folder = _get_checkpoint_folder(spark)
    name = _unique_name(purpose)
    try:
        yield (checkpoint_folder / name).make()
    finally:
        checkpoint_folder.remove(name)


def materialise(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch directory and read it back.

    This truncates the lineage, survives executor loss, and gives the planner accurate size statistics.
    """
    return _materialise_to(scratch_folder(rows.sparkSession, "rows"), rows)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialise a DataFrame until the context exits. This is cheaper than caching for wide rows."""
    with brief_scratch_folder(rows.sparkSession, "rows") as folder:
        yield _materialise_to(folder, rows)


def _materialise_to(folder: Folder, rows: DataFrame) -> DataFrame:
    path = f"{folder.path}/data"
    rows.write.options(**PARQUET_OPTIONS).parquet(path)
    return folder.spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions until the context exits. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan a DataFrame of primitive columns to check whether it fits within the broadcast threshold."""
    row_bytes = F.octet_length(F.concat_ws("", *rows.columns)) + _ROW_OVERHEAD_BYTES
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size is within the threshold; otherwise the join shuffles as usual."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def collect_control_rows(rows: DataFrame) -> list[Row]:
    """Collect job metadata, such as checkpoints or directory names. Raises if it exceeds ``CONTROL_ROWS`` rows."""
    collected_rows = rows.limit(CONTROL_ROWS + 1).collect()
    if len(collected_rows) > CONTROL_ROWS:
        raise ValueError(
            f"expected at most {CONTROL_ROWS} rows of {', '.join(rows.columns)}"
        )
    return collected_rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow avoids running a Python worker on every read."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def run_concurrently(
    spark: SparkSession, step: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, waiting for all to finish before raising the first error."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step), item) for item in items
        ]
    return [future.result() for future in futures]
