"""The file-based warehouse and the specs of its core tables."""

import re
import threading
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.time import date_of
from eventlake.runtime import scratch_folder
from eventlake.schema import (
    CHECKPOINT,
    EVENT,
    FUNNEL_COUNTS,
    GOLD_METRICS,
    ORDER_COUNTS,
    REQUIRED_COLUMNS,
    select_fields,
)
from eventlake.sources.catalog import Catalog
from eventlake.sources.folder import Folder
from eventlake.sources.spec import MERGED_FILE_ROWS, TableSpec
from eventlake.sources.table import Table, read_table_spec

DATABASES = ("ods", "dwh", "analytics", "meta")

_ID_BUCKETS = 32
_TABLE_NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]*\.[a-z][a-z0-9_]*")


def _bucket_by_event_id(rows: DataFrame) -> DataFrame:
    """Rebalance by event id hash bucket. Spark splits skewed buckets, e.g. from a hot key, and coalesces small ones.

    Rows with ``ingested_at`` are also keyed by day, to avoid writing one small file per task per day.
    """
    keys = {"_bucket": F.pmod(F.xxhash64("event_id"), F.lit(_ID_BUCKETS))}
    if "ingested_at" in rows.columns:
        keys["_day"] = date_of("ingested_at")
    return rows.withColumns(keys).hint("rebalance", *keys).drop(*keys)


LANDING = TableSpec(
    "ods.raw_ecommerce_events",
    "Every delivery of an event as it was loaded; append-only, repeats kept",
    EVENT,
    dated_by="ingested_at",
    distribute=_bucket_by_event_id,
    sort_by=("event_id", "event_type", "event_time"),
    required=REQUIRED_COLUMNS,
)
BRONZE = TableSpec(
    "dwh.bronze_events",
    "Every landed row with canonical types and case",
    EVENT,
    dated_by="ingested_at",
)
SILVER = TableSpec(
    "dwh.silver_events",
    "The latest delivery of each event",
    EVENT,
    dated_by="ingested_at",
    file_rows=MERGED_FILE_ROWS,
)
GOLD_REVENUE = TableSpec(
    "analytics.gold_revenue_per_minute",
    "Payments and their value, for each minute that has any",
    select_fields(GOLD_METRICS, "metric_minute", "paid_event_count", "gross_revenue"),
    dated_by="metric_minute",
)
GOLD_CANCELLATION = TableSpec(
    "analytics.gold_order_cancellation_rate",
    "Cancellations against new orders, for each minute that has either",
    select_fields(GOLD_METRICS, "metric_minute", *ORDER_COUNTS, "cancellation_rate"),
    dated_by="metric_minute",
)
GOLD_FUNNEL = TableSpec(
    "analytics.gold_conversion_funnel",
    "Events per stage from view to payment, for each minute with any event",
    select_fields(GOLD_METRICS, "metric_minute", *FUNNEL_COUNTS),
    dated_by="metric_minute",
)
CHECKPOINTS = TableSpec(
    "meta.batch_job_checkpoint",
    "How far each export job has got; one row per job, source and target",
    CHECKPOINT,
    distribute=lambda rows: rows.coalesce(1),
    required=("job_name", "source_table", "target_table", "status", "updated_at"),
)


def validate_table_name(name: str) -> None:
    """Require a plain ``database.table`` name, since names are interpolated into paths and SQL."""
    if not _TABLE_NAME_PATTERN.fullmatch(name.lower()):
        raise ValueError(f"not a table name of the form database.table: {name!r}")


def storage_name(name: str) -> str:
    """Lowercase a name, adding a hash suffix if it had capitals, since catalogs and some file systems ignore case."""
    return (
        name
        if name == name.lower()
        else f"{name.lower()}_{zlib.crc32(name.encode()):08x}"
    )


class Warehouse:
    """Tables under one root directory, registered in the session catalog as ``<prefix>database.table``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = Folder(spark, root)
        self.catalog = Catalog(self.root, prefix)
        self._tables: dict[TableSpec, Table] = {}
        self._lock = threading.Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse with its own directory and database prefix, for an isolated run."""
        return cls(
            spark,
            scratch_folder(spark, "warehouse").path,
            f"run_{uuid.uuid4().hex[:12]}_",
        )

    def table(self, spec: TableSpec) -> Table:
        """Return the table for a spec, whether or not it exists yet."""
        with self._lock:
            if spec not in self._tables:
                table_dir = self._home(spec.name)
                archive_dir = self.root / f"_superseded/{spec.name.replace('.', '/')}"
                self._tables[spec] = Table(
                    spec, table_dir, archive_dir, self.catalog.show
                )
            return self._tables[spec]

    def open(self, name: str) -> Table:
        """Open an existing table using the spec stored with its latest commit."""
        spec = read_table_spec(storage_name(name), self._home(name))
        if spec is None:
            raise FileNotFoundError(f"there is no table {name} in {self.root.path}")
        return self.table(spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table, raising an error if it does not exist."""
        return self.open(spec.name).read()

    def stored_tables(self) -> list[Table]:
        """List all tables under the warehouse root."""
        names = [
            f"{database}.{name}"
            for database in self.root.names()
            for name in (self.root / database).names()
        ]
        specs = [
            read_table_spec(name, self._home(name))
            for name in names
            if _TABLE_NAME_PATTERN.fullmatch(name)
        ]
        return [self.table(spec) for spec in specs if spec]

    def find(self, name: str) -> Table:
        """Look up a stored table by name. The database may be omitted if the name is unambiguous."""
        matches = [
            table
            for table in self.stored_tables()
            if name in (table.spec.name, table.spec.short_name)
        ]
        if len(matches) != 1:
            raise FileNotFoundError(
                f"there are {len(matches)} tables named {name} in {self.root.path}"
            )
        return matches[0]

    def attach(self) -> None:
        """Register the stored tables in the catalog, for sessions without a persistent metastore."""
        for table in self.stored_tables():
            self.catalog.show(table)

    def stream_folder(self, job_name: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return f"{self.root.path}/_streams/{job_name}"

    def _home(self, name: str) -> Folder:
        validate_table_name(name)
        return self.root / storage_name(name).replace(".", "/")
