"""Table specifications: schema, file layout and Parquet write logic."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlake.functions.time import date_of
from eventlake.runtime import PARQUET_OPTIONS
from eventlake.schema import schemas_match

DAY_COLUMN = "day"
NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A merge rewrites every file it touches, so this caps the write amplification of a single changed row.
MERGED_FILE_ROWS = 500_000


class SchemaMismatch(Exception):
    """Raised when column names, order or types differ from the declared schema."""


@dataclass(frozen=True)
class TableSpec:
    """The schema and file layout of a table.

    ``dated_by`` names the timestamp column used for daily partitioning. ``distribute`` repartitions rows before
    a write, ``file_rows`` caps the rows per file, and ``sort_by`` orders them within a file. A write fails if a
    ``required`` column contains a null. Internal job state tables are not ``listed`` in the catalog.
    """

    name: str
    description: str
    schema: StructType
    dated_by: str | None = None
    distribute: Callable[[DataFrame], DataFrame] | None = None
    sort_by: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    file_rows: int = 0
    listed: bool = True

    @property
    def database(self) -> str:
        return self.name.partition(".")[0]

    @property
    def short_name(self) -> str:
        return self.name.partition(".")[2]

    def declaration(self) -> dict:
        """Return the JSON-serializable metadata that a later run needs to reopen the table."""
        properties = {
            key: value
            for key, value in vars(self).items()
            if key not in ("name", "distribute")
        }
        return {**properties, "schema": self.schema.jsonValue()}

    @classmethod
    def declared_as(cls, name: str, metadata: dict) -> "TableSpec":
        properties = {
            key: tuple(value) if isinstance(value, list) else value
            for key, value in metadata.items()
        }
        return cls(
            name, **{**properties, "schema": StructType.fromJson(metadata["schema"])}
        )

    def regrouped(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by day after a shuffle, to avoid writing one file per task per day."""
        return (
            rows.withColumn(DAY_COLUMN, date_of(self.dated_by))
            .hint("rebalance", DAY_COLUMN)
            .drop(DAY_COLUMN)
        )

    def write(self, rows: DataFrame, path: str, distributed: bool) -> None:
        rows = rows.select(*self.schema.names)
        if not schemas_match(rows.schema, self.schema):
            raise SchemaMismatch(
                f"{self.name} cannot hold rows of {rows.schema.simpleString()}"
            )
        if self.required:
            null_errors = {
                name: F.raise_error(f"{self.name} takes no null {name}")
                for name in self.required
            }
            rows = rows.withColumns(
                {name: F.coalesce(name, error) for name, error in null_errors.items()}
            )
        if self.distribute and not distributed:
            rows = self.distribute(rows)
        partition_cols = [DAY_COLUMN] if self.dated_by else []
        if partition_cols:
            rows = rows.withColumn(DAY_COLUMN, date_of(self.dated_by))
        if self.sort_by:
            rows = rows.sortWithinPartitions(*partition_cols, *self.sort_by)
        rows.write.options(**PARQUET_OPTIONS, maxRecordsPerFile=self.file_rows).parquet(
            path, partitionBy=partition_cols
        )


def parse_partition_date(partition_dir: str) -> date | None:
    """Parse the date from a partition directory name. Return None for the null partition."""
    value = partition_dir.rpartition("=")[2]
    return None if value == NULL_DAY_PARTITION else date.fromisoformat(value)


def in_ranges(
    rows: DataFrame, order_by: Sequence[str], num_files: int | None = None
) -> DataFrame:
    """Range-partition rows, one range per file. The source partition id is the last key so skewed values can split."""
    keys = (*order_by, F.spark_partition_id())
    return (
        rows.repartitionByRange(num_files, *keys)
        if num_files
        else rows.repartitionByRange(*keys)
    )
