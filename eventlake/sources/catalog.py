"""Registers stored tables in the Spark catalog so they can be queried by name with SQL.

Tables are registered as external, so altering or dropping one never modifies its data files.
"""

import re
import threading

from pyspark.sql.types import StructField, StructType

from eventlake.schema import schemas_match
from eventlake.sources.folder import Folder
from eventlake.sources.spec import DAY_COLUMN, parse_partition_date
from eventlake.sources.table import Table


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _column_ddl(column: StructField) -> str:
    comment = _quote_literal(column.metadata.get("comment", ""))
    return f"`{column.name}` {column.dataType.simpleString()} COMMENT {comment}"


def _partition_clause(folder: str) -> str:
    partition_date = parse_partition_date(folder)
    return f"PARTITION ({DAY_COLUMN} = {_quote_literal(partition_date.isoformat()) if partition_date else 'null'})"


class Catalog:
    """Manages the catalog entries of one warehouse. ``prefix`` is prepended to each database name."""

    def __init__(self, root: Folder, prefix: str):
        if not re.fullmatch(r"[a-z0-9_]*", prefix):
            raise ValueError(f"not a prefix for database names: {prefix!r}")
        self.prefix = prefix
        self._root = root
        self._spark = root.spark
        self._databases: set[str] = set()
        self._shown: dict[str, StructType] = {}
        self._lock = threading.Lock()

    def name_of(self, name: str) -> str:
        """Return the prefixed SQL name of a warehouse database or table."""
        return self.prefix + name

    def create_database(self, name: str) -> None:
        with self._lock:
            if name not in self._databases:
                location = _quote_literal(f"{self._root.path}/{name}")
                self._spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {self.name_of(name)} LOCATION {location}"
                )
                self._databases.add(name)

    def show(self, table: Table) -> None:
        """Sync a table's catalog entry with its stored schema, comments and date partitions."""
        if not table.spec.listed:
            return
        name = self.name_of(table.spec.name)
        schema = table.stored_schema()
        self.create_database(table.spec.database)
        catalog_schema = self._shown.get(name) or self._existing_entry(table, name)
        if not (catalog_schema and schemas_match(catalog_schema, schema)):
            if catalog_schema:
                self._spark.sql(f"DROP TABLE {name}")
            partition_ddl = (
                f"PARTITIONED BY ({DAY_COLUMN} date)" if table.spec.dated_by else ""
            )
            self._spark.sql(
                f"CREATE TABLE {name} ({', '.join(map(_column_ddl, schema))}) USING parquet {partition_ddl} "
                f"COMMENT {_quote_literal(table.spec.description)} LOCATION {_quote_literal(table.home.path)}"
            )
        self._shown[name] = schema
        if table.spec.dated_by and (partitions := table.parts()):
            self._spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(map(_partition_clause, partitions))}"
            )
        if catalog_schema:
            self._spark.catalog.refreshTable(name)

    def _existing_entry(self, table: Table, name: str) -> StructType | None:
        """Return the schema registered by a previous run, if any. Raises if an unrelated table has the same name."""
        if not self._spark.catalog.tableExists(name):
            return None
        details = {
            row.col_name: row.data_type
            for row in self._spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        }
        if (
            details.get("Type") != "EXTERNAL"
            or Folder(self._spark, details["Location"]).path != table.home.path
        ):
            raise ValueError(f"the catalog holds another table named {name}")
        return self._spark.table(name).drop(DAY_COLUMN).schema
