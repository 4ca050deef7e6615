"""Create the databases and tables that other jobs depend on."""

from pyspark.sql import DataFrame

from eventlake.runtime import create_small_df
from eventlake.sources.spec import DAY_COLUMN
from eventlake.sources.warehouse import CHECKPOINTS, DATABASES, LANDING, Warehouse


def bootstrap(warehouse: Warehouse) -> None:
    """Create any missing databases and base tables. Idempotent: existing tables keep their data."""
    for database in DATABASES:
        warehouse.catalog.create_database(database)
    for spec in (LANDING, CHECKPOINTS):
        warehouse.table(spec).create()


def describe_catalog(warehouse: Warehouse) -> DataFrame:
    """Return one row per column of each warehouse table in the catalog, with the table's row count."""
    spark = warehouse.spark
    catalog = warehouse.catalog
    existing_databases = {
        row.namespace
        for row in spark.sql(f"SHOW DATABASES LIKE '{catalog.prefix}*'").collect()
    }
    tables = [
        f"{database}.{entry.tableName}"
        for database in DATABASES
        if catalog.name_of(database).lower() in existing_databases
        for entry in spark.sql(f"SHOW TABLES IN {catalog.name_of(database)}").collect()
        if not entry.isTemporary
    ]
    columns = []
    for name in tables:
        df = spark.table(catalog.name_of(name)).drop(DAY_COLUMN)
        row_count = df.count()
        columns += [
            (name, column, position, data_type, row_count)
            for position, (column, data_type) in enumerate(df.dtypes, 1)
        ]
    return create_small_df(
        spark,
        columns,
        "table_name string, column_name string, column_position int, data_type string, table_rows bigint",
    )
