"""Imports typed rows, such as historical data from another system, and quarantines any missing a required value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from eventlake.functions.labels import matching_labels
from eventlake.functions.time import SECOND, floor_to
from eventlake.schema import EVENT, REQUIRED_COLUMNS, TEXT, TIME, extend_schema
from eventlake.sources.spec import TableSpec
from eventlake.sources.table import Marks
from eventlake.sources.warehouse import LANDING, Warehouse

REJECTED_ROWS = TableSpec(
    "ods.refused_rows",
    "Imported rows that could not be landed",
    extend_schema(
        EVENT,
        ("null_columns", TEXT, "The required columns that are null, joined by commas"),
    ),
)


def import_rows(
    warehouse: Warehouse, df: DataFrame, marks: Marks | None = None
) -> None:
    """Append rows to the landing table, unless an import with the same marks was already committed.

    Columns are matched by name: missing ones become null and unknown ones are dropped. Timestamps are truncated to
    seconds, prices are rounded half away from zero to cents, and values that cannot be cast become null.
    """

    def cast_field(field: StructField) -> Column:
        value = (
            F.col(field.name) if field.name in df.columns else F.lit(None)
        ).try_cast(field.dataType)
        return (floor_to(value, SECOND) if field.dataType == TIME else value).alias(
            field.name
        )

    null_columns = matching_labels({name: F.isnull(name) for name in REQUIRED_COLUMNS})
    checked_df = df.select(*map(cast_field, EVENT)).withColumn(
        "null_columns", null_columns
    )
    warehouse.table(LANDING).append(
        checked_df.filter(F.col("null_columns") == ""), marks
    )
    warehouse.table(REJECTED_ROWS).append(
        checked_df.filter(F.col("null_columns") != ""), marks
    )
