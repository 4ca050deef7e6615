"""Validates messages against the registered event contract, which is stricter than the load's parsing rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from eventlake.functions.json import (
    ALL_MEMBERS,
    is_absent,
    is_int32_literal,
    is_number,
    is_string,
    with_json_members,
)
from eventlake.runtime import cached
from eventlake.schema import MESSAGE, TEXT, extend_schema
from eventlake.sources.registry import Contract, ContractField
from eventlake.sources.spec import TableSpec
from eventlake.sources.warehouse import Warehouse

_VIOLATIONS = ArrayType(
    StructType([StructField("field_name", TEXT), StructField("violation", TEXT)])
)

VALID_MESSAGES = TableSpec(
    "ods.valid_messages", "Messages that keep the event contract", MESSAGE
)
INVALID_MESSAGES = TableSpec(
    "ods.invalid_messages",
    "Messages that break the event contract, once each",
    extend_schema(
        MESSAGE,
        ("violations", _VIOLATIONS, "Each violated field and what is wrong with it"),
    ),
)

# Maps each contract field type to a predicate for the JSON values it accepts.
_TYPE_CHECKS = {
    "string": is_string,
    "enum": is_string,
    "int": is_int32_literal,
    "double": is_number,
}


def _violation(field: ContractField) -> Column:
    value = F.col("members")[field.name]
    violation = F.when(is_absent(value), None if field.nullable else "missing")
    violation = violation.when(~_TYPE_CHECKS[field.kind](value), "wrong_type")
    if field.kind == "enum":
        symbols = [symbol for symbol in field.symbols if symbol is not None]
        return violation.when(~value.cast(TEXT).isin(symbols), "not_in_enum")
    return violation


def _entry(field_name: str, violation: Column) -> Column:
    return F.struct(F.lit(field_name).alias("field_name"), violation.alias("violation"))


def with_violations(messages: DataFrame, contract: Contract | None) -> DataFrame:
    """Add a ``violations`` array column, which is empty for valid messages.

    A field violation is 'missing', 'wrong_type' or 'not_in_enum'; a body that is not a JSON object is reported
    as 'not_object' on '$'. Fields that the contract does not declare and fields of unknown types are ignored.
    """
    fields = contract.fields if contract else ()
    checks = {
        field.name: _violation(field) for field in fields if field.kind in _TYPE_CHECKS
    }
    entries = F.array(*[_entry(name, check) for name, check in checks.items()]).cast(
        _VIOLATIONS
    )
    # Higher-order functions are interpreted, so short-circuit the many valid messages with a codegen check first.
    violations = (
        F.when(F.isnull("members"), F.array(_entry("$", F.lit("not_object"))))
        .when(F.concat_ws("", *checks.values()) == "", F.array())
        .otherwise(F.filter(entries, lambda entry: entry["violation"].isNotNull()))
    )
    return with_json_members(messages, "msg_value", ALL_MEMBERS).select(
        *messages.columns, violations.alias("violations")
    )


def count_invalid(
    messages: DataFrame, schemas: Sequence[Sequence[ContractField]]
) -> list[int]:
    """Count the invalid messages for each schema in a single scan, checking each distinct field once."""
    distinct_fields = dict.fromkeys(
        field for fields in schemas for field in fields if field.kind in _TYPE_CHECKS
    )
    aliases = {
        field: f"violates_{index}" for index, field in enumerate(distinct_fields)
    }
    checks = [
        _violation(field).isNotNull().alias(name) for field, name in aliases.items()
    ]
    flags = with_json_members(messages, "msg_value", ALL_MEMBERS).select(
        F.isnull("members").alias("broken"), *checks
    )
    conditions = [
        " OR ".join(
            ["broken", *(aliases[field] for field in fields if field in aliases)]
        )
        for fields in schemas
    ]
    return (
        list(
            flags.selectExpr(
                *[f"count_if({condition})" for condition in conditions]
            ).first()
        )
        if schemas
        else []
    )


def validate(
    messages: DataFrame, contract: Contract | None, warehouse: Warehouse
) -> DataFrame:
    """Split messages into the valid and invalid tables, overwriting both, and return one row per violation."""
    with cached(with_violations(messages, contract)) as validated:
        warehouse.table(VALID_MESSAGES).replace(
            validated.filter(F.size("violations") == 0)
        )
        invalid_table = warehouse.table(INVALID_MESSAGES).replace(
            validated.filter(F.size("violations") > 0)
        )
    return invalid_table.read().select(
        "topic_partition", "topic_offset", F.inline("violations")
    )
