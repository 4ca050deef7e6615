"""Strict parsing of JSON objects and lenient casting of their members, evaluated entirely in the JVM."""

import uuid
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from eventlake.functions.labels import lookup
from eventlake.functions.time import from_wire_time
from eventlake.schema import TEXT

# Schema that captures every member with its JSON type, for callers that do not know the keys in advance.
ALL_MEMBERS = MapType(TEXT, VariantType())

_STRICT_SYNTAX = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_INTEGER = r"\A-?\d+\z"
_NUMBER = r"\A-?\d+(\.\d+)?([eE][-+]?\d+)?\z"
# Group 1 captures everything up to the next unquoted number that is not a plain integer; group 2 captures that number.
_NEXT_FRACTION = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!-0)-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+)(?=\s*+[,\]}])"
)
# Matches literals that may not round-trip through a double. Short ones such as 12.5 or 199.99 are safe; 12.50 is not.
_LOSSY_NUMBER = r"[:,\[]\s*+(?:-0|-?+(?![1-9]\d{0,4}+\.\d[1-9]?+(?![\deE]))\d++[.eE])"
# Marks text injected around or into a message. Random so that producers cannot forge it; never appears in output.
_SENTINEL = f"#{uuid.uuid4().hex}#"


def variant_schema(names: Iterable[str]) -> StructType:
    """Build a schema that reads each member as a variant, preserving its JSON type and numeric precision."""
    return StructType([StructField(name, VariantType()) for name in names])


def with_json_members(
    df: DataFrame, json_col: Column | str, schema: DataType, alias: str = "members"
) -> DataFrame:
    """Add a column with the top-level members of a JSON string, or null unless the input is exactly one object.

    Spark's parser stops after the first value, so the input is wrapped in an envelope as the first of two entries
    with sentinel keys. Trailing content invalidates the envelope, and input that closes the envelope early cannot
    reproduce both keys. The result passes through a generator (``explode``) to prevent the optimizer from inlining
    the parse into each downstream filter.
    """
    value_key = f"{_SENTINEL}1"
    end_key = f"{_SENTINEL}2"
    envelope = F.concat(
        F.lit(f'{{"entries":{{"{value_key}":'),
        json_col,
        F.lit(f',"{end_key}":null}}}}'),
    )
    envelope_schema = StructType(
        [StructField("entries", MapType(TEXT, schema)), StructField("broken", TEXT)]
    )
    parsed_df = df.withColumn(
        alias,
        F.explode(F.array(F.from_json(envelope, envelope_schema, _STRICT_SYNTAX))),
    )
    is_valid_sql = f"{alias}.broken IS NULL AND map_keys({alias}.entries) = array('{value_key}', '{end_key}')"
    return parsed_df.withColumn(
        alias, F.expr(f"IF({is_valid_sql}, get(map_values({alias}.entries), 0), NULL)")
    )


def with_json_members_as_text(
    df: DataFrame, json_col: Column | str, names: Sequence[str]
) -> DataFrame:
    """Like ``with_json_members``, but read each member as text: strings unescaped, other values as JSON.

    Spark parses numbers with a fraction or an exponent as doubles, which is lossy. To preserve them verbatim, they
    are wrapped in sentinel-delimited strings before parsing and unwrapped afterwards. Wrapping costs more than
    parsing, so it is skipped for input with no potentially lossy number.
    """
    json_col = F.col(json_col) if isinstance(json_col, str) else json_col
    wrapped_json = F.regexp_replace(
        json_col, _NEXT_FRACTION, f'$1"{_SENTINEL}$2{_SENTINEL}"'
    )
    lossless_json = F.when(json_col.rlike(_LOSSY_NUMBER), wrapped_json).otherwise(
        json_col
    )
    parsed_df = with_json_members(
        df, lossless_json, StructType([StructField(name, TEXT) for name in names])
    )
    unwrap_sql = ", ".join(
        f"IF(contains(members.{name}, '{_SENTINEL}'), "
        f"""regexp_replace(members.{name}, '"?{_SENTINEL}([^#]+){_SENTINEL}"?', '$1'), members.{name}) AS {name}"""
        for name in names
    )
    return parsed_df.withColumn(
        "members",
        F.expr(f"explode(array(IF(members IS NULL, NULL, struct({unwrap_sql}))))"),
    )


def may_contain_keys(json_col: str, keys: Iterable[str]) -> Column:
    """Return false only if the JSON cannot contain any of these plain keys. Much cheaper than parsing."""
    return reduce(
        or_,
        [F.col(json_col).contains(f'"{key}"') for key in keys],
        F.col(json_col).contains("\\u"),
    )


def cast_member(member: Column, target_type: DataType) -> Column:
    """Cast a member to the target type. Quoted numbers are accepted; invalid or out-of-range values become null."""
    text = member.cast(TEXT)
    if isinstance(target_type, TimestampNTZType):
        return from_wire_time(text)
    if isinstance(target_type, IntegralType):
        return F.when(text.rlike(_INTEGER), text.try_cast(target_type))
    if isinstance(target_type, DecimalType):
        # Treat underflow as zero: rescaling a number such as 1e-999999999 digit by digit would stall the task.
        rounds_to_zero = text.try_cast("double") == 0
        return F.when(
            text.rlike(_NUMBER),
            F.when(rounds_to_zero, "0").otherwise(text).try_cast(target_type),
        )
    return text


def json_type(member: Column) -> Column:
    """Return a variant's JSON type: 'string', 'number', 'boolean', 'array', 'object' or 'null' (also if missing)."""
    spark_type = F.substring_index(
        F.coalesce(F.schema_of_variant(member), F.lit("VOID")), "<", 1
    )
    json_types = {
        "STRING": "string",
        "VOID": "null",
        "BOOLEAN": "boolean",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    return F.coalesce(lookup(json_types, spark_type), F.lit("number"))


def is_absent(member: Column) -> Column:
    """Check whether a variant member is missing or JSON null."""
    return member.isNull() | F.is_variant_null(member)


def is_string(member: Column) -> Column:
    return F.schema_of_variant(member) == "STRING"


def is_number(member: Column) -> Column:
    return json_type(member) == "number"


def is_int32_literal(member: Column) -> Column:
    """Check whether a variant member is a 32-bit integer literal, with no quotes, decimal point or exponent."""
    return (F.schema_of_variant(member) == "BIGINT") & member.try_cast(
        "int"
    ).isNotNull()


def canonical_text(member: Column) -> Column:
    """Serialize a variant member to canonical JSON, treating a missing member as JSON null."""
    return F.coalesce(F.to_json(member), F.lit("null"))
