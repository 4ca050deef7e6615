"""Data quality audits for the JSON in the landing table's raw_payload column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.json import (
    ALL_MEMBERS,
    json_type,
    cast_member,
    with_json_members,
    with_json_members_as_text,
)
from eventlake.functions.time import date_of
from eventlake.schema import COUNT, PAYLOAD
from eventlake.sources.registry import EVENT_SUBJECT, Contract, get_latest_contract

_SCHEMA_VERSION_COLUMNS = ["schema_id", "schema_version"]


def count_version_usage(
    landed: DataFrame, registry_df: DataFrame, subject: str = EVENT_SUBJECT
) -> DataFrame:
    """Count rows by ingestion date and (schema ID, version) pair, and validate each pair against the registry.

    The verdict is 'current' or 'outdated' for a registered version of the subject, 'mismatched' if only the ID is
    registered, 'unknown' if the ID is not registered, and 'unstamped' if the ID or version is missing.
    """
    usage_df = (
        with_json_members_as_text(landed, "raw_payload", list(_SCHEMA_VERSION_COLUMNS))
        .groupBy(
            date_of("ingested_at").alias("ingest_date"),
            *[
                cast_member(F.col("members")[name], COUNT).alias(name)
                for name in _SCHEMA_VERSION_COLUMNS
            ],
        )
        .agg(F.count("*").alias("row_count"))
    )
    contract = get_latest_contract(registry_df, subject)
    is_latest = F.col("schema_version") == (contract and contract.version)
    versions_df = registry_df.filter(F.col("subject") == subject).select(
        *_SCHEMA_VERSION_COLUMNS,
        F.when(is_latest, "current").otherwise("outdated").alias("as_version"),
    )
    schema_ids_df = registry_df.select(
        "schema_id", F.lit("mismatched").alias("as_id")
    ).distinct()
    unstamped_verdict = F.when(
        F.isnull("schema_id") | F.isnull("schema_version"), "unstamped"
    )
    verdict = F.coalesce(unstamped_verdict, "as_version", "as_id", F.lit("unknown"))
    joined_df = usage_df.join(versions_df, _SCHEMA_VERSION_COLUMNS, "left").join(
        schema_ids_df, "schema_id", "left"
    )
    return joined_df.select(
        "ingest_date", *_SCHEMA_VERSION_COLUMNS, verdict.alias("verdict"), "row_count"
    )


def detect_field_drift(landed: DataFrame, contract: Contract | None) -> DataFrame:
    """Report each top-level payload field and JSON type, when it was seen and whether the field is in the contract."""
    declared_fields = [field.name for field in contract.fields] if contract else []
    return (
        with_json_members(landed, "raw_payload", ALL_MEMBERS)
        .select("ingested_at", F.explode("members").alias("field_name", "member"))
        .groupBy("field_name", json_type(F.col("member")).alias("json_type"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
        .withColumn("declared", F.col("field_name").isin(declared_fields))
    )


def column_mismatches(landed: DataFrame) -> DataFrame:
    """Return one row per column value that differs from its payload. Unparseable payloads report 'raw_payload'."""
    mismatch_exprs = [
        F.when(
            ~F.col(field.name).eqNullSafe(
                cast_member(F.col("members")[field.name], field.dataType)
            ),
            field.name,
        )
        for field in PAYLOAD
    ]
    mismatches = F.when(F.isnull("members"), F.array(F.lit("raw_payload"))).otherwise(
        F.array(*mismatch_exprs)
    )
    return (
        with_json_members_as_text(
            landed.dropna(subset="raw_payload"), "raw_payload", PAYLOAD.names
        )
        .select("event_id", "ingested_at", F.explode(mismatches).alias("column_name"))
        .dropna(subset="column_name")
    )
