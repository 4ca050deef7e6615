"""Schema evolution for optional fields in newer messages, which reach the warehouse only inside raw_payload."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.json import (
    canonical_text,
    variant_schema,
    may_contain_keys,
    with_json_members,
    with_json_members_as_text,
)
from eventlake.ingest.parsing import is_accepted, is_object
from eventlake.schema import OPTIONAL_FIELDS

_PRESENCE_FLAGS = {
    "has_campaign": "campaign_id",
    "has_voucher": "voucher_code",
    "has_city": "shipping_city",
}


def with_optional_fields(
    events: DataFrame, fields: tuple[str, ...] = OPTIONAL_FIELDS
) -> DataFrame:
    """Extract optional payload fields into columns, using null for missing fields and unparseable payloads."""
    parsed = with_json_members_as_text(
        events,
        F.when(may_contain_keys("raw_payload", fields), F.col("raw_payload")),
        fields,
    )
    return parsed.withColumns({name: F.col("members")[name] for name in fields}).drop(
        "members"
    )


def count_message_shapes(messages: DataFrame) -> DataFrame:
    """Count total, landed and recoverable messages for each combination of optional fields.

    The messages must have been prepared for landing with ``keep=OPTIONAL_FIELDS``.
    """
    field_matches = [
        canonical_text(F.col("payload")[name]) == F.col(name)
        for name in OPTIONAL_FIELDS
    ]
    return (
        with_json_members(
            messages.filter(is_object()),
            "raw_payload",
            variant_schema(OPTIONAL_FIELDS),
            "payload",
        )
        .groupBy(
            *[
                (F.col(name) != "null").alias(flag)
                for flag, name in _PRESENCE_FLAGS.items()
            ]
        )
        .agg(
            F.count("*").alias("messages"),
            F.count_if(is_accepted()).alias("landed_rows"),
            F.count_if(
                reduce(and_, field_matches, is_accepted() & F.isnotnull("payload"))
            ).alias("recoverable_rows"),
        )
    )
