"""Parses JSON messages into landing rows. Streaming, batch replays and audits share the same rules."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.json import cast_member, with_json_members_as_text
from eventlake.functions.labels import matching_labels
from eventlake.schema import EVENT, EVENT_COLUMNS, REQUIRED_COLUMNS


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse ``msg_value`` into the event columns and add the rejection reason, if any.

    Casting is lenient: a field that is missing or cannot be cast becomes null. ``reason`` is null for an
    accepted message, otherwise 'no_value', 'not_object' or 'required_field'; for 'required_field',
    ``bad_fields`` lists the required columns that are null. The uncast values remain available in
    the ``members`` struct.
    """
    parsed = with_json_members_as_text(messages, "msg_value", EVENT_COLUMNS)
    event = F.struct(
        *[
            cast_member(F.col(f"members.{field.name}"), field.dataType).alias(
                field.name
            )
            for field in EVENT
        ]
    )
    # Use a generator here too, so that a downstream filter on the result does not evaluate each cast twice.
    converted = parsed.select("*", F.inline(F.array(event)))
    null_checks = {name: F.isnull(name) for name in REQUIRED_COLUMNS}
    is_incomplete = reduce(or_, null_checks.values())
    bad_fields = F.when(
        F.isnotnull("members") & is_incomplete, matching_labels(null_checks)
    )
    reason = (
        F.when(F.isnull("msg_value") | (F.col("msg_value") == ""), "no_value")
        .when(F.isnull("members"), "not_object")
        .when(is_incomplete, "required_field")
    )
    return converted.withColumns({"reason": reason, "bad_fields": bad_fields})


def is_accepted() -> Column:
    """Return whether a parsed message is accepted into the landing table."""
    return F.isnull("reason")


def is_object() -> Column:
    """Return whether a parsed message is a single JSON object, even if it was rejected."""
    return is_accepted() | (F.col("reason") == "required_field")


def landed_rows(messages: DataFrame) -> DataFrame:
    """Return the landing rows for the accepted messages."""
    return parse_messages(messages).filter(is_accepted()).select(*EVENT_COLUMNS)
