"""Replays quarantined messages after operators have corrected them.

A correction has a ``mend_id``, the partition and offset of the original message, and a full replacement ``msg_value``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlake.ingest.landing import REJECTS
from eventlake.ingest.parsing import is_accepted, parse_messages
from eventlake.operators.ranking import max_row_per_key, top_n_per_key
from eventlake.runtime import broadcast_if_small, staged, union_all
from eventlake.schema import (
    COUNT,
    EVENT,
    EVENT_COLUMNS,
    MESSAGE,
    MESSAGE_POSITION,
    extend_schema,
    select_fields,
)
from eventlake.sources.spec import TableSpec
from eventlake.sources.warehouse import LANDING, Warehouse

CORRECTED_EVENTS = TableSpec(
    "ods.mended_events",
    "The mend that took each message out of the quarantine, and the row that it landed",
    extend_schema(
        StructType([*select_fields(MESSAGE, *MESSAGE_POSITION), *EVENT]),
        ("mend_id", COUNT, "The mend"),
        ("replay", COUNT, "Number of the replay that chose it"),
    ),
)

_POSITION = list(MESSAGE_POSITION)


def replay_corrections(warehouse: Warehouse, corrections: DataFrame) -> None:
    """Load the first valid correction for each quarantined message and remove that message from quarantine.

    The selected corrections are committed first, then applied to the landing and quarantine tables, so an
    interrupted replay neither loses nor duplicates rows. A replay with nothing new to apply is a no-op.
    """
    corrected, landing, quarantine = (
        warehouse.table(spec).create() for spec in (CORRECTED_EVENTS, LANDING, REJECTS)
    )
    valid = (
        parse_messages(corrections)
        .filter(is_accepted())
        .select(*_POSITION, "mend_id", *EVENT_COLUMNS)
    )
    pending = quarantine.read().join(corrected.read(), _POSITION, "left_anti")
    with staged(
        top_n_per_key(valid, _POSITION, ["mend_id"], 1).join(
            pending, _POSITION, "left_semi"
        )
    ) as selected:
        if not selected.isEmpty():
            corrected.append(
                selected.withColumn(
                    "replay", F.lit(corrected.state().appends + 1).cast(COUNT)
                )
            )
    last_applied = landing.mark(CORRECTED_EVENTS.name) or 0
    latest_replay = corrected.state().appends
    if last_applied < latest_replay:
        landing.append(
            corrected.read().filter(F.col("replay") > last_applied),
            {CORRECTED_EVENTS.name: latest_replay},
        )
    resolved_keys = broadcast_if_small(corrected.read().select(*_POSITION))
    if files := quarantine.files_of(
        lambda df: df.join(resolved_keys, _POSITION, "left_semi")
    ):
        quarantine.exchange(
            files, quarantine.read(files).join(resolved_keys, _POSITION, "left_anti")
        )


def correction_outcomes(warehouse: Warehouse, corrections: DataFrame) -> DataFrame:
    """Return the outcome of every message ever rejected: 'landed' (with its row), 'still_rejected' or 'not_mended'.

    A message still in quarantine reports the rejection reason of its latest correction, falling back to its own.
    """
    latest_corrections = parse_messages(
        max_row_per_key(corrections, _POSITION, ["mend_id"])
    )
    attempts = latest_corrections.select(
        *_POSITION, "mend_id", F.col("reason").alias("last_reason")
    )
    outcome = F.when(F.isnull("mend_id"), "not_mended").otherwise("still_rejected")
    rejected = warehouse.read(REJECTS).join(attempts, _POSITION, "left")
    outcome_dfs = [
        rejected.withColumns(
            {"outcome": outcome, "reason": F.coalesce("last_reason", "reason")}
        ),
        warehouse.read(CORRECTED_EVENTS).withColumn("outcome", F.lit("landed")),
    ]
    return union_all(outcome_dfs).select(
        *_POSITION, "outcome", "mend_id", "reason", *EVENT_COLUMNS
    )
