"""Checkpoint storage and backlog reporting for export jobs."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.time import at, plus_seconds, seconds_between
from eventlake.runtime import collect_control_rows, create_small_df, union_all
from eventlake.schema import CHECKPOINT, TIME
from eventlake.sources.warehouse import CHECKPOINTS, Warehouse

JobKey = tuple[str, str, str]
KEY_COLUMNS = ("job_name", "source_table", "target_table")


class Checkpoint(NamedTuple):
    """A row of the checkpoint table: the last window that a job exported."""

    job_name: str
    source_table: str
    target_table: str
    last_success_start: datetime | None
    last_success_end: datetime | None
    status: str
    row_count: int | None
    updated_at: datetime

    @property
    def key(self) -> JobKey:
        return self.job_name, self.source_table, self.target_table


class CheckpointStore:
    """Reads and writes the checkpoint table, which has one row per job, source and target. Keys are case-sensitive."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(CHECKPOINTS)

    def load(self) -> dict[JobKey, Checkpoint]:
        return self._rows_in(self.table.parts())

    def _rows_in(self, folders: list[str]) -> dict[JobKey, Checkpoint]:
        checkpoints = [
            Checkpoint(*row) for row in collect_control_rows(self.table.read(folders))
        ]
        return {checkpoint.key: checkpoint for checkpoint in checkpoints}

    def get(self, key: JobKey) -> Checkpoint | None:
        return self.load().get(key)

    def save(self, checkpoints: Sequence[Checkpoint]) -> None:
        """Upsert the checkpoints atomically. Fails rather than overwriting another job's concurrent update."""
        folders = self.table.parts()
        merged = self._rows_in(folders) | {
            checkpoint.key: checkpoint for checkpoint in checkpoints
        }
        self.table.exchange(
            folders, create_small_df(self.table.spark, merged.values(), CHECKPOINT)
        )


def backlog(
    checkpoints: DataFrame, sources: Mapping[str, DataFrame], window: timedelta
) -> DataFrame:
    """Report how many rows and windows each checkpoint lags behind its source, or whether it is ahead.

    Each source is scanned once, with one counter for each distinct checkpoint position in it.
    """
    positions = collect_control_rows(
        checkpoints.select("source_table", "last_success_end").dropna().distinct()
    )

    def count_pending_rows(name: str) -> DataFrame:
        end_times = [at(end) for source, end in positions if source == name] or [
            F.lit(None).cast(TIME)
        ]
        counters = [
            F.struct(
                end.alias("last_success_end"),
                F.count_if(F.col("ingested_at") >= end).alias("pending_rows"),
            )
            for end in end_times
        ]
        totals = sources[name].agg(
            F.max("ingested_at").alias("newest"), F.array(*counters).alias("counters")
        )
        return totals.select(
            F.lit(name).alias("source_table"), "newest", F.inline("counters")
        )

    window_seconds = int(window.total_seconds())
    end = F.col("last_success_end")
    is_behind = F.col("pending_rows") > 0
    progress = (
        F.when(~F.col("source_table").isin(*sources), "unknown_source")
        .when(end.isNull(), "not_started")
        .when(is_behind, "behind")
        .when(end > plus_seconds("newest", window_seconds), "ahead")
        .otherwise("caught_up")
    )
    num_windows = F.when(
        is_behind, F.floor(seconds_between(end, "newest") / window_seconds) + 1
    ).when(~is_behind, 0)
    pending = union_all(map(count_pending_rows, sources))
    return checkpoints.join(
        pending, ["source_table", "last_success_end"], "left"
    ).select(
        *KEY_COLUMNS,
        "status",
        end,
        progress.alias("progress"),
        "pending_rows",
        num_windows.alias("pending_windows")
    )
