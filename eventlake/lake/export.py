"""Exports a source table to the lake in consecutive windows of ingestion time.

A run appends a window and then saves its checkpoint. The lake table stores a commit marker atomically with the
rows, so after a crash between the two steps, the next run only advances the checkpoint and writes no duplicates.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.time import (
    WEEK,
    at,
    plus_seconds,
    seconds_between,
    utc_now,
    truncate_to_minute,
)
from eventlake.lake.checkpoints import Checkpoint, CheckpointStore, JobKey
from eventlake.lake.origins import ExportSource
from eventlake.lake.tables import DEFAULT_TARGET, lake_spec, to_lake
from eventlake.operators.running import with_running_aggregate
from eventlake.runtime import cached, run_concurrently
from eventlake.schema import schemas_match
from eventlake.sources.spec import SchemaMismatch
from eventlake.sources.table import Table
from eventlake.sources.warehouse import (
    BRONZE,
    DATABASES,
    Warehouse,
    validate_table_name,
)

log = logging.getLogger(__name__)

WINDOW_MINUTES = 5


@dataclass(frozen=True)
class ExportJob:
    """Configuration for one export job, validated on construction before anything is read or written."""

    job_name: str = "lake_export"
    source_table: str = BRONZE.name
    target_table: str = DEFAULT_TARGET
    window_minutes: int = WINDOW_MINUTES
    recreate_on_mismatch: bool = False

    def __post_init__(self) -> None:
        validate_table_name(self.source_table)
        validate_table_name(self.target_table)
        if self.window_minutes < 1:
            raise ValueError("a window must last at least one minute")
        if lake_spec(self.target_table).database.lower() in DATABASES:
            raise ValueError(
                f"the target must lie outside the warehouse's own databases: {self.target_table}"
            )

    @property
    def key(self) -> JobKey:
        return self.job_name, self.source_table, self.target_table

    @property
    def window(self) -> timedelta:
        return timedelta(minutes=self.window_minutes)


class ExportedWindow(NamedTuple):
    """An ingestion-time interval ``[start, end)`` and its source row count."""

    start: datetime
    end: datetime
    row_count: int


class Exporter:
    """Stateless runner for export jobs: every run starts from persisted state."""

    def __init__(
        self,
        warehouse: Warehouse,
        sources: Mapping[str, ExportSource],
        checkpoints: CheckpointStore | None = None,
        clock: Callable[[], datetime] = utc_now,
    ):
        self.warehouse = warehouse
        self.sources = sources
        self.checkpoints = checkpoints or CheckpointStore(warehouse)
        self.clock = clock

    def lake(self, job: ExportJob) -> Table:
        return self.warehouse.table(lake_spec(job.target_table))

    def run(self, job: ExportJob) -> ExportedWindow:
        """Export the window after the checkpoint, or the source's latest window if there is no checkpoint.

        An empty window writes no data but still advances the checkpoint, even past the source's latest row.
        """
        window = self._append_next(job, self.checkpoints.get(job.key))
        self.checkpoints.save([self.checkpoint_for(job, window)])
        return window

    def run_all(
        self, extra_jobs: Iterable[ExportJob] = (), window_minutes: int = WINDOW_MINUTES
    ) -> None:
        """Export ``window_minutes`` for each registered job with a known source, and one window per job in ``extra_jobs``.

        Jobs with different targets run concurrently. A failing job does not block the other jobs'
        checkpoints; all failures are raised together at the end.
        """
        checkpoints = self.checkpoints.load()
        jobs_by_key = {job.key: job for job in extra_jobs}
        keys_by_target = defaultdict(list)
        for key in dict.fromkeys(
            [*jobs_by_key, *(key for key in checkpoints if key[1] in self.sources)]
        ):
            keys_by_target[key[2]].append(key)
        new_checkpoints, failures = [], []

        def run_target_jobs(keys: list[JobKey]) -> None:
            for key in keys:
                try:
                    job = jobs_by_key.get(key) or ExportJob(*key, window_minutes)
                    new_checkpoints.append(
                        self.checkpoint_for(
                            job, self._append_next(job, checkpoints.get(key))
                        )
                    )
                except Exception as error:
                    error.add_note(f"in export job {key}")
                    failures.append(error)

        run_concurrently(self.warehouse.spark, run_target_jobs, keys_by_target.values())
        self.checkpoints.save(new_checkpoints)
        if failures:
            raise ExceptionGroup("some export jobs failed", failures)

    def catch_up(self, job: ExportJob) -> DataFrame:
        """Backfill, in a single write, all windows that end at or before the source's latest minute.

        Without a checkpoint, the backfill starts at the source's earliest minute. A backlog can span days, so
        rows are sorted within each file but not shuffled. Returns one row per exported window, with its
        row count and the lake's cumulative row count.
        """
        checkpoint = self.checkpoints.get(job.key)
        lake = self.prepared_lake(job)
        if recovered_window := self._unsaved_window(job, checkpoint):
            checkpoint = self.checkpoint_for(job, recovered_window)
            self.checkpoints.save([checkpoint])
        source = self.sources[job.source_table]
        earliest, latest = source.extent()
        start = (checkpoint and checkpoint.last_success_end) or earliest or self.clock()
        num_windows = max(0, ((latest or start) - start) // job.window)
        rows_before = lake.read().count()
        appends = lake.state().appends
        if num_windows:
            end = start + num_windows * job.window
            last_window = ExportedWindow(
                end - job.window, end, source.between(end - job.window, end).count()
            )
            written_paths = lake.write(
                to_lake(source.between(start, end)), distributed=True
            )
            self._publish(job, checkpoint, last_window, written_paths)
            self.checkpoints.save([self.checkpoint_for(job, last_window)])
        return _window_report(
            lake.read_appends(appends, appends + 1),
            start,
            job.window,
            num_windows,
            rows_before,
        )

    def next_window(
        self, job: ExportJob, checkpoint: Checkpoint | None
    ) -> tuple[datetime, datetime]:
        """Return the start and end of the next window to export from this checkpoint."""
        if checkpoint and checkpoint.last_success_end:
            end = checkpoint.last_success_end + job.window
        else:
            _, latest = self.sources[job.source_table].extent()
            end = (
                latest + timedelta(minutes=1)
                if latest
                else truncate_to_minute(self.clock())
            )
        return end - job.window, end

    def _append_next(
        self, job: ExportJob, checkpoint: Checkpoint | None
    ) -> ExportedWindow:
        lake = self.prepared_lake(job)
        if recovered_window := self._unsaved_window(job, checkpoint):
            log.info(
                "%s holds %s to %s already",
                job.target_table,
                recovered_window.start,
                recovered_window.end,
            )
            return recovered_window
        start, end = self.next_window(job, checkpoint)
        with cached(
            to_lake(self.sources[job.source_table].between(start, end))
        ) as rows:
            window = ExportedWindow(start, end, rows.count())
            if window.row_count:
                self._publish(job, checkpoint, window, lake.write(rows))
        log.info("%s: %s to %s, %d rows", job.target_table, *window)
        return window

    def prepared_lake(self, job: ExportJob) -> Table:
        """Return the job's target table, creating it if missing and validating it against the declared schema."""
        if job.source_table not in self.sources:
            raise ValueError(f"unknown source table: {job.source_table}")
        lake = self.lake(job)
        stored_schema = lake.stored_schema()
        if not schemas_match(stored_schema, lake.spec.schema):
            if not job.recreate_on_mismatch:
                raise SchemaMismatch(
                    f"{job.target_table} is stored as {stored_schema.simpleString()}"
                )
            log.warning(
                "Dropping and recreating %s, which is stored as %s",
                job.target_table,
                stored_schema.simpleString(),
            )
            lake.replace(None)
        return lake.create()

    def _publish(
        self,
        job: ExportJob,
        checkpoint: Checkpoint | None,
        window: ExportedWindow,
        paths: list[str],
    ) -> None:
        marker = {
            "origin": _checkpoint_identity(checkpoint),
            "start": window.start.isoformat(),
            "end": window.end.isoformat(),
            "rows": window.row_count,
        }
        self.lake(job).publish(paths, marks={_commit_marker_name(job): marker})

    def _unsaved_window(
        self, job: ExportJob, checkpoint: Checkpoint | None
    ) -> ExportedWindow | None:
        """Return the window that an interrupted run committed from this exact checkpoint, if any."""
        marker = self.lake(job).mark(_commit_marker_name(job))
        if marker is None or marker["origin"] != _checkpoint_identity(checkpoint):
            return None
        return ExportedWindow(
            datetime.fromisoformat(marker["start"]),
            datetime.fromisoformat(marker["end"]),
            marker["rows"],
        )

    def checkpoint_for(self, job: ExportJob, window: ExportedWindow) -> Checkpoint:
        return Checkpoint(
            *job.key,
            window.start,
            window.end,
            "SUCCESS",
            window.row_count,
            self.clock(),
        )


def _commit_marker_name(job: ExportJob) -> str:
    return f"export {job.job_name} from {job.source_table}"


def _checkpoint_identity(checkpoint: Checkpoint | None) -> str:
    return (
        f"{checkpoint.last_success_end} saved {checkpoint.updated_at}"
        if checkpoint
        else "none"
    )


def _window_report(
    appended: DataFrame,
    start: datetime,
    window: timedelta,
    num_windows: int,
    rows_before: int,
) -> DataFrame:
    window_seconds = int(window.total_seconds())
    row_counts = appended.groupBy(
        F.floor(seconds_between(at(start), "ingested_at") / window_seconds).alias("id")
    ).count()
    windows = (
        appended.sparkSession.range(num_windows)
        .join(row_counts, "id", "left")
        .fillna(0)
    )
    running_totals = with_running_aggregate(
        windows,
        F.sum,
        {"appended": F.col("count")},
        keys=[],
        block=F.floor(F.col("id") * window_seconds / WEEK),
        order=["id"],
        include_own_row=True,
    )
    return running_totals.select(
        plus_seconds(at(start), F.col("id") * window_seconds).alias("window_start"),
        plus_seconds(at(start), (F.col("id") + 1) * window_seconds).alias("window_end"),
        F.col("count").alias("row_count"),
        (F.col("appended") + rows_before).alias("lake_rows"),
    )


def export_once(exporter: Exporter, job: ExportJob) -> int:
    """Run a job once and return an exit code for the scheduler: 0 on success, 1 on failure."""
    try:
        exporter.run(job)
    except Exception:
        log.exception("Export %s failed; its checkpoint stays as it was", job.job_name)
        return 1
    return 0
