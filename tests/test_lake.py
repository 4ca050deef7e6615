"""Tests for the windowed lake export and the repair and compaction jobs."""

import logging
import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from eventlake.functions.time import DAY
from eventlake.lake import compaction
from eventlake.lake.checkpoints import Checkpoint, CheckpointStore
from eventlake.lake.export import Exporter, ExportJob, export_once
from eventlake.lake.origins import DeduplicatedSource, ExportSource, stored_source
from eventlake.lake.queries import lake_compaction
from eventlake.lake.reconcile import repair
from eventlake.lake.tables import import_lake_table, lake_spec, to_lake
from eventlake.plain_sql import load_statement
from eventlake.sources.spec import SchemaMismatch
from eventlake.sources.table import Table
from eventlake.sources.warehouse import BRONZE, Warehouse
from tests.comparison import assert_matches_sql, to_multiset
from tests.faults import reopen_warehouse
from tests.rows import column, event, create_df, timestamp_at

JOB = ExportJob()
NOW = timestamp_at(DAY + 30)


def create_events_df(spark, *seconds: int):
    return create_df(spark, [event(f"e{second}", at=second) for second in seconds])


def make_exporter(warehouse: Warehouse, *seconds: int) -> Exporter:
    """Create an exporter whose source has one event at each given offset in seconds."""
    source = ExportSource(create_events_df(warehouse.spark, *seconds))
    return Exporter(
        reopen_warehouse(warehouse), {BRONZE.name: source}, clock=lambda: NOW
    )


def reset_checkpoint(warehouse: Warehouse, second: int, job: ExportJob = JOB) -> None:
    CheckpointStore(warehouse).save(
        [
            Checkpoint(
                *job.key, None, timestamp_at(second), "RESET", None, timestamp_at(0)
            )
        ]
    )


def read_exported_seconds(warehouse: Warehouse, job: ExportJob = JOB) -> list[int]:
    return sorted(
        int(event_id[1:])
        for event_id in column(warehouse.open(job.target_table).read(), "event_id")
    )


def assert_sorted_single_day_zstd_files(lake: Table) -> None:
    paths = lake.read().inputFiles()
    assert paths
    for file in (pq.ParquetFile(path.removeprefix("file://")) for path in paths):
        sort_keys = [
            (row["ingested_at"], row["event_id"]) for row in file.read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)
        assert sort_keys[0][0].date() == sort_keys[-1][0].date()
        assert file.metadata.row_group(0).column(0).compression == "ZSTD"


def fail(*_) -> None:
    raise OSError("made-up failure")


def test_first_run_exports_only_latest_window(warehouse):
    exporter = make_exporter(warehouse, -241, -240, 0, 0, 59)
    exporter.run(JOB)
    assert read_exported_seconds(warehouse) == [-240, 0, 0, 59]
    assert exporter.checkpoints.get(JOB.key) == (
        *JOB.key,
        timestamp_at(-240),
        timestamp_at(60),
        "SUCCESS",
        4,
        NOW,
    )


def test_empty_window_advances_checkpoint_without_writing_data(warehouse):
    assert make_exporter(warehouse).run(JOB) == (
        timestamp_at(DAY - 300),
        timestamp_at(DAY),
        0,
    )
    assert make_exporter(warehouse).run(JOB) == (
        timestamp_at(DAY),
        timestamp_at(DAY + 300),
        0,
    )
    lake = warehouse.open(JOB.target_table)
    assert lake.parts() == lake.superseded() == []


def test_consecutive_runs_export_each_row_once_and_in_order(warehouse):
    start = DAY // 2 - 100
    seconds = random.Random(1).choices(range(start - 20, start + 380), k=600)
    job = replace(JOB, window_minutes=2)
    reset_checkpoint(warehouse, start)
    for _ in range(3):
        make_exporter(warehouse, *seconds).run(job)
    assert read_exported_seconds(warehouse) == sorted(
        second for second in seconds if start <= second < start + 360
    )
    assert_sorted_single_day_zstd_files(warehouse.open(job.target_table))


@pytest.mark.parametrize(
    "step", [(CheckpointStore, "save"), (Table, "write")], ids=["checkpoint", "append"]
)
def test_failed_run_preserves_checkpoint_and_retry_writes_no_duplicates(
    warehouse, monkeypatch, step
):
    reset_checkpoint(warehouse, 0)
    with monkeypatch.context() as patch:
        patch.setattr(*step, fail)
        assert export_once(make_exporter(warehouse, 1, 301), JOB) == 1
    assert CheckpointStore(warehouse).get(JOB.key).status == "RESET"
    assert export_once(make_exporter(warehouse, 1, 301), JOB) == 0
    assert read_exported_seconds(warehouse) == [1]


def test_failed_first_run_retries_same_window_after_new_data_arrives(
    warehouse, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(CheckpointStore, "save", fail)
        export_once(make_exporter(warehouse, 0), JOB)
    for _ in range(2):
        make_exporter(warehouse, 0, 100).run(JOB)
    assert read_exported_seconds(warehouse) == [0, 100]


def test_catch_up_exports_only_complete_windows_and_recovers_from_failure(
    warehouse, monkeypatch
):
    seconds = (30, 299, 600, 899, 900, 959)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(CheckpointStore, "save", fail)
        make_exporter(warehouse, *seconds).catch_up(JOB)
    assert make_exporter(warehouse, *seconds).catch_up(JOB).isEmpty()
    assert read_exported_seconds(warehouse) == [30, 299, 600, 899]
    report_df = make_exporter(warehouse, *seconds, 1500).catch_up(JOB)
    assert sorted(report_df.collect()) == [
        (timestamp_at(900), timestamp_at(1200), 2, 6),
        (timestamp_at(1200), timestamp_at(1500), 0, 6),
    ]


def test_schema_mismatch_recreates_target_only_when_enabled(spark, warehouse, caplog):
    old_schema_df = to_lake(create_events_df(spark, -9)).drop("raw_payload")
    import_lake_table(
        warehouse, old_schema_df, replace(lake_spec(), schema=old_schema_df.schema)
    )
    with pytest.raises(SchemaMismatch):
        make_exporter(warehouse, 1).run(JOB)
    assert read_exported_seconds(warehouse) == [-9]
    with caplog.at_level(logging.WARNING):
        make_exporter(warehouse, 1).run(replace(JOB, recreate_on_mismatch=True))
    assert read_exported_seconds(warehouse) == [1]
    assert "recreating" in caplog.text
    assert (
        "raw_payload"
        in spark.table(warehouse.catalog.name_of(JOB.target_table)).columns
    )


def test_failing_job_does_not_block_other_jobs(spark, warehouse):
    failing_job = ExportJob("broken", target_table="sandbox.outdated")
    new_job = ExportJob("new", target_table="backup.events")
    import_lake_table(
        warehouse,
        create_events_df(spark, 0),
        replace(BRONZE, name=failing_job.target_table),
    )
    for job in (failing_job, JOB):
        reset_checkpoint(warehouse, 0, job)
    with pytest.raises(ExceptionGroup) as exc_info:
        make_exporter(warehouse, 1, 900).run_all([new_job])
    assert exc_info.group_contains(SchemaMismatch)
    assert (
        read_exported_seconds(warehouse),
        read_exported_seconds(warehouse, new_job),
    ) == ([1], [900])
    statuses = {
        key[0]: checkpoint.status
        for key, checkpoint in CheckpointStore(warehouse).load().items()
    }
    assert statuses == {"broken": "RESET", "lake_export": "SUCCESS", "new": "SUCCESS"}


@pytest.mark.parametrize(
    "settings",
    [
        {"window_minutes": 0},
        {"target_table": "events"},
        {"target_table": BRONZE.name},
        {"source_table": ""},
    ],
)
def test_invalid_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        ExportJob(**settings)


def test_stored_source_prunes_partitions_outside_window(spark, warehouse):
    midnight = DAY // 2
    source = stored_source(
        warehouse.table(BRONZE).replace(
            create_events_df(spark, -DAY, midnight - 1, midnight, 9 * DAY)
        )
    )
    window_df = source.between(timestamp_at(midnight - 60), timestamp_at(midnight + 60))
    assert window_df.count() == len(window_df.inputFiles()) == 2
    assert source.extent() == (timestamp_at(-DAY), timestamp_at(9 * DAY))


def test_deduplicated_window_excludes_events_redelivered_later(spark):
    ingestion_times = {"earlier": (-1, 5), "twice": (1, 2), "later": (3, 300)}
    bronze_df = create_df(
        spark,
        [
            event(event_id, stamped=second)
            for event_id, seconds in ingestion_times.items()
            for second in seconds
        ],
    )
    assert column(
        DeduplicatedSource(bronze_df).between(timestamp_at(0), timestamp_at(300)),
        "ingested_at",
    ) == [timestamp_at(2), timestamp_at(5)]


def test_repair_fixes_mismatched_windows_and_skips_in_sync_partitions(spark, warehouse):
    source_df = create_events_df(spark, -2 * DAY, -DAY, 0, 0, 300, 600, 5000)
    lake = import_lake_table(
        warehouse, to_lake(create_events_df(spark, -DAY, 0, 0, 600, 600, 900))
    )
    in_sync_files = set(lake.read(lake.parts()[:1]).inputFiles())
    assert column(repair(source_df, lake).filter("NOT in_sync"), "window_start") == [
        timestamp_at(300),
        timestamp_at(600),
        timestamp_at(900),
    ]
    assert read_exported_seconds(warehouse) == [-DAY, 0, 0, 300, 600]
    assert in_sync_files < set(lake.read().inputFiles())
    repaired_state = lake.state()
    assert repair(source_df, lake).filter("NOT in_sync").isEmpty()
    assert lake.state() == repaired_state


@pytest.fixture
def scattered(spark, warehouse) -> Table:
    """Return a lake table with two daily partitions of 12 files each. A third of the rows duplicate one event."""
    seconds = [*random.Random(1).choices(range(DAY), k=2000), *[7] * 1000]
    return import_lake_table(
        warehouse, to_lake(create_events_df(spark, *seconds)).repartition(12)
    )


def test_compaction_merges_files_and_preserves_rows(scattered):
    rows_before = to_multiset(scattered.read())
    compaction.compact(scattered)
    assert to_multiset(scattered.read()) == rows_before
    assert [len(day.files) for day in compaction.files_by_day(scattered).values()] == [
        1,
        1,
    ]
    assert_sorted_single_day_zstd_files(scattered)
    compacted_state = scattered.state()
    compaction.compact(scattered)
    assert scattered.state() == compacted_state


def test_compaction_respects_target_file_size(scattered):
    max_partition_bytes = max(
        day.bytes for day in compaction.files_by_day(scattered).values()
    )
    compaction.compact(scattered, target_bytes=max_partition_bytes // 3 + 1)
    assert (
        max(len(day.files) for day in compaction.files_by_day(scattered).values()) == 3
    )


def test_compaction_skips_sufficiently_large_files(spark, scattered):
    compaction.compact(scattered)
    compacted_files = scattered.read().inputFiles()
    min_partition_bytes = min(
        day.bytes for day in compaction.files_by_day(scattered).values()
    )
    for second in (1, 2):
        scattered.append(to_lake(create_events_df(spark, second)))
    compaction.compact(scattered, target_bytes=2 * min_partition_bytes)
    (merged_file,) = set(scattered.read().inputFiles()).symmetric_difference(
        compacted_files
    )
    assert column(spark.read.parquet(merged_file), "event_id") == ["e1", "e2"]


def test_compaction_is_not_committed_when_rows_differ(scattered, monkeypatch):
    rows_before = to_multiset(scattered.read())
    monkeypatch.setattr(compaction, "in_ranges", lambda df, *_: df.distinct())
    with pytest.raises(RuntimeError, match="differs"):
        compaction.compact(scattered)
    assert to_multiset(scattered.read()) == rows_before


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_compaction_preserves_daily_summary(spark, request, data):
    data_dir = request.getfixturevalue(data)
    summary_df = lake_compaction(spark, data_dir)
    assert_matches_sql(
        summary_df.drop("files_before", "files_after"),
        data_dir,
        load_statement("lake_daily_summary"),
    )
    assert set(column(summary_df, "files_after")) == {1}
    assert max(column(summary_df, "files_before")) > 1
