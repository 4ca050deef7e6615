"""Tests for table storage, catalog entries and scratch space."""

from contextlib import suppress
from dataclasses import replace
from datetime import date
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from eventlake import runtime
from eventlake.functions.time import DAY
from eventlake.plans.bootstrap import bootstrap
from eventlake.schema import EVENT, select_fields
from eventlake.sources.folder import Folder
from eventlake.sources.spec import SchemaMismatch, parse_partition_date
from eventlake.sources.warehouse import BRONZE, CHECKPOINTS, LANDING, Warehouse
from tests.faults import reopen_warehouse
from tests.rows import column, event, create_df


def ids(spark, *event_ids: str, day: int = 0):
    return create_df(spark, [event(event_id, at=day * DAY) for event_id in event_ids])


def test_staged_rows_are_not_visible_until_published(spark, warehouse):
    table = warehouse.table(BRONZE).replace(ids(spark, "old"))
    table_name = warehouse.catalog.name_of(BRONZE.name)
    staged = table.write(ids(spark, "new"))
    assert (
        column(table.read(), "event_id")
        == column(spark.table(table_name), "event_id")
        == ["old"]
    )
    table.publish(staged, table.parts())
    assert (
        column(table.read(), "event_id")
        == column(spark.table(table_name), "event_id")
        == ["new"]
    )
    assert column(table.last_replaced(), "event_id") == ["old"]


def test_failed_overwrite_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table(BRONZE).replace(ids(spark, "a", "b"))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            table.read().filter(
                "event_id = 'a' OR raise_error('made-up failure') IS NULL"
            )
        )
    assert column(table.read(), "event_id") == ["a", "b"]


def test_append_with_commit_marker_is_idempotent_across_runs(spark, warehouse):
    for batch_id in (1, 1, 2, 2):
        reopen_warehouse(warehouse).table(LANDING).append(
            ids(spark, "a"), {"batch": batch_id}
        )
    assert column(warehouse.read(LANDING), "event_id") == ["a", "a"]


def test_detects_concurrent_write_conflict(spark, warehouse):
    table = warehouse.table(BRONZE).replace(ids(spark, "a"))
    stale_files = table.files_of(lambda df: df)
    reopen_warehouse(warehouse).table(BRONZE).replace(ids(spark, "b"))
    with pytest.raises(RuntimeError, match="another writer"):
        table.exchange(stale_files, ids(spark, "c"))
    assert column(table.read(), "event_id") == ["b"]


def test_append_rejects_schema_mismatch(spark, warehouse):
    table = warehouse.table(BRONZE).replace(ids(spark, "a"))
    with pytest.raises(SchemaMismatch):
        table.append(ids(spark, "b").drop("price").selectExpr("*", "'1' AS price"))
    with pytest.raises(SchemaMismatch):
        warehouse.table(
            replace(BRONZE, schema=select_fields(EVENT, "event_id", "ingested_at"))
        ).append(ids(spark, "c"))
    assert column(table.read(), "event_id") == ["a"]


def test_rows_with_null_date_get_separate_partition(spark, warehouse):
    table = warehouse.table(BRONZE).replace(
        create_df(spark, [event("a"), event("b", ingested_at=None)])
    )
    assert {parse_partition_date(partition) for partition in table.parts()} == {
        date(2025, 3, 8),
        None,
    }
    null_date_files = table.files_of(lambda df: df.filter("event_id = 'b'"))
    assert column(table.read(null_date_files), "event_id") == ["b"]
    assert spark.table(warehouse.catalog.name_of(BRONZE.name)).count() == 2


def test_next_reader_completes_publish_interrupted_at_any_step(
    spark, warehouse, monkeypatch
):
    table = warehouse.table(BRONZE)
    original_move = Folder.move_once
    for max_moves in count(1):
        table.replace(ids(spark, "a").union(ids(spark, "b", day=1)))
        paths_to_remove = [
            table.parts()[0],
            *table.files_of(lambda df: df.filter("event_id = 'b'")),
        ]
        staged, move_counter = (
            table.write(ids(spark, "c").union(ids(spark, "d", day=1))),
            count(),
        )
        with monkeypatch.context() as patch, suppress(ZeroDivisionError):
            patch.setattr(
                Folder,
                "move_once",
                lambda *args: (
                    original_move(*args) if next(move_counter) < max_moves else 1 / 0
                ),
            )
            table.publish(staged, paths_to_remove, {"swap": max_moves})
            break
        reopened_table = reopen_warehouse(warehouse).table(BRONZE)
        assert (
            column(reopened_table.read(), "event_id") == ["c", "d"]
            and reopened_table.mark("swap") == max_moves
        )
    assert max_moves > 6


def test_landing_table_is_day_partitioned_parquet_with_constant_metadata_size(
    spark, warehouse
):
    table = warehouse.table(LANDING)
    metadata_sizes = set()
    for day in range(4):
        table.append(ids(spark, f"e{day}", day=day % 2))
        (metadata_file,) = Path(table.home.path.removeprefix("file:")).glob(
            "_notes/*.json"
        )
        metadata_sizes.add(metadata_file.stat().st_size)
    assert len(metadata_sizes) == 1
    assert column(
        spark.read.parquet(table.home.path).filter("day = '2025-03-09'"), "event_id"
    ) == ["e1", "e3"]
    assert column(table.read_appends(1, 3), "event_id") == ["e1", "e2"]


def test_landing_files_per_day_are_bounded_with_many_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "80")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = Warehouse.scratch(session).table(LANDING)
    table.append(
        create_df(session, [event(f"e{i}", at=i % 2 * DAY) for i in range(600)])
    )
    assert table.read().count() == 600
    assert (
        max(len(table.read([partition]).inputFiles()) for partition in table.parts())
        <= 32
    )


def test_only_low_cardinality_columns_are_dictionary_encoded(spark, warehouse):
    table = warehouse.table(BRONZE).replace(ids(spark, *["a"] * 50).coalesce(1))
    (file,) = table.read().inputFiles()
    column_chunks = (
        pq.read_metadata(file.removeprefix("file://")).row_group(0).to_dict()["columns"]
    )
    encoded_columns = {
        chunk["path_in_schema"]
        for chunk in column_chunks
        if chunk["has_dictionary_page"]
    }
    assert "event_type" in encoded_columns and not encoded_columns & {
        "user_id",
        "session_id",
        "event_time",
        "ingested_at",
    }


def test_discard_superseded_deletes_only_files_from_current_run(spark, warehouse):
    def read_superseded_ids() -> list[str]:
        return column(
            spark.read.parquet(*table.superseded(), recursiveFileLookup=True),
            "event_id",
        )

    warehouse.table(BRONZE).append(ids(spark, "a"))
    table = reopen_warehouse(warehouse).table(BRONZE)
    table.append(ids(spark, "b"))
    table.exchange(table.files_of(lambda df: df), ids(spark, "c"))
    assert read_superseded_ids() == ["a", "b"]
    table.discard_superseded()
    assert read_superseded_ids() == ["a"] and column(table.read(), "event_id") == ["c"]


def test_catalog_includes_table_and_column_descriptions(spark, warehouse):
    warehouse.table(BRONZE).create()
    table_name = warehouse.catalog.name_of(BRONZE.name)
    assert spark.catalog.getTable(table_name).description == BRONZE.description
    assert (
        spark.catalog.listColumns(table_name)[0].description
        == EVENT["event_id"].metadata["comment"]
    )


def test_later_run_updates_existing_catalog_entry(spark, warehouse):
    warehouse.table(BRONZE).replace(ids(spark, "a"))
    reopen_warehouse(warehouse).table(BRONZE).replace(ids(spark, "b", day=1))
    assert column(spark.table(warehouse.catalog.name_of(BRONZE.name)), "event_id") == [
        "b"
    ]


def test_stored_tables_can_be_attached_to_new_catalog(spark, warehouse):
    warehouse.table(BRONZE).replace(ids(spark, "a"))
    Warehouse(spark, warehouse.root.path, "attached_").attach()
    assert column(spark.table(f"attached_{BRONZE.name}"), "event_id") == ["a"]


def test_conflicting_catalog_entry_is_not_overwritten(spark, warehouse, tmp_path):
    warehouse.table(BRONZE).replace(ids(spark, "a"))
    with pytest.raises(ValueError, match="another table"):
        Warehouse(spark, str(tmp_path), warehouse.catalog.prefix).table(BRONZE).create()
    assert column(spark.table(warehouse.catalog.name_of(BRONZE.name)), "event_id") == [
        "a"
    ]


def test_root_path_supports_spaces_and_quotes(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "the shop's data"), "quoted_")
    warehouse.table(BRONZE).replace(ids(spark, "a"))
    reopen_warehouse(warehouse).table(BRONZE).append(ids(spark, "b"))
    assert column(warehouse.read(BRONZE), "event_id") == ["a", "b"]
    assert column(spark.table(f"quoted_{BRONZE.name}"), "event_id") == ["a", "b"]


def test_bootstrap_is_idempotent(spark, warehouse):
    bootstrap(warehouse)
    warehouse.table(LANDING).append(ids(spark, "a", "a"))
    states_before = [warehouse.table(spec).state() for spec in (LANDING, CHECKPOINTS)]
    bootstrap(reopen_warehouse(warehouse))
    assert [
        warehouse.table(spec).state() for spec in (LANDING, CHECKPOINTS)
    ] == states_before
    assert column(warehouse.read(LANDING), "event_id") == ["a", "a"]


@pytest.mark.parametrize(
    "name", ["events", "a.b.c", "../up.out", "a.b; DROP TABLE c", ""]
)
def test_rejects_malformed_or_unsafe_table_names(warehouse, name):
    with pytest.raises(ValueError):
        warehouse.open(name)


def test_scratch_space_uses_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in runtime.materialise(spark.range(3)).inputFiles()
    )
    with runtime.brief_scratch_folder(spark, "trial") as scratch_dir:
        local_path = Path(scratch_dir.path.removeprefix("file:"))
        assert local_path.is_dir() and local_path.parent == Path(checkpoint_dir)
    assert not local_path.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.scratch_folder(session, "trial")


def test_collect_control_rows_raises_over_limit_instead_of_truncating(
    spark, monkeypatch
):
    monkeypatch.setattr(runtime, "CONTROL_ROWS", 3)
    assert len(runtime.collect_control_rows(spark.range(3))) == 3
    with pytest.raises(ValueError):
        runtime.collect_control_rows(spark.range(4))
