"""Tests for the bronze, silver and gold transformations and their full and incremental builds."""

import random
from dataclasses import replace
from decimal import Decimal

import pytest

from eventlake.functions.time import DAY
from eventlake.lake.compaction import compact
from eventlake.plans import build
from eventlake.plans.incremental import refresh_layers
from eventlake.plans.layers import (
    CANCELLATION_MODEL,
    FUNNEL_MODEL,
    GOLD_MODELS,
    REVENUE_MODEL,
    to_bronze,
    to_silver,
)
from eventlake.plans.silver import (
    backfill_optional_fields,
    merge_into_silver,
    rebuild_silver,
)
from eventlake.quality.data_tests import DataTest, evaluate
from eventlake.schema import EVENT_COLUMNS
from eventlake.sources.warehouse import (
    BRONZE,
    GOLD_FUNNEL,
    GOLD_REVENUE,
    LANDING,
    SILVER,
    Warehouse,
)
from tests import odd_data
from tests.comparison import to_multiset
from tests.faults import run_with_injected_failures
from tests.rows import column, event, create_df, collect_by_key, timestamp_at

LAYER_SPECS = (BRONZE, SILVER, *(model.spec for model in GOLD_MODELS))


def append_to_landing(warehouse: Warehouse, *rows: dict) -> None:
    warehouse.table(LANDING).append(create_df(warehouse.spark, rows))


def assert_matches_full_rebuild(warehouse: Warehouse) -> None:
    rebuilt = Warehouse.scratch(warehouse.spark)
    build.build(rebuilt, warehouse.read(LANDING))
    for spec in LAYER_SPECS:
        assert to_multiset(warehouse.read(spec)) == to_multiset(
            rebuilt.read(spec)
        ), spec.name


def test_bronze_normalizes_case_without_trimming(spark):
    raw_event = event(
        "Id",
        "ORDER_Paid",
        status=" PAID ",
        device="ÉCRAN",
        source="",
        currency="đồng",
        order_id="",
    )
    bronze_df = to_bronze(create_df(spark, [{**raw_event, "product_id": " "}] * 2))
    columns = (
        "event_id",
        "event_type",
        "status",
        "device",
        "source",
        "currency",
        "order_id",
        "product_id",
    )
    assert to_multiset(bronze_df.select(*columns)) == {
        ("Id", "order_paid", " paid ", "écran", "", "ĐỒNG", None, " "): 2
    }
    assert to_multiset(to_bronze(bronze_df)) == to_multiset(bronze_df)


def test_silver_deduplicates_to_latest_record(spark):
    dropped_and_retained_pairs = [
        (
            event("stamp", "order_paid", at=9, stamped=9, price="5"),
            event("stamp", at=0, stamped=10),
        ),
        (
            event("time", at=0, stamped=9, raw_payload="z"),
            event("time", at=1, stamped=9),
        ),
        (
            event("payload", "page_view"),
            event("payload", "add_to_cart", raw_payload=""),
        ),
        (event("bytes", raw_payload="～"), event("bytes", raw_payload="😀")),
        (
            event("column", quantity=1, device="web"),
            event("column", quantity=2, device="ios"),
        ),
        (event("copy"), event("copy")),
        (event(None), event("Copy")),
        (event("timeless", stamped=99, event_time=None), event("timeless")),
    ]
    rows = [row for pair in dropped_and_retained_pairs for row in pair]
    expected = to_multiset(
        create_df(spark, [retained for _, retained in dropped_and_retained_pairs])
    )
    assert (
        to_multiset(to_silver(create_df(spark, rows)))
        == to_multiset(to_silver(create_df(spark, rows[::-1])))
        == expected
    )


def test_revenue_defaults_null_price_to_zero_and_null_quantity_to_one(spark):
    order_lines = [(None, 3), ("7.00", None), ("10.25", 2)]
    silver_df = create_df(
        spark,
        [
            event("e", "order_paid", at=59.9, price=price, quantity=quantity)
            for price, quantity in order_lines
        ],
    )
    assert REVENUE_MODEL.from_silver(silver_df).collect() == [
        (timestamp_at(0), 3, Decimal("27.50"))
    ]


def test_revenue_is_exact_for_max_values(spark):
    order_line = event(
        "e", "order_paid", price="9999999999999999.99", quantity=2**31 - 1
    )
    revenue = (
        REVENUE_MODEL.from_silver(create_df(spark, [order_line] * 3))
        .first()
        .gross_revenue
    )
    assert str(revenue).replace(".", "") == str(3 * (10**18 - 1) * (2**31 - 1))


def test_gold_tables_include_only_minutes_with_relevant_events(spark):
    event_types = ["order_paid", "order_cancelled", "order_created", "unheard_of"]
    silver_df = create_df(
        spark,
        [
            event(event_type, event_type, at=60 * minute)
            for minute, event_type in enumerate(event_types)
        ],
    )
    assert set(to_multiset(REVENUE_MODEL.from_silver(silver_df))) == {
        (timestamp_at(0), 1, 0)
    }
    assert set(to_multiset(CANCELLATION_MODEL.from_silver(silver_df))) == {
        (timestamp_at(60), 0, 1, 0),
        (timestamp_at(120), 1, 0, 0),
    }
    assert set(to_multiset(FUNNEL_MODEL.from_silver(silver_df))) == {
        (timestamp_at(0), 0, 0, 0, 1),
        *[(timestamp_at(second), 0, 0, 0, 0) for second in (60, 120, 180)],
    }


def test_rebuild_overwrites_layers_and_can_be_limited_to_one_gold_table(
    spark, warehouse
):
    build.build(warehouse, create_df(spark, [event("old", "order_paid")]))
    build.build(warehouse, create_df(spark, [event("new", at=DAY)]), [REVENUE_MODEL])
    assert (
        column(warehouse.read(BRONZE), "event_id")
        == column(warehouse.read(SILVER), "event_id")
        == ["new"]
    )
    assert warehouse.read(GOLD_REVENUE).isEmpty()
    assert column(warehouse.read(GOLD_FUNNEL), "metric_minute") == [timestamp_at(0)]


def test_rerun_check_reports_injected_difference(spark, warehouse):
    build.build(
        warehouse,
        create_df(spark, [event("a", "order_paid", price="1"), event("b"), event("b")]),
    )
    tables = build.build(
        warehouse,
        create_df(spark, [event("a", "order_paid", price="2"), event("b"), event("b")]),
    )
    assert sorted(build.compare_with_last_build(tables).collect()) == [
        ("bronze_events", 3, 3, 2, 1),
        ("gold_conversion_funnel", 1, 1, 0, 0),
        ("gold_order_cancellation_rate", 0, 0, 0, 0),
        ("gold_revenue_per_minute", 1, 1, 2, 0),
        ("silver_events", 2, 2, 2, 0),
    ]


@pytest.mark.parametrize("day_rows", [100, 2000])
def test_single_redelivery_rewrites_one_file_regardless_of_partition_size(
    spark, warehouse, monkeypatch, day_rows
):
    monkeypatch.setattr("eventlake.plans.silver.SILVER", replace(SILVER, file_rows=50))
    silver = rebuild_silver(
        warehouse, create_df(spark, [event(f"e{i}") for i in range(day_rows)])
    )
    files_before = set(silver.read().inputFiles())
    merge_into_silver(warehouse, create_df(spark, [event("e7", stamped=5)]))
    assert (
        spark.read.parquet(*set(silver.read().inputFiles()) - files_before).count()
        <= 50
    )
    assert silver.read().count() == day_rows


def test_unchanged_gold_partitions_are_not_rewritten(warehouse):
    append_to_landing(
        warehouse,
        event("untouched", at=-2 * DAY),
        event("resent", at=-DAY),
        event("revised"),
    )
    funnel = refresh_layers(warehouse)[-1]
    files_before = [funnel.read([part]).inputFiles() for part in funnel.parts()]
    append_to_landing(
        warehouse,
        event("resent", at=-DAY, stamped=5),
        event("revised", "add_to_cart", stamped=5),
    )
    refresh_layers(warehouse)
    files_after = [funnel.read([part]).inputFiles() for part in funnel.parts()]
    assert [old == new for old, new in zip(files_before, files_after)] == [
        True,
        True,
        False,
    ]
    assert_matches_full_rebuild(warehouse)


def test_data_tests_count_failures_per_test_type(spark):
    df = create_df(
        spark,
        [event(event_id) for event_id in (None, None, "a", "b", "b", "b", "c", "c")],
    )
    tests = [
        DataTest("t", "event_id", test_type, ("b",))
        for test_type in ("not_null", "unique", "accepted_values")
    ]
    assert collect_by_key(
        evaluate(df, tests), "test_name", "failures", "failing_rows", "status"
    ) == {
        "not_null": (2, 2, "fail"),
        "unique": (2, 5, "fail"),
        "accepted_values": (2, 3, "fail"),
    }
    with pytest.raises(ValueError):
        DataTest("t", "event_id", "positive")


def test_failed_data_test_blocks_downstream_layers_until_rows_are_quarantined(
    spark, warehouse
):
    raw_df = create_df(spark, [event("fine", status=None), event("odd", "page_view ")])
    assert [step.outcome for step in build.gated_build(warehouse, raw_df)] == [
        "failed",
        *["skipped"] * 4,
    ]
    assert [warehouse.table(spec).exists() for spec in LAYER_SPECS] == [
        True,
        *[False] * 4,
    ]
    valid_df = build.quarantine_invalid_rows(warehouse, raw_df)
    assert {step.outcome for step in build.gated_build(warehouse, valid_df)} == {
        "built"
    }
    assert column(warehouse.read(build.QUARANTINE), "event_id") == ["odd"]


def test_merge_rewrites_only_partitions_with_redelivered_events(spark, warehouse):
    silver = rebuild_silver(
        warehouse, create_df(spark, [event("ancient", at=-900 * DAY), event("recent")])
    )
    old_part, recent_part = silver.parts()
    merge_into_silver(
        warehouse,
        create_df(
            spark, [event("ancient", "order_paid", at=DAY), event("new", at=DAY)]
        ),
    )
    assert recent_part in silver.parts() and old_part not in silver.parts()
    assert collect_by_key(silver.read(), "event_id", "event_time") == {
        "ancient": timestamp_at(DAY),
        "recent": timestamp_at(0),
        "new": timestamp_at(DAY),
    }


def test_stale_and_replayed_batches_leave_silver_unchanged(spark, warehouse):
    initial_df = create_df(spark, [event("a", stamped=5), event("b")])
    for batch_df in (
        initial_df,
        initial_df,
        create_df(spark, [event("a", "order_paid", stamped=4), event(None)]),
    ):
        merge_into_silver(warehouse, batch_df)
        assert to_multiset(warehouse.read(SILVER)) == to_multiset(initial_df)


def test_refresh_retracts_superseded_records_from_gold(warehouse):
    append_to_landing(
        warehouse, event("moved", "order_paid", price="10"), event("stays", at=-DAY)
    )
    refresh_layers(warehouse)
    append_to_landing(warehouse, event("moved", "page_view", at=60))
    refresh_layers(warehouse)
    assert warehouse.read(GOLD_REVENUE).isEmpty()
    assert column(warehouse.read(GOLD_FUNNEL), "metric_minute") == [
        timestamp_at(-DAY),
        timestamp_at(60),
    ]


def test_refresh_without_new_data_is_noop(warehouse):
    append_to_landing(warehouse, event("a"))
    states_before = [table.state() for table in refresh_layers(warehouse)]
    assert [table.state() for table in refresh_layers(warehouse)] == states_before


def test_interrupted_refreshes_match_full_rebuild(warehouse, large):
    rows = odd_data.generate_tables()["raw_events"]
    random.Random(2).shuffle(rows)
    for batch in (rows[:400], rows[400:403], rows[403:]):
        append_to_landing(warehouse, *batch)
        assert run_with_injected_failures(warehouse, refresh_layers) >= 4
    assert_matches_full_rebuild(warehouse)


def test_refresh_matches_full_rebuild_despite_bitmap_collisions(warehouse, monkeypatch):
    monkeypatch.setattr("eventlake.operators.prefilter.BITMAP_WORDS", 1)
    append_to_landing(
        warehouse,
        *(event(f"e{n}", "order_paid", at=n % 3 * DAY, price="1") for n in range(100)),
    )
    refresh_layers(warehouse)
    append_to_landing(
        warehouse,
        *(
            event(f"e{n}", "order_paid", at=DAY, price="2")
            for n in [*range(80, 180), 90, 170]
        ),
    )
    refresh_layers(warehouse)
    assert_matches_full_rebuild(warehouse)


def test_refresh_matches_full_rebuild_after_compaction(warehouse):
    for i, event_id in enumerate("abca"):
        append_to_landing(
            warehouse, event(event_id, "order_paid", at=i * 60, price="1")
        )
        refresh_layers(warehouse)
        compact(warehouse.table(LANDING if i % 2 else SILVER))
    refresh_layers(warehouse)
    assert_matches_full_rebuild(warehouse)


def test_compacting_processed_rows_does_not_trigger_rebuild(warehouse):
    for event_id in "ab":
        append_to_landing(warehouse, event(event_id))
    bronze, silver, *_ = refresh_layers(warehouse)
    files_before = {*bronze.read().inputFiles(), *silver.read().inputFiles()}
    compact(warehouse.table(LANDING))
    append_to_landing(warehouse, event("c"))
    refresh_layers(warehouse)
    assert files_before < {*bronze.read().inputFiles(), *silver.read().inputFiles()}
    assert (
        column(bronze.read(), "event_id")
        == column(silver.read(), "event_id")
        == ["a", "b", "c"]
    )


def test_silver_keeps_backfilled_columns_after_refresh_and_rebuild(warehouse):
    append_to_landing(warehouse, event("old", raw_payload='{"campaign_id":"spring"}'))
    refresh_layers(warehouse)
    rows_before = to_multiset(warehouse.read(SILVER))
    assert (
        to_multiset(backfill_optional_fields(warehouse).read().select(*EVENT_COLUMNS))
        == rows_before
    )
    append_to_landing(warehouse, event("new", raw_payload='{"campaign_id":"summer"}'))
    refresh_layers(warehouse)
    assert collect_by_key(warehouse.read(SILVER), "event_id", "campaign_id") == {
        "old": "spring",
        "new": "summer",
    }
    build.build(warehouse, warehouse.read(LANDING))
    assert collect_by_key(warehouse.read(SILVER), "event_id", "campaign_id") == {
        "old": "spring",
        "new": "summer",
    }
