"""Test the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from eventlake.analytics import queries as analytics
from eventlake.analytics.orders import abandoned_carts
from eventlake.analytics.sessions import ordered_funnel
from eventlake.analytics.users import identity_clusters
from eventlake.functions.time import DAY
from eventlake.ingest.parsing import landed_rows
from eventlake.lake.origins import ExportSource
from eventlake.lake.queries import lake_reconciliation
from eventlake.plans.layers import (
    GOLD_INPUT_COLUMNS,
    GOLD_MODELS,
    REVENUE_MODEL,
    derive_bronze,
    latest_deliveries,
    derive_silver,
    with_tiebreaks,
)
from eventlake.plans.silver import merge_into_silver, rebuild_silver
from eventlake.quality import queries as quality
from eventlake.sources import dataset
from tests.rows import column, event, create_df, timestamp_at
from tests.scale import get_physical_plan


def get_shuffle_input_columns(plan: str) -> list[str]:
    """Return the input columns of each shuffle (Exchange node) in a physical plan."""
    return re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)


def test_bronze_needs_no_shuffle(spark, sample_dir):
    assert "Exchange" not in get_physical_plan(derive_bronze(spark, sample_dir))


def test_deduplication_applies_partial_group_limit_before_single_shuffle(
    spark, sample_dir
):
    plan = get_physical_plan(latest_deliveries(derive_bronze(spark, sample_dir)))
    assert "row_number(), 1, Partial" in plan
    assert len(get_shuffle_input_columns(plan)) == 1


@pytest.mark.parametrize("model", GOLD_MODELS, ids=lambda model: model.spec.short_name)
def test_gold_shuffles_payload_only_in_tiebreak_column(spark, sample_dir, model):
    plan = get_physical_plan(
        model.from_silver(derive_silver(spark, sample_dir, GOLD_INPUT_COLUMNS))
    )
    shuffles = [
        set(re.findall(r"(\w+)#", columns))
        for columns in get_shuffle_input_columns(plan)
    ]
    input_columns = (
        GOLD_INPUT_COLUMNS if model is REVENUE_MODEL else ("event_type", "event_time")
    )
    assert [names for names in shuffles if "tiebreak" in names] == [
        {"event_id", "ingested_at", *input_columns, "tiebreak"}
    ]
    assert (
        not any("raw_payload" in names for names in shuffles)
        and "row_number(), 1, Partial" in plan
    )


def test_tiebreak_is_set_only_for_tied_deliveries_differing_in_selected_columns(spark):
    redeliveries = {
        "tied": {"price": "1"},
        "copy": {},
        "later": {"price": "1", "stamped": 5},
        "unwanted": {"device": "tv"},
    }
    rows = [
        event("once"),
        *map(event, redeliveries),
        *(event(event_id, **overrides) for event_id, overrides in redeliveries.items()),
    ]
    result_df = with_tiebreaks(create_df(spark, rows), GOLD_INPUT_COLUMNS)
    assert column(result_df.where("tiebreak IS NOT NULL"), "event_id") == [
        "tied",
        "tied",
    ]


def test_silver_rebuild_shuffles_once(spark, warehouse, sample_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, *_, **__: plans.append(get_physical_plan(writer._df)),
    )
    rebuild_silver(warehouse, derive_bronze(spark, sample_dir))
    assert [len(get_shuffle_input_columns(plan)) for plan in plans] == [1]


def test_merge_ranks_only_rows_with_duplicate_event_ids(spark, warehouse, monkeypatch):
    ranked_ids = []

    def latest_deliveries_spy(deliveries_df):
        ranked_ids.extend(column(deliveries_df, "event_id"))
        return latest_deliveries(deliveries_df)

    silver_table = rebuild_silver(
        warehouse, create_df(spark, map(event, ["resent", "untouched"]))
    )
    monkeypatch.setattr(
        "eventlake.plans.silver.latest_deliveries", latest_deliveries_spy
    )
    merge_into_silver(
        warehouse, create_df(spark, map(event, ["lone", "resent", "twice", "twice"]))
    )
    assert ranked_ids == ["resent", "resent", "twice", "twice"]
    assert column(silver_table.read(), "event_id") == [
        "lone",
        "resent",
        "twice",
        "untouched",
    ]


def test_large_merge_writes_payloads_once_using_only_broadcast_joins(
    spark, warehouse, large, monkeypatch
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        if "raw_payload" in writer._df.columns:
            plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    rebuild_silver(warehouse, create_df(spark, map(event, "ab")))
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    merge_into_silver(warehouse, create_df(spark, map(event, "bc")))
    assert [set(re.findall(r"\w+Join", plan)) for plan in plans] == [
        {"BroadcastHashJoin"}
    ]


def test_gold_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(
        REVENUE_MODEL.from_silver(dataset.raw_events(spark, sample_dir))
    )
    assert "EqualTo(event_type,order_paid)" in plan
    assert (
        "ReadSchema: struct<event_type:string,event_time:timestamp_ntz,quantity:int,price:decimal(18,2)>"
        in plan
    )
    assert len(get_shuffle_input_columns(plan)) == 1


def test_export_window_filter_is_pushed_down(spark, sample_dir):
    plan = get_physical_plan(
        ExportSource(derive_bronze(spark, sample_dir)).between(
            timestamp_at(0), timestamp_at(300)
        )
    )
    assert "GreaterThanOrEqual(ingested_at" in plan and "LessThan(ingested_at" in plan


def test_messages_are_parsed_once_without_shuffle(spark, sample_dir):
    plan = get_physical_plan(landed_rows(dataset.topic_messages(spark, sample_dir)))
    assert plan.count("from_json(") == 1
    assert "Exchange" not in plan


def test_reconciliation_shuffles_no_payloads(spark, sample_dir):
    shuffles = get_shuffle_input_columns(
        get_physical_plan(lake_reconciliation(spark, sample_dir))
    )
    assert shuffles and not any("raw_payload" in columns for columns in shuffles)


@pytest.mark.parametrize("report", [abandoned_carts, ordered_funnel, identity_clusters])
def test_joins_on_hot_session_are_salted(spark, large, report):
    hot_session_events = [
        event(f"e{n}", "add_to_cart", at=n * DAY, user_id=f"u{n}", product_id="p")
        for n in range(20)
    ]
    assert "_salt" in get_physical_plan(
        report(create_df(spark, [event("entry"), *hot_session_events]))
    )


@pytest.mark.parametrize(
    "query",
    [
        analytics.campaign_last_touch,
        analytics.revenue_dashboard,
        analytics.revenue_anomaly_scores,
        analytics.session_summary,
        analytics.session_ordered_funnel,
        analytics.user_retention,
        quality.ingest_delay_profile,
        quality.payload_field_drift,
    ],
)
def test_reports_avoid_unscalable_operators_and_python_udfs(spark, sample_dir, query):
    forbidden_pattern = "Cartesian|NestedLoop|SinglePartition|collect_list|collect_set|EvalPython|InPandas"
    assert not re.findall(
        forbidden_pattern, get_physical_plan(query(spark, sample_dir))
    )
