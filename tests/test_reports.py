"""Test reports and data quality checks on small inputs with results that can be verified by hand."""

from decimal import Decimal

import pytest

from eventlake.analytics import (
    attribution,
    orders,
    redeliveries,
    revenue,
    sessions,
    users,
)
from eventlake.functions.time import DAY, HOUR, MINUTE, WEEK
from eventlake.plans.layers import aggregate_minute_metrics
from eventlake.quality import freshness, profile
from tests.rows import column, event, create_df, collect_by_key, timestamp_at

MIDNIGHT = DAY // 2


def test_cart_is_abandoned_unless_product_is_purchased_within_one_day(spark):
    purchase_offsets = {
        "at once": 0,
        "just in time": DAY,
        "too late": DAY + 1,
        "before": -1,
    }
    carts = [event(name, "add_to_cart", product_id=name) for name in purchase_offsets]
    purchases = [
        event("e", "order_paid", second, product_id=name)
        for name, second in purchase_offsets.items()
    ]
    pending_cart = event("undecided", "add_to_cart", at=2, product_id="other")
    abandoned_df = orders.abandoned_carts(
        create_df(spark, [*carts, *purchases, pending_cart])
    )
    assert column(abandoned_df, "event_id") == ["before", "too late"]


def test_funnel_counts_only_stages_reached_in_order(spark):
    view, cart, checkout, payment = sessions.FUNNEL_STAGES
    journeys = {
        "straight": ([view, cart, checkout, payment], (1, 1, 1)),
        "second try": (
            [cart, view, checkout, cart, payment, checkout, payment, checkout],
            (1, 1, 1),
        ),
        "paid too early": ([view, cart, payment, checkout], (1, 1, 0)),
        "checked out too early": ([view, checkout, cart, payment], (1, 0, 0)),
        "carted too early": ([cart, view, checkout, payment], (0, 0, 0)),
    }
    events = [
        event("e", stage, at=second, session_id=name, source=name)
        for name, (stages, _) in journeys.items()
        for second, stage in enumerate(stages)
    ]
    funnel_df = sessions.ordered_funnel(create_df(spark, events))
    stage_counts = collect_by_key(
        funnel_df, "source", "carted_sessions", "checkout_sessions", "paid_sessions"
    )
    assert stage_counts == {name: counts for name, (_, counts) in journeys.items()}


def test_last_touch_attribution_window_is_exactly_one_week(spark):
    touches = [
        event(name, raw_payload=f'{{"campaign_id":"{name}"}}')
        for name in ("autumn", "spring")
    ]
    payments = [
        event(str(second), "order_paid", at=second)
        for second in (-1, 0, WEEK, WEEK + 1)
    ]
    campaign_by_event = collect_by_key(
        attribution.last_touch(create_df(spark, touches + payments)),
        "event_id",
        "campaign_id",
    )
    assert campaign_by_event == {
        "-1": None,
        "0": "spring",
        str(WEEK): "spring",
        str(WEEK + 1): None,
    }


def test_revision_after_midnight_restates_daily_revenue(spark):
    prices = {0: "10", MIDNIGHT - 1: "12", MIDNIGHT: "7"}
    bronze_df = create_df(
        spark,
        [
            event("e", "order_paid", stamped=second, price=price)
            for second, price in prices.items()
        ],
    )
    assert redeliveries.restatement(bronze_df).first()[1:] == (1, 12, 1, 7, -5)
    assert redeliveries.duplicate_impact(bronze_df).first()[1:] == (3, 29, 1, 10, 1, 7)


def test_anomaly_score_is_null_for_zero_variance_hour_spanning_midnight(spark):
    seconds = range(MIDNIGHT - 30 * MINUTE, MIDNIGHT + 31 * MINUTE, MINUTE)
    metrics_df = aggregate_minute_metrics(
        create_df(
            spark,
            [event("e", "order_paid", at=second, price="0.10") for second in seconds],
        )
    )
    scores = collect_by_key(
        revenue.anomaly_scores(metrics_df),
        "metric_minute",
        "previous_hour_revenue",
        "z_score",
    )
    assert scores[timestamp_at(seconds[0])] == (0, None)
    assert scores[timestamp_at(MIDNIGHT)] == (3, pytest.approx(1))
    assert scores[timestamp_at(seconds[-1])] == (Decimal("6"), None)


def test_customers_with_equal_revenue_get_equal_scores(spark):
    prices = ["1", "1", "1", "2", "3"]
    silver_df = create_df(
        spark,
        [
            event("e", "order_paid", price=price, user_id=str(n))
            for n, price in enumerate(prices)
        ],
    )
    assert column(users.value_scores(silver_df), "revenue_score") == [1, 1, 1, 4, 5]


def test_ingestion_gaps_over_30_minutes_are_reported_as_outages(spark):
    ingestion_offsets = [0, 1800, 3601, 3601 + 2 * HOUR, 3601 + 2 * HOUR + 3 * WEEK]
    outages_df = freshness.outages(
        create_df(spark, [event("e", stamped=second) for second in ingestion_offsets])
    )
    assert collect_by_key(outages_df, "gap_seconds", "status") == {
        1801: "warn",
        2 * HOUR: "warn",
        3 * WEEK: "error",
    }


def test_latest_silver_rows_deduplicates_hot_ids_before_limit(spark):
    hot_id_events = [
        event(f"stuck {second // 1500}", stamped=second) for second in range(3000)
    ]
    bronze_df = create_df(
        spark, [*hot_id_events, event("old", stamped=-1), event("older", stamped=-2)]
    )
    assert collect_by_key(
        profile.get_latest_silver_rows(bronze_df, 3), "event_id", "ingested_at"
    ) == {
        "stuck 1": timestamp_at(2999),
        "stuck 0": timestamp_at(1499),
        "old": timestamp_at(-1),
    }


def test_column_widths_are_measured_in_bytes(spark):
    events_df = create_df(
        spark, [event("e", currency=text) for text in ("12345678", "€€€", None)]
    )
    overflows = collect_by_key(
        profile.width_overflows(events_df), "column_name", "max_bytes", "oversized_rows"
    )
    assert (overflows["currency"], overflows["order_id"]) == ((9, 1), (None, 0))
