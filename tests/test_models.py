"""Tests that compare the ML models with simple baselines on held-out days."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventlake.functions.time import DAY, HOUR, at
from eventlake.ml import bots, forecast, outcomes, queries, segments
from eventlake.ml.queries import TRAIN_BEFORE
from eventlake.plain_sql import expand_references
from eventlake.plans.layers import derive_silver
from tests.comparison import to_multiset, run_sql
from tests.rows import column, event, create_df, collect_by_key, timestamp_at

# Per classifier: the SQL for its single-feature baseline, and the maximum ROC AUC drop allowed against that baseline.
CLASSIFIERS = {
    queries.session_conversion_model: (
        "SELECT session_id, first(source ORDER BY event_time, event_id) FROM {{silver_events}} GROUP BY ALL",
        0.02,
    ),
    queries.order_cancellation_model: (
        """SELECT order_id, first(payment_method ORDER BY event_time, event_id) FROM {{silver_events}}
           WHERE event_type = 'order_created' AND order_id IS NOT NULL GROUP BY ALL""",
        0.03,
    ),
}


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("query", CLASSIFIERS)
def test_classifier_is_calibrated_and_meets_baseline_auc_within_tolerance(
    spark, large_sample_dir, query
):
    feature_sql, auc_tolerance = CLASSIFIERS[query]
    feature_by_key = dict(run_sql(large_sample_dir, expand_references(feature_sql)))
    scored = pd.DataFrame(
        query(spark, large_sample_dir).collect(),
        columns=["key", "split", "outcome", "score"],
    )
    assert sorted(scored.key) == sorted(feature_by_key)
    assert scored.score.between(0, 1).all()
    scored["feature"] = scored.key.map(feature_by_key).map(repr)
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    baseline = test.feature.map(train.groupby("feature").outcome.mean()).fillna(
        train.outcome.mean()
    )
    assert train.score.mean() == pytest.approx(train.outcome.mean(), abs=0.01)
    assert (
        roc_auc(test.score, test.outcome)
        >= roc_auc(baseline, test.outcome) - auc_tolerance
    )


def test_saved_model_reproduces_scores_and_handles_unseen_values(
    spark, odd_dir, tmp_path
):
    silver_df = derive_silver(spark, odd_dir)
    model_path = str(tmp_path / "model")
    original_scores = collect_by_key(
        outcomes.SESSION_CONVERSION.train_and_score(
            silver_df, TRAIN_BEFORE, model_path
        ),
        "session_id",
        "score",
    )
    unseen_df = create_df(
        spark,
        [
            event(
                "x",
                "unheard_of",
                session_id="new",
                user_id="new",
                source="radio",
                device=None,
            )
        ],
    )
    combined_df = silver_df.union(unseen_df.select(*silver_df.columns))
    reloaded_scores = collect_by_key(
        outcomes.SESSION_CONVERSION.score(combined_df, model_path),
        "session_id",
        "score",
    )
    assert 0 < reloaded_scores.pop("new") < 1
    assert reloaded_scores == pytest.approx(original_scores)


@pytest.mark.parametrize(
    "prediction",
    [outcomes.SESSION_CONVERSION, outcomes.ORDER_CANCELLATION],
    ids=lambda p: p.key,
)
def test_future_events_do_not_leak_into_features(spark, sample_dir, prediction):
    silver_df = derive_silver(spark, sample_dir)
    times = column(prediction.examples(silver_df).where(prediction.outcome), "known_at")
    cutoff = at(times[len(times) // 2])

    def collect_features(events_df):
        examples_df = prediction.examples(events_df).where(F.col("known_at") <= cutoff)
        return to_multiset(examples_df.select(prediction.key, *prediction.features))

    assert collect_features(silver_df) == collect_features(
        silver_df.where(F.col("event_time") <= cutoff)
    )


def test_segment_inertia_does_not_exceed_quantile_baseline(spark, large_sample_dir):
    users = queries.user_segments(spark, large_sample_dir).orderBy("user_id").collect()
    points = np.log1p([user[1:5] for user in users])
    labels = np.array([user.segment for user in users])

    def compute_inertia(groups) -> float:
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    assert set(labels) == set(range(5))
    clusters = [points[labels == segment] for segment in range(5)]
    distances = np.array(
        [((points - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters]
    )
    assert (distances.argmin(axis=0) == labels).mean() >= 0.95
    assert compute_inertia(clusters) <= compute_inertia(
        np.array_split(points[points.sum(axis=1).argsort(kind="stable")], 5)
    )


def test_similar_users_share_segment_in_small_dataset(spark):
    event_type_by_user = {"a": "page_view", "b": "page_view", "c": "order_paid"}
    silver_df = create_df(
        spark,
        [
            event(user, event_type, user_id=user)
            for user, event_type in event_type_by_user.items()
        ],
    )
    segment_by_user = collect_by_key(
        segments.segment_users(silver_df), "user_id", "segment"
    )
    assert segment_by_user["a"] == segment_by_user["b"] != segment_by_user["c"]


def test_forecast_outperforms_historical_mean(spark, large_sample_dir):
    hourly_sql = "SELECT date_trunc('hour', metric_minute), sum(gross_revenue) FROM {{gold_revenue_per_minute}} GROUP BY 1"
    revenue = dict(run_sql(large_sample_dir, expand_references(hourly_sql)))
    training_hours = (TRAIN_BEFORE - min(revenue)).total_seconds() / HOUR
    historical_mean = (
        float(sum(value for hour, value in revenue.items() if hour < TRAIN_BEFORE))
        / training_hours
    )
    hours, actual, predicted = zip(
        *queries.hourly_revenue_forecast(spark, large_sample_dir).collect()
    )
    assert len(set(hours)) == 72 and min(hours) == TRAIN_BEFORE
    assert list(actual) == [revenue.get(hour, 0) for hour in hours]
    y_true = np.array(actual, dtype=float)
    assert (
        np.abs(y_true - predicted).mean()
        <= 0.9 * np.abs(y_true - historical_mean).mean()
    )


def test_forecast_ignores_historical_outlier_and_future_data(spark):
    normal_events = [
        event("e", "order_paid", at=hour * HOUR, price="10") for hour in range(-72, 0)
    ]
    spikes = [
        event("e", "order_paid", at=second, price="9999") for second in (-DAY, 0, HOUR)
    ]
    assert set(
        column(
            forecast.forecast_revenue(
                create_df(spark, normal_events + spikes), timestamp_at(0)
            ),
            "forecast_revenue",
        )
    ) == {10}
    assert set(
        column(
            forecast.forecast_revenue(create_df(spark, spikes), timestamp_at(-DAY)),
            "forecast_revenue",
        )
    ) == {0}


def test_injected_bots_are_flagged_with_few_false_positives(spark, large_sample_dir):
    bot_sessions = {
        "crawler": range(0, DAY, 200),
        "script": [second % 50 for second in range(300)],
    }
    bot_events = [
        event("e", at=second, session_id=session_id)
        for session_id, seconds in bot_sessions.items()
        for second in seconds
    ]
    event_types = [
        "page_view",
        "page_view",
        "add_to_cart",
        "checkout_started",
        "order_created",
        "order_paid",
    ]
    shopper_events = [
        event("e", event_type, at=45 * step, session_id="shopper")
        for step, event_type in enumerate(event_types)
    ]
    many_order_lines = shopper_events[-3:] * 40
    silver_df = derive_silver(spark, large_sample_dir)
    injected_df = create_df(spark, bot_events + shopper_events + many_order_lines)
    bot_flags = collect_by_key(
        bots.score_sessions(silver_df.union(injected_df.select(*silver_df.columns))),
        "session_id",
        "is_bot",
    )
    assert (bot_flags["crawler"], bot_flags["script"], bot_flags["shopper"]) == (
        True,
        True,
        False,
    )
    assert sum(bot_flags.values()) < 0.02 * len(bot_flags)
