"""Commands that run reports and models on the persisted layers, to avoid recomputing silver."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from eventlake.analytics import (
    attribution,
    estimates,
    orders,
    products,
    redeliveries,
    revenue,
    sessions,
    users,
)
from eventlake.cli.context import Context, add_command, utc_time
from eventlake.ml import bots, forecast, outcomes, recommendations, segments
from eventlake.plans.layers import aggregate_minute_metrics
from eventlake.quality import data_tests, freshness, payloads, profile
from eventlake.sources.spec import TableSpec
from eventlake.sources.warehouse import BRONZE, LANDING, SILVER

# Report name -> (source table, report function).
REPORTS: dict[str, tuple[TableSpec, Callable[[DataFrame], DataFrame]]] = {
    "column-profile": (LANDING, profile.column_profile),
    "column-widths": (LANDING, profile.width_overflows),
    "outages": (LANDING, freshness.outages),
    "payload-mismatches": (LANDING, payloads.column_mismatches),
    "business-rules": (BRONZE, data_tests.business_rule_failures),
    "delays": (BRONZE, freshness.delay_profile),
    "duplicate-ids": (BRONZE, profile.repeated_ids),
    "duplicate-impact": (BRONZE, redeliveries.duplicate_impact),
    "heavy-keys": (BRONZE, estimates.heavy_keys),
    "restatement": (BRONZE, redeliveries.restatement),
    "dashboard": (
        SILVER,
        lambda silver_df: revenue.dashboard(aggregate_minute_metrics(silver_df)),
    ),
    "anomalies": (
        SILVER,
        lambda silver_df: revenue.anomaly_scores(aggregate_minute_metrics(silver_df)),
    ),
    "rollups": (SILVER, revenue.time_rollups),
    "revenue-by-segment": (SILVER, revenue.by_segment),
    "revenue-by-field": (SILVER, revenue.by_optional_field),
    "amount-quantiles": (SILVER, estimates.amount_quantiles),
    "active-users": (SILVER, estimates.active_users),
    "best-sellers": (SILVER, products.best_sellers),
    "bought-together": (SILVER, products.bought_together),
    "recommendations": (SILVER, recommendations.recommend),
    "orders": (SILVER, orders.lifecycle),
    "order-cohorts": (SILVER, orders.cohort_cancellation),
    "abandoned-carts": (SILVER, orders.abandoned_carts),
    "sessions": (SILVER, sessions.summary),
    "session-funnel": (SILVER, sessions.ordered_funnel),
    "session-sample": (SILVER, sessions.sample),
    "bots": (SILVER, bots.score_sessions),
    "retention": (SILVER, users.retention),
    "user-scores": (SILVER, users.value_scores),
    "user-segments": (SILVER, segments.segment_users),
    "identities": (SILVER, users.identity_clusters),
    "last-touch": (SILVER, attribution.last_touch),
    "removal-effect": (SILVER, attribution.removal_effect),
}
_PREDICTIONS = {
    "session-conversion": outcomes.SESSION_CONVERSION,
    "order-cancellation": outcomes.ORDER_CANCELLATION,
}


def run_report(context: Context) -> None:
    """Run a report on the stored tables."""
    spec, report_fn = REPORTS[context.settings.name]
    context.present(report_fn(context.warehouse.read(spec)))


def run_reach(context: Context) -> None:
    """Estimate daily and weekly distinct users per source from stored sketches."""
    if context.settings.update:
        sketches_df = estimates.daily_reach_sketches(context.warehouse.read(SILVER))
        context.warehouse.table(estimates.DAILY_REACH).replace(sketches_df)
    context.present(
        estimates.rolling_reach(context.warehouse.read(estimates.DAILY_REACH))
    )


def run_forecast(context: Context) -> None:
    """Forecast hourly revenue starting at the given hour."""
    settings = context.settings
    forecast_df = forecast.forecast_revenue(
        context.warehouse.read(SILVER), settings.start, settings.hours
    )
    context.present(forecast_df.orderBy("metric_hour"))


def run_predict(context: Context) -> None:
    """Score sessions or orders with a saved model. With --train-before, train and save the model first."""
    settings = context.settings
    silver_df = context.warehouse.read(SILVER)
    predictor = _PREDICTIONS[settings.outcome]
    if settings.train_before:
        context.present(
            predictor.train_and_score(silver_df, settings.train_before, settings.model)
        )
    else:
        context.present(predictor.score(silver_df, settings.model))


def add_commands(subparsers) -> None:
    add_command(subparsers, "report", run_report, output=True).add_argument(
        "name", choices=REPORTS
    )
    reach_parser = add_command(subparsers, "reach", run_reach, output=True)
    reach_parser.add_argument(
        "--update", action="store_true", help="build the sketches from silver first"
    )
    forecast_parser = add_command(subparsers, "forecast", run_forecast, output=True)
    forecast_parser.add_argument(
        "--start", type=utc_time, required=True, help="first hour, in UTC"
    )
    forecast_parser.add_argument("--hours", type=int, default=72)
    predict_parser = add_command(subparsers, "predict", run_predict, output=True)
    predict_parser.add_argument("outcome", choices=_PREDICTIONS)
    predict_parser.add_argument("--model", required=True, help="folder of the model")
    predict_parser.add_argument(
        "--train-before", type=utc_time, help="end of the training data, in UTC"
    )
