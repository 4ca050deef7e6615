"""Run the ML models on a dataset. Predictive models train on data before a cutoff and hold out the rest."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.time import at
from eventlake.ml import bots, forecast, outcomes, segments
from eventlake.plans.layers import derive_silver
from eventlake.runtime import scratch_folder

# Default train/test cutoff.
TRAIN_BEFORE = datetime(2025, 3, 7)


def _new_model_path(spark: SparkSession) -> str:
    return (scratch_folder(spark, "models") / "model").path


def session_conversion_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Train and save a model that predicts whether a session leads to a payment, and score every session."""
    silver = derive_silver(spark, data_dir)
    return outcomes.SESSION_CONVERSION.train_and_score(
        silver, train_before, _new_model_path(spark)
    )


def order_cancellation_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Train and save an order cancellation model, and score every order."""
    silver = derive_silver(spark, data_dir)
    return outcomes.ORDER_CANCELLATION.train_and_score(
        silver, train_before, _new_model_path(spark)
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments."""
    return segments.segment_users(derive_silver(spark, data_dir))


def hourly_revenue_forecast(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Return a three-day hourly revenue forecast alongside actual revenue."""
    return forecast.forecast_revenue(derive_silver(spark, data_dir), train_before)


def bot_session_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every session for bot-like behaviour."""
    return bots.score_sessions(derive_silver(spark, data_dir))
