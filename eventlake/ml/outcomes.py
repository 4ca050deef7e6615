"""Predict session conversion and order cancellation.

Features are point-in-time correct: they use only data available at ``known_at``, the session start or
order creation time.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.measures import amount, first_event, is_type, or_zero
from eventlake.functions.time import MINUTE, at, period_number
from eventlake.ml import classifier
from eventlake.operators.running import with_running_aggregate
from eventlake.runtime import materialise, union_all

_CONTEXT_FEATURES = ("source", "device", "payment_method")


def _log_bucket(value: Column) -> Column:
    """Bucket a count or amount on a log scale to limit the number of feature combinations."""
    return F.round(F.log2(F.greatest(or_zero(value), F.lit(0)) + 1) * 2) / 2


def session_examples(silver: DataFrame) -> DataFrame:
    """Build one example per session with first-event and user-history features and a ``converted`` label."""
    visits = materialise(
        silver.groupBy("session_id", "user_id").agg(
            first_event("event_type", *_CONTEXT_FEATURES).alias("first"),
            F.min(F.when(is_type("order_paid"), F.col("event_time"))).alias("paid_at"),
        )
    )
    timeline = union_all(
        [
            visits.withColumns(
                {"time": F.col("first.event_time"), "is_purchase": F.lit(0)}
            ),
            visits.dropna(subset="paid_at").selectExpr(
                "user_id", "paid_at AS time", "1 AS is_purchase"
            ),
        ]
    )
    history = with_running_aggregate(
        timeline,
        F.sum,
        {"visits": 1 - F.col("is_purchase"), "purchases": F.col("is_purchase")},
        keys=["user_id"],
        block=period_number("time", MINUTE),
        order=["time", "is_purchase", "first.event_id"],
        include_own_row=False,
    )
    # Bucket the user's historical conversion rate, smoothed with a prior of 1/4 to handle new users.
    conversion_rate_bucket = (
        F.round((or_zero("purchases") + 1) / (or_zero("visits") + 4) * 20) / 4
    )
    session_features = F.struct("first.*", conversion_rate_bucket.alias("buying_habit"))
    return (
        history.filter(F.col("is_purchase") == 0)
        .groupBy("session_id")
        .agg(
            F.min(session_features).alias("opening"),
            (F.count("paid_at") > 0).alias("converted"),
        )
        .select("session_id", "opening.*", "converted")
        .withColumnRenamed("event_time", "known_at")
    )


def order_examples(silver: DataFrame) -> DataFrame:
    """Build one example per created order with first-line features, initial amount and a ``cancelled`` label."""
    is_created = is_type("order_created")
    orders_by_timestamp = (
        silver.filter(
            is_type("order_created", "order_cancelled") & F.isnotnull("order_id")
        )
        .groupBy("order_id", "event_time")
        .agg(
            first_event(*_CONTEXT_FEATURES, where=is_created).alias("line"),
            _log_bucket(F.sum(F.when(is_created, amount()))).alias("order_size"),
            F.bool_or(~is_created).alias("cancelled"),
        )
    )
    creation_features = F.min(
        F.when(F.isnotnull("line"), F.struct("line.*", "order_size"))
    )
    return (
        orders_by_timestamp.groupBy("order_id")
        .agg(
            creation_features.alias("creation"),
            F.bool_or("cancelled").alias("cancelled"),
        )
        .dropna(subset="creation")
        .select("order_id", "creation.*", "cancelled")
        .withColumnRenamed("event_time", "known_at")
    )


@dataclass(frozen=True)
class PredictionTask:
    """A classification task, defined by its example builder, entity key, features and label."""

    examples: Callable[[DataFrame], DataFrame]
    key: str
    features: tuple[str, ...]
    outcome: str

    def train_and_score(
        self, silver: DataFrame, train_before: datetime, model_path: str
    ) -> DataFrame:
        """Train on examples before the cutoff, save the model to a new path, and score all examples."""
        split = (
            F.when(F.col("known_at") < at(train_before), "train")
            .otherwise("test")
            .alias("data_split")
        )
        examples = materialise(
            self.examples(silver).select(self.key, split, *self.features, self.outcome)
        )
        model = classifier.train(
            examples.filter("data_split = 'train'"), self.features, self.outcome
        )
        model.write().session(silver.sparkSession).save(model_path)
        return classifier.with_score(examples, model).select(
            self.key, "data_split", self.outcome, "score"
        )

    def score(self, silver: DataFrame, model_path: str) -> DataFrame:
        """Score examples with a saved model."""
        model = PipelineModel.read().session(silver.sparkSession).load(model_path)
        return classifier.with_score(self.examples(silver), model).select(
            self.key, "score"
        )


SESSION_CONVERSION = PredictionTask(
    session_examples,
    "session_id",
    (*_CONTEXT_FEATURES, "event_type", "buying_habit"),
    "converted",
)
ORDER_CANCELLATION = PredictionTask(
    order_examples, "order_id", (*_CONTEXT_FEATURES, "order_size"), "cancelled"
)
