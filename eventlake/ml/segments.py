"""Cluster users by their page view, add-to-cart, payment and cancellation counts."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.measures import is_type
from eventlake.runtime import run_concurrently, materialise

ACTIVITY_FEATURES = {
    "page_views": "page_view",
    "cart_adds": "add_to_cart",
    "payments": "order_paid",
    "cancellations": "order_cancelled",
}
_SEEDS = (1, 2, 3, 4)


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, ACTIVITY_FEATURES)))
    )


def segment_users(silver: DataFrame, segments: int = 5) -> DataFrame:
    """Return each user's activity counts and ``segment``, assigned by k-means on the log-transformed counts.

    Users with identical counts are fitted as one weighted point. The lowest-cost model across seeds is used.
    """
    user_activity = materialise(
        silver.groupBy("user_id").agg(
            *[
                F.count_if(is_type(event_type)).alias(name)
                for name, event_type in ACTIVITY_FEATURES.items()
            ]
        )
    )
    weighted_points = _with_feature_vector(
        materialise(user_activity.groupBy(*ACTIVITY_FEATURES).count())
    )
    num_points = weighted_points.count()
    if min(num_points, segments) < 2:
        return user_activity.withColumn("segment", F.lit(0))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=min(num_points, segments),
            initMode="random",
            seed=seed,
            weightCol="count",
            predictionCol="segment",
            maxIter=40,
            tol=0.005,
        ).fit(weighted_points)

    best_model = min(
        run_concurrently(silver.sparkSession, fit_kmeans, _SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(_with_feature_vector(user_activity)).drop("features")
