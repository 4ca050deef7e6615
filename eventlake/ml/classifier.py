"""Binary logistic regression on a few low-cardinality features."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.runtime import materialise, create_small_df, union_all

_NUM_HASHED_FEATURES = 2**13
# L2 regularisation: shrinks each coefficient about as much as this many examples with an average label would.
_PRIOR_EXAMPLES = 20


def train(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a model to a boolean label. String features are hashed, so null and unseen values need no handling.

    Identical examples are first aggregated into one weighted row, so each optimiser iteration scans only
    the distinct feature combinations, regardless of the number of examples.
    """
    example_counts = examples.groupBy(
        *feature_cols, F.col(label_col).cast("double").alias("label")
    ).agg(F.count("*").cast("double").alias("weight"))
    # A pseudocount of 0.5 per class keeps the fit well defined when one or both classes are absent.
    prior = create_small_df(
        examples.sparkSession, [(0.0, 0.5), (1.0, 0.5)], "label double, weight double"
    )
    weighted_examples = materialise(union_all([example_counts, prior]))
    total_weight = weighted_examples.agg(F.sum("weight")).first()[0]
    stages = [
        FeatureHasher(
            inputCols=list(feature_cols),
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        ),
        LogisticRegression(
            weightCol="weight",
            regParam=_PRIOR_EXAMPLES / (4 * total_weight),
            standardization=False,
            maxIter=40,
            tol=1e-5,
        ),
    ]
    return Pipeline(stages=stages).fit(weighted_examples)


def with_score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a ``score`` column with the predicted probability of the positive class."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("score")
    )
