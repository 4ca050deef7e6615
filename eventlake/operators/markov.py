"""Removal effects in an absorbing Markov chain built from transition counts.

Let N be the fundamental matrix, where N(s, t) is the expected number of visits to t starting from s. The
probability that a path visits s and converts is (expected visits to s from the start) / N(s, s) *
(conversion probability from s). Redirecting all transitions into s to the non-converting state removes
exactly these paths, so a single matrix N gives the removal effect of every state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.runtime import materialise, union_all

# Probabilities this small are lost to double precision when added to a sum near one.
_PRUNE_THRESHOLD = 1e-16
# Floating-point error allowed in the difference between two equal probabilities.
_CONVERGENCE_TOLERANCE = 1e-13


def compute_removal_effects(states: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return the overall conversion probability with and without each state.

    ``states`` gives each ``state`` its initial probability (``starts``) and its probability of converting in
    the next step (``wins``). ``transitions`` gives the probability ``p`` of moving from ``origin`` to
    ``target``. Any remaining probability goes to the non-converting state. Every state must be able to reach
    an absorbing state.

    N is the sum of the powers of the sparse transition matrix. Each iteration doubles the path length covered.
    """
    expected_visits = states.select(
        F.col("state").alias("origin"),
        F.col("state").alias("target"),
        F.lit(1.0).alias("p"),
    )
    matrix_power = materialise(transitions)
    while (
        not matrix_power.groupBy("origin")
        .agg(F.sum("p").alias("p"))
        .filter(F.col("p") > _PRUNE_THRESHOLD)
        .isEmpty()
    ):
        expected_visits = materialise(
            _sum_probabilities(
                union_all(
                    [
                        expected_visits,
                        _multiply_transitions(expected_visits, matrix_power),
                    ]
                )
            )
        )
        matrix_power = materialise(
            _sum_probabilities(_multiply_transitions(matrix_power, matrix_power))
        )
    weighted = expected_visits.join(
        states.select(F.col("state").alias("origin"), "starts"), "origin"
    ).join(states.select(F.col("state").alias("target"), "wins"), "target")
    baseline_probability = (
        weighted.agg(F.sum(F.col("starts") * F.col("p") * F.col("wins"))).first()[0]
        or 0.0
    )
    terms = union_all(
        [
            weighted.selectExpr(
                "target AS state",
                "starts * p AS from_start",
                "IF(origin = target, p, 0) AS own",
            ),
            weighted.selectExpr("origin AS state", "p * wins AS winning"),
        ]
    )
    probability_without_state = baseline_probability - F.sum("from_start") / F.sum(
        "own"
    ) * F.sum("winning")
    return terms.groupBy("state").agg(
        F.lit(baseline_probability).alias("win_probability"),
        F.when(
            probability_without_state > _CONVERGENCE_TOLERANCE,
            probability_without_state,
        )
        .otherwise(0.0)
        .alias("win_probability_without"),
    )


def _multiply_transitions(left: DataFrame, right: DataFrame) -> DataFrame:
    left_entries = left.selectExpr("origin", "target AS via", "p AS first")
    right_entries = right.selectExpr("origin AS via", "target", "p AS second")
    return left_entries.join(right_entries, "via").selectExpr(
        "origin", "target", "first * second AS p"
    )


def _sum_probabilities(terms: DataFrame) -> DataFrame:
    return terms.groupBy("origin", "target").agg(F.sum("p").alias("p"))
