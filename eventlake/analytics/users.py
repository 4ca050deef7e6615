"""User retention, RFM scoring and identity resolution."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.measures import is_type, revenue
from eventlake.functions.time import date_of, exact_seconds
from eventlake.operators.components import connected_components
from eventlake.operators.quantiles import quantile, with_cumulative_counts
from eventlake.operators.skew import salted_join
from eventlake.runtime import collect_control_rows, materialise

GRADES = 5
_VALUES_PER_BLOCK = 1000


def retention(silver: DataFrame) -> DataFrame:
    """Count active and paying users per day for each daily cohort of new users."""
    active_days = silver.groupBy("user_id", date_of("event_time").alias("day")).agg(
        F.bool_or(is_type("order_paid")).alias("paid")
    )
    cohort_days = (
        active_days.withColumn(
            "cohort_date", F.min("day").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_date", F.datediff("day", "cohort_date").alias("day_number"))
        .agg(
            F.count("*").alias("active_users"), F.count_if("paid").alias("paying_users")
        )
    )
    # Every member is active on day 0, so the maximum active user count equals the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_date"))
    return cohort_days.select(
        "cohort_date",
        "day_number",
        cohort_size.alias("cohort_users"),
        "active_users",
        "paying_users",
    ).withColumn("retention", F.col("active_users") / F.col("cohort_users"))


def value_scores(silver: DataFrame) -> DataFrame:
    """Score each paying user from 1 to 5 on recency, frequency and revenue (RFM). Ties get the same score.

    A score is one plus the number of exact quintile boundaries the value exceeds. The twelve boundaries
    are computed from a histogram, avoiding the global sort that ranking users would require.
    """
    users = materialise(
        silver.filter(is_type("order_paid"))
        .groupBy("user_id")
        .agg(
            F.max("event_time").alias("last_paid_at"),
            F.count_distinct("order_id").alias("paid_orders"),
            revenue().alias("gross_revenue"),
        )
    )
    measures = {
        "recency_score": exact_seconds("last_paid_at"),
        "frequency_score": F.col("paid_orders"),
        "revenue_score": F.col("gross_revenue"),
    }
    measures = {name: value.cast("decimal(38,6)") for name, value in measures.items()}
    histogram = (
        users.withColumns(measures)
        .unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .agg(F.count("*").alias("frequency"))
    )
    quintiles = dict(
        collect_control_rows(
            with_cumulative_counts(
                histogram,
                ["measure"],
                block=F.floor(F.col("value") / _VALUES_PER_BLOCK),
            )
            .groupBy("measure")
            .agg(F.array(*[quantile(Fraction(i, GRADES)) for i in range(1, GRADES)]))
        )
    )

    def compute_score(name: str) -> Column:
        return sum(
            ((measures[name] > bound).cast("int") for bound in quintiles.get(name, ())),
            F.lit(1),
        )

    return users.withColumns({name: compute_score(name) for name in measures})


def identity_clusters(silver: DataFrame) -> DataFrame:
    """Cluster users transitively connected by shared sessions, using the lowest user id as the cluster id."""
    session_users = materialise(
        silver.groupBy("session_id", "user_id").agg(F.count("*").alias("events"))
    )
    # Linking each user to the session's lowest user id connects them all without generating every pair.
    sessions = session_users.groupBy("session_id").agg(
        F.min("user_id").alias("anchor"), F.count("*").alias("users")
    )
    edges = salted_join(
        session_users, sessions.filter("users > 1"), ["session_id"]
    ).select("user_id", "anchor")
    components = connected_components(edges).withColumnRenamed("node", "user_id")
    members = materialise(
        session_users.groupBy("user_id")
        .agg(F.sum("events").alias("events"))
        .join(components, "user_id", "left")
        .select(
            "user_id", F.coalesce("component", "user_id").alias("cluster_id"), "events"
        )
    )
    clusters = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_users"), F.sum("events").alias("cluster_events")
    )
    return salted_join(members, clusters, ["cluster_id"]).select(
        "user_id", *clusters.columns
    )
