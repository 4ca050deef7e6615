"""Tests that compare approximate aggregates, sampling and attribution with exact results."""

import math
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from eventlake.analytics import queries
from eventlake.plain_sql import expand_references
from tests.comparison import to_multiset, run_sql
from tests.rows import collect_by_key


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_results(data_dir: str, sql: str, key_columns: int = 1) -> dict:
    return {
        row[:key_columns]: row[key_columns:]
        for row in run_sql(data_dir, expand_references(sql))
    }


def assert_close_counts(estimated: dict, exact: dict) -> None:
    """Assert that each group's first count matches exactly and its remaining estimates are within tolerance."""
    assert estimated.keys() == exact.keys()
    for group, (count, *estimates) in estimated.items():
        assert count == exact[group][0]
        assert estimates == pytest.approx(exact[group][1:], rel=0.03, abs=1)


def test_active_users_and_sessions_are_within_three_percent(spark, data_dir):
    exact = query_exact_results(
        data_dir,
        """SELECT date_trunc('hour', event_time), count(*), count(DISTINCT user_id), count(DISTINCT session_id)
           FROM {{silver_events}} GROUP BY ALL""",
    )
    assert_close_counts(
        {
            row[:1]: row[1:]
            for row in queries.approx_active_users(spark, data_dir).collect()
        },
        exact,
    )


def test_weekly_reach_counts_returning_users_once(spark, data_dir):
    exact = query_exact_results(
        data_dir,
        """WITH events AS (SELECT event_time::DATE AS day, source, user_id FROM {{silver_events}})
           SELECT own.day, own.source, count(*) FILTER (seen.day = own.day),
                  count(DISTINCT user_id) FILTER (seen.day = own.day), count(DISTINCT user_id)
           FROM (SELECT DISTINCT day, source FROM events) AS own
           JOIN events AS seen ON seen.source IS NOT DISTINCT FROM own.source AND own.day - seen.day BETWEEN 0 AND 6
           GROUP BY ALL""",
        key_columns=2,
    )
    assert_close_counts(
        {
            row[:2]: row[2:]
            for row in queries.approx_rolling_reach(spark, data_dir).collect()
        },
        exact,
    )


def test_amount_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = query_exact_results(
        data_dir,
        """SELECT event_time::DATE, payment_method, list_sort(list(amount))
           FROM {{priced_events}} WHERE event_type = 'order_paid' GROUP BY ALL""",
        key_columns=2,
    )
    estimated = {
        row[:2]: row[2:]
        for row in queries.approx_amount_quantiles(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for group, (count, *quantiles) in estimated.items():
        (amounts,) = exact[group]
        assert count == len(amounts)
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(1, math.floor((probability - 0.005) * count))
            max_rank = math.ceil((probability + 0.005) * count)
            assert amount in amounts[min_rank - 1 : max_rank]


def test_heavy_keys_include_frequent_values_and_exclude_rare_values(spark, data_dir):
    ((total,),) = run_sql(data_dir, "SELECT count(*) FROM raw_events")
    exact = query_exact_results(
        data_dir,
        """SELECT name, value, count(*)
           FROM (UNPIVOT {{bronze_events}} ON event_id, user_id, session_id, product_id) GROUP BY ALL""",
        key_columns=2,
    )
    estimated = {
        row[:2]: row.approx_rows
        for row in queries.approx_heavy_keys(spark, data_dir).collect()
    }
    assert {
        key for key, (row_count,) in exact.items() if row_count >= total * 0.002
    } <= estimated.keys()
    for key, estimate in estimated.items():
        (row_count,) = exact[key]
        assert row_count >= total * 0.001 >= abs(estimate - row_count)


def test_sample_deterministically_selects_ten_percent_of_sessions_with_all_events(
    spark, data_dir
):
    sample_df = queries.session_sample(spark, data_dir)
    events = run_sql(
        data_dir,
        expand_references(
            f"SELECT {', '.join(sample_df.columns)} FROM " + "{{silver_events}}"
        ),
    )
    sampled_rows = to_multiset(sample_df)
    sampled_sessions = {row[1] for row in sampled_rows}
    all_sessions = {row[1] for row in events}
    assert (
        sampled_rows
        == Counter(row for row in events if row[1] in sampled_sessions)
        == to_multiset(queries.session_sample(spark, data_dir))
    )
    assert abs(len(sampled_sessions) - len(all_sessions) / 10) <= 1 + 1.2 * math.sqrt(
        len(all_sessions)
    )


def test_removal_effects_match_reference_markov_chain(spark, data_dir):
    visits = run_sql(
        data_dir,
        expand_references(
            """SELECT user_id, first(coalesce(source, 'unknown') ORDER BY event_time, event_id),
                      bool_or(event_type = 'order_paid')
               FROM {{silver_events}} GROUP BY user_id, session_id ORDER BY user_id, min(event_time), session_id"""
        ),
    )
    start, converted, abandoned = range(3)
    transitions = defaultdict(Counter)
    for _, user_visits in groupby(visits, key=lambda visit: visit[0]):
        state = start
        for _, source, has_conversion in user_visits:
            transitions[state][source] += 1
            transitions[source][converted] += has_conversion
            state = start if has_conversion else source
        transitions[state][abandoned] += state != start

    def conversion_probability(removed_source: str | None) -> float:
        probabilities = defaultdict(float, {converted: 1.0})
        for _ in range(2000):
            for state in transitions.keys() - {removed_source}:
                probabilities[state] = (
                    sum(
                        n * probabilities[target]
                        for target, n in transitions[state].items()
                    )
                    / transitions[state].total()
                )
        return probabilities[start]

    effects_df = queries.source_removal_effect(spark, data_dir)
    baseline = conversion_probability(None)
    assert collect_by_key(effects_df, *effects_df.columns) == {
        source: pytest.approx(
            (count, baseline, conversion_probability(source)), abs=1e-10
        )
        for source, count in Counter(visit[1] for visit in visits).items()
    }
