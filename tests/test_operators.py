"""Test the generic operators against brute-force Python reference implementations."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from math import ceil

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlake.operators import prefilter, skew
from eventlake.operators.asof import asof_join
from eventlake.operators.components import connected_components
from eventlake.operators.cooccurrence import find_frequent_pairs
from eventlake.operators.intervals import merge_spans, aggregate_to_spans
from eventlake.operators.markov import compute_removal_effects
from eventlake.operators.multiset import compare, same_checksum
from eventlake.operators.quantiles import quantile, with_cumulative_counts
from eventlake.operators.running import with_running_aggregate
from eventlake.runtime import materialise, create_small_df
from eventlake.sources.warehouse import LANDING
from tests.comparison import to_multiset
from tests.rows import collect_by_key, timestamp_at


def bounded_tuple_lists(*bounds: int, unique: bool = False):
    """Return a strategy for lists of integer tuples, bounded so that duplicate values are common."""
    row_strategy = st.tuples(*[st.integers(0, bound - 1) for bound in bounds])
    return st.lists(row_strategy, min_size=20, max_size=60, unique=unique)


@pytest.mark.parametrize("include_own_row", [True, False])
@given(rows=bounded_tuple_lists(3, 40, unique=True))
def test_running_sum_accumulates_across_blocks(spark, include_own_row, rows):
    result_df = with_running_aggregate(
        create_small_df(spark, rows, "key int, place int"),
        F.sum,
        {"total": F.col("place")},
        keys=["key"],
        block=F.floor(F.col("place") / 4),
        order=["place"],
        include_own_row=include_own_row,
    )

    def expected_total(key: int, position: int) -> int | None:
        window_values = [
            value
            for row_key, value in rows
            if row_key == key and value < position + include_own_row
        ]
        return sum(window_values) if window_values else None

    assert to_multiset(result_df) == Counter(
        (*row, expected_total(*row)) for row in rows
    )


@pytest.mark.parametrize("forward", [False, True])
@given(rows=bounded_tuple_lists(3, 30), candidates=bounded_tuple_lists(4, 30, 3))
def test_asof_join_matches_nearest_candidate_within_tolerance(
    spark, forward, rows, candidates
):
    step, max_steps = 1500, 3
    left_df = create_small_df(
        spark,
        [(key, timestamp_at(n * step), n) for key, n in rows],
        "key int, time timestamp_ntz, n int",
    )
    right_df = create_small_df(
        spark,
        [(key, timestamp_at(n * step), tag) for key, n, tag in candidates],
        "key int, time timestamp_ntz, tag int",
    )
    joined_df = asof_join(
        left_df,
        right_df,
        keys=["key"],
        time="time",
        tolerance_seconds=max_steps * step,
        forward=forward,
    )

    def expected_match(key: int, position: int) -> tuple | None:
        window = (
            range(position, position + max_steps + 1)
            if forward
            else range(position - max_steps, position + 1)
        )
        matches = [
            (timestamp_at(n * step), tag)
            for right_key, n, tag in candidates
            if right_key == key and n in window
        ]
        return (min if forward else max)(matches, default=None)

    assert to_multiset(joined_df.select("key", "n", "match")) == Counter(
        (*row, expected_match(*row)) for row in rows
    )


@given(edges=bounded_tuple_lists(50, 50))
@example(edges=[(n * 37 % 101, (n + 1) * 37 % 101) for n in range(100)])
@example(edges=[(40, n) for n in range(80)] + [(200, n) for n in range(79, 120)])
def test_connected_components_are_labelled_by_min_node(spark, large, edges):
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }
    assert (
        collect_by_key(
            connected_components(create_small_df(spark, edges, "a int, b int")),
            "node",
            "component",
        )
        == expected
    )


@given(lines=bounded_tuple_lists(10, 8, unique=True))
@example(
    lines=[(basket, item) for basket in range(3) for item in range(basket * 20, 300)]
)
def test_frequent_pair_counts_are_exact(spark, lines):
    baskets_by_item = defaultdict(set)
    for basket, item in lines:
        baskets_by_item[item].add(basket)
    expected = Counter(
        (a, b, pair_count, len(baskets_by_item[a]), len(baskets_by_item[b]))
        for a, b in combinations(sorted(baskets_by_item), 2)
        if (pair_count := len(baskets_by_item[a] & baskets_by_item[b])) > 1
    )
    assert (
        to_multiset(
            find_frequent_pairs(create_small_df(spark, lines, "basket int, item int"))
        )
        == expected
    )


def test_frequent_pairs_avoids_pair_explosion_on_large_basket(spark):
    """Enumerating all 20 billion pairs in this basket would not finish in a reasonable time."""
    items_df = spark.range(200_000).toDF("item")
    large_basket_df = items_df.withColumn("basket", F.lit(-1))
    small_baskets_df = items_df.withColumn("basket", F.floor(F.col("item") / 2))
    assert (
        find_frequent_pairs(large_basket_df.union(small_baskets_df)).count() == 100_000
    )


@given(rows=bounded_tuple_lists(3, 80))
def test_spans_split_when_inactivity_exceeds_gap(spark, rows):
    gap, expected = 5, []
    for key, second in sorted(rows):
        if (
            expected
            and expected[-1][0] == key
            and expected[-1][2] >= timestamp_at(second - gap)
        ):
            _, start, _, size = expected.pop()
            expected.append((key, start, timestamp_at(second), size + 1))
        else:
            expected.append((key, timestamp_at(second), timestamp_at(second), 1))
    events_df = create_small_df(
        spark,
        [(key, timestamp_at(second)) for key, second in rows],
        "key int, time timestamp_ntz",
    )
    spans_df = merge_spans(
        aggregate_to_spans(events_df, "key", "time", gap, {"size": F.count("*")}),
        "key",
        gap,
    )
    assert to_multiset(spans_df) == Counter(expected)


@given(rows=bounded_tuple_lists(3, 25))
def test_quantiles_are_exact_including_null_keys(spark, rows):
    rows = [(key or None, value - 10) for key, value in rows]
    probabilities = [Fraction(1, 5), Fraction(1, 2), Fraction(99, 100)]
    histogram_df = create_small_df(
        spark,
        [(*row, n) for row, n in Counter(rows).items()],
        "key int, value int, frequency int",
    )
    cumulative_df = with_cumulative_counts(
        histogram_df, ["key"], block=F.floor(F.col("value") / 4)
    )
    values_by_key = {
        key: sorted(value for row_key, value in rows if row_key == key)
        for key, _ in rows
    }
    assert to_multiset(
        cumulative_df.groupBy("key").agg(*map(quantile, probabilities))
    ) == Counter(
        (key, *[values[ceil(p * len(values)) - 1] for p in probabilities])
        for key, values in values_by_key.items()
    )


def test_removal_effects_match_direct_solution_of_reduced_chains(spark):
    num_states, rng = 4, np.random.default_rng(5)
    start_probs = rng.dirichlet(np.ones(num_states))
    outgoing_probs = rng.dirichlet(np.ones(num_states + 2), num_states)
    transition_probs = outgoing_probs[:, :num_states]
    conversion_probs = outgoing_probs[:, num_states]

    def solve_conversion_prob(removed_state: int | None) -> float:
        active_mask = np.arange(num_states) != removed_state
        return (start_probs * active_mask) @ np.linalg.solve(
            np.eye(num_states) - transition_probs * active_mask, conversion_probs
        )

    states_df = create_small_df(
        spark,
        zip(map(str, range(num_states)), start_probs, conversion_probs),
        "state string, starts double, wins double",
    )
    transitions = [
        (str(origin), str(target), p)
        for (origin, target), p in np.ndenumerate(transition_probs)
    ]
    effects_df = compute_removal_effects(
        states_df,
        create_small_df(spark, transitions, "origin string, target string, p double"),
    )
    assert collect_by_key(
        effects_df, "state", "win_probability", "win_probability_without"
    ) == {
        str(state): pytest.approx(
            (solve_conversion_prob(None), solve_conversion_prob(state)), abs=1e-11
        )
        for state in range(num_states)
    }


@given(left=bounded_tuple_lists(4, 4), right=bounded_tuple_lists(4, 4))
@example(left=[(0, 1)], right=[(1, 0)])
@example(left=[(2, 2)], right=[(3, 1)])
@example(left=[(2, 2)] * 2, right=[(3, 3)] * 2)
def test_multiset_comparison_counts_duplicates_and_is_null_safe(spark, left, right):
    values = (None, "", "a", "aa")
    left_df, right_df = (
        create_small_df(
            spark, [(values[a], values[b]) for a, b in rows], "a string, b string"
        )
        for rows in (left, right)
    )
    left_only = (Counter(left) - Counter(right)).total()
    right_only = (Counter(right) - Counter(left)).total()
    assert compare(left_df, right_df).first() == (
        len(left),
        len(right),
        left_only,
        right_only,
    )
    assert same_checksum(left_df, right_df) == (left_only + right_only == 0)
    assert same_checksum(left_df, left_df.orderBy(F.desc("b")))


@pytest.mark.parametrize(
    "words, least_spared", [(prefilter.BITMAP_WORDS, 8990), (64, 5000), (1, 0)]
)
def test_bitmap_prefilter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, words, least_spared
):
    monkeypatch.setattr(prefilter, "BITMAP_WORDS", words)
    target_hashes_df = spark.range(1000).select(F.xxhash64("id").alias("digest"))
    flags = dict(
        prefilter.flag_candidates(
            spark.range(10_000), F.xxhash64("id"), target_hashes_df, "flag"
        ).collect()
    )
    assert len(flags) == 10_000 and all(flags[row_id] for row_id in range(1000))
    assert Counter(flags.values())[False] >= least_spared


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
@given(rows=bounded_tuple_lists(60, 3), partners=bounded_tuple_lists(20, 3))
def test_selective_join_matches_standard_join(spark, large, how, rows, partners):
    left_df = create_small_df(spark, [*rows, (None, 0)], "key int, own int")
    right_df = create_small_df(spark, [*partners, (None, 0)], "key int, other int")
    assert to_multiset(
        prefilter.selective_join(left_df, right_df, "key", how)
    ) == to_multiset(left_df.join(right_df, "key", how))


@pytest.mark.parametrize("how", ["inner", "left"])
@given(rows=bounded_tuple_lists(3, 2, 4))
def test_salted_join_matches_standard_join(spark, large, how, rows):
    left_df = create_small_df(
        spark, [*rows, *[(None, 0, 0)] * 9, (5, 5, 5)], "a int, b int, own int"
    )
    lookup_df = create_small_df(
        spark,
        [(0, 0, 1), (0, 1, 2), (1, 0, 3), (5, 5, 4), (None, 0, 5)],
        "a int, b int, other int",
    )
    assert to_multiset(
        skew.salted_join(left_df, lookup_df, ["a", "b"], how)
    ) == to_multiset(left_df.join(lookup_df, ["a", "b"], how))


def test_hot_key_salt_count_matches_target_partition_size(spark):
    keys_df = spark.range(30 * skew.ROWS_PER_PART).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key"
    )
    (num_salts,) = skew.estimate_hot_keys(keys_df).values()
    assert 9 <= num_salts <= 12


def test_landing_colocates_regular_ids_and_splits_hot_id(spark):
    session, total_rows = spark.newSession(), 300_000
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "3m")
    events_df = session.range(total_rows, numPartitions=32).selectExpr(
        "IF(id % 3 = 0, -1, id % 100000) AS event_id",
        "sha2(string(id), 256) AS raw_payload",
    )
    landed_df = materialise(LANDING.distribute(events_df))
    counts_by_id_and_file = (
        landed_df.groupBy("event_id", "_metadata.file_name").count().collect()
    )
    hot_counts_by_file = {
        file: count for event_id, file, count in counts_by_id_and_file if event_id == -1
    }
    ids_in_other_files = [
        event_id
        for event_id, file, _ in counts_by_id_and_file
        if file not in hot_counts_by_file
    ]
    assert (
        max(hot_counts_by_file.values()) < total_rows / 8
        and len(set(ids_in_other_files)) == len(ids_in_other_files) > 80_000
    )
