"""Tests comparing Markov chain reach probabilities with a direct linear system solution."""

from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from tallyhouse.operators.walks import reach_probability
from tallyhouse.plain_sql import plain_sql
from tallyhouse.plans.web.queries import page_order_probability
from tallyhouse.plans.web.scope import SITE
from tests.support import create_df, collect_rows, run_sql


def count_transitions(walks):
    counts = Counter(
        transition for walk in walks for transition in pairwise([*walk, None])
    )
    return [(state, next_state, count) for (state, next_state), count in counts.items()]


def sum_transitions(transitions):
    totals = Counter()
    for state, _, count in transitions:
        totals[state] += count
    return totals


def exact_probabilities(transitions, goal):
    totals = sum_transitions(transitions)
    can_reach_goal = {goal} & set(totals)
    while (
        frontier := {
            state
            for state, next_state, _ in transitions
            if next_state in can_reach_goal
        }
        - can_reach_goal
    ):
        can_reach_goal |= frontier

    index = {state: position for position, state in enumerate(can_reach_goal)}
    coefficients = np.eye(len(index))
    for state, next_state, count in transitions:
        if state != goal and next_state in index:
            coefficients[index[state], index[next_state]] -= count / totals[state]
    solution = np.linalg.solve(
        coefficients, np.array([state == goal for state in index], dtype=float)
    )
    return dict(zip(index, solution, strict=True))


def assert_solves(result_df, transitions, goal):
    expected = exact_probabilities(transitions, goal)
    actual = collect_rows(result_df)
    assert sorted((state, total) for state, total, _ in actual) == sorted(
        sum_transitions(transitions).items()
    )
    for state, _, probability in actual:
        assert probability == pytest.approx(
            expected.get(state, 0.0), rel=1e-4, abs=0
        ), state


def solve(spark, transitions, **options):
    transitions_df = create_df(
        spark, "state string, next_state string, moves bigint", transitions
    )
    return reach_probability(transitions_df, "goal", **options)


def test_random_walks_with_cycles_dead_ends_and_high_degree_states(spark):
    rng = Random(5)
    pages = ["a", "b", "c", "d", "goal"] * 40 + [f"rare{i}" for i in range(30)]
    walks = [rng.choices(pages, k=rng.randint(1, 8)) for _ in range(300)]
    transitions = count_transitions(
        [*walks, ["a", "trap1", "trap2", "trap3", "trap1", "trap1"], ["alone"]]
    )
    assert_solves(solve(spark, transitions, users_per_row=10), transitions, "goal")


def test_long_chain_preserves_small_probabilities(spark):
    chain = [f"page{i}" for i in range(200)]
    transitions = count_transitions([[*chain, "goal"], *([page] for page in chain)])
    assert_solves(solve(spark, transitions), transitions, "goal")


def test_bidirectional_chain_preserves_small_probabilities(spark):
    chain = [f"page{i}" for i in range(12)]
    transitions = count_transitions(
        [[*chain, "goal"], chain[::-1], *[[page] for page in chain] * 100]
    )
    assert_solves(solve(spark, transitions), transitions, "goal")


def test_cycle_with_low_exit_probability(spark):
    cycle = [("a", "b", 10**9), ("b", "a", 10**9)]
    transitions = [*cycle, ("a", None, 3), ("b", "goal", 1), ("goal", None, 1)]
    assert_solves(solve(spark, transitions), transitions, "goal")


def test_converting_and_non_converting_crawler_sessions(spark):
    rng = Random(2)
    converting_walk = rng.choices([f"page{i}" for i in range(3_000)], k=30_000)
    dead_end_walk = rng.choices([f"maze{i}" for i in range(40)], k=4_000)
    transitions = count_transitions(
        [
            [*converting_walk, "goal"],
            converting_walk[:1],
            [converting_walk[7], *dead_end_walk],
        ]
    )
    assert_solves(solve(spark, transitions), transitions, "goal")


def test_scales_to_twenty_thousand_pages(spark):
    # Expand each of 500 pages into 40 randomly linked replicas. Each replica has the same reach
    # probability as its original page.
    rng, replica_ids = Random(3), range(40)
    walks = [rng.choices(range(500), k=2_000) for _ in range(3)]
    transitions = count_transitions(
        [[*map(str, walk), *suffix] for walk, suffix in zip(walks, [["goal"], [], []])]
    )

    def get_replica_name(page, replica_id):
        return page if page in ("goal", None) else f"{page}/{replica_id}"

    replicated_transitions = [
        (get_replica_name(state, src_id), get_replica_name(next_state, dst_id), count)
        for state, next_state, count in transitions
        for src_id, dst_id in zip(
            replica_ids, rng.sample(replica_ids, len(replica_ids)), strict=True
        )
    ]
    expected = exact_probabilities(transitions, "goal")
    actual = collect_rows(solve(spark, replicated_transitions))
    assert len(actual) == 20_001
    for state, _, probability in actual:
        assert probability == pytest.approx(expected[state.split("/")[0]], rel=1e-4)


def test_unreachable_goal_has_zero_probability(spark):
    transitions = count_transitions([["a", "b", "c", "a"]])
    assert_solves(solve(spark, transitions), transitions, "goal")


def test_page_order_probability_on_sample_clickstream(spark, sample_dir):
    transitions = [
        row[:3]
        for row in collect_rows(run_sql(plain_sql("page_transitions"), sample_dir))
    ]
    assert_solves(
        page_order_probability(spark, sample_dir), transitions, SITE.thank_you
    )
