"""Test generic DataFrame operators against brute-force results on data with skewed keys."""

from collections import Counter
from decimal import Decimal
from itertools import pairwise
from random import Random

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.operators import cleaning, joins, ordered, profiling, rows
from tallyhouse.operators.quantiles import exact_quantiles
from tests.support import (
    assert_rows,
    assert_same_result,
    create_df,
    physical_plan,
    collect_rows,
)

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


@few_examples
@given(
    st.lists(st.sampled_from([None, None, None, "a", "b"]), max_size=40),
    st.integers(1, 50),
)
@example([None, "a", None, None, "b"], 5)
@example(["a"] + [None] * 30, 8)
def test_forward_fill_propagates_values_across_ranges(spark, values, num_ranges):
    positions = [index**3 - 100 for index in range(len(values))]
    expected, last_non_null = [], None
    for position, value in zip(positions, values, strict=True):
        last_non_null = value or last_non_null
        expected.append((position, last_non_null))

    df = create_df(
        spark, "n bigint, v string", zip(positions, values, strict=True)
    ).repartition(3)
    assert_rows(ordered.forward_fill(df, ["v"], "n", num_ranges), expected)


@pytest.mark.parametrize("ranges", [1, 4, 64])
def test_with_lead_handles_hot_keys_across_ranges(spark, ranges):
    rng = Random(ranges)
    events = [
        (
            rng.choice([0, 0, 1, rng.randrange(100)]),
            position * 7,
            rng.choice(["a", "b", None]),
        )
        for position in range(5 * ordered.MIN_HOT_ROWS)
    ]
    expected = []
    for key in {event[0] for event in events}:
        group = [event for event in events if event[0] == key]
        expected += [
            (*event, lead[2]) for event, lead in pairwise([*group, (None, None, None)])
        ]

    df = create_df(spark, "k bigint, n bigint, v string", events).repartition(3)
    assert_rows(ordered.with_lead(df, "k", "n", "v", "next", ranges), expected)


def test_with_preceding_max_excludes_current_row(spark):
    values = [3, 9, None, 1, 2, 2, 11, 4]
    df = create_df(spark, "n int, v int", enumerate(values))
    result_df = ordered.with_preceding_max(
        df, "n", "v", "best", F.floor(F.col("n") / 3)
    )
    assert_rows(result_df.select("n", "best"), enumerate([None, 3, 9, 9, 9, 9, 9, 11]))


@pytest.mark.parametrize("max_candidates", [1_000_000, 4], ids=["one_scan", "narrowed"])
@pytest.mark.parametrize(
    "sketches_per_merge", [1_000, 2], ids=["one_tier", "two_tiers"]
)
def test_quantiles_are_exact(spark, monkeypatch, sketches_per_merge, max_candidates):
    monkeypatch.setattr(
        "tallyhouse.operators.quantiles.SKETCHES_PER_MERGE", sketches_per_merge
    )
    rng = Random(3)
    series = {
        "spread": [rng.lognormvariate(0, 5) for _ in range(30_001)],
        "mostly_one_value": [
            rng.choice([5.0, 5.0, rng.uniform(0, 9)]) for _ in range(20_000)
        ],
        "two_values": [0.0] * 5_000 + [1.0] * 5_000,
        "four": [1.0, 2.0, 3.0, 10.0],
        "single": [-2.5],
    }
    expected = []
    for name, values in series.items():
        sorted_values = [*sorted(values), 0.0]
        for quartile in (1, 2, 3):
            rank, remainder = divmod(quartile * (len(values) - 1), 4)
            offset = (sorted_values[rank + 1] - sorted_values[rank]) * remainder / 4
            expected.append(
                (name, quartile, sorted_values[rank], sorted_values[rank] + offset)
            )

    records = [(name, value) for name, values in series.items() for value in values]
    df = create_df(spark, "name string, value double", records).repartitionByRange(
        7, "value"
    )
    assert_rows(exact_quantiles(df, "name", 4, max_candidates), expected)


def test_quantiles_preserve_decimal_precision(spark):
    amounts = [
        Decimal("1234567890123456.00") + Decimal(cents) / 100 for cents in range(11)
    ]
    df = create_df(
        spark, "name int, value decimal(18,2)", [(1, amount) for amount in amounts]
    )
    quintiles_df = exact_quantiles(df, "name", 5).select("cut", "lower")
    assert_rows(
        quintiles_df, [(quintile, amounts[2 * quintile]) for quintile in (1, 2, 3, 4)]
    )


def test_quantiles_handle_many_groups(spark):
    df = spark.range(0, 300 * 4_001, 1, 3).selectExpr(
        "id % 300 AS name", "id DIV 300 AS value"
    )
    medians_df = exact_quantiles(df, "name", 2).select("name", "lower")
    assert_rows(medians_df, [(name, 2_000) for name in range(300)])


def test_sort_with_salt_distributes_duplicates_across_partitions(spark):
    skewed_df = spark.range(0, 9_000, 1, 12).selectExpr("if(id % 3 = 0, id, 4000) AS n")
    sorted_rows = collect_rows(
        rows.sort_with_salt(skewed_df, "n").select("n", F.spark_partition_id())
    )
    assert [(n,) for n, _ in sorted_rows] == sorted(collect_rows(skewed_df))
    assert (
        max(Counter(partition_id for _, partition_id in sorted_rows).values()) < 3_500
    )


def test_join_lookup_broadcasts_only_within_size_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    facts_df = create_df(
        session, "k string", [("hot",)] * 50 + [("twice",), ("unknown",), (None,)]
    )
    lookup_df = create_df(
        session, "k string, v int", [("hot", 1), ("twice", 2), ("twice", 3), (None, 4)]
    )
    expected = [("hot", 1)] * 50 + [
        ("twice", 2),
        ("twice", 3),
        ("unknown", None),
        (None, None),
    ]

    for threshold, is_broadcast in ((1_000, True), (10, False)):
        joined_df = joins.join_lookup(
            facts_df, lookup_df, "k", broadcast_bytes=threshold
        )
        assert_rows(joined_df, expected)
        assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_broadcast


def test_with_group_aggregates_adds_totals_and_preserves_rows(spark):
    records = [("hot", n) for n in range(3_000)] + [
        ("cold", 5),
        ("cold", 5),
        ("cold", None),
    ]
    totals = {"hot": sum(range(3_000)), "cold": 10}
    df = create_df(spark, "k string, n int", records)
    result_df = joins.with_group_aggregates(
        df, "k", {"total": F.sum("n")}, spread_by="n"
    )
    assert_rows(result_df, [(key, n, totals[key]) for key, n in records])


def test_filter_by_key_range_retains_all_join_candidates(spark):
    df = spark.range(10)
    keys_df = create_df(spark, "id bigint", [(3,), (6,)])
    assert_rows(joins.filter_by_key_range(df, keys_df, "id"), [(3,), (4,), (5,), (6,)])
    assert joins.filter_by_key_range(df, keys_df.limit(0), "id").isEmpty()


def test_merge_additive_sums_additive_columns_and_preserves_others(spark):
    schema = "k string, added bigint, kept int"
    target_df = create_df(
        spark, schema, [("a", 1, None), ("b", None, 5), (None, 1, 1), ("c", None, 0)]
    )
    updates = [("a", 2, 9), ("b", 3, 9), (None, 1, 9), ("c", None, 9), ("d", 4, 9)]
    updates_df = create_df(spark, schema, updates)
    assert_rows(
        rows.merge_additive(target_df, updates_df, ["k"], ["added"]),
        [("a", 3, None), ("b", 3, 5), (None, 2, 1), ("c", None, 0), ("d", 4, 9)],
    )


def test_latest_per_key_returns_latest_value_even_if_null(spark):
    df = create_df(
        spark, "k int, n int, v string", [(1, 1, "old"), (1, 2, None), (None, 3, "x")]
    )
    assert_rows(rows.latest_per_key(df, "k", "n", ["v"]), [(1, None)])


def test_sample_rows_is_uniform_and_deterministic_per_seed(spark):
    df = spark.range(10_000)
    sample = collect_rows(rows.sample_rows(df, "id", 1_000, seed=42))
    assert [position for position, _ in sample] == list(range(1, 1_001))
    assert len({row_id for _, row_id in sample}) == 1_000
    assert all(
        60 < count < 140
        for count in Counter(row_id // 1_000 for _, row_id in sample).values()
    )
    assert (
        collect_rows(rows.sample_rows(df.repartition(7), "id", 1_000, seed=42))
        == sample
    )
    assert collect_rows(rows.sample_rows(df, "id", 1_000, seed=43)) != sample
    assert rows.sample_rows(spark.range(3), "id", 5, seed=42).count() == 3


def test_cleaning_is_idempotent(spark):
    def clean(df):
        filled_df = cleaning.fill_from_column(
            cleaning.blanks_to_null(df), "last", "first"
        )
        return cleaning.standardize_values(filled_df, "gender", {"F": "Female"})

    schema = "first string, last string, gender string, years double"
    raw_df = create_df(
        spark, schema, [("F", "", "F", float("nan")), (" ", None, "f", 1.0)]
    )
    assert_rows(clean(raw_df), [("F", "F", "Female", None), (" ", " ", "f", 1.0)])
    assert_same_result(clean(clean(raw_df)), clean(raw_df))


def test_profiling_matches_manually_computed_statistics(spark):
    records = [
        (1, 7.0, None, "b"),
        (2, 7.0, None, "a"),
        (3, None, None, ""),
        (10, None, None, None),
    ]
    tables = {
        "t": create_df(
            spark, "n int, same double, void double, `odd. name` string", records
        )
    }

    stats_df = profiling.describe_numeric(tables).select(
        "column_name", "q1", "median", "q3"
    )
    assert_rows(
        stats_df,
        [("n", 1.75, 2.5, 4.75), ("same", 7.0, 7.0, 7.0), ("void", *[None] * 3)],
    )

    outliers_df = profiling.box_outliers(tables).select(
        "column_name", "upper_fence", "high_outliers"
    )
    assert_rows(outliers_df, [("n", 9.25, 1), ("same", 7.0, 0), ("void", None, 0)])

    histograms_df = profiling.numeric_histograms(tables, bins=3)
    bins_df = histograms_df.select("column_name", "bin_end", "frequency")
    assert_rows(
        bins_df, [("n", 4.0, 3), ("n", 7.0, 0), ("n", 10.0, 1), ("same", 7.0, 2)]
    )

    assert_rows(
        profiling.describe_categorical(tables), [("t", "odd. name", 2, 2, "a", 1)]
    )
