"""Test customer cleaning and segmentation using hand-computed cases and cross-query invariants."""

import random
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import joins
from tallyhouse.plans.customers import cleaning, queries, recommendations, rfm
from tallyhouse.sources.tables import read_table
from tests.support import assert_rows, assert_same_result, create_df, create_source_df

METRICS_DDL = (
    "customer_id bigint, recency_days int, frequency bigint, monetary decimal(18,2)"
)
PURCHASES_DDL = "customer_id bigint, product_id bigint"


def test_unparseable_birth_date_row_is_kept_without_imputation(spark):
    records = [
        {"row_no": 1, "dob": "1987-12-20", "gender": "U", "deceased_indicator": "Y"},
        {"row_no": 2, "gender": "U"},
        {"row_no": 5, "dob": "unknown", "gender": "F"},
        {"row_no": 9},
    ]
    raw_df = create_source_df(spark, "customer_demographics", records)
    cleaned_df = cleaning.clean_demographics(
        raw_df, as_of=date(2012, 12, 20), genders={"U": "Unknown"}
    )
    assert_rows(
        cleaned_df.select("row_no", "gender", "age_class"),
        [(2, "Unknown", 20), (5, "F", None), (9, None, None)],
    )


def test_recency_is_relative_to_latest_purchase_or_given_date(spark):
    ddl = "customer_id int, transaction_date date, list_price int, standard_cost int"
    purchases = [
        (1, date(2017, 1, 1), 5, 9),
        (1, date(2017, 1, 9), 8, 1),
        (2, date(2017, 1, 4), 3, 1),
    ]
    transactions_df = create_df(spark, ddl, purchases)
    assert_rows(rfm.rfm_metrics(transactions_df), [(1, 0, 2, 3), (2, 5, 1, 2)])
    assert_rows(
        rfm.rfm_metrics(transactions_df, date(2017, 1, 5)),
        [(1, 4, 1, -4), (2, 1, 1, 2)],
    )


def test_ties_get_equal_scores_and_duplicate_quantile_boundaries_count_separately(
    spark,
):
    frequencies = [1, 1, 1, 1, 1, 9]
    metrics_df = create_df(
        spark, METRICS_DDL, [(n, n, frequencies[n], Decimal(-n)) for n in range(6)]
    )
    assert_rows(
        rfm.rfm_scores(metrics_df).select("customer_id", "rfm_code", "tier"),
        [
            (0, "515", "Platinum"),
            (1, "514", "Gold"),
            (2, "413", "Gold"),
            (3, "312", "Silver"),
            (4, "211", "Bronze"),
            (5, "151", "Silver"),
        ],
    )


def test_scores_do_not_depend_on_partitioning(spark, small_dir):
    raw_df = read_table(spark, small_dir, "customer_transactions")
    assert_same_result(
        rfm.score_customers(raw_df.repartition(7)), rfm.score_customers(raw_df)
    )


def test_segments_follow_custom_rules(spark):
    customers = [("Gold", 5, 1), ("Gold", 5, 5), ("Gold", 1, 5), ("Gold", 1, 1)]
    scores_df = create_df(spark, "tier string, r_score int, f_score int", customers)
    rules = [
        rfm.SegmentRule("Recent", r_score=5),
        rfm.SegmentRule("Frequent", f_score=5),
    ]
    assert_rows(
        rfm.rfm_segment_mix(scores_df, rules),
        [
            ("Gold", "Recent", 2, 50.0),
            ("Gold", "Frequent", 1, 25.0),
            ("Gold", None, 1, 25.0),
        ],
    )


def test_tier_percentages_sum_to_100(spark, small_dir):
    summary_df = queries.rfm_tier_summary(spark, small_dir)
    sums = summary_df.agg(F.sum("customer_percent"), F.sum("profit_percent")).first()
    assert tuple(sums) == pytest.approx((100, 100))


def test_rejection_counts_reconcile_with_transaction_counts(spark, awkward_dir):
    rejections_df = queries.transaction_rejections(spark, awkward_dir)
    counts = {row.outcome: row.row_count for row in rejections_df.collect()}
    assert counts["kept"] == queries.clean_transactions(spark, awkward_dir).count()
    assert (
        sum(counts.values())
        == read_table(spark, awkward_dir, "customer_transactions").count()
    )


@pytest.mark.parametrize("customers", [1_000, 4_000])
def test_scoring_task_size_stays_bounded_as_customer_count_grows(
    spark, monkeypatch, customers
):
    monkeypatch.setattr(recommendations, "SCORES_PER_TASK", 1_000, raising=False)
    # Each customer buys two products with consecutive IDs, modulo 10.
    purchases_df = spark.range(customers).selectExpr(
        "id AS customer_id", "explode(array(id % 10, (id + 1) % 10)) AS product_id"
    )
    offers_df = recommendations.recommend(purchases_df).withColumn(
        "task", F.spark_partition_id()
    )
    actual = offers_df.toArrow()
    expected = [
        (customer, rank, product, customers // 10)
        for customer in range(customers)
        for rank, product in enumerate(
            sorted([(customer - 1) % 10, (customer + 2) % 10]), 1
        )
    ]
    assert_rows(actual.drop_columns("task"), expected)
    customers_per_task = actual.group_by("task").aggregate(
        [("customer_id", "count_distinct")]
    )
    assert max(customers_per_task["customer_id_count_distinct"].to_pylist()) <= 150


def reference_offers(purchases: list[tuple], top_k: int) -> list[tuple]:
    """Compute the expected top-k offers for each customer.

    Purchases with a null customer ID are excluded from affinity counts, but receive
    offers as a single basket.
    """
    baskets = defaultdict(set)
    affinities = defaultdict(Counter)
    expected = []
    for customer, product in purchases:
        baskets[customer] |= {product} - {None}
    for customer, basket in baskets.items():
        for product in basket if customer is not None else ():
            affinities[product].update(basket)
    for customer, basket in baskets.items():
        scores = sum((affinities[product] for product in basket), Counter())
        ranked = sorted(
            scores.keys() - basket, key=lambda product: (-scores[product], product)
        )
        expected += [
            (customer, rank, p, scores[p]) for rank, p in enumerate(ranked[:top_k], 1)
        ]
    return expected


def generate_clustered_purchases(num_customers: int) -> list[tuple]:
    """Generate three purchases per customer.

    Two come from one of 40 six-product clusters, and the third from the full catalog.
    """
    rng = random.Random(num_customers)
    clusters = [range(start, start + 6) for start in range(0, 240, 6)]
    return [
        (customer, product)
        for customer in range(num_customers)
        for product in (*rng.sample(rng.choice(clusters), 2), rng.randrange(240))
    ]


def test_prunes_candidates_that_cannot_reach_top_k(spark):
    # One customer buys every product, so every product pair has a nonzero affinity.
    purchases = generate_clustered_purchases(3_000) + [
        (-1, product) for product in range(240)
    ]
    offers_df = recommendations.recommend(create_df(spark, PURCHASES_DDL, purchases))
    assert_rows(offers_df, reference_offers(purchases, 3))
    plan_node = offers_df._jdf.queryExecution().executedPlan().finalPhysicalPlan()
    while plan_node.nodeName() != "HashAggregate":
        plan_node = plan_node.child()
    assert 0 < plan_node.metrics().apply("numOutputRows").value() < 3_000 * 240 / 10


@pytest.mark.parametrize(
    ("offers", "limit"), [(0, 2**20), (1, 2**20), (3, 0), (300, 2**20)]
)
def test_offers_match_reference_with_ties_nulls_and_duplicates(
    spark, monkeypatch, offers, limit
):
    monkeypatch.setattr(recommendations, "CLOSEST_PER_OFFER", 2, raising=False)
    join_lookup = partial(joins.join_lookup, broadcast_bytes=limit)
    monkeypatch.setattr(recommendations, "join_lookup", join_lookup)
    edge_case_rows = [
        (None, 0),
        (None, 1),
        (None, 999),
        (None, None),
        (0, None),
        (-1, None),
        (-2, 998),
    ]
    purchases = generate_clustered_purchases(500) * 2 + edge_case_rows
    offers_df = recommendations.recommend(
        create_df(spark, PURCHASES_DDL, purchases), offers
    )
    assert_rows(offers_df, reference_offers(purchases, offers))


def test_product_outside_nearest_neighbours_can_rank_first(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "CLOSEST_PER_OFFER", 1, raising=False)
    # Product 3 ranks second for both 1 and 2, but its total score ties with
    # their nearest neighbours, 4 and 5.
    baskets = [(1, 2)] + [(1, 4), (2, 5)] * 4 + [(1, 3), (2, 3)] * 2
    purchases = [
        (customer, product) for customer, ids in enumerate(baskets) for product in ids
    ]
    offers_df = recommendations.recommend(create_df(spark, PURCHASES_DDL, purchases), 1)
    assert_rows(offers_df.filter("customer_id = 0"), [(0, 1, 3, 4)])
