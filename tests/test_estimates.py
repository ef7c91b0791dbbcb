"""Validate approximate aggregates against exact results and models against holdout data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallyhouse.operators.propensity import (
    ScoringResult,
    fit_propensity,
    evaluate_holdout,
)
from tallyhouse.plain_sql import plain_sql
from tallyhouse.plans.customers import clusters, prospects
from tallyhouse.plans.customers import queries as customer_queries
from tallyhouse.plans.customers.rfm import SCORES
from tallyhouse.plans.web import conversion_model, forecast
from tallyhouse.plans.web import queries as web_queries
from tallyhouse.plans.web.reach import PageReach
from tallyhouse.plans.web.shop import Shop
from tallyhouse.sources.workspace import materialize
from tests.support import (
    assert_rows,
    assert_same_result,
    utc_timestamp,
    create_df,
    collect_rows,
    run_sql,
)


def expected_result(name, data_dir):
    return run_sql(plain_sql(name), data_dir).to_pandas()


def area_under_roc(labels, scores):
    labels = np.asarray(labels, dtype=bool)
    ranks = pd.Series(np.asarray(scores, dtype=float)).rank()
    positives = labels.sum()
    return (
        (ranks[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def is_close_count(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


@pytest.mark.parametrize("data", ["large_dir", "awkward_dir"])
def test_approx_column_profile_is_within_error_bounds(request, spark, data):
    data_dir = request.getfixturevalue(data)
    all_cells = expected_result("spreadsheet_values", data_dir)
    cells_by_column = dict(list(all_cells.groupby(["table_name", "column_name"])))
    profile = collect_rows(customer_queries.approx_column_profile(spark, data_dir))
    assert len(profile) == len(expected_result("spreadsheet_columns", data_dir))

    for table, column, count, distinct_count, *quartiles in profile:
        cells = cells_by_column.get(
            (table, column), pd.DataFrame({"value": [], "kind": []})
        )
        is_numeric = (cells.kind == "numeric").any()
        values = (
            cells.value[np.isfinite(cells.value.astype(float))]
            if is_numeric
            else cells.value
        )
        assert count == len(values)
        assert is_close_count(distinct_count, values.nunique())
        if not is_numeric:
            assert quartiles == [None] * 3
            continue
        sorted_values = np.sort(values.astype(float))
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            ranks = [
                np.floor((quantile - 0.01) * count),
                np.ceil((quantile + 0.01) * count) + 1,
            ]
            lower_bound, upper_bound = sorted_values[
                np.clip(ranks, 1, count).astype(int) - 1
            ]
            assert lower_bound <= estimate <= upper_bound


def test_approx_page_reach_is_within_error_bounds(spark, large_dir):
    exact = run_sql(
        f"""SELECT split_part(url, '?', 1), period, count(*), count(DISTINCT website_session_id)
            FROM ({plain_sql("dated_views")}), unnest([strftime(viewed, '%Y-%m'), 'all']) t (period)
            WHERE url IS NOT NULL GROUP BY ALL""",
        large_dir,
    )
    approx_df = web_queries.approx_page_reach(spark, large_dir)
    for actual, expected in zip(
        sorted(collect_rows(approx_df)), sorted(collect_rows(exact)), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert is_close_count(actual[3], expected[3])


def test_page_reach_incremental_load_with_replay_matches_full_load(
    spark, small_dir, tmp_path
):
    views_df = Shop(spark, small_dir).pageviews
    date_range = (date(2013, 2, 10), date(2013, 5, 3))
    full, incremental = (
        PageReach(spark, str(tmp_path / name)) for name in ("whole", "pieces")
    )
    full.add(views_df)
    for load_id in (0, 1, 1):
        incremental.add(
            views_df.where(F.col("website_pageview_id") % 2 == load_id), load_id
        )
    assert not full.between(*date_range).isEmpty()
    assert_same_result(incremental.between(*date_range), full.between(*date_range))


def test_sampled_customers_exist_in_source(spark, awkward_dir):
    sample = collect_rows(customer_queries.sample_rows(spark, awkward_dir))
    columns = "row_no, customer_id, first_name, last_name, gender, dob"
    source_rows = collect_rows(
        run_sql(f"SELECT {columns} FROM customer_demographics", awkward_dir)
    )
    assert [row[0] for row in sample] == [1, 2, 3, 4, 5]
    assert len({row[1:] for row in sample} & set(source_rows)) == 5


def test_rfm_cluster_sse_does_not_exceed_tier_sse(spark, sample_dir):
    scores = expected_result("rfm_scores", sample_dir)
    result_df = customer_queries.rfm_clusters(spark, sample_dir)
    customers = (
        result_df.toArrow().to_pandas().merge(scores, on=["customer_id", "tier"])
    )
    assert len(customers) == len(scores)

    points = customers[list(SCORES)]
    centroids = points.groupby(customers.cluster_no).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert centroids.sum(axis=1).is_monotonic_decreasing
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert np.allclose(
        customers.distance, distances[customers.index, customers.cluster_no - 1]
    )
    assert np.allclose(customers.distance, distances.min(axis=1))

    tier_sse = (
        ((points - points.groupby(customers.tier).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (customers.distance**2).sum() <= tier_sse
    shuffled_df = spark.createDataFrame(
        run_sql(plain_sql("rfm_scores"), sample_dir)
    ).repartition(5)
    assert_same_result(clusters.rfm_clusters(shuffled_df), result_df)


def test_each_distinct_point_forms_a_cluster_when_fewer_than_k(spark):
    points = [
        (5, 5, 5, "Diamond"),
        (3, 3, 3, "Gold"),
        (3, 3, 3, "Gold"),
        (3, 3, 2, "Gold"),
    ]
    schema = "customer_id int, r_score int, f_score int, m_score int, tier string"
    scores_df = create_df(
        spark, schema, [(i, *point) for i, point in enumerate(points, 1)]
    )
    result_df = clusters.rfm_clusters(scores_df).drop("tier")
    assert sorted(collect_rows(result_df)) == [
        (1, 1, 0),
        (2, 2, 0),
        (3, 2, 0),
        (4, 3, 0),
    ]


def test_propensity_model_recovers_known_rates(spark):
    examples = [("a", n < 800) for n in range(1_000)] + [
        (None, n < 100) for n in range(1_000)
    ]
    train_df = create_df(spark, "kind string, bought boolean", examples)
    model = fit_propensity(train_df, ["kind"], "bought")
    test_df = create_df(spark, "kind string", [("a",), (None,), ("new",)])
    scores = dict(collect_rows(model.score(test_df, "p")))
    assert (scores["a"], scores[None]) == pytest.approx((0.8, 0.1), abs=0.03)
    assert scores[None] < scores["new"] < scores["a"]

    positives_df = train_df.where("bought")
    constant_scores_df = fit_propensity(positives_df, ["kind"], "bought").score(
        positives_df, "p"
    )
    metrics = evaluate_holdout(constant_scores_df, "bought", "p")
    assert (metrics.rows, metrics.area_under_roc) == (900, None)
    assert 0.99 < metrics.mean_score < 1


def test_scoring_succeeds_in_session_with_observed_metrics(spark):
    train_df = create_df(
        spark, "kind string, bought boolean", [("a", True), ("b", False)]
    )
    train_df.observe(Observation(), F.count("*")).collect()
    model = fit_propensity(train_df, ["kind"], "bought")
    assert len(model.score(materialize(train_df), "p").collect()) == 2


def test_propensity_model_distinguishes_rare_categories_at_high_cardinality(
    spark, tmp_path
):
    common = [
        (f"site{site}", "phone", n < 20) for site in range(300) for n in range(200)
    ]
    rare = [("good", "phone", n < 171) for n in range(190)] + [
        ("bad", "phone", False)
    ] * 190
    tablets = [(f"site{n}", "tablet", n < 90) for n in range(150)]
    schema = "referrer string, device string"
    train_df = create_df(spark, f"{schema}, bought boolean", common + rare + tablets)
    model = fit_propensity(train_df, ["referrer", "device"], "bought")
    test_df = create_df(
        spark, schema, [("good", "phone"), ("bad", "phone"), ("site299", "tablet")]
    )
    good_score, bad_score, tablet_score = (
        row[-1] for row in collect_rows(model.score(test_df, "p"))
    )
    assert good_score > 0.7 and bad_score < 0.06 and tablet_score > 0.4

    scores_df = model.score(train_df, "p")
    metrics = evaluate_holdout(scores_df, "bought", "p")
    ScoringResult(scores_df, metrics).store(str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "quality")).first().asDict() == vars(
        metrics
    )


def test_holiday_forecast_outperforms_baseline_without_data_leakage(spark, large_dir):
    sessions_df = Shop(spark, large_dir).sessions
    result_df = forecast.forecast_sessions(sessions_df)
    hourly = result_df.toArrow().to_pandas().set_index("hour_start").sort_index()
    timestamps = pd.read_parquet(f"{large_dir}/website_sessions.parquet").created_at
    counts = (
        timestamps.dt.floor("h").value_counts().sort_index().asfreq("h", fill_value=0)
    )
    assert list(hourly.sessions) == list(counts["2013-11-01":"2013-12-31"])
    hour_of_week_means = (
        counts[:"2013-10-31"].to_numpy()[-56 * 24 :].reshape(8, -1).mean(axis=0)
    )
    assert np.allclose(hourly.baseline, np.resize(hour_of_week_means, len(hourly)))

    errors = hourly[["forecast", "baseline"]].sub(hourly.sessions, axis=0)
    hourly_sse = (errors**2).sum()
    daily_sse = (errors.resample("D").sum() ** 2).sum()
    assert (
        hourly_sse.forecast < hourly_sse.baseline
        and daily_sse.forecast < daily_sse.baseline / 2
    )
    assert_rows(
        forecast.forecast_errors(result_df),
        zip(hourly_sse.index, hourly_sse, daily_sse, strict=True),
    )

    train_only_result_df = forecast.forecast_sessions(
        sessions_df.where("created_at < '2013-11-01'")
    )
    assert_same_result(
        train_only_result_df.drop("sessions"), result_df.drop("sessions")
    )


@pytest.mark.parametrize(
    ("start", "total"), [(date(2013, 1, 1), 0), (date(2013, 1, 29), 14)]
)
def test_forecast_extrapolates_level_with_limited_history(spark, start, total):
    sessions = [(utc_timestamp(f"2013-01-{day:02}T12:00"),) for day in range(1, 29)]
    hourly_df = forecast.forecast_sessions(
        create_df(spark, "created_at timestamp", sessions), start, 14
    )
    assert_rows(
        hourly_df.agg(F.count("forecast"), F.sum("forecast")), [(14 * 24, float(total))]
    )


def test_conversion_model_outperforms_device_baseline(spark, large_dir):
    shop = Shop(spark, large_dir)
    scores_df, metrics = conversion_model.score_sessions(
        shop.sessions, shop.pageviews, shop.orders
    )

    facts = expected_result("session_facts", large_dir).assign(
        ordered=lambda pdf: pdf.orders > 0
    )
    is_train = facts.created_at < conversion_model.TRAINED_UNTIL
    holdout = facts[~is_train].merge(
        scores_df.toArrow().to_pandas(), "outer", "website_session_id"
    )
    assert (holdout.converted == holdout.ordered).all() and holdout.probability.between(
        0, 1
    ).all()

    baseline_scores = holdout.device_type.map(
        facts[is_train].groupby("device_type").ordered.mean()
    )
    auc = area_under_roc(holdout.ordered, holdout.probability)
    assert auc > area_under_roc(holdout.ordered, baseline_scores.fillna(0))
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.002)
    assert holdout.probability.mean() == pytest.approx(holdout.ordered.mean(), rel=0.25)


def test_value_model_outperforms_past_purchases_baseline(spark, large_dir):
    scores = (
        customer_queries.prospect_value_model(spark, large_dir).toArrow().to_pandas()
    )
    assert scores.score.between(0, 1).all()

    prospect_scores = scores[scores.population == "prospect"]
    assert sorted(prospect_scores.person_id) == sorted(
        expected_result("clean_prospects", large_dir).row_no
    )
    assert prospect_scores.valuable.isna().all()

    holdout = expected_result("customer_profiles", large_dir).query(
        "customer_id % 5 == 0"
    )
    holdout = holdout.merge(
        scores[scores.population == "holdout"],
        "outer",
        left_on="customer_id",
        right_on="person_id",
    )
    is_valuable = holdout.tier.isin(prospects.VALUABLE_TIERS)
    assert (holdout.valuable == is_valuable).all()
    baseline_auc = area_under_roc(is_valuable, holdout.past_3_years_purchases.fillna(0))
    assert area_under_roc(is_valuable, holdout.score) > baseline_auc + 0.05
    assert holdout.score.mean() == pytest.approx(is_valuable.mean(), abs=0.03)


def test_holdout_labels_do_not_leak_into_value_model(spark, awkward_dir):
    profiles_df = materialize(customer_queries.customer_profiles(spark, awkward_dir))
    prospects_df = customer_queries.clean_prospects(spark, awkward_dir)
    relabeled_tier = F.when(F.col("customer_id") % 5 == 0, "Diamond").otherwise(
        F.col("tier")
    )
    relabeled_df = profiles_df.withColumn("tier", relabeled_tier)
    assert_same_result(
        prospects.score_prospects(relabeled_df, prospects_df).scores.drop("valuable"),
        prospects.score_prospects(profiles_df, prospects_df).scores.drop("valuable"),
    )
