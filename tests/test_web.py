"""Tests for web analytics: hand-computed examples, persisted tables and physical plans."""

import re
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.plain_sql import plain_sql
from tallyhouse.plans.web import (
    experiments,
    facts,
    funnels,
    imports,
    pages,
    queries,
    rollups,
    traffic,
)
from tallyhouse.plans.web.scope import ALL_TRAFFIC, Period
from tallyhouse.plans.web.shop import Shop
from tallyhouse.sources.database import Database
from tallyhouse.sources.tables import SchemaMismatchError
from tests.support import (
    assert_rows,
    assert_same_result,
    utc_timestamp,
    physical_plan,
    run_sql,
    create_source_df,
)


def sessions(spark, *timestamps):
    rows = [
        {"website_session_id": n, "created_at": utc_timestamp(ts)}
        for n, ts in enumerate(timestamps)
    ]
    return create_source_df(spark, "website_sessions", rows)


def create_pageviews_df(spark, *paths, created_at="2012-10-01"):
    pageviews = [
        (session_id, url)
        for session_id, path in enumerate(paths)
        for url in path.split()
    ]
    rows = [
        {
            "website_pageview_id": pageview_id,
            "website_session_id": session_id,
            "created_at": utc_timestamp(created_at),
            "pageview_url": url,
        }
        for pageview_id, (session_id, url) in enumerate(pageviews)
    ]
    return create_source_df(spark, "website_pageviews", rows)


def test_period_end_date_is_treated_as_start_of_day(spark):
    sessions_df = sessions(
        spark, "2012-07-27T23:59:59", "2012-07-28", "2012-07-28T00:00:01"
    )
    assert sessions_df.filter(Period(end="2012-07-28").covers()).count() == 2
    assert (
        sessions_df.filter(Period(end="2012-07-28", include_end=False).covers()).count()
        == 1
    )


def test_weekly_sessions_splits_week_at_year_boundary(spark):
    sessions_df = sessions(
        spark, "2012-12-31", "2013-01-02", "2013-01-05", "2013-01-06"
    )
    assert_rows(
        traffic.weekly_sessions(rollups.session_traffic(sessions_df), ALL_TRAFFIC),
        [(date(2012, 12, 31), 1), (date(2013, 1, 2), 2), (date(2013, 1, 6), 1)],
    )


def test_repeat_views_and_orphan_pageviews_are_not_bounces(spark):
    pageviews_df = create_pageviews_df(
        spark, "/HOME", "/home /home", "/cart /home", "/home"
    )
    journeys_df = rollups.session_journeys(
        sessions(spark, *["2012-10-01"] * 3), pageviews_df
    )
    assert_rows(pages.bounce_rate(journeys_df), [(3, 1, 1 / 3)])


def test_first_view_landing_test_counts_each_session_once_by_entry_page(spark):
    pageviews_df = create_pageviews_df(
        spark, "/HOME /lander-1", "/lander-1", "/cart /home", "/lander-1 /home", "/home"
    )
    sessions_df = sessions(spark, *["2012-07-28"] * 4, "2012-07-28T00:00:01")
    orders_df = create_source_df(
        spark, "web_orders", [{"website_session_id": n} for n in (0, 0, 2, 4)]
    )
    assert_rows(
        pages.first_view_landing_test(
            sessions_df, pageviews_df, orders_df, segment=ALL_TRAFFIC
        ),
        [("/home", 1, 0, 2, 0.0, 2.0), ("/lander-1", 2, 1, 0, 0.5, 0.0)],
    )


def test_funnel_counts_step_when_earlier_steps_are_skipped(spark):
    pageviews_df = create_pageviews_df(spark, "/home /cart", "/stories/a")
    journeys_df = rollups.session_journeys(
        sessions(spark, "2012-10-01", "2012-10-01"), pageviews_df
    )
    funnel = funnels.conversion_funnel(journeys_df, ALL_TRAFFIC).first()
    assert (funnel.sessions, funnel.to_products, funnel.to_cart) == (1, 0, 1)
    assert funnel.products_click_rate is None


def test_product_funnel_counts_only_steps_after_product_view(spark):
    pageviews_df = create_pageviews_df(
        spark, "/product/a /cart /product/b /product/a /shipping"
    )
    funnel_df = funnels.product_funnel(pageviews_df)
    step_counts_df = funnel_df.select(
        "product_page", "sessions", "to_cart", "to_shipping"
    )
    assert_rows(step_counts_df, [("/product/a", 1, 1, 1), ("/product/b", 1, 0, 1)])


def test_repeat_billing_views_do_not_double_count_revenue(spark):
    orders_df = create_source_df(
        spark, "web_orders", [{"website_session_id": 0, "price_usd": Decimal(50)}]
    )
    revenue_df = experiments.billing_revenue_per_session(
        create_pageviews_df(spark, "/billing /billing"), orders_df
    )
    assert_rows(revenue_df, [("/billing", 1, Decimal(50), 50.0)])


def test_incremental_fact_loads_match_full_rebuild(spark, awkward_dir, tmp_path):
    for _ in range(2):
        table = facts.SessionFactsTable(spark, str(tmp_path / "facts"))
        table.catch_up(
            Shop(spark, awkward_dir), ["2012-10-06", "2013-01-01", "2013-11-12"]
        )
    expected = run_sql(plain_sql("session_facts"), awkward_dir)
    assert_same_result(table.read().drop("last_load"), expected)


def test_small_load_does_not_read_existing_sessions(spark, tmp_path):
    table = facts.SessionFactsTable(spark, str(tmp_path))
    empty_orders_df = create_source_df(spark, "web_orders", [])
    table.load(
        1,
        sessions(spark, *["2012-10-01"] * 20),
        create_pageviews_df(spark),
        empty_orders_df,
    )
    original_contents = {
        path: path.read_bytes() for path in tmp_path.rglob("*.parquet")
    }
    # Corrupt the files on purpose so that any attempt to read them fails.
    for path in original_contents:
        path.write_bytes(b"unreadable")
    table.load(
        2, sessions(spark), create_pageviews_df(spark, "/home /cart"), empty_orders_df
    )
    for path, content in original_contents.items():
        path.write_bytes(content)
    expected = [("/cart", 2, 2)] + [(None, 0, 1)] * 19
    assert_rows(table.read().select("exit_page", "pageviews", "last_load"), expected)


class TestImport:
    def test_tables_round_trip_through_database(self, spark, small_dir, tmp_path):
        database = Database.embedded(spark)
        for name, df in imports.read_exported_tables(spark, small_dir).items():
            columns = ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes)
            database.execute(
                f"CREATE TABLE {name} ({columns.replace(' string', ' CLOB')})"
            )
            database.append(df, name)

        output_dir = str(tmp_path / "copies")
        report_df = imports.import_shop_tables(
            imports.read_database_tables(database), output_dir
        )
        assert_same_result(
            report_df, run_sql(plain_sql("web_tables_import"), small_dir)
        )
        assert_same_result(
            Shop(spark, output_dir).sessions, Shop(spark, small_dir).sessions
        )

        winter_orders_df = imports.read_months(
            spark, output_dir, "web_orders", "2013-12", "2014-01"
        )
        in_winter = Period("2013-12-01", "2014-02-01", include_end=False).covers()
        assert_same_result(
            winter_orders_df, Shop(spark, small_dir).orders.filter(in_winter)
        )
        assert "PartitionFilters" in physical_plan(winter_orders_df)

    def test_invalid_source_writes_no_output(self, spark, small_dir, tmp_path):
        tables = imports.read_exported_tables(spark, small_dir)
        output_dir = tmp_path / "copies"
        orders_df = tables["web_orders"]
        invalid_cases = [
            (SchemaMismatchError, orders_df.drop("cogs_usd")),
            (
                SchemaMismatchError,
                orders_df.withColumn("price_usd", orders_df.price_usd.cast("double")),
            ),
            (imports.PrimaryKeyError, orders_df.union(orders_df.limit(1))),
            (
                imports.PrimaryKeyError,
                orders_df.union(create_source_df(spark, "web_orders", [{}])),
            ),
        ]
        for expected_error, invalid_df in invalid_cases:
            with pytest.raises(expected_error, match="web_orders"):
                imports.import_shop_tables(
                    tables | {"web_orders": invalid_df}, str(output_dir)
                )
        assert not output_dir.exists()


class TestPlans:
    def test_unused_columns_are_pruned(self, spark, small_dir):
        plan = physical_plan(queries.monthly_conversion(spark, small_dir))
        assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
            "website_session_id:bigint",
            "website_session_id:bigint,created_at:timestamp,utm_source:string",
        ]

    @pytest.mark.parametrize(
        ("query", "column"),
        [
            (queries.portfolio_expansion, "created_at"),
            (queries.billing_revenue_per_session, "created_at"),
            (queries.landing_bounce_test, "website_session_id"),
            (queries.portfolio_expansion, "website_session_id"),
            (queries.billing_revenue_per_session, "website_session_id"),
            (queries.cross_sell_impact, "website_pageview_id"),
        ],
    )
    def test_period_filters_are_pushed_down(self, spark, small_dir, query, column):
        pushed_filters = re.findall(
            r"PushedFilters: .*", physical_plan(query(spark, small_dir))
        )
        assert any(
            f"GreaterThanOrEqual({column}," in filters for filters in pushed_filters
        )

    @pytest.mark.parametrize(
        "query",
        [queries.conversion_funnel, queries.top_entry_pages, queries.product_funnel],
    )
    def test_pageview_queries_avoid_expand_and_window_operators(
        self, spark, small_dir, query
    ):
        plan = physical_plan(query(spark, small_dir))
        assert "Expand" not in plan and "Window" not in plan

    def test_next_page_paths_uses_salted_join_instead_of_window(self, spark, small_dir):
        plan = physical_plan(queries.next_page_paths(spark, small_dir))
        # A third scan has already run to compute the ID bounds for these two scans.
        assert "Window" not in plan and plan.count("ReadSchema") == 2
        assert re.search(r"Left keys \[2\]: \[website_session_id#\w+, salt#", plan)

    def test_incremental_orders_has_no_duplicate_subqueries(self, spark, small_dir):
        plan = physical_plan(queries.incremental_orders(spark, small_dir))
        assert plan.count("ReadSchema") == 4

    def test_product_funnel_scans_pageviews_once(self, spark, small_dir):
        funnel_df = queries.product_funnel(spark, small_dir)
        funnel_df.collect()
        assert "ReusedExchange" in physical_plan(funnel_df)
