"""The five web reports. Each writes its results by name and returns one summary row per result.

Shared inputs are pre-aggregated and materialized once, then the results are written concurrently.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.web import (
    channels,
    experiments,
    funnels,
    pages,
    products,
    scope,
    seasonality,
    traffic,
)
from tallyhouse.plans.web.rollups import (
    aggregate_journeys,
    hourly_traffic,
    monthly_traffic,
    session_journeys,
    session_traffic,
)
from tallyhouse.plans.web.scope import Launch, PageTest, Period, Segment, Site
from tallyhouse.plans.web.shop import Shop
from tallyhouse.session import run_concurrently
from tallyhouse.sources.results import Result, write_results
from tallyhouse.sources.workspace import materialize


def _materialize_hourly_traffic(shop: Shop, period: Period) -> DataFrame:
    return materialize(
        hourly_traffic(session_traffic(shop.sessions, shop.orders, period))
    )


def traffic_report(
    shop: Shop,
    output: str,
    *,
    period: Period = scope.ALL_TIME,
    segment: Segment = scope.MAIN_PAID,
) -> DataFrame:
    """Report on traffic sources and on the volume and conversion rate of one paid segment."""
    hourly_df = _materialize_hourly_traffic(shop, period)
    results = {
        "top_traffic_sources": Result(traffic.top_traffic_sources(hourly_df)),
        "conversion_rate": Result(traffic.conversion_rate(hourly_df, segment)),
        "weekly_sessions": Result(traffic.weekly_sessions(hourly_df, segment)),
        "conversion_by_device": Result(
            traffic.conversion_by_device(hourly_df, segment)
        ),
        "weekly_device_sessions": Result(
            traffic.weekly_device_sessions(hourly_df, segment), "desktop_sessions"
        ),
    }
    return write_results(shop.spark, output, results)


def website_report(
    shop: Shop,
    output: str,
    *,
    period: Period = scope.ALL_TIME,
    segment: Segment = scope.MAIN_PAID,
    site: Site = scope.SITE,
    landing_test_weeks: Period = scope.LANDING_TEST_WEEKS,
    billing_test: PageTest = scope.BILLING_TEST,
) -> DataFrame:
    """Report on top pages, entry pages, bounces, the funnel, and landing and billing A/B tests."""
    sessions, views = shop.sessions, shop.pageviews
    billing_arms = experiments.arm_totals(sessions, views, shop.orders, billing_test)
    journeys = session_journeys(sessions, views, site, period)
    journey_rollup = materialize(aggregate_journeys(journeys, landing_test_weeks))
    results = {
        "top_pages": Result(pages.top_pages(views, period)),
        "top_entry_pages": Result(pages.top_entry_pages(journey_rollup)),
        "bounce_rate": Result(pages.bounce_rate(journey_rollup)),
        "variant_first_seen": Result(
            pages.variant_first_seen(views, (site.lander, billing_test.variant)),
            "first_pageview_id",
        ),
        "landing_bounce_test": Result(
            pages.landing_bounce_test(journey_rollup, site, segment, landing_test_weeks)
        ),
        "landing_weekly_trend": Result(
            pages.landing_weekly_trend(sessions, views, site, segment, period)
        ),
        "conversion_funnel": Result(funnels.conversion_funnel(journey_rollup, segment)),
        "billing_test_conversion": Result(
            experiments.billing_test_conversion(billing_arms)
        ),
    }
    return write_results(shop.spark, output, results)


def board_report(
    shop: Shop,
    output: str,
    *,
    period: Period = scope.ALL_TIME,
    segment: Segment = scope.MAIN_PAID,
    sources: tuple[str, ...] = scope.SEARCH_SOURCES,
    site: Site = scope.SITE,
    landing_test_sessions: Period = scope.LANDING_TEST.period,
    landing_test_weeks: Period = scope.LANDING_TEST_WEEKS,
    landing_payoff: Period = scope.LANDING_IMPACT_PERIOD,
    landing_payoff_months: float = scope.LANDING_IMPACT_MONTHS,
    billing_test: PageTest = scope.BILLING_TEST,
    billing_test_weeks: Period = scope.BILLING_TEST_WEEKS,
    billing_payoff_month: Period = scope.BILLING_IMPACT_PERIOD,
) -> DataFrame:
    """Report on monthly channel growth and A/B test impact. ``sources[0]`` is the main source."""
    sessions = shop.sessions
    views = shop.pageviews
    orders = shop.orders
    landing_test = PageTest(site.home, site.lander, segment, landing_test_sessions)
    test_journeys = session_journeys(sessions, views, site, landing_test_weeks)
    test_start = F.lit(experiments.first_view(views, site.lander).first()[0])
    shared_dfs = [
        monthly_traffic(session_traffic(sessions, orders, period)),
        experiments.arm_totals(sessions, views, orders, landing_test, test_start),
        experiments.billing_revenue_per_session(
            views, orders, billing_test, billing_test_weeks
        ),
    ]
    monthly_df, landing_arms, billing_revenue = run_concurrently(
        shop.spark, materialize, shared_dfs
    )
    results = {
        "monthly_conversion": Result(
            traffic.monthly_conversion(monthly_df, sources[0])
        ),
        "monthly_campaign_split": Result(
            traffic.monthly_campaign_split(monthly_df, sources[0]), "nonbrand_sessions"
        ),
        "monthly_device_split": Result(
            traffic.monthly_device_split(monthly_df, segment), "mobile_sessions"
        ),
        "monthly_channel_sessions": Result(
            channels.monthly_channel_sessions(monthly_df, sources),
            f"{sources[0]}_sessions",
        ),
        "landing_conversion_test": Result(
            experiments.landing_conversion_test(landing_arms)
        ),
        "incremental_orders": Result(
            experiments.incremental_orders(
                landing_arms,
                sessions,
                views,
                landing_test,
                landing_payoff,
                landing_payoff_months,
            ),
            "sessions_since",
        ),
        "funnel_by_landing": Result(
            funnels.funnel_by_landing(
                test_journeys, test_start, site, segment, landing_test_weeks
            )
        ),
        "billing_revenue_per_session": Result(billing_revenue),
        "billing_test_value": Result(
            experiments.billing_test_value(
                billing_revenue, views, billing_test, billing_payoff_month
            ),
            "billing_pageviews",
        ),
    }
    return write_results(shop.spark, output, results)


def channel_report(
    shop: Shop,
    output: str,
    *,
    period: Period = scope.ALL_TIME,
    segment: Segment = scope.PAID_SEARCH,
    search_referrers: tuple[str, ...] = scope.SEARCH_REFERRERS,
) -> DataFrame:
    """Report on how two paid sources and the free channels compare, and on overall seasonality."""
    hourly_df = _materialize_hourly_traffic(shop, period)
    results = {
        "weekly_channel_portfolio": Result(
            channels.weekly_channel_portfolio(hourly_df, segment)
        ),
        "channel_mobile_share": Result(
            channels.channel_mobile_share(hourly_df, segment)
        ),
        "channel_device_conversion": Result(
            channels.channel_device_conversion(hourly_df, segment)
        ),
        "weekly_channel_device_ratio": Result(
            channels.weekly_channel_device_ratio(hourly_df, segment)
        ),
        "channel_groups": Result(channels.channel_groups(hourly_df, search_referrers)),
        "free_channel_ratios": Result(
            channels.free_channel_ratios(hourly_df, search_referrers), "paid_nonbrand"
        ),
        "monthly_seasonality": Result(seasonality.monthly_seasonality(hourly_df)),
        "weekly_seasonality": Result(seasonality.weekly_seasonality(hourly_df)),
        "hour_weekday_pattern": Result(
            seasonality.hour_weekday_pattern(hourly_df), "monday"
        ),
    }
    return write_results(shop.spark, output, results)


def product_report(
    shop: Shop,
    output: str,
    *,
    period: Period = scope.ALL_TIME,
    site: Site = scope.SITE,
    product_ids: tuple[int, int] = scope.FIRST_PRODUCTS,
    product_pages: tuple[str, str] = scope.FIRST_PRODUCT_PAGES,
    product_launch: Launch = scope.SECOND_PRODUCT_LAUNCH,
    cross_sell_launch: Launch = scope.CROSS_SELL_LAUNCH,
    expansion_launch: Launch = scope.THIRD_PRODUCT_LAUNCH,
) -> DataFrame:
    """Report on sales and margin, three launches, per-product checkout funnels, and refunds."""
    sessions = shop.sessions
    views = shop.pageviews
    orders = shop.orders
    results = {
        "monthly_sales_margin": Result(
            products.monthly_sales_margin(orders, period), "orders"
        ),
        "product_launch_trend": Result(
            products.product_launch_trend(sessions, orders, product_ids, period)
        ),
        "next_page_paths": Result(
            products.next_page_paths(
                views, product_launch, site.products, product_pages
            )
        ),
        "product_funnel": Result(
            funnels.product_funnel(views.filter(period.covers()), site)
        ),
        "cross_sell_impact": Result(
            products.cross_sell_impact(views, orders, cross_sell_launch, site.cart),
            "cart_sessions",
        ),
        "portfolio_expansion": Result(
            products.portfolio_expansion(sessions, orders, expansion_launch)
        ),
        "product_refund_rates": Result(
            products.product_refund_rates(shop.items, shop.refunds, period),
            "items_sold",
        ),
    }
    return write_results(shop.spark, output, results)
