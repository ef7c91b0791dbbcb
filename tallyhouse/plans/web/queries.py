"""Entry points that run each web analysis with default settings on a directory of shop tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.web import (
    channels,
    conversion_model,
    experiments,
    facts,
    forecast,
    funnels,
    imports,
    navigation,
    pages,
    products,
    reach,
    reports,
    revenue,
    rollups,
    seasonality,
    traffic,
)
from tallyhouse.plans.web.scope import (
    ALL_TIME,
    BILLING_TEST,
    LANDING_TEST,
    LANDING_TEST_WEEKS,
    SITE,
    PageTest,
    Period,
)
from tallyhouse.plans.web.shop import Shop
from tallyhouse.sources.workspace import new_run_dir

FACT_LOAD_CUTOFFS = ("2013-11-26 12:00",)


def _load_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.session_traffic(Shop(spark, data_dir).sessions)


def _load_traffic_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return rollups.session_traffic(shop.sessions, shop.orders)


def _load_journeys(shop: Shop, period: Period = ALL_TIME) -> DataFrame:
    return rollups.session_journeys(shop.sessions, shop.pageviews, period=period)


def _load_arm_totals(shop: Shop, test: PageTest) -> DataFrame:
    return experiments.arm_totals(shop.sessions, shop.pageviews, shop.orders, test)


def top_traffic_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions by source, campaign and referrer, in descending order."""
    return traffic.top_traffic_sources(_load_traffic(spark, data_dir))


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session-to-order conversion rate for the main paid channel."""
    return traffic.conversion_rate(_load_traffic_with_orders(spark, data_dir))


def weekly_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly sessions for the main paid channel to show the effect of bid changes."""
    return traffic.weekly_sessions(_load_traffic(spark, data_dir))


def conversion_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the paid conversion rate by device type, in descending order."""
    return traffic.conversion_by_device(_load_traffic_with_orders(spark, data_dir))


def weekly_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly paid sessions on desktop and mobile."""
    return traffic.weekly_device_sessions(_load_traffic(spark, data_dir))


def monthly_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly conversion rates for all traffic and for the main search source."""
    return traffic.monthly_conversion(_load_traffic_with_orders(spark, data_dir))


def monthly_campaign_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly nonbrand and brand conversion rates for the main search source."""
    return traffic.monthly_campaign_split(_load_traffic_with_orders(spark, data_dir))


def monthly_device_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly paid conversion rates on mobile and desktop."""
    return traffic.monthly_device_split(_load_traffic_with_orders(spark, data_dir))


def weekly_channel_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly nonbrand sessions for each paid search source."""
    return channels.weekly_channel_portfolio(_load_traffic(spark, data_dir))


def channel_mobile_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mobile share of sessions for each paid search source."""
    return channels.channel_mobile_share(_load_traffic(spark, data_dir))


def channel_device_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nonbrand conversion rate by device type and search source."""
    return channels.channel_device_conversion(
        _load_traffic_with_orders(spark, data_dir)
    )


def weekly_channel_device_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly ratio of secondary to main search source traffic by device type."""
    return channels.weekly_channel_device_ratio(_load_traffic(spark, data_dir))


def channel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each combination of source, campaign and referrer to its channel group."""
    return channels.channel_groups(_load_traffic(spark, data_dir))


def free_channel_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly brand, organic and direct traffic relative to paid nonbrand."""
    return channels.free_channel_ratios(_load_traffic(spark, data_dir))


def monthly_channel_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly paid, organic and direct sessions."""
    return channels.monthly_channel_sessions(_load_traffic(spark, data_dir))


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and conversion rate for each month of the year."""
    return seasonality.monthly_seasonality(_load_traffic_with_orders(spark, data_dir))


def weekly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and conversion rate for each week of the year to show holiday effects."""
    return seasonality.weekly_seasonality(_load_traffic_with_orders(spark, data_dir))


def hour_weekday_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical session volume by hour and day of week, for staffing."""
    return seasonality.hour_weekday_pattern(_load_traffic(spark, data_dir))


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pages by the number of sessions that viewed them."""
    return pages.top_pages(Shop(spark, data_dir).pageviews)


def top_entry_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions by entry page."""
    return pages.top_entry_pages(rollups.session_paths(Shop(spark, data_dir).pageviews))


def entry_page_bounces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounce rate for each entry page."""
    return pages.entry_page_bounces(
        rollups.session_paths(Shop(spark, data_dir).pageviews)
    )


def bounce_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounce rate for home page sessions."""
    return pages.bounce_rate(_load_journeys(Shop(spark, data_dir)))


def variant_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when the landing and billing page variants were first viewed."""
    return pages.variant_first_seen(Shop(spark, data_dir).pageviews)


def landing_bounce_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bounces on the control and variant landing pages while both were live."""
    return pages.landing_bounce_test(
        _load_journeys(Shop(spark, data_dir), LANDING_TEST_WEEKS)
    )


def first_view_landing_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bounces and orders in the landing page test by entry page."""
    shop = Shop(spark, data_dir)
    return pages.first_view_landing_test(shop.sessions, shop.pageviews, shop.orders)


def landing_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly paid sessions for each landing page, along with their bounce rate."""
    shop = Shop(spark, data_dir)
    return pages.landing_weekly_trend(shop.sessions, shop.pageviews)


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paid sessions at each funnel step from landing to order."""
    return funnels.conversion_funnel(_load_journeys(Shop(spark, data_dir)))


def funnel_by_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare funnels for the control and variant landing pages while both were live."""
    shop = Shop(spark, data_dir)
    test_start = experiments.first_view(shop.pageviews, SITE.lander).scalar()
    return funnels.funnel_by_landing(
        _load_journeys(shop, LANDING_TEST_WEEKS), test_start
    )


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the checkout funnel for each product page."""
    return funnels.product_funnel(Shop(spark, data_dir).pageviews)


def landing_conversion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare conversion rates between the two arms of the landing page test."""
    return experiments.landing_conversion_test(
        _load_arm_totals(Shop(spark, data_dir), LANDING_TEST)
    )


def billing_test_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare conversion rates between the two arms of the billing page test."""
    return experiments.billing_test_conversion(
        _load_arm_totals(Shop(spark, data_dir), BILLING_TEST)
    )


def ab_test_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the statistical significance of the landing and billing A/B tests."""
    shop = Shop(spark, data_dir)
    tests = {"landing": LANDING_TEST, "billing": BILLING_TEST}
    return experiments.ab_test_significance(
        shop.sessions, shop.pageviews, shop.orders, tests
    )


def incremental_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incremental orders since the new landing page was rolled out."""
    shop = Shop(spark, data_dir)
    return experiments.incremental_orders(
        _load_arm_totals(shop, LANDING_TEST), shop.sessions, shop.pageviews
    )


def billing_revenue_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue per session between the two arms of the billing page test."""
    shop = Shop(spark, data_dir)
    return experiments.billing_revenue_per_session(shop.pageviews, shop.orders)


def billing_test_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly revenue lift from the new billing page."""
    shop = Shop(spark, data_dir)
    billing_revenue = experiments.billing_revenue_per_session(
        shop.pageviews, shop.orders
    )
    return experiments.billing_test_value(billing_revenue, shop.pageviews)


def monthly_sales_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count, revenue and margin by month."""
    return products.monthly_sales_margin(Shop(spark, data_dir).orders)


def product_launch_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly conversion, revenue per session and the first two products' order counts."""
    shop = Shop(spark, data_dir)
    return products.product_launch_trend(shop.sessions, shop.orders)


def next_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare product list click-throughs before and after the second product launch."""
    return products.next_page_paths(Shop(spark, data_dir).pageviews)


def cross_sell_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cart activity, basket size and revenue before and after the cross-sell launch."""
    shop = Shop(spark, data_dir)
    return products.cross_sell_impact(shop.pageviews, shop.orders)


def cross_sell_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order count and attach rate for each pair of primary and added products."""
    shop = Shop(spark, data_dir)
    return products.cross_sell_pairs(shop.orders, shop.items)


def portfolio_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare conversion rate and order value before and after the third product launch."""
    shop = Shop(spark, data_dir)
    return products.portfolio_expansion(shop.sessions, shop.orders)


def product_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the refund rate by product and month of sale as a product quality indicator."""
    shop = Shop(spark, data_dir)
    return products.product_refund_rates(shop.items, shop.refunds)


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile orders against their line items and summarise by month and outcome."""
    shop = Shop(spark, data_dir)
    return revenue.order_reconciliation(shop.orders, shop.items)


def channel_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per session net of refunds by channel and device, as a bid ceiling."""
    shop = Shop(spark, data_dir)
    return revenue.channel_net_revenue(
        shop.sessions, shop.orders, shop.items, shop.refunds
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page-to-page transitions, including exits."""
    return navigation.page_transitions(Shop(spark, data_dir).pageviews)


def page_order_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a visitor on each page eventually places an order."""
    return navigation.page_order_probability(Shop(spark, data_dir).pageviews)


def approx_page_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sessions per page and month from stored daily HyperLogLog sketches."""
    page_reach = reach.PageReach(spark, new_run_dir(spark, "page_reach"))
    page_reach.add(Shop(spark, data_dir).pageviews)
    return page_reach.monthly()


def session_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict conversion probability for recent sessions with a model trained on earlier ones."""
    shop = Shop(spark, data_dir)
    scored = conversion_model.score_sessions(shop.sessions, shop.pageviews, shop.orders)
    return scored.store(new_run_dir(spark, "conversion_model"))[0]


def holiday_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly sessions for the holiday season."""
    sessions = Shop(spark, data_dir).sessions
    output_dir = new_run_dir(spark, "forecast")
    return forecast.store_forecast(sessions, output_dir)[0].drop("baseline")


def session_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``session_facts`` table, with one row per session."""
    output_dir = new_run_dir(spark, "session_facts")
    return facts.store_session_facts(Shop(spark, data_dir), output_dir, "session_facts")


def session_facts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the history into the session fact table in two batches and return the table."""
    table = facts.SessionFactsTable(spark, new_run_dir(spark, "session_facts"))
    table.catch_up(Shop(spark, data_dir), FACT_LOAD_CUTOFFS)
    return table.read()


def web_tables_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and import the shop tables, returning one row of counts per table."""
    source_tables = imports.read_exported_tables(spark, data_dir)
    return imports.import_shop_tables(source_tables, new_run_dir(spark, "shop_tables"))


def traffic_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the traffic report and return one summary row per result."""
    return reports.traffic_report(
        Shop(spark, data_dir), new_run_dir(spark, "traffic_report")
    )


def website_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the website report and return one summary row per result."""
    return reports.website_report(
        Shop(spark, data_dir), new_run_dir(spark, "website_report")
    )


def board_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the board report and return one summary row per result."""
    return reports.board_report(
        Shop(spark, data_dir), new_run_dir(spark, "board_report")
    )


def channel_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the channel and seasonality report and return one summary row per result."""
    return reports.channel_report(
        Shop(spark, data_dir), new_run_dir(spark, "channel_report")
    )


def product_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product report and return one summary row per result."""
    return reports.product_report(
        Shop(spark, data_dir), new_run_dir(spark, "product_report")
    )
