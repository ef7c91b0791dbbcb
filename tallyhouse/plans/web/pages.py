"""Page-level reports: top pages, landing pages and bounce rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import any_of
from tallyhouse.functions.dates import week_start
from tallyhouse.functions.numbers import ratio, total
from tallyhouse.operators.joins import in_key_range
from tallyhouse.plans.web.rollups import (
    bounced,
    aggregate_by_week,
    created_on,
    lowercase_sessions,
    lowercase_views,
    order_totals,
    session_paths,
)
from tallyhouse.plans.web.scope import (
    ALL_TIME,
    BILLING_TEST,
    LANDING_TEST,
    LANDING_TEST_WEEKS,
    MAIN_PAID,
    SESSION_ID,
    SITE,
    URL,
    PAGEVIEW_ID,
    Period,
    Segment,
    Site,
    is_one_of,
    is_page,
)


def top_pages(pageviews: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Count distinct sessions per URL, in descending order."""
    return (
        lowercase_views(pageviews.filter(period.covers()))
        .groupBy(URL)
        .agg(F.count_distinct(SESSION_ID).alias("sessions"))
        .orderBy(F.desc("sessions"), URL)
    )


def top_entry_pages(paths: DataFrame) -> DataFrame:
    """Count sessions per landing page from ``session_paths`` or ``session_journeys``."""
    counts = paths.groupBy("landing_page").agg(total("sessions").alias("sessions"))
    return counts.orderBy("landing_page")


def variant_first_seen(
    pageviews: DataFrame,
    urls: Sequence[str] = (LANDING_TEST.variant, BILLING_TEST.variant),
) -> DataFrame:
    """Return each page's earliest pageview timestamp and ID, or nulls if it was never viewed."""
    first_views = [
        F.struct(
            F.lit(url.lower()).alias(URL),
            F.min(F.when(is_page(url), F.col("created_at"))).alias("first_created_at"),
            F.min(F.when(is_page(url), F.col(PAGEVIEW_ID))).alias("first_pageview_id"),
        )
        for url in urls
    ]
    views = lowercase_views(pageviews).filter(is_page(*urls))
    return views.agg(F.array(*first_views).alias("firsts")).select(F.inline("firsts"))


def _aggregate_bounces(journeys: DataFrame, *keys: str) -> DataFrame:
    return (
        journeys.groupBy(*keys)
        .agg(
            total("sessions").alias("sessions"),
            total("sessions", bounced()).alias("bounced_sessions"),
        )
        .withColumn("bounce_rate", ratio("bounced_sessions", "sessions"))
    )


def bounce_rate(journeys: DataFrame, step: str = "home") -> DataFrame:
    """Return one row with the bounce rate of sessions that viewed a landing page or funnel step.

    Journeys without a matching session row are excluded.
    """
    has_session_row = F.col("created_at").isNotNull()
    return _aggregate_bounces(
        journeys.filter(has_session_row & F.col(f"last_{step}").isNotNull())
    )


def entry_page_bounces(paths: DataFrame) -> DataFrame:
    """Compute the bounce rate per entry page, attributing each session only to its first page."""
    return _aggregate_bounces(paths, "landing_page").orderBy(
        F.desc("sessions"), "landing_page"
    )


def landing_bounce_test(
    journeys: DataFrame,
    site: Site = SITE,
    segment: Segment = MAIN_PAID,
    period: Period = LANDING_TEST_WEEKS,
) -> DataFrame:
    """Compute the bounce rate per tested landing page. Sessions that viewed both count in both."""
    viewed_pages = F.array(
        F.when(F.col("last_home").isNotNull(), site.home.lower()),
        F.when(F.col("last_lander").isNotNull(), site.lander.lower()),
    )
    exposures = (
        journeys.filter(segment.matches() & period.covers())
        .select(F.explode(viewed_pages).alias("landing_page"), "sessions", "pageviews")
        .filter(F.col("landing_page").isNotNull())
    )
    return _aggregate_bounces(exposures, "landing_page")


def first_view_landing_test(
    sessions: DataFrame,
    pageviews: DataFrame,
    orders: DataFrame,
    urls: Sequence[str] = (SITE.home, SITE.lander),
    segment: Segment = MAIN_PAID,
    period: Period = LANDING_TEST_WEEKS,
) -> DataFrame:
    """Count bounces and orders per tested page, attributing each session to its first pageview."""
    eligible = lowercase_sessions(sessions).filter(segment.matches() & period.covers())
    in_range = in_key_range(eligible, SESSION_ID)
    return (
        session_paths(pageviews.filter(in_range))
        .filter(is_one_of("landing_page", urls))
        .join(eligible, SESSION_ID, "semi")
        .join(order_totals(orders.filter(in_range)), SESSION_ID, "left")
        .groupBy("landing_page")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(bounced()).alias("bounced_sessions"),
            total("orders").alias("orders"),
        )
        .withColumn("bounce_rate", ratio("bounced_sessions", "sessions"))
        .withColumn("conversion_rate", ratio("orders", "sessions"))
    )


def landing_weekly_trend(
    sessions: DataFrame,
    pageviews: DataFrame,
    site: Site = SITE,
    segment: Segment = MAIN_PAID,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Compute sessions per landing page and overall bounce rate, by week of the landing view."""
    landings = {
        name: is_viewed & period.covers() for name, is_viewed in site.landings().items()
    }
    session_weeks = (
        lowercase_views(pageviews)
        .groupBy(SESSION_ID, week_start(created_on()))
        .agg(
            F.count("*").alias("pageviews"),
            F.min(F.when(any_of(landings.values()), F.col("created_at"))).alias(
                "created_at"
            ),
            *(F.bool_or(is_viewed).alias(name) for name, is_viewed in landings.items()),
        )
    )
    # Each window partition holds one row per week, regardless of the session's pageview count.
    landing_sessions = (
        session_weeks.join(
            lowercase_sessions(sessions).filter(segment.matches()), SESSION_ID, "semi"
        )
        .withColumn(
            "pageviews", F.sum("pageviews").over(Window.partitionBy(SESSION_ID))
        )
        .filter(F.col("created_at").isNotNull())
    )
    return aggregate_by_week(
        landing_sessions,
        F.count("*").alias("sessions"),
        *(F.count_if(name).alias(f"{name}_sessions") for name in landings),
        ratio(F.count_if(bounced()), F.count("*")).alias("bounce_rate"),
    )
