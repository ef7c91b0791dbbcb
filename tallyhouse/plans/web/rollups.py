"""Session-level rollups shared by the web analyses.

Pageviews and orders are aggregated to one row per session before any join. This avoids skew from
crawler sessions, prevents double-counting orders, and lets plain sums replace distinct counts.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    SECONDS_PER_HOUR,
    floor_time,
    utc_date,
    week_start,
)
from tallyhouse.operators.joins import filter_by_key_range
from tallyhouse.plans.web.scope import (
    ALL_TIME,
    SESSION_ID,
    SITE,
    URL,
    PAGEVIEW_ID,
    Period,
    Site,
)

ORIGIN_COLUMNS = ("utm_source", "utm_campaign", "http_referer")
DIMENSIONS = (*ORIGIN_COLUMNS, "device_type")


def lowercase_sessions(sessions: DataFrame) -> DataFrame:
    """Lowercase the session dimension columns."""
    return sessions.withColumns({name: F.lower(name) for name in DIMENSIONS})


def lowercase_views(pageviews: DataFrame) -> DataFrame:
    """Lowercase the pageview URL column."""
    return pageviews.withColumn(URL, F.lower(URL))


def normalize_url(url_col: str) -> Column:
    """Lowercase a URL column and strip the query string."""
    return F.lower(F.substring_index(url_col, "?", 1))


def order_totals(
    orders: DataFrame, extra_aggs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Aggregate orders by session into ``orders``, ``revenue``, ``items`` and ``extra_aggs``."""
    return (
        orders.filter(F.col(SESSION_ID).isNotNull())
        .groupBy(SESSION_ID)
        .agg(
            F.count("*").alias("orders"),
            F.sum("price_usd").alias("revenue"),
            F.sum("items_purchased").alias("items"),
            *(aggregate.alias(name) for name, aggregate in (extra_aggs or {}).items()),
        )
    )


def session_traffic(
    sessions: DataFrame, orders: DataFrame | None = None, period: Period = ALL_TIME
) -> DataFrame:
    """Build the *traffic* table: one row per session in the period, with ``sessions`` set to 1.

    If ``orders`` is given, also join each session's order totals, regardless of order date.
    """
    traffic = lowercase_sessions(sessions.filter(period.covers())).withColumn(
        "sessions", F.lit(1)
    )
    return (
        traffic
        if orders is None
        else traffic.join(order_totals(orders), SESSION_ID, "left")
    )


def hourly_traffic(traffic: DataFrame) -> DataFrame:
    """Pre-aggregate traffic by hour, origin and device into a smaller table with the same totals."""
    hour = floor_time(F.col("created_at"), SECONDS_PER_HOUR).alias("created_at")
    return traffic.groupBy(hour, *DIMENSIONS).agg(
        F.sum("sessions").alias("sessions"), F.sum("orders").alias("orders")
    )


def monthly_traffic(traffic: DataFrame) -> DataFrame:
    """Aggregate traffic by month and segment, collapsing all non-null referrers to 'any'."""
    referrer = F.when(F.col("http_referer").isNotNull(), "any").alias("http_referer")
    segment_cols = ["utm_source", "utm_campaign", referrer, "device_type"]
    return traffic.groupBy(*year_and_month(), *segment_cols).agg(
        F.min("created_at").alias("created_at"),
        F.sum("sessions").alias("sessions"),
        F.sum("orders").alias("orders"),
    )


def session_paths(pageviews: DataFrame, site: Site = SITE) -> DataFrame:
    """Aggregate views by session into ``pageviews``, ``landing_page`` and the last view per step.

    ``last_home``, ``last_cart`` and so on hold a pageview id, or null for a step never reached.
    ``sessions`` is always 1.
    """
    page_conditions = site.landings() | site.steps()
    return (
        lowercase_views(pageviews)
        .groupBy(SESSION_ID)
        .agg(
            F.lit(1).alias("sessions"),
            F.count("*").alias("pageviews"),
            F.min_by(URL, PAGEVIEW_ID).alias("landing_page"),
            *(
                F.max(F.when(condition, F.col(PAGEVIEW_ID))).alias(f"last_{name}")
                for name, condition in page_conditions.items()
            ),
        )
    )


def session_journeys(
    sessions: DataFrame,
    pageviews: DataFrame,
    site: Site = SITE,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Build the *journeys* table by joining ``session_paths`` with the session attributes.

    ``period`` filters sessions only; all their pageviews are included regardless of date. For
    ``ALL_TIME``, paths with no matching session row are also kept, with a null ``created_at``.
    """
    period_sessions = lowercase_sessions(sessions.filter(period.covers()))
    if period == ALL_TIME:
        return session_paths(pageviews, site).join(period_sessions, SESSION_ID, "left")
    return session_paths(
        filter_by_key_range(pageviews, period_sessions, SESSION_ID), site
    ).join(period_sessions, SESSION_ID)


def aggregate_journeys(journeys: DataFrame, period: Period) -> DataFrame:
    """Collapse equivalent journeys into one representative row, with their count in ``sessions``.

    Journeys are grouped by segment, landing page, steps reached, bounce status and whether they
    started within ``period``. The compact result is only valid for queries on those dimensions.
    """
    step_cols = [name for name in journeys.columns if name.startswith("last_")]
    dimension_cols = ["utm_source", "utm_campaign", "device_type", "landing_page"]
    value_cols = ["created_at", "pageviews", *step_cols]
    grouping_flags = [
        period.covers(),
        bounced(),
        *(F.isnull(name) for name in value_cols),
    ]
    return (
        journeys.groupBy(*dimension_cols, *grouping_flags)
        .agg(
            F.sum("sessions").alias("sessions"),
            *(F.min(name).alias(name) for name in value_cols),
        )
        .select(*dimension_cols, "sessions", *value_cols)
    )


def bounced() -> Column:
    """Return a predicate matching sessions with exactly one pageview."""
    return F.col("pageviews") == 1


def created_on() -> Column:
    """Return the UTC date of ``created_at``."""
    return utc_date(F.col("created_at"))


def year_and_month() -> list[Column]:
    """Return the ``yr`` and ``mo`` grouping columns derived from ``created_at``."""
    return [F.year(created_on()).alias("yr"), F.month(created_on()).alias("mo")]


def aggregate_by_month(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate per calendar month, oldest first."""
    return df.groupBy(year_and_month()).agg(*aggregates).orderBy("yr", "mo")


def aggregate_by_week(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate per week, oldest first. ``week_start_date`` is the week's first date with data."""
    return (
        df.groupBy(week_start(created_on()).alias("week"))
        .agg(F.min(created_on()).alias("week_start_date"), *aggregates)
        .drop("week")
        .orderBy("week_start_date")
    )
