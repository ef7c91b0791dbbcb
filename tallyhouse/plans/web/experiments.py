"""Page A/B tests: per-arm metrics, statistical significance, and order and revenue impact."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import MONEY_TYPE, ratio, total
from tallyhouse.operators.joins import in_key_range, filter_by_key_range
from tallyhouse.operators.rows import union_with_label
from tallyhouse.plans.web.rollups import (
    lowercase_sessions,
    lowercase_views,
    order_totals,
)
from tallyhouse.plans.web.scope import (
    BILLING_IMPACT_PERIOD,
    BILLING_TEST,
    BILLING_TEST_WEEKS,
    LANDING_IMPACT_PERIOD,
    LANDING_IMPACT_MONTHS,
    LANDING_TEST,
    SESSION_ID,
    URL,
    PAGEVIEW_ID,
    PageTest,
    Period,
    Segment,
    is_one_of,
    is_page,
)
from tallyhouse.plans.web.traffic import with_conversion_percent, with_conversion_rate

# Critical value for a two-sided test at the 5% significance level.
Z_SCORE_THRESHOLD = 1.96


def first_view(pageviews: DataFrame, url: str) -> DataFrame:
    """Return one row with the page's first pageview ID, which marks the start of its test."""
    return lowercase_views(pageviews).filter(is_page(url)).agg(F.min(PAGEVIEW_ID))


def _session_ids(sessions: DataFrame, segment: Segment, period: Period) -> DataFrame:
    return (
        lowercase_sessions(sessions)
        .filter(segment.matches() & period.covers())
        .select(SESSION_ID)
    )


def _value_for_page(page_column: str, url: str, value: Column) -> Column:
    """Build an aggregate that selects ``value`` from the page's single row, or null if absent."""
    return F.max(F.when(is_one_of(page_column, [url]), value))


def arm_totals(
    sessions: DataFrame,
    pageviews: DataFrame,
    orders: DataFrame,
    test: PageTest,
    test_start: Column | None = None,
) -> DataFrame:
    """Count ``sessions``, ``orders`` and ``converted`` sessions for each tested ``page``.

    Only pageviews with an ID of at least ``test_start`` are included; it defaults to the variant's
    first pageview ID. A session that viewed both pages counts in both arms.
    """
    if test_start is None:
        test_start = first_view(pageviews, test.variant).scalar()
    eligible = _session_ids(sessions, test.segment, test.period)
    in_range = in_key_range(eligible, SESSION_ID)
    exposures = (
        lowercase_views(pageviews.filter(in_range))
        .filter(is_page(test.control, test.variant))
        .filter(F.col(PAGEVIEW_ID) >= test_start)
        .groupBy(SESSION_ID)
        .agg(
            F.bool_or(is_page(test.control)).alias("saw_control"),
            F.bool_or(is_page(test.variant)).alias("saw_variant"),
        )
    )
    viewed_pages = F.array(
        F.when(F.col("saw_control"), test.control.lower()),
        F.when(F.col("saw_variant"), test.variant.lower()),
    )
    return (
        exposures.join(eligible, SESSION_ID, "semi")
        .join(order_totals(orders.filter(in_range)), SESSION_ID, "left")
        .select(F.explode(viewed_pages).alias("page"), "orders")
        .filter(F.col("page").isNotNull())
        .groupBy("page")
        .agg(
            F.count("*").alias("sessions"),
            total("orders").alias("orders"),
            F.count("orders").alias("converted"),
        )
    )


def landing_conversion_test(arms: DataFrame) -> DataFrame:
    """Compute each landing page's conversion rate from ``arm_totals``, as a percentage."""
    counts = arms.select(F.col("page").alias("landing_page"), "sessions", "orders")
    return with_conversion_percent(counts)


def billing_test_conversion(arms: DataFrame) -> DataFrame:
    """Compute each billing page's conversion rate from ``arm_totals``, as a fraction."""
    counts = arms.select(F.col("page").alias("billing_page"), "sessions", "orders")
    return with_conversion_rate(counts)


def ab_test_significance(
    sessions: DataFrame,
    pageviews: DataFrame,
    orders: DataFrame,
    tests: Mapping[str, PageTest],
    threshold: float = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Run a pooled two-proportion z-test on the share of converted sessions in each test."""

    def pivot_arm_totals(test: PageTest) -> DataFrame:
        return arm_totals(sessions, pageviews, orders, test).agg(
            *(
                total(metric, is_one_of("page", [url])).alias(f"{arm}_{metric}")
                for arm, url in (("control", test.control), ("test", test.variant))
                for metric in ("sessions", "converted")
            )
        )

    p_pooled = ratio(
        F.col("control_converted") + F.col("test_converted"),
        F.col("control_sessions") + F.col("test_sessions"),
    )
    inverse_sizes = ratio(F.lit(1), "control_sessions") + ratio(
        F.lit(1), "test_sessions"
    )
    lift = ratio("test_converted", "test_sessions") - ratio(
        "control_converted", "control_sessions"
    )
    return (
        union_with_label(
            {name: pivot_arm_totals(test) for name, test in tests.items()}, "test_name"
        )
        .withColumn(
            "z_score", ratio(lift, F.sqrt(p_pooled * (1 - p_pooled) * inverse_sizes))
        )
        .withColumn(
            "significant", F.coalesce(F.abs("z_score") > threshold, F.lit(False))
        )
    )


def incremental_orders(
    arms: DataFrame,
    sessions: DataFrame,
    pageviews: DataFrame,
    test: PageTest = LANDING_TEST,
    impact_period: Period = LANDING_IMPACT_PERIOD,
    months: float = LANDING_IMPACT_MONTHS,
) -> DataFrame:
    """Estimate incremental orders as conversion lift times sessions since the control was retired.

    ``arms`` is the test's ``arm_totals`` output. Only sessions in ``impact_period`` are counted.
    Returns one row, which includes the incremental orders averaged over ``months``.
    """
    eligible = _session_ids(sessions, test.segment, impact_period)
    control_sessions = (
        lowercase_views(filter_by_key_range(pageviews, eligible, SESSION_ID))
        .filter(is_page(test.control))
        .select(SESSION_ID)
        .distinct()
    )
    # Collect the last ID as a literal so it is computed once and can prune the sessions scan.
    last_id = (
        eligible.join(control_sessions, SESSION_ID).agg(F.max(SESSION_ID)).first()[0]
    )
    last_control_id = F.lit(last_id).cast("long")
    sessions_since = F.lit(
        eligible.filter(F.col(SESSION_ID) > last_control_id).count()
    ).cast("long")

    conversion_rate = ratio("orders", "sessions")
    return (
        arms.agg(
            _value_for_page("page", test.control, conversion_rate).alias(
                "control_rate"
            ),
            _value_for_page("page", test.variant, conversion_rate).alias("test_rate"),
        )
        .withColumn("lift", F.col("test_rate") - F.col("control_rate"))
        .withColumns(
            {
                "sessions_since": sessions_since,
                "last_control_session_id": last_control_id,
            }
        )
        .withColumn("incremental_orders", F.col("lift") * F.col("sessions_since"))
        .withColumn("orders_per_month", F.col("incremental_orders") / months)
    )


def billing_revenue_per_session(
    pageviews: DataFrame,
    orders: DataFrame,
    test: PageTest = BILLING_TEST,
    period: Period = BILLING_TEST_WEEKS,
) -> DataFrame:
    """Compute revenue per session for each tested page viewed in ``period``.

    Pageviews are deduplicated by session and page so repeat views do not double-count orders.
    """
    views = lowercase_views(pageviews).filter(
        period.covers() & is_page(test.control, test.variant)
    )
    return (
        views.select(SESSION_ID, F.col(URL).alias("billing_page"))
        .distinct()
        .join(
            order_totals(filter_by_key_range(orders, views, SESSION_ID)),
            SESSION_ID,
            "left",
        )
        .groupBy("billing_page")
        .agg(
            F.count("*").alias("sessions"),
            F.sum("revenue").cast(MONEY_TYPE).alias("revenue"),
        )
        .withColumn("revenue_per_session", ratio("revenue", "sessions"))
    )


def billing_test_value(
    revenue_by_page: DataFrame,
    pageviews: DataFrame,
    test: PageTest = BILLING_TEST,
    month: Period = BILLING_IMPACT_PERIOD,
) -> DataFrame:
    """Return one row estimating the test's monthly value.

    The value is the lift in ``billing_revenue_per_session`` times both pages' views in ``month``.
    """
    views = lowercase_views(pageviews.filter(month.covers()))
    view_count = (
        views.filter(is_page(test.control, test.variant)).agg(F.count("*")).scalar()
    )
    revenue = F.col("revenue_per_session")
    return (
        revenue_by_page.agg(
            _value_for_page("billing_page", test.control, revenue).alias(
                "control_revenue"
            ),
            _value_for_page("billing_page", test.variant, revenue).alias(
                "test_revenue"
            ),
        )
        .withColumn("lift", F.col("test_revenue") - F.col("control_revenue"))
        .withColumn("billing_pageviews", view_count)
        .withColumn("monthly_value", F.col("lift") * F.col("billing_pageviews"))
    )
