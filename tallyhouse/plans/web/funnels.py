"""Conversion funnels counting the sessions that reach each step. Step order is not enforced."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import any_of, classify
from tallyhouse.functions.numbers import percent, ratio, rounded_percent, total
from tallyhouse.operators.joins import with_group_aggregates
from tallyhouse.operators.rows import with_computed
from tallyhouse.plans.web.scope import (
    LANDING_TEST_WEEKS,
    MAIN_PAID,
    SESSION_ID,
    SITE,
    URL,
    PAGEVIEW_ID,
    Period,
    Segment,
    Site,
)

CHECKOUT_STEPS = ("cart", "shipping", "billing", "thank_you")
STEPS = ("products", "product_page", *CHECKOUT_STEPS)


def _step_counts(
    steps: tuple[str, ...], reached: Callable[[str], Column]
) -> list[Column]:
    return [
        total("sessions").alias("sessions"),
        *(total("sessions", reached(step)).alias(f"to_{step}") for step in steps),
    ]


def _click_through_rates(
    divide: Callable[[str, str], Column], unit: str
) -> dict[str, Column]:
    """Build each step's click-through rate: the next step's sessions divided by its own."""
    count_columns = {"landing": "sessions"} | {step: f"to_{step}" for step in STEPS}
    return {
        f"{step}_click_{unit}": divide(count_columns[next_step], count_columns[step])
        for step, next_step in pairwise(count_columns)
    }


def conversion_funnel(journeys: DataFrame, segment: Segment = MAIN_PAID) -> DataFrame:
    """Return one row with a segment's session count and click-through rate for each step."""

    def reached(step: str) -> Column:
        return F.col(f"last_{step}").isNotNull()

    in_funnel = any_of(reached(step) for step in ("home", "lander", *STEPS))
    return (
        journeys.filter(segment.matches() & in_funnel)
        .agg(*_step_counts(STEPS, reached))
        .withColumns(_click_through_rates(ratio, "rate"))
    )


def funnel_by_landing(
    journeys: DataFrame,
    test_start: Column,
    site: Site = SITE,
    segment: Segment = MAIN_PAID,
    period: Period = LANDING_TEST_WEEKS,
) -> DataFrame:
    """Compute the funnel per landing page, using pageviews with an ID of at least ``test_start``.

    A session that viewed both pages is attributed to the home page.
    """

    def reached(step: str) -> Column:
        return F.col(f"last_{step}") >= F.col("test_start")

    landing_segment = classify(
        [
            ("saw_home_page", reached("home")),
            ("saw_lander_page", reached("lander")),
            ("not_identify", any_of(reached(step) for step in STEPS)),
        ]
    )
    return (
        journeys.filter(segment.matches() & period.covers())
        .withColumn("test_start", test_start)
        .withColumn("segment", landing_segment)
        .filter(F.col("segment").isNotNull())
        .groupBy("segment")
        .agg(*_step_counts(STEPS, reached))
        .withColumns(_click_through_rates(rounded_percent, "percent"))
    )


def product_funnel(pageviews: DataFrame, site: Site = SITE) -> DataFrame:
    """For each product page, count sessions reaching each checkout step after first viewing it."""

    def reached(step: str) -> Column:
        return F.col(f"last_{step}") > F.col("first_view")

    is_step = site.steps()
    # One row per session and product page; checkout views are grouped under a null product page.
    session_pages = (
        with_computed(pageviews, {URL: F.lower(URL)})
        .filter(any_of(is_step[step] for step in ("product_page", *CHECKOUT_STEPS)))
        .groupBy(
            SESSION_ID,
            F.when(is_step["product_page"], F.col(URL)).alias("product_page"),
        )
        .agg(
            F.lit(1).alias("sessions"),
            F.min(PAGEVIEW_ID).alias("first_view"),
            *(
                F.max(F.when(is_step[step], F.col(PAGEVIEW_ID))).alias(step)
                for step in CHECKOUT_STEPS
            ),
        )
    )
    last_views = {f"last_{step}": F.max(step) for step in CHECKOUT_STEPS}
    counts = (
        with_group_aggregates(
            session_pages, SESSION_ID, last_views, spread_by="product_page"
        )
        .filter(F.col("product_page").isNotNull())
        .groupBy("product_page")
        .agg(*_step_counts(CHECKOUT_STEPS, reached))
    )
    previous_columns = ["sessions", *(f"to_{step}" for step in CHECKOUT_STEPS[:-1])]
    return counts.withColumns(
        {
            f"{step}_percent": percent(f"to_{step}", previous_column)
            for step, previous_column in zip(
                CHECKOUT_STEPS, previous_columns, strict=True
            )
        }
    )
