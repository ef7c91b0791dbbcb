"""Analysis scope: time ranges, traffic segments, site pages, A/B tests and launches.

Sources, campaigns, devices and URLs are compared case-insensitively, but are never trimmed.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import all_of, classify
from tallyhouse.functions.dates import timestamp_literal

SESSION_ID = "website_session_id"
PAGEVIEW_ID = "website_pageview_id"
URL = "pageview_url"

SEARCH_SOURCES = ("gsearch", "bsearch")
SEARCH_REFERRERS = ("https://www.gsearch.example", "https://www.bsearch.example")


def is_one_of(column: str, values: Iterable[str]) -> Column:
    """Check whether an already lowercased column is in ``values``, which may be in any case."""
    return F.col(column).isin([value.lower() for value in values])


def is_page(*urls: str) -> Column:
    """Return a predicate matching pageviews of any of the given URLs."""
    return is_one_of(URL, urls)


def channel_group(search_referrers: Iterable[str] = SEARCH_REFERRERS) -> Column:
    """Return a session's marketing channel, or null if no rule matches."""
    is_unpaid = F.col("utm_source").isNull()
    return classify(
        [
            ("organic_search", is_unpaid & is_one_of("http_referer", search_referrers)),
            ("paid_brand", F.col("utm_campaign") == "brand"),
            ("paid_nonbrand", F.col("utm_campaign") == "nonbrand"),
            ("direct_type_in", is_unpaid & F.col("http_referer").isNull()),
        ]
    )


@dataclass(frozen=True)
class Period:
    """A ``created_at`` range. A date without a time means midnight UTC; ``None`` is unbounded."""

    start: str | datetime | None = None
    end: str | datetime | None = None
    include_end: bool = True

    def covers(self) -> Column:
        """Return a predicate matching rows created within the period."""
        created_at = F.col("created_at")
        conditions = []
        if self.start is not None:
            conditions.append(created_at >= timestamp_literal(self.start))
        if self.end is not None:
            end = timestamp_literal(self.end)
            conditions.append(
                created_at <= end if self.include_end else created_at < end
            )
        return all_of(conditions)


@dataclass(frozen=True)
class Segment:
    """A session filter on source, campaign and device. An empty tuple matches all, even null."""

    sources: tuple[str, ...] = ()
    campaigns: tuple[str, ...] = ()
    devices: tuple[str, ...] = ()

    def matches(self) -> Column:
        """Return a predicate matching sessions in the segment."""
        filters = {
            "utm_source": self.sources,
            "utm_campaign": self.campaigns,
            "device_type": self.devices,
        }
        return all_of(
            is_one_of(column, values) for column, values in filters.items() if values
        )


@dataclass(frozen=True)
class Site:
    """The URLs of the conversion funnel, from landing page to order confirmation."""

    home: str = "/home"
    lander: str = "/lander-1"
    products: str = "/products"
    product_prefix: str = "/product/"
    cart: str = "/cart"
    shipping: str = "/shipping"
    billing: tuple[str, ...] = ("/billing", "/billing-2")
    thank_you: str = "/thank-you-for-your-order"

    def landings(self) -> dict[str, Column]:
        """Return a pageview predicate for each landing page."""
        return {"home": is_page(self.home), "lander": is_page(self.lander)}

    def steps(self) -> dict[str, Column]:
        """Return a pageview predicate for each funnel step after the landing page, in order."""
        return {
            "products": is_page(self.products),
            "product_page": F.col(URL).startswith(self.product_prefix.lower()),
            "cart": is_page(self.cart),
            "shipping": is_page(self.shipping),
            "billing": is_page(*self.billing),
            "thank_you": is_page(self.thank_you),
        }


@dataclass(frozen=True)
class PageTest:
    """An A/B test of two pages, limited to sessions in ``segment`` created during ``period``."""

    control: str
    variant: str
    segment: Segment = Segment()
    period: Period = Period()


@dataclass(frozen=True)
class Launch:
    """A change released at ``cutover`` and evaluated from ``start`` to ``end``, inclusive."""

    start: str | datetime
    cutover: str | datetime
    end: str | datetime

    def period(self) -> Period:
        """Return the full comparison period."""
        return Period(self.start, self.end)

    def sides(self) -> dict[str, Column]:
        """Return predicates for the periods before (``pre``) and after (``post``) the cutover."""
        return {
            "pre": Period(self.start, self.cutover, include_end=False).covers(),
            "post": Period(self.cutover, self.end).covers(),
        }

    def side(self) -> Column:
        """Return a ``period`` label: 'pre', 'post', or null outside the comparison period."""
        return classify(self.sides().items()).alias("period")


ALL_TIME = Period()
ALL_TRAFFIC = Segment()
MAIN_PAID = Segment(sources=SEARCH_SOURCES[:1], campaigns=("nonbrand",))
PAID_SEARCH = Segment(sources=SEARCH_SOURCES, campaigns=("nonbrand",))
SITE = Site()

# The shop's A/B tests and launches, used as defaults by the analyses.
LANDING_TEST = PageTest(
    SITE.home, SITE.lander, MAIN_PAID, Period(end="2012-07-28", include_end=False)
)
LANDING_TEST_WEEKS = Period("2012-06-19", "2012-07-28")
LANDING_IMPACT_PERIOD = Period(end="2012-11-27", include_end=False)
LANDING_IMPACT_MONTHS = 4
BILLING_TEST = PageTest(
    *SITE.billing, period=Period(end="2012-11-10", include_end=False)
)
BILLING_TEST_WEEKS = Period("2012-09-10", "2012-11-10")
BILLING_IMPACT_PERIOD = Period("2012-10-27", "2012-11-27")
SECOND_PRODUCT_LAUNCH = Launch("2012-10-06", "2013-01-06", "2013-04-06")
CROSS_SELL_LAUNCH = Launch("2013-08-25", "2013-09-25", "2013-10-25")
THIRD_PRODUCT_LAUNCH = Launch("2013-11-12", "2013-12-12", "2014-01-12")
FIRST_PRODUCTS = (1, 2)
FIRST_PRODUCT_PAGES = ("/product/otter", "/product/heron")
