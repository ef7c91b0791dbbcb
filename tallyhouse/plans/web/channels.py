"""Channel reports comparing paid search sources, and unpaid channels with paid ones.

All functions take the output of ``rollups.session_traffic`` or ``rollups.hourly_traffic``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import rounded_percent, total
from tallyhouse.plans.web.rollups import (
    ORIGIN_COLUMNS,
    aggregate_by_month,
    aggregate_by_week,
)
from tallyhouse.plans.web.scope import (
    PAID_SEARCH,
    SEARCH_REFERRERS,
    SEARCH_SOURCES,
    Segment,
    channel_group,
)
from tallyhouse.plans.web.traffic import sessions_and_orders, with_conversion_percent


def _sessions_per_source(sources: Sequence[str]) -> list[Column]:
    return [
        total("sessions", Segment((source,)).matches()).alias(f"{source}_sessions")
        for source in sources
    ]


def weekly_channel_portfolio(
    traffic: DataFrame, segment: Segment = PAID_SEARCH
) -> DataFrame:
    """Count a segment's weekly sessions, in total and per source."""
    return aggregate_by_week(
        traffic.filter(segment.matches()),
        total("sessions").alias("sessions"),
        *_sessions_per_source(segment.sources),
    )


def channel_mobile_share(
    traffic: DataFrame, segment: Segment = PAID_SEARCH
) -> DataFrame:
    """Compute the percentage of mobile sessions for each source in a segment."""
    return (
        traffic.filter(segment.matches())
        .groupBy("utm_source")
        .agg(
            total("sessions").alias("sessions"),
            total("sessions", F.col("device_type") == "mobile").alias(
                "mobile_sessions"
            ),
        )
        .withColumn("mobile_percent", rounded_percent("mobile_sessions", "sessions"))
    )


def channel_device_conversion(
    traffic: DataFrame, segment: Segment = PAID_SEARCH
) -> DataFrame:
    """Compute a segment's conversion percentage per device and source."""
    counts = sessions_and_orders(
        traffic.filter(segment.matches()), "device_type", "utm_source"
    )
    return with_conversion_percent(counts)


def weekly_channel_device_ratio(
    traffic: DataFrame,
    segment: Segment = PAID_SEARCH,
    devices: Sequence[str] = ("desktop", "mobile"),
) -> DataFrame:
    """Compute the second source's sessions as a percentage of the first's, per week and device."""
    if len(segment.sources) != 2:
        raise ValueError(f"the ratio needs exactly two sources, not {segment.sources}")
    counts, columns = [], []
    for device in devices:
        for source in segment.sources:
            subsegment = Segment(sources=(source,), devices=(device,))
            counts.append(
                total("sessions", subsegment.matches()).alias(f"{source}_{device}")
            )
        first, second = (f"{source}_{device}" for source in segment.sources)
        columns += [
            first,
            second,
            rounded_percent(second, first).alias(f"{device}_percent"),
        ]
    weekly = aggregate_by_week(
        traffic.filter(segment.matches()), total("sessions").alias("sessions"), *counts
    )
    return weekly.select("week_start_date", "sessions", *columns)


def channel_groups(
    traffic: DataFrame, search_referrers: Sequence[str] = SEARCH_REFERRERS
) -> DataFrame:
    """Count sessions per source, campaign and referrer, and add the channel group."""
    counts = traffic.groupBy(*ORIGIN_COLUMNS).agg(total("sessions").alias("sessions"))
    return counts.select(channel_group(search_referrers).alias("channel_group"), "*")


def free_channel_ratios(
    traffic: DataFrame, search_referrers: Sequence[str] = SEARCH_REFERRERS
) -> DataFrame:
    """Count monthly brand, organic and direct sessions, also as percentages of paid nonbrand."""
    groups = ("paid_nonbrand", "paid_brand", "organic_search", "direct_type_in")
    monthly = aggregate_by_month(
        traffic.withColumn("channel_group", channel_group(search_referrers)),
        *(
            total("sessions", F.col("channel_group") == group).alias(group)
            for group in groups
        ),
    )
    return monthly.withColumns(
        {
            "brand_percent": rounded_percent("paid_brand", "paid_nonbrand"),
            "organic_percent": rounded_percent("organic_search", "paid_nonbrand"),
            "direct_percent": rounded_percent("direct_type_in", "paid_nonbrand"),
        }
    )


def monthly_channel_sessions(
    traffic: DataFrame, sources: Sequence[str] = SEARCH_SOURCES
) -> DataFrame:
    """Count monthly sessions for each paid source, organic (any unpaid referrer) and direct."""
    is_unpaid = F.col("utm_source").isNull()
    has_referrer = F.col("http_referer").isNotNull()
    return aggregate_by_month(
        traffic,
        *_sessions_per_source(sources),
        total("sessions", is_unpaid & has_referrer).alias("organic_sessions"),
        total("sessions", is_unpaid & ~has_referrer).alias("direct_sessions"),
    )
