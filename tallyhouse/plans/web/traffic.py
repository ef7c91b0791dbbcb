"""Traffic sources, session volume trends and session-to-order conversion.

All functions take the output of ``rollups.session_traffic`` or ``rollups.hourly_traffic``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import ratio, rounded_percent, total
from tallyhouse.plans.web.rollups import (
    ORIGIN_COLUMNS,
    aggregate_by_month,
    aggregate_by_week,
    year_and_month,
)
from tallyhouse.plans.web.scope import MAIN_PAID, SEARCH_SOURCES, Segment, is_one_of


def sessions_and_orders(traffic: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``sessions`` and their ``orders``, grouped by ``keys``."""
    return traffic.groupBy(*keys).agg(
        total("sessions").alias("sessions"), total("orders").alias("orders")
    )


def with_conversion_rate(counts: DataFrame) -> DataFrame:
    """Add ``conversion_rate``: orders per session as an unrounded fraction."""
    return counts.withColumn("conversion_rate", ratio("orders", "sessions"))


def with_conversion_percent(counts: DataFrame) -> DataFrame:
    """Add ``conversion_percent``: orders per 100 sessions, rounded to two decimal places."""
    return counts.withColumn(
        "conversion_percent", rounded_percent("orders", "sessions")
    )


def top_traffic_sources(traffic: DataFrame) -> DataFrame:
    """Return session counts by source, campaign and referrer, in descending order."""
    counts = traffic.groupBy(*ORIGIN_COLUMNS).agg(total("sessions").alias("sessions"))
    return counts.orderBy(F.desc("sessions"), *ORIGIN_COLUMNS)


def conversion_rate(traffic: DataFrame, segment: Segment = MAIN_PAID) -> DataFrame:
    """Return a single row with a segment's sessions, orders and conversion rate."""
    return with_conversion_rate(sessions_and_orders(traffic.filter(segment.matches())))


def conversion_by_device(traffic: DataFrame, segment: Segment = MAIN_PAID) -> DataFrame:
    """Return a segment's conversion rate by device type, in descending order."""
    counts = sessions_and_orders(traffic.filter(segment.matches()), "device_type")
    return with_conversion_rate(counts).orderBy(
        F.desc("conversion_rate"), "device_type"
    )


def weekly_sessions(traffic: DataFrame, segment: Segment = MAIN_PAID) -> DataFrame:
    """Return a segment's weekly session counts."""
    return aggregate_by_week(
        traffic.filter(segment.matches()), total("sessions").alias("sessions")
    )


def weekly_device_sessions(
    traffic: DataFrame,
    segment: Segment = MAIN_PAID,
    devices: Sequence[str] = ("desktop", "mobile"),
) -> DataFrame:
    """Return a segment's weekly session counts, pivoted by device type."""
    agg_exprs = [
        total("sessions", is_one_of("device_type", [device])).alias(
            f"{device}_sessions"
        )
        for device in devices
    ]
    return aggregate_by_week(traffic.filter(segment.matches()), *agg_exprs)


def monthly_conversion(
    traffic: DataFrame, source: str = SEARCH_SOURCES[0]
) -> DataFrame:
    """Return monthly conversion overall and for one source, labelled in the ``traffic`` column."""
    from_source = is_one_of("utm_source", [source]).alias("from_source")
    labels = F.when(F.col("from_source"), F.lit(["all", source.lower()])).otherwise(
        F.lit(["all"])
    )
    labelled_counts = sessions_and_orders(
        traffic, from_source, *year_and_month()
    ).withColumn("traffic", F.explode(labels))
    counts = sessions_and_orders(labelled_counts, "traffic", "yr", "mo")
    return with_conversion_percent(counts).orderBy("traffic", "yr", "mo")


def monthly_split(
    traffic: DataFrame, pivot_column: str, values: Sequence[str]
) -> DataFrame:
    """Return monthly sessions, orders and conversion, pivoted on the given column values."""
    agg_exprs, columns = [], []
    for value in values:
        sessions = f"{value}_sessions"
        orders = f"{value}_orders"
        has_value = is_one_of(pivot_column, [value])
        agg_exprs.append(total("sessions", has_value).alias(sessions))
        agg_exprs.append(total("orders", has_value).alias(orders))
        columns += [
            sessions,
            orders,
            rounded_percent(orders, sessions).alias(f"{value}_percent"),
        ]
    return aggregate_by_month(traffic, *agg_exprs).select("yr", "mo", *columns)


def monthly_campaign_split(
    traffic: DataFrame,
    source: str = SEARCH_SOURCES[0],
    campaigns: tuple[str, ...] = ("nonbrand", "brand"),
) -> DataFrame:
    """Return one source's monthly conversion, pivoted by campaign."""
    campaign_traffic = traffic.filter(Segment((source,), campaigns).matches())
    return monthly_split(campaign_traffic, "utm_campaign", campaigns)


def monthly_device_split(
    traffic: DataFrame,
    segment: Segment = MAIN_PAID,
    devices: Sequence[str] = ("mobile", "desktop"),
) -> DataFrame:
    """Return a segment's monthly conversion, pivoted by device type."""
    return monthly_split(traffic.filter(segment.matches()), "device_type", devices)
