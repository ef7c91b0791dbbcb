"""Traffic seasonality by month, week, weekday and hour, aggregated across all years.

All functions take the output of ``rollups.session_traffic`` or ``rollups.hourly_traffic``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import sunday_week, utc_hour
from tallyhouse.functions.numbers import total
from tallyhouse.plans.web.rollups import created_on
from tallyhouse.plans.web.traffic import sessions_and_orders, with_conversion_percent

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def monthly_seasonality(traffic: DataFrame) -> DataFrame:
    """Return sessions, orders and conversion percentage by month of the year."""
    counts = sessions_and_orders(traffic, F.month(created_on()).alias("mo"))
    return with_conversion_percent(counts).orderBy("mo")


def weekly_seasonality(traffic: DataFrame) -> DataFrame:
    """Return sessions, orders and conversion percentage by week of the year."""
    counts = traffic.groupBy(sunday_week(created_on()).alias("week_no")).agg(
        F.min(created_on()).alias("week_start_date"),
        total("sessions").alias("sessions"),
        total("orders").alias("orders"),
    )
    return with_conversion_percent(counts).orderBy("week_no")


def hour_weekday_pattern(traffic: DataFrame) -> DataFrame:
    """Average sessions by hour and weekday, excluding dates with no sessions in that hour."""

    def avg_for_weekday(weekday: int) -> Column:
        avg_sessions = F.avg(F.when(F.weekday("day") == weekday, F.col("sessions")))
        return F.round(avg_sessions).cast("bigint")

    return (
        traffic.groupBy(
            created_on().alias("day"), utc_hour(F.col("created_at")).alias("hr")
        )
        .agg(total("sessions").alias("sessions"))
        .groupBy("hr")
        .agg(
            *(
                avg_for_weekday(weekday).alias(name)
                for weekday, name in enumerate(WEEKDAYS)
            )
        )
        .orderBy("hr")
    )
