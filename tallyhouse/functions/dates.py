"""Date and time expressions. Calendar fields use UTC regardless of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import truncate

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Epoch seconds of the first instant of year 1 and the last of year 9999.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

SERIAL_DATE_EPOCH = date(1900, 1, 1)


def timestamp_literal(value: str | datetime) -> Column:
    """Build a timestamp literal from an ISO string or datetime, treating naive values as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    return F.lit(value if value.tzinfo else value.replace(tzinfo=UTC))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return (F.pmod(F.unix_seconds(timestamp), SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast(
        "int"
    )


def floor_time(timestamp: Column, seconds: int) -> Column:
    """Round a timestamp down to the start of its tumbling window of length ``seconds``."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, seconds))


def format_year_month(day: Column) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.substring(day.cast("string"), 1, 7)


def week_start(day: Column) -> Column:
    """Return the Sunday that starts a date's week, or January 1 of its year if that is later."""
    return F.greatest(F.date_sub(day, F.dayofweek(day) - 1), F.trunc(day, "year"))


def sunday_week(day: Column) -> Column:
    """Return the week of the year, 0 to 53. Week 1 starts on the year's first Sunday."""
    return ((F.dayofyear(day) + 7 - F.dayofweek(day)) / 7).cast("int")


def epoch_to_timestamp(
    seconds: Column, first: int = MIN_EPOCH_SECONDS, last: int = MAX_EPOCH_SECONDS
) -> Column:
    """Convert epoch seconds to a timestamp, or null if outside ``first`` to ``last`` inclusive."""
    return F.timestamp_seconds(F.when(seconds.between(first, last), seconds))


def parse_date(text: Column) -> Column:
    """Parse the first ten characters as a ``YYYY-MM-DD`` date, or return null if invalid."""
    prefix = F.substring(text, 1, 10)
    return F.when(prefix.rlike(r"^(?!0000)\d{4}-\d{2}-\d{2}"), prefix.try_cast("date"))


def serial_to_date(serial: Column, origin: date = SERIAL_DATE_EPOCH) -> Column:
    """Convert whole days since ``origin`` to a date, or null if outside the years 1 to 9999."""
    days = truncate(serial)
    in_range = days.between((date.min - origin).days, (date.max - origin).days)
    return F.date_add(F.lit(origin), F.when(in_range, days).cast("int"))


def age_at(birth_date: Column, as_of: date) -> Column:
    """Return the age in completed years on ``as_of``."""
    birth_month_day = F.month(birth_date) * 100 + F.dayofmonth(birth_date)
    is_before_birthday = birth_month_day > as_of.month * 100 + as_of.day
    return as_of.year - F.year(birth_date) - is_before_birthday.cast("int")


def age_class(age: Column) -> Column:
    """Round an age to the nearest ten, half to even: 25 becomes 20, and 35 and 45 become 40."""
    return F.bround(age, -1)
