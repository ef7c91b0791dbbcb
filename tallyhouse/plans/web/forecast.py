"""Seasonal forecast of hourly sessions, used to plan support staffing for peak demand.

Each hourly forecast is the product of the prior year's level on that date, year-over-year growth
and an hour-of-week weight. Spark aggregates the history to the few hundred counts the model needs.
"""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import SECONDS_PER_HOUR, timestamp_literal, utc_date
from tallyhouse.sources.tables import write_parquet
from tallyhouse.sources.workspace import materialize

SEASON_START, SEASON_DAYS = date(2013, 11, 1), 61
BASELINE_DAYS, GROWTH_DAYS = 56, 140

_YEAR, _WEEK_HOURS = 365, 7 * 24
_LOOKBACK_DAYS = _YEAR + GROWTH_DAYS
# The kernel is narrow enough to preserve peaks that last only a few days.
_SMOOTHING_KERNEL = np.array([1, 2, 3, 2, 1])


def _count_sessions_by_slot(
    hourly: DataFrame, slot: Column, num_slots: int
) -> np.ndarray:
    """Return the session count for each slot from 0 to ``num_slots - 1``."""
    counts = np.zeros(num_slots)
    filtered = hourly.filter(slot.between(0, num_slots - 1))
    for slot_index, session_count in filtered.groupBy(slot).sum("n").collect():
        counts[slot_index] = session_count
    return counts


def _forecast_daily_levels(
    daily: np.ndarray, weekday_weights: np.ndarray, days: int
) -> np.ndarray:
    """Forecast daily session levels from past counts, with day-of-week seasonality removed."""
    weights = weekday_weights[np.arange(-_LOOKBACK_DAYS, 0) % 7] * (
        np.cumsum(daily) > 0
    )
    # Measure growth only over recent days for which the shop was already open a year earlier.
    base_days = np.flatnonzero(weights[:GROWTH_DAYS])

    def mean_level(indices: np.ndarray | slice) -> float:
        return daily[indices].sum() / (weights[indices].sum() or 1)

    if len(base_days) < 14:
        return np.full(days, mean_level(slice(-BASELINE_DAYS, None)))
    observed, expected = (
        np.convolve(series, _SMOOTHING_KERNEL, "same")[-_YEAR:]
        for series in (daily, weights)
    )
    prior_year_levels = np.divide(
        observed, expected, np.zeros(_YEAR), where=expected > 0
    )
    growth, (years, day_offsets) = mean_level(base_days + _YEAR) / mean_level(
        base_days
    ), np.divmod(np.arange(days), _YEAR)
    return prior_year_levels[day_offsets] * growth ** (years + 1)


def forecast_sessions(
    sessions: DataFrame, start: date = SEASON_START, days: int = SEASON_DAYS
) -> DataFrame:
    """Return actual ``sessions``, ``forecast`` and ``baseline`` per ``hour_start`` in the period.

    The model is fit only on sessions before ``start``. The baseline is the mean for the same hour
    of the week over the last ``BASELINE_DAYS``. With less than a year of history, annual
    seasonality cannot be estimated and the forecast carries the recent level forward.
    """
    origin = F.unix_seconds(timestamp_literal(start.isoformat()))
    hour = F.col("hour")
    hour_offset = F.floor(
        (F.unix_seconds("created_at") - origin) / SECONDS_PER_HOUR
    ).alias("hour")
    hourly = materialize(sessions.groupBy(hour_offset).agg(F.count("*").alias("n")))
    history = hourly.filter(hour < 0)
    hour_of_week = F.pmod(hour, _WEEK_HOURS)

    weekly_profile = _count_sessions_by_slot(history, hour_of_week, _WEEK_HOURS)
    weekly_profile *= 7 / (weekly_profile.sum() or 1)
    daily = _count_sessions_by_slot(
        history, F.floor(hour / 24) + _LOOKBACK_DAYS, _LOOKBACK_DAYS
    )
    levels = _forecast_daily_levels(
        daily, weekly_profile.reshape(7, 24).sum(axis=1), days
    )
    recent = _count_sessions_by_slot(
        history.filter(hour >= -24 * BASELINE_DAYS), hour_of_week, _WEEK_HOURS
    )

    forecast_hours = np.arange(24 * days)
    predictions = {
        "hour": forecast_hours,
        "forecast": levels[forecast_hours // 24]
        * weekly_profile[forecast_hours % _WEEK_HOURS],
        "baseline": recent[forecast_hours % _WEEK_HOURS] * 7 / BASELINE_DAYS,
    }
    return (
        sessions.sparkSession.createDataFrame(pa.table(predictions))
        .join(hourly, "hour", "left")
        .select(
            F.timestamp_seconds(origin + hour * SECONDS_PER_HOUR).alias("hour_start"),
            F.zeroifnull("n").alias("sessions"),
            "forecast",
            "baseline",
        )
    )


def forecast_errors(hourly: DataFrame) -> DataFrame:
    """Compute the sum of squared errors of the forecast and baseline at hourly and daily grain."""
    error = F.col("predicted") - F.col("sessions")
    return (
        hourly.unpivot(
            ["hour_start", "sessions"], ["forecast", "baseline"], "method", "predicted"
        )
        .groupBy("method", utc_date(F.col("hour_start")))
        .agg(
            F.sum(error * error).alias("hourly"), F.pow(F.sum(error), 2).alias("daily")
        )
        .groupBy("method")
        .agg(F.sum("hourly").alias("hourly_error"), F.sum("daily").alias("daily_error"))
    )


def store_forecast(
    sessions: DataFrame,
    output_dir: str,
    start: date = SEASON_START,
    days: int = SEASON_DAYS,
) -> tuple[DataFrame, DataFrame]:
    """Overwrite ``output_dir/forecast`` and ``output_dir/errors``, and return both DataFrames."""
    hourly = write_parquet(
        forecast_sessions(sessions, start, days), f"{output_dir}/forecast"
    )
    return hourly, write_parquet(forecast_errors(hourly), f"{output_dir}/errors")
