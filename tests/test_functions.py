"""Test column functions against manually computed values and Python's datetime module."""

from datetime import date, timedelta
from decimal import Decimal
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import dates, numbers
from tallyhouse.functions.conditions import classify
from tallyhouse.functions.records import any_not_null, any_null, fingerprint
from tests.support import utc_timestamp, create_df, collect_rows


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "lenient"])
def maps(request, spark):
    """Return a helper asserting that a column function maps each key of ``cases`` to its value.

    Runs in a non-UTC session time zone, with ANSI mode both enabled and disabled.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")

    def assert_maps(column_fn, data_type, cases):
        input_df = create_df(session, f"x {data_type}", [(value,) for value in cases])
        outputs = [
            value for (value,) in collect_rows(input_df.select(column_fn(F.col("x"))))
        ]
        assert dict(zip(cases, outputs, strict=True)) == cases

    return assert_maps


def test_sunday_based_weeks_match_strftime(maps):
    days = [date(2010, 1, 1) + timedelta(offset) for offset in range(3_000)]
    maps(dates.sunday_week, "date", {day: int(day.strftime("%U")) for day in days})

    week_starts = {}
    maps(
        dates.week_start,
        "date",
        {d: week_starts.setdefault(d.strftime("%Y%U"), d) for d in days},
    )


def test_timestamp_functions_use_utc(maps):
    year_end = utc_timestamp("2012-12-31T23:59:59.9")
    before_epoch = utc_timestamp("1969-12-31T23:30:05")
    maps(
        dates.utc_date,
        "timestamp",
        {year_end: date(2012, 12, 31), before_epoch: date(1969, 12, 31)},
    )
    maps(
        dates.utc_hour,
        "timestamp",
        {year_end: 23, before_epoch: 23, utc_timestamp("2013-01-01"): 0},
    )
    maps(
        lambda x: dates.floor_time(x, 10),
        "timestamp",
        {before_epoch: utc_timestamp("1969-12-31T23:30")},
    )
    maps(
        lambda x: x == dates.timestamp_literal("2013-01-01"),
        "timestamp",
        {utc_timestamp("2013-01-01"): True},
    )


def test_epoch_to_timestamp_returns_null_when_out_of_range(maps):
    cases = {
        dates.MIN_EPOCH_SECONDS: utc_timestamp("0001-01-01"),
        dates.MIN_EPOCH_SECONDS - 1: None,
        dates.MAX_EPOCH_SECONDS: utc_timestamp("9999-12-31T23:59:59"),
        2**63 - 1: None,
    }
    maps(dates.epoch_to_timestamp, "bigint", cases)


def test_parse_date_accepts_only_complete_valid_dates(maps):
    invalid = dict.fromkeys(
        ["2017-02-30", "2017-2-3", "1990-06", "0000-01-01", "", None]
    )
    valid = {"2016-02-29": date(2016, 2, 29), "1980-01-05 99:99": date(1980, 1, 5)}
    maps(dates.parse_date, "string", valid | invalid)


def test_serial_to_date_with_default_and_custom_origin(maps):
    cases = {41245.9: date(2012, 12, 4), -0.5: date(1900, 1, 1), 1e9: None, inf: None}
    maps(dates.serial_to_date, "double", cases)
    spreadsheet_origin = date(1899, 12, 30)
    spreadsheet_cases = {41245: date(2012, 12, 2)}
    maps(
        lambda x: dates.serial_to_date(x, spreadsheet_origin),
        "double",
        spreadsheet_cases,
    )


def test_age_counts_completed_years_and_age_class_rounds_half_to_even(maps):
    ages = {
        date(1997, 12, 20): 25,
        date(1997, 12, 21): 24,
        date(2000, 2, 29): 22,
        None: None,
    }
    maps(lambda birth_date: dates.age_at(birth_date, date(2022, 12, 20)), "date", ages)
    maps(dates.age_class, "int", {24: 20, 25: 20, 26: 30, 35: 40, 45: 40, 55: 60})


def test_parses_currency_and_numeric_strings(maps):
    valid = {
        "$1,234.50 ": Decimal("1234.50"),
        "0.125": Decimal("0.13"),
        "-$5": Decimal(-5),
    }
    maps(
        numbers.parse_currency,
        "string",
        valid | dict.fromkeys(["tbc", "$", "9" * 17, "NaN"]),
    )
    maps(
        numbers.parse_number,
        "string",
        {"-1.5": -1.5} | dict.fromkeys(["1d", "Inf", "0x1p3"]),
    )
    maps(numbers.parse_number, "string", {"2e3": 2000.0, "Infinity": None})


def test_truncation_and_non_finite_handling(maps):
    maps(
        numbers.truncate,
        "double",
        {7.9: 7, -7.9: -7, 2.0**63: None, nan: None, -inf: None},
    )
    maps(numbers.finite, "double", {1.5: 1.5, nan: None, inf: None, -inf: None})


def test_ratios_handle_rounding_ties_and_division_by_zero(maps):
    maps(
        lambda total: numbers.ratio(F.lit(1), total),
        "bigint",
        {4: 0.25, 0: None, None: None},
    )
    # 201 / 20,000 is exactly 1.005%, but its double representation is slightly smaller.
    maps(
        lambda n: numbers.rounded_percent(F.lit(201), n),
        "bigint",
        {20_000: 1.01, 0: None},
    )
    maps(
        lambda numerator: numbers.rounded_percent(
            numerator, F.lit(20_000), half_even=True
        ),
        "bigint",
        {201: 1.0, 203: 1.02},
    )


def test_classify_uses_first_matching_rule(maps):
    def classify_size(x):
        return classify([("large", x > 10), ("medium", x > 5)], default="other")

    maps(classify_size, "int", {11: "large", 6: "medium", 1: "other", None: "other"})


def test_row_level_expressions_handle_nulls_and_column_boundaries(spark):
    values = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    df = create_df(spark, "`a.b` string, `c d` string", values)
    assert df.select(fingerprint(df.columns)).distinct().count() == len(values)
    assert df.filter(any_null(df.columns)).count() == 3
    assert df.filter(any_not_null(df.columns)).count() == 5
