"""Ratios, currency and number parsing. Invalid input yields null, with or without ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"

# Stricter than a cast, which would also accept 'NaN', 'Infinity', '1d' and hexadecimal.
_DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,3})?\s*$"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _exact_ratio(part: Column | str, whole: Column | str) -> Column:
    """Divide as decimals so that rounding ties are represented exactly."""
    return F.try_divide(
        _to_column(part).cast("decimal(22,2)"), _to_column(whole).cast("decimal(19,0)")
    )


def ratio(part: Column | str, whole: Column | str) -> Column:
    """Return ``part / whole`` as a double, or null if the divisor is zero."""
    return F.try_divide(
        _to_column(part).cast("double"), _to_column(whole).cast("double")
    )


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return ``part`` as a percentage of ``whole``, or null if the divisor is zero."""
    return ratio(_to_column(part).cast("double") * 100, whole)


def rounded_ratio(amount: Column | str, count: Column | str) -> Column:
    """Return ``amount / count`` rounded half up to two decimals, or null if ``count`` is zero."""
    return F.round(_exact_ratio(amount, count), 2).cast("double")


def rounded_percent(
    part: Column | str, count: Column | str, *, half_even: bool = False
) -> Column:
    """Return ``100 * part / count`` to two decimals, rounding half up unless ``half_even``."""
    round_fn = F.bround if half_even else F.round
    return round_fn(_exact_ratio(_to_column(part) * 100, count), 2).cast("double")


def total(measure: Column | str, where: Column | None = None) -> Column:
    """Sum ``measure`` over the rows matching ``where``, returning 0 if there are none."""
    values = (
        _to_column(measure) if where is None else F.when(where, _to_column(measure))
    )
    return F.coalesce(F.sum(values), F.lit(0))


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < math.inf, number)


def truncate(number: Column) -> Column:
    """Truncate a floating-point number to a bigint, or return null on overflow."""
    return F.when((number >= -(2.0**63)) & (number < 2.0**63), number).cast("bigint")


def parse_number(text: Column, data_type: str = "double") -> Column:
    """Parse a decimal string, or return null if it is malformed or does not fit ``data_type``."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type))


def parse_currency(text: Column) -> Column:
    """Parse a currency string such as ``$1,234.50``, rounding half up to cents."""
    return parse_number(F.translate(text, "$, ", ""), MONEY_TYPE)
