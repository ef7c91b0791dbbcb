"""Expressions for combining conditions and labelling rows by rule."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. The result is false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. The result is true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def classify(rules: Iterable[tuple[str, Column]], default: str | None = None) -> Column:
    """Return the label of the first matching ``(label, condition)`` rule, or ``default``."""
    labels = [F.when(condition, label) for label, condition in rules]
    return F.coalesce(*labels, F.lit(default).cast("string"))
