"""Order-dependent operators that avoid processing an entire table or hot key in a single task.

Each splits the ordering column into consecutive ranges, processes the ranges in parallel, and
carries state across range boundaries using one row per range.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.quantiles import approx_quantile_grids
from tallyhouse.operators.rows import union_by_name
from tallyhouse.session import get_shuffle_parallelism

# Ranges are hash-partitioned, so several per task are needed to balance the load.
RANGES_PER_TASK = 4
MAX_RANGES = 10_000
# Keys with fewer rows than this are not worth splitting.
MIN_HOT_ROWS = 2_000

_RANGE_COLUMN = "_range"


def _range_count(frame: DataFrame, ranges: int | None) -> int:
    return ranges or min(
        RANGES_PER_TASK * get_shuffle_parallelism(frame.sparkSession), MAX_RANGES
    )


def _build_range_bucketizer(frame: DataFrame, order: str, ranges: int) -> Bucketizer:
    """Build a bucketizer that splits ``order`` into ranges with roughly equal row counts.

    The approximate boundaries affect only load balancing, not the results.
    """
    grid = approx_quantile_grids(frame, [], F.col(order), ranges).first()["grid"]
    boundaries = sorted(set(grid or [0.0]))
    return Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol=order,
        outputCol=_RANGE_COLUMN,
    )


def _find_hot_keys(events: DataFrame, key: str, ranges: int) -> list:
    """Return up to ``ranges`` of the largest hot keys; any further key has no more rows than a range."""
    key_counts = events.groupBy(key).count().filter(F.col("count") >= MIN_HOT_ROWS)
    return [row[key] for row in key_counts.orderBy(F.desc("count")).take(ranges)]


def forward_fill(
    frame: DataFrame, columns: Sequence[str], order: str, ranges: int | None = None
) -> DataFrame:
    """Fill nulls in ``columns`` with the last non-null value, leaving leading nulls unchanged.

    ``order`` must be a numeric, non-null and unique column.
    """
    bucketed = _build_range_bucketizer(
        frame, order, _range_count(frame, ranges)
    ).transform(frame)
    last_values = bucketed.groupBy(_RANGE_COLUMN).agg(
        *(
            F.max_by(name, F.when(F.col(name).isNotNull(), F.col(order))).alias(name)
            for name in columns
        )
    )
    # One row per range, so this unpartitioned window sorts at most about MAX_RANGES rows.
    preceding_ranges = Window.orderBy(_RANGE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover_columns = [
        F.last(name, True).over(preceding_ranges).alias(name) for name in columns
    ]
    carryover = last_values.select(
        _RANGE_COLUMN, F.struct(*carryover_columns).alias("_carried")
    )

    range_window = (
        Window.partitionBy(_RANGE_COLUMN)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.withColumns(
            {name: F.last(name, True).over(range_window) for name in columns}
        )
        .join(carryover, _RANGE_COLUMN, "left")
        .withColumns(
            {name: F.coalesce(name, F.col("_carried")[name]) for name in columns}
        )
        .select(frame.columns)
    )


def with_lead(
    events: DataFrame,
    key: str,
    order: str,
    value: str,
    alias: str,
    ranges: int | None = None,
) -> DataFrame:
    """Add the ``value`` of the key's next event as ``alias``, or null for its last event.

    This is a skew-tolerant ``lead`` that shuffles the events once. Only hot keys are split into
    ranges, and each range gets a copy of the next range's first event. ``key`` must be non-null,
    and ``order`` must be a numeric, non-null and unique column.
    """
    ranges = _range_count(events, ranges)
    is_hot = F.col(key).isin(_find_hot_keys(events, key, ranges))
    bucketed = _build_range_bucketizer(events.filter(is_hot), order, ranges).transform(
        events
    )

    lookahead_rows = (
        bucketed.filter(is_hot)
        .groupBy(key, _RANGE_COLUMN)
        .agg(F.min(order).alias(order), F.min_by(value, order).alias(value))
        .withColumn(
            _RANGE_COLUMN,
            F.lag(_RANGE_COLUMN).over(Window.partitionBy(key).orderBy(_RANGE_COLUMN)),
        )
        .withColumn("_borrowed", F.lit(True))
    )
    return (
        union_by_name(
            [
                bucketed.withColumn(
                    _RANGE_COLUMN, F.when(is_hot, F.col(_RANGE_COLUMN))
                ),
                lookahead_rows,
            ]
        )
        .withColumn(
            alias,
            F.lead(value).over(Window.partitionBy(key, _RANGE_COLUMN).orderBy(order)),
        )
        .filter(F.col("_borrowed").isNull())
        .select(*events.columns, alias)
    )


def with_preceding_max(
    frame: DataFrame, order: str, value: str, alias: str, range_expr: Column
) -> DataFrame:
    """Add the maximum ``value`` over all preceding rows as ``alias``, or null for the first row.

    ``order`` must be non-null and unique. ``range_expr`` must be non-decreasing in ``order`` and have
    low cardinality (e.g. the day of a timestamp), because a single task sorts one row per range.
    """
    preceding_bounds = (Window.unboundedPreceding, -1)
    bucketed = frame.withColumn(_RANGE_COLUMN, range_expr)
    carryover = (
        bucketed.groupBy(_RANGE_COLUMN)
        .agg(F.max(value).alias("_carried"))
        .withColumn(
            "_carried",
            F.max("_carried").over(
                Window.orderBy(_RANGE_COLUMN).rowsBetween(*preceding_bounds)
            ),
        )
    )
    range_window = (
        Window.partitionBy(_RANGE_COLUMN).orderBy(order).rowsBetween(*preceding_bounds)
    )
    return (
        bucketed.withColumn(alias, F.max(value).over(range_window))
        .join(carryover, _RANGE_COLUMN, "left")
        .select(*frame.columns, F.greatest(alias, "_carried").alias(alias))
    )
