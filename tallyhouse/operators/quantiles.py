"""Exact quantiles at any scale, without sorting or shuffling the full dataset.

A sketch brackets each target rank between two values. Each further scan narrows the bracket
about 100-fold, until it holds few enough values for a single task to sort. Values below the
bracket are only counted, which gives exact ranks within it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.sources.workspace import materialize

MAX_CANDIDATES = 2_000_000
MAX_BROADCAST_BRACKETS = 100_000
SKETCHES_PER_MERGE = 1_000

_GRID_STEPS = 1_000
# A KLL sketch of this size has a rank error under one step, with 99% confidence. The margin is wide
# enough that a bracket practically never misses its rank; if one does, the final scan raises an error.
_SKETCH_SIZE = 4_000
_MARGIN_STEPS = 3


def approx_quantile_grids(
    df: DataFrame, keys: Sequence[str], value: Column, steps: int, **conditions: Column
) -> DataFrame:
    """Return each group's non-null count (``size``) and ``steps + 1`` approximate quantiles (``grid``).

    Sketches are merged in two stages, since one task merging the output of a million others would
    be a bottleneck. Each of ``conditions`` adds a column with the exact count of matching rows.
    """
    conditions = {"size": value.isNotNull(), **conditions}
    probabilities = F.expr(
        f"array({', '.join(f'{step / steps}D' for step in range(steps + 1))})"
    )
    grid = F.when(
        F.col("size") > 0, F.kll_sketch_get_quantile_double("sketch", probabilities)
    )
    return (
        df.withColumn("_shard", F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE))
        .groupBy(*keys, "_shard")
        .agg(
            F.kll_sketch_agg_double(value.cast("double"), _SKETCH_SIZE).alias("sketch"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
        .groupBy(*keys)
        .agg(
            F.kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"),
            *(F.sum(name).alias(name) for name in conditions),
        )
        .select(*keys, *conditions, grid.alias("grid"))
    )


def exact_quantiles(
    df: DataFrame, key: str, parts: int, max_candidates: int = MAX_CANDIDATES
) -> DataFrame:
    """Compute exact quantiles per ``key``, with ``parts`` set to 4 for quartiles, 5 for quintiles, etc.

    ``df`` must have a finite, non-null numeric column ``value`` and no nulls in ``key``.

    Returns one row per key and ``cut``, from 1 to ``parts - 1``. Among the n sorted values, the cut
    point is at zero-based position ``cut * (n - 1) / parts``: ``lower`` is the value at or before
    it, in the input type, and ``quantile`` is linearly interpolated towards the next value.
    """
    if max_candidates < 3:
        raise ValueError("a bracket needs room for at least three values")
    brackets = _initial_brackets(df, key, parts)
    while True:
        brackets = materialize(brackets)
        num_brackets, max_bracket_size = brackets.agg(
            F.count("*"), F.max("candidates")
        ).first()
        lookup = (
            F.broadcast(brackets)
            if num_brackets <= MAX_BROADCAST_BRACKETS
            else brackets
        )
        bracketed = df.join(lookup, key)
        if max_bracket_size is None or max_bracket_size <= max_candidates:
            return _resolve_quantiles(bracketed, key)
        brackets = _refine_brackets(bracketed, key)


def _initial_brackets(df: DataFrame, key: str, parts: int) -> DataFrame:
    scaled_position = F.col("cut") * (F.col("size") - 1)
    grids = (
        approx_quantile_grids(df, [key], F.col("value"), _GRID_STEPS)
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.lit(parts - 1))))
        .withColumns(
            {
                "rank": F.call_function("div", scaled_position, F.lit(parts)),
                "weight": scaled_position % parts / parts,
                "below": F.lit(0),
                "low": F.lit(float("-inf")),
                "high": F.lit(float("inf")),
            }
        )
    )
    return _tighten_bounds(grids, key)


def _refine_brackets(bracketed: DataFrame, key: str) -> DataFrame:
    # Exclude the endpoints so that a heavily duplicated value cannot stall convergence.
    value = F.col("value").cast("double")
    interior_value = F.when((value > F.col("low")) & (value < F.col("high")), value)
    grids = approx_quantile_grids(
        bracketed,
        [key, "cut", "rank", "weight", "low", "high"],
        interior_value,
        _GRID_STEPS,
        below=value <= F.col("low"),
    )
    return _tighten_bounds(grids, key)


def _tighten_bounds(grids: DataFrame, key: str) -> DataFrame:
    """Narrow ``low`` and ``high`` to grid points that still enclose the target rank and the next."""
    offset = F.col("rank") - F.col("below")
    values_per_step = F.col("size") / _GRID_STEPS
    low_index = F.floor(F.try_divide(offset, values_per_step)) - _MARGIN_STEPS
    high_index = F.ceil(F.try_divide(offset + 2, values_per_step)) + _MARGIN_STEPS
    low = F.when(low_index >= 0, F.col("grid")[F.least(low_index, F.lit(_GRID_STEPS))])
    high = F.when(
        high_index <= _GRID_STEPS, F.col("grid")[F.greatest(high_index, F.lit(0))]
    )
    return grids.select(
        key,
        "cut",
        "rank",
        "weight",
        low.otherwise(F.col("low")).alias("low"),
        high.otherwise(F.col("high")).alias("high"),
        ((high_index - low_index + _MARGIN_STEPS) * values_per_step).alias(
            "candidates"
        ),
    )


def _resolve_quantiles(bracketed: DataFrame, key: str) -> DataFrame:
    """Compute quantiles from cumulative value counts, grouping values below each bracket as null."""
    value = F.col("value").cast("double")
    candidate = F.when(value >= F.col("low"), F.col("value")).alias("candidate")
    window = Window.partitionBy(key, "cut").orderBy(F.asc_nulls_first("candidate"))
    cumulative_counts = (
        bracketed.filter(value <= F.col("high"))
        .groupBy(key, "cut", "rank", "weight", candidate)
        .agg(F.count("*").alias("copies"))
        .withColumn("next_rank", F.sum("copies").over(window))
    )

    def get_value_at_rank(rank: Column) -> Column:
        contains_rank = rank.between(
            F.col("next_rank") - F.col("copies"), F.col("next_rank") - 1
        )
        matched_value = F.max(F.when(contains_rank, F.col("candidate")))
        return F.coalesce(
            matched_value, F.raise_error("a quantile lies outside its bracket")
        )

    adjacent_values = cumulative_counts.groupBy(key, "cut", "weight").agg(
        get_value_at_rank(F.col("rank")).alias("lower"),
        get_value_at_rank(F.col("rank") + F.ceil("weight")).alias("upper"),
    )
    lower = F.col("lower").cast("double")
    upper = F.col("upper").cast("double")
    quantile = lower + (upper - lower) * F.col("weight")
    return adjacent_values.select(key, "cut", "lower", quantile.alias("quantile"))
