"""Row-level operators for unions, upserts, counts, ranking and sampling."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import get_shuffle_parallelism


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, frame: acc.unionByName(frame, allowMissingColumns=True), frames
    )


def union_with_label(frames: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with each row's source name."""
    return union_by_name(
        frame.select(F.lit(name).alias(label_col), "*")
        for name, frame in frames.items()
    )


def with_computed(frame: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, for expensive expressions (e.g. parsers) used in downstream filters.

    Predicate pushdown through a projection copies the expression into the filter once per
    reference. Spark cannot push the filter below a generator, so each expression runs once per row.
    """
    unchanged_cols = [name for name in frame.columns if name not in columns]
    new_cols = [name for name in columns if name not in frame.columns]
    computed = F.struct(*(column.alias(name) for name, column in columns.items()))
    return frame.select(*unchanged_cols, F.inline(F.array(computed))).select(
        *frame.columns, *new_cols
    )


def latest_per_key(
    frame: DataFrame, key: str, order: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the row with the highest ``order`` value for each non-null key.

    Uses an aggregate instead of a window so hot keys are partially aggregated before the shuffle.
    """
    return (
        frame.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*columns), order).alias("latest"))
        .select(key, "latest.*")
    )


def merge_additive(
    stored: DataFrame, delta: DataFrame, keys: Sequence[str], added: Sequence[str]
) -> DataFrame:
    """Upsert ``delta`` into ``stored``, summing the ``added`` columns for matching keys.

    Sums ignore nulls. Other columns keep their stored value, even if it is null.
    """

    def build_merge_expr(name: str) -> Column:
        return (F.sum(name) if name in added else F.min_by(name, "_is_delta")).alias(
            name
        )

    combined = stored.withColumn("_is_delta", F.lit(False)).unionByName(
        delta.withColumn("_is_delta", F.lit(True))
    )
    merge_exprs = [
        build_merge_expr(name) for name in stored.columns if name not in keys
    ]
    return combined.groupBy(*keys).agg(*merge_exprs).select(stored.columns)


def count_breakdowns(
    frame: DataFrame, breakdowns: Mapping[str, Sequence[str]], count_col: str
) -> DataFrame:
    """Count rows by multiple named grouping sets in a single scan.

    ``breakdown`` names the grouping set. Its values are cast to strings in ``value_1``,
    ``value_2`` and so on.
    """
    max_columns = max(map(len, breakdowns.values()))

    def build_group_key(name: str, columns: Sequence[str]) -> Column:
        values = [*map(F.col, columns), *[F.lit(None)] * (max_columns - len(columns))]
        return F.struct(
            F.lit(name).alias("breakdown"),
            *(
                value.cast("string").alias(f"value_{i}")
                for i, value in enumerate(values, 1)
            ),
        )

    group_keys = frame.select(
        F.inline(F.array(*(build_group_key(*entry) for entry in breakdowns.items())))
    )
    return group_keys.groupBy(group_keys.columns).agg(F.count("*").alias(count_col))


def sort_with_salt(frame: DataFrame, *order: Column | str) -> DataFrame:
    """Sort like ``orderBy``, salting the sort key to spread identical rows across tasks.

    The salt is the input partition ID. The partition count is fixed because duplicates compress
    so well that adaptive query execution would treat their partitions as small and coalesce them.
    """
    return (
        frame.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(
            get_shuffle_parallelism(frame.sparkSession), *order, "_origin"
        )
        .drop("_origin")
        .sortWithinPartitions(*order)
    )


def top_k(
    frame: DataFrame, order: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows by ``order``, prepending a 1-based ``rank_col`` column.

    Each task keeps only its local top ``k``, and the window runs over just the final ``k`` rows.
    """
    top_rows = frame.orderBy(*order).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias(rank_col), "*"
    )


def sample_rows(frame: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows without replacement, numbered by ``draw_no``.

    The sample depends only on the seed and the unique ``key``, not on row order or partitioning.
    """
    return top_k(frame, [F.xxhash64(F.lit(seed), key), F.col(key)], size, "draw_no")
