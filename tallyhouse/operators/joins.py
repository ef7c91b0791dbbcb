"""Joins that keep tasks balanced when the join key is skewed."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.rows import with_computed

BROADCAST_BYTES = 64 * 1024 * 1024
LOOKUP_SALTS = 64
GROUP_SALTS = 1024

_SALT_COLUMN = "_salt"


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the size of the rows as JSON, a conservative estimate of their size in memory."""
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return df.agg(F.sum(F.octet_length(row_json))).first()[0] or 0


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Left join ``facts`` to a much smaller lookup table, whose size is estimated first.

    A lookup within ``broadcast_bytes`` is broadcast. A larger one is replicated once per salt, so
    that fact rows with a hot or null key are spread across ``LOOKUP_SALTS`` tasks.
    """
    lookup = lookup.filter(F.col(key).isNotNull())
    if _estimate_size_bytes(lookup) <= broadcast_bytes:
        return facts.join(F.broadcast(lookup), key, "left")

    # Salting by input partition spreads even identical rows and is stable across task retries.
    salted_facts = facts.withColumn(_SALT_COLUMN, F.spark_partition_id() % LOOKUP_SALTS)
    replicated_lookup = lookup.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_SALTS - 1)))
    )
    return salted_facts.join(replicated_lookup, [key, _SALT_COLUMN], "left").drop(
        _SALT_COLUMN
    )


def with_group_aggregates(
    df: DataFrame, key: str, aggregates: Mapping[str, Column], spread_by: str
) -> DataFrame:
    """Add per-key ``aggregates`` to every row, like a window partitioned by ``key``.

    A window processes all rows of a key in one task. Here they are salted by ``spread_by``, and
    the aggregates are replicated only to the salts the key uses, so small keys add no overhead.
    Rows with a null key get null aggregates.
    """
    # Passing every column through one generator stops Spark from optimizing ``df`` separately for
    # each side of the join, so both sides can reuse its scans and shuffles.
    columns = {name: F.col(name) for name in df.columns}
    salted = with_computed(
        df, columns | {_SALT_COLUMN: F.pmod(F.hash(spread_by), GROUP_SALTS)}
    )
    replicated_aggregates = (
        salted.groupBy(key)
        .agg(
            F.collect_set(_SALT_COLUMN).alias(_SALT_COLUMN),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .withColumn(_SALT_COLUMN, F.explode(_SALT_COLUMN))
    )
    return salted.join(replicated_aggregates, [key, _SALT_COLUMN], "left").select(
        *df.columns, *aggregates
    )


def in_key_range(reference: DataFrame, key: str) -> Column:
    """Return a predicate for ``key`` lying between its minimum and maximum in ``reference``."""
    min_key, max_key = reference.agg(F.min(key), F.max(key)).first()
    return F.col(key).between(F.lit(min_key), F.lit(max_key))


def filter_by_key_range(df: DataFrame, reference: DataFrame, key: str) -> DataFrame:
    """Filter out rows whose key is outside the min/max key range of ``reference``.

    No row that would join is lost. When ids increase over time and ``reference`` covers a few weeks,
    most rows are pruned before any shuffle, and the scan skips files entirely outside the range.
    """
    return df.filter(in_key_range(reference, key))
