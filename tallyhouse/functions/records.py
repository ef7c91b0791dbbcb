"""Row-level expressions over multiple columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column name for use in SQL, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def any_null(columns: Iterable[str]) -> Column:
    """Return true where at least one of the columns is null."""
    return F.expr(
        " OR ".join(f"{quote_identifier(name)} IS NULL" for name in columns) or "false"
    )


def any_not_null(columns: Iterable[str]) -> Column:
    """Return true where at least one of the columns is not null."""
    return F.expr(
        " OR ".join(f"{quote_identifier(name)} IS NOT NULL" for name in columns)
        or "false"
    )


def fingerprint(columns: Iterable[str]) -> list[Column]:
    """Return two hash columns that can be shuffled instead of the full row.

    With 128 bits, the probability of any collision among a trillion distinct rows is about 1e-15.
    """
    # xxhash64 skips nulls, so add null flags to distinguish (a, null) from (null, a).
    hash_inputs = ", ".join(
        f"{quote_identifier(name)}, {quote_identifier(name)} IS NULL"
        for name in columns
    )
    return [
        F.expr(f"xxhash64({seed}, {hash_inputs}) AS fingerprint_{seed}")
        for seed in (1, 2)
    ]
