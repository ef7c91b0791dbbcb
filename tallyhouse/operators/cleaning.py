"""Cleaning steps for spreadsheet exports, designed to be chained with ``DataFrame.transform``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.records import quote_identifier
from tallyhouse.sources.schemas import UNNAMED_PREFIX


def unnamed_columns(frame: DataFrame) -> list[str]:
    """Return the columns that had no header in the export."""
    return [name for name in frame.columns if name.startswith(UNNAMED_PREFIX)]


def drop_unnamed(frame: DataFrame) -> DataFrame:
    """Drop the columns that had no header in the export."""
    return frame.drop(*unnamed_columns(frame))


def blanks_to_null(frame: DataFrame) -> DataFrame:
    """Replace empty strings and NaN with null."""
    blank_literals = {
        "string": "''",
        "float": "float('NaN')",
        "double": "double('NaN')",
    }
    return frame.withColumns(
        {
            name: F.expr(
                f"if({quote_identifier(name)} = {blank_literals[data_type]}, NULL, {quote_identifier(name)})"
            )
            for name, data_type in frame.dtypes
            if data_type in blank_literals
        }
    )


def fill_from_column(frame: DataFrame, column: str, source: str) -> DataFrame:
    """Fill nulls in ``column`` with the value of ``source`` in the same row."""
    return frame.withColumn(column, F.coalesce(column, source))


def standardize_values(
    frame: DataFrame, column: str, spellings: Mapping[str, str]
) -> DataFrame:
    """Map exact matches in ``column`` to their standard spelling, leaving other values unchanged."""
    return frame.replace(dict(spellings), subset=[column])


def exclude_status(frame: DataFrame, column: str, statuses: Sequence[str]) -> DataFrame:
    """Filter out rows with any of ``statuses``, then drop ``column``. Null statuses are kept."""
    status = F.col(column)
    return frame.filter(status.isNull() | ~status.isin(*statuses)).drop(column)
