"""Ingestion of the customer spreadsheets from their CSV exports."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyhouse.plans.customers.cleaning import JUNK_TEXT_COLUMN, ROW_NO
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import read_csv_headers, read_csv, with_file_order
from tallyhouse.sources.schemas import SCHEMAS, UNNAMED_PREFIX
from tallyhouse.sources.tables import SchemaMismatchError, write_parquet
from tallyhouse.sources.workspace import new_run_dir

CUSTOMER_TABLES = (
    "customer_demographics",
    "customer_addresses",
    "customer_transactions",
)
ALL_SPREADSHEETS = (*CUSTOMER_TABLES, "prospects")

# Map abbreviated spreadsheet headers to their schema column names.
HEADER_ALIASES = {"default": JUNK_TEXT_COLUMN, "rank": "list_rank"}

_BLANK_HEADER_PATTERN = re.compile(r"^_c(?=\d+$)")


def column_name(header: str) -> str:
    """Convert a header to a column name, e.g. 'DOB' to ``dob``, 'Unnamed: 13' to ``unnamed_13``."""
    name = re.sub(r"\W+", "_", header.strip().lower())
    name = _BLANK_HEADER_PATTERN.sub(UNNAMED_PREFIX, name)
    name = re.sub(r"^past_3_years_\w+_purchases$", "past_3_years_purchases", name)
    return HEADER_ALIASES.get(name, name)


def read_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the CSV export of ``table`` with its declared schema, matching columns by header.

    Columns may be in any order, and junk columns are optional. If ``row_no`` is missing, rows are
    numbered in file order.
    """
    schema = SCHEMAS[table]
    header_to_col = {
        header: column_name(header) for header in read_csv_headers(spark, path)
    }
    missing_cols = [name for name in schema.names if name not in header_to_col.values()]
    missing_optional = [
        name
        for name in missing_cols
        if name == JUNK_TEXT_COLUMN or name.startswith(UNNAMED_PREFIX)
    ]
    missing_required = [
        name for name in missing_cols if name not in (*missing_optional, ROW_NO)
    ]
    unexpected_headers = [
        header for header, name in header_to_col.items() if name not in schema.names
    ]
    if missing_required or unexpected_headers:
        raise SchemaMismatchError(
            f"{path} lacks {missing_required} and has undeclared {unexpected_headers}"
        )

    csv_fields = [
        StructField(header, schema[name].dataType)
        for header, name in header_to_col.items()
    ]
    # Spark can validate each file's headers against the schema, but only if none is blank.
    can_validate_headers = not any(map(_BLANK_HEADER_PATTERN.match, header_to_col))
    frame = read_csv(
        spark, path, StructType(csv_fields), check_headings=can_validate_headers
    )
    frame = frame.toDF(*header_to_col.values())
    if ROW_NO in missing_cols:
        frame = with_file_order(frame, ROW_NO)
    null_cols = {
        name: F.lit(None).cast(schema[name].dataType) for name in missing_optional
    }
    return frame.withColumns(null_cols).select(schema.names)


def land_exports(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """Parse each export once and stage it as Parquet, so later scans can be split and pruned."""
    staging_dir = new_run_dir(spark, "customer_exports")

    def stage_table(table: str) -> DataFrame:
        return write_parquet(
            read_export(spark, paths[table], table), f"{staging_dir}/{table}"
        )

    return dict(zip(paths, run_concurrently(spark, stage_table, paths), strict=True))
