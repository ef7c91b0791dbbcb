"""Helpers for building small test tables and comparing Spark and DuckDB results."""

import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.tables import create_local_relation, table_path


def utc_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame from tuples and a DDL schema."""
    return create_local_relation(spark, rows, StructType.fromDDL(ddl))


def create_arrow_table(table_name: str, records: Iterable[Mapping]) -> pa.Table:
    """Create an Arrow table from dicts using a source schema; omitted columns are null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(SCHEMAS[table_name]))


def create_source_df(
    spark: SparkSession, table_name: str, records: Iterable[Mapping]
) -> DataFrame:
    """Return the result of ``create_arrow_table`` as a DataFrame."""
    return spark.createDataFrame(
        create_arrow_table(table_name, records), SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all twelve source tables to ``folder`` as Parquet; omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            table_path(str(folder), name),
        )
    return str(folder)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and casting timestamps to UTC."""
    table = _with_utc_times(result)
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _with_utc_times(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    utc = pa.timestamp("us", "UTC")
    fields = [
        (f.name, utc if pa.types.is_timestamp(f.type) else f.type) for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float values first so that floating-point error does not affect the order."""

    def sort_key(row: tuple) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return repr([0 if isinstance(value, float) else value for value in row]), floats

    return sorted(rows, key=sort_key)


def _same_value(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the result contains exactly the expected rows, in any order."""
    actual_rows = _sort_rows(collect_rows(actual))
    expected_rows = _sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_same_value, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_same_result(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two results have the same column names, types and rows."""
    actual_table = _with_utc_times(actual)
    expected_table = _with_utc_times(expected)
    assert (
        actual_table.schema == expected_table.schema
    ), f"{actual_table.schema}\n!=\n{expected_table.schema}"
    assert_rows(actual_table, collect_rows(expected_table))


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    explain_string = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain_string(df._jdf.queryExecution(), "formatted")
