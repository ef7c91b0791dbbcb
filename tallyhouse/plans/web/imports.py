"""Ingest shop tables into analytics storage, with schema, primary key and foreign key checks."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyhouse.functions.dates import format_year_month
from tallyhouse.functions.numbers import total
from tallyhouse.operators.rows import union_with_label
from tallyhouse.plans.web.rollups import created_on
from tallyhouse.session import run_concurrently
from tallyhouse.sources.database import Database
from tallyhouse.sources.schemas import SCHEMAS, STRING
from tallyhouse.sources.tables import validate_schema, table_path, write_parquet

MONTH_COLUMN = "created_month"


@dataclass(frozen=True)
class _TableKeys:
    """A table's primary key and the parent table it references by foreign key, if any."""

    primary: str
    parent: str | None = None


_SHOP_TABLES = {
    "website_sessions": _TableKeys("website_session_id"),
    "website_pageviews": _TableKeys("website_pageview_id", parent="website_sessions"),
    "web_orders": _TableKeys("order_id", parent="website_sessions"),
    "order_items": _TableKeys("order_item_id", parent="web_orders"),
    "order_item_refunds": _TableKeys("order_item_refund_id", parent="order_items"),
}


class PrimaryKeyError(ValueError):
    """Raised when a primary key contains null or duplicate values."""


def read_exported_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the shop tables from Parquet exports, inferring their schemas from the files."""
    return {
        name: spark.read.parquet(table_path(data_dir, name)) for name in _SHOP_TABLES
    }


def read_database_tables(database: Database) -> dict[str, DataFrame]:
    """Read the shop tables from the database, partitioned by primary key for parallel reads."""
    return {
        name: database.read(name, split_by=keys.primary)
        for name, keys in _SHOP_TABLES.items()
    }


def import_shop_tables(sources: Mapping[str, DataFrame], output_dir: str) -> DataFrame:
    """Overwrite the tables in ``output_dir`` and report row counts, time ranges and orphan counts.

    Nothing is overwritten unless every schema and primary key is valid. Tables are partitioned by
    ``created_month``, and ``output_dir`` can be opened as a ``Shop``. Orphan rows are retained.
    """
    tables = {name: validate_schema(sources[name], name) for name in _SHOP_TABLES}
    spark = tables["website_sessions"].sparkSession
    run_concurrently(
        spark, lambda name: _validate_primary_key(tables[name], name), tables
    )

    def import_table(name: str) -> DataFrame:
        df = tables[name].withColumn(MONTH_COLUMN, format_year_month(created_on()))
        return write_parquet(
            df, table_path(output_dir, name), partition_by=[MONTH_COLUMN]
        )

    imported = dict(
        zip(tables, run_concurrently(spark, import_table, tables), strict=True)
    )
    return union_with_label(
        {name: _summary(imported, name) for name in imported}, "table_name"
    )


def read_months(
    spark: SparkSession, data_dir: str, name: str, start: str, end: str
) -> DataFrame:
    """Read only an imported table's partitions from ``start`` to ``end`` (YYYY-MM, inclusive)."""
    schema = StructType([*SCHEMAS[name], StructField(MONTH_COLUMN, STRING)])
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    return df.filter(F.col(MONTH_COLUMN).between(start, end)).drop(MONTH_COLUMN)


def _validate_primary_key(df: DataFrame, name: str) -> None:
    key = _SHOP_TABLES[name].primary
    invalid_keys = (
        df.groupBy(key).count().filter(F.col(key).isNull() | (F.col("count") > 1))
    )
    row_count, example = invalid_keys.agg(total("count"), F.min(key)).first()
    if row_count:
        raise PrimaryKeyError(
            f"{name} has {row_count} rows with a null or repeated {key}, such as {example}"
        )


def _summary(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Return a table's row count, time range and orphan count.

    Rows are pre-aggregated by foreign key so parents with many children do not skew the join.
    """
    parent = _SHOP_TABLES[name].parent
    join_keys = [] if parent is None else [_SHOP_TABLES[parent].primary]
    stats_by_parent = (
        tables[name]
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("rows"),
            F.min("created_at").alias("first"),
            F.max("created_at").alias("last"),
        )
    )
    is_orphan = F.lit(False)
    if parent is not None:
        parent_keys = tables[parent].select(*join_keys, F.lit(True).alias("has_parent"))
        stats_by_parent = stats_by_parent.join(parent_keys, join_keys, "left")
        is_orphan = F.col(join_keys[0]).isNotNull() & F.col("has_parent").isNull()
    return stats_by_parent.agg(
        total("rows").alias("row_count"),
        F.min("first").alias("first_created_at"),
        F.max("last").alias("last_created_at"),
        total("rows", is_orphan).alias("orphan_rows"),
    )
