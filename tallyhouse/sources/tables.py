"""Read Parquet source tables and write results to directories or catalog tables."""

import json
import secrets
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.folders import Folder, claim_output_path
from tallyhouse.sources.schemas import SCHEMAS


class SchemaMismatchError(ValueError):
    """Raised when a table's schema differs from the expected schema."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema. The file listing is fixed at call time."""
    schema = SCHEMAS[name]
    # Spark appends discovered partition columns to the schema; the select drops them.
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, name))
        .select(schema.names)
    )


def validate_schema(df: DataFrame, name: str) -> DataFrame:
    """Return ``df`` in declared column order, or raise if any column name or type differs."""
    expected = {(field.name, field.dataType.simpleString()) for field in SCHEMAS[name]}
    actual = set(df.dtypes)
    if actual != expected:
        raise SchemaMismatchError(
            f"{name} lacks {sorted(expected - actual)} and has undeclared {sorted(actual - expected)}"
        )
    return df.select(SCHEMAS[name].names)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file or growing directory as a stream, oldest file first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Folder(spark, path).is_file():
        # The file source rejects a single file path, but accepts a glob that matches it.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table as a stream with its declared schema."""
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def write_parquet(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``path`` with ``frame`` and return a DataFrame that reads the written files."""
    frame.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        claim_output_path(frame.sparkSession, path), partitionBy=list(partition_by)
    )
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def append_parquet(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Append rows to the Parquet dataset at ``path``.

    By default all writes share one staging directory and commit any files left by a killed write.
    A random attempt ID gives this write its own staging directory to prevent that.
    """
    writer = frame.write.option(
        "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
    )
    writer.parquet(path, mode="append", partitionBy=list(partition_by))


def save_table(frame: DataFrame, name: str, path: str) -> DataFrame:
    """Overwrite ``path``, point the catalog table ``name`` at it, and return the table.

    Files at the table's previous location are not deleted.
    """
    spark = frame.sparkSession
    if "." not in name:
        # Qualify the name so that a temporary view cannot shadow the table.
        name = f"{spark.catalog.currentDatabase()}.{name}"
    exists = spark.catalog.tableExists(name)
    if exists and spark.table(name).dtypes != frame.dtypes:
        raise SchemaMismatchError(f"a table {name} with other columns exists already")

    write_parquet(frame, path)
    location = Folder(spark, path).uri
    if exists:
        sql_args = {"name": name, "location": location}
        spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :location", args=sql_args)
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, location, "parquet", frame.schema)
    return spark.table(name)


def swap_table(frame: DataFrame, name: str, folder: str) -> DataFrame:
    """Run ``save_table`` as a blue-green swap, keeping the old data readable during the write.

    Writes alternate between two subdirectories, so a failed load leaves the table unchanged.
    """
    spark, active_location = frame.sparkSession, ""
    if spark.catalog.tableExists(name):
        metadata = spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", args={"name": name}
        )
        active_location = json.loads(metadata.first()[0])["location"]
    return save_table(
        frame, name, f"{folder}/{'even' if active_location.endswith('/odd') else 'odd'}"
    )


def create_database(spark: SparkSession, name: str, path: str) -> None:
    """Create a catalog database at ``path`` unless one of that name exists."""
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
        args={"name": name, "path": Folder(spark, path).uri},
    )


def create_local_relation(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Embed a few rows in the query plan, so Spark knows their size and needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
