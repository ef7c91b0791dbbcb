"""CSV and JSON readers with explicit schemas, and writers whose output round-trips unchanged.

Multiline CSV values and JSON arrays make a file unsplittable, so each file is read by one task.
Large inputs should be a directory of files, which is also what these writers produce.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.sources.folders import claim_output_path
from tallyhouse.sources.schemas import LONG, STRING, build_schema
from tallyhouse.sources.tables import create_local_relation

JSON_FILE_BYTES = 32 * 1024 * 1024

# Size of the ID range that monotonically_increasing_id reserves for each partition.
_ROWS_PER_TASK = 2**33

# RFC 4180: embedded quotes are escaped by doubling, and whitespace is preserved.
_CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    header: bool = True,
    check_headings: bool = True,
) -> DataFrame:
    """Read CSV files. Empty fields are null; a header mismatch or malformed value fails the job.

    Without a header, the schema is applied by position.
    """
    reader = spark.read.schema(schema).options(
        **_CSV_DIALECT, header=header, multiLine=True
    )
    if not header:
        # Spark infers the line separator from the first line break, which may be inside a value.
        reader = reader.option("lineSep", "\n")
    return reader.options(enforceSchema=not check_headings, mode="FAILFAST").csv(path)


def read_csv_headers(spark: SparkSession, path: str) -> list[str]:
    """Return the CSV column names; a blank header at position n is named ``_cn``."""
    return (
        spark.read.options(**_CSV_DIALECT, header=True, multiLine=True)
        .csv(path)
        .columns
    )


def with_file_order(df: DataFrame, alias: str) -> DataFrame:
    """Add non-consecutive row numbers, by file name then line, to unmodified ``read_csv`` output.

    Each file is read sequentially by one task, so no sort is needed and retries are deterministic.
    """
    file_ranks = create_local_relation(
        df.sparkSession,
        enumerate(sorted(df.inputFiles())),
        build_schema(_rank=LONG, _file=STRING),
    )
    row_offset = F.monotonically_increasing_id() % _ROWS_PER_TASK
    return (
        df.withColumns({"_file": F.input_file_name(), "_line": row_offset})
        .join(file_ranks, "_file", "left")
        .select(
            *df.columns,
            (F.col("_rank") * _ROWS_PER_TASK + F.col("_line") + 1).alias(alias),
        )
    )


def write_csv(frame: DataFrame, path: str, *, header: bool = True) -> DataFrame:
    """Overwrite the CSV output at ``path`` and return a DataFrame that reads it back.

    A sorted DataFrame keeps its order when the output files are read in file name order.
    """
    # A headerless file starts with a value, so quote it to avoid confusion with a byte order mark.
    writer = frame.write.options(**_CSV_DIALECT, header=header, quoteAll=not header)
    writer.csv(claim_output_path(frame.sparkSession, path), mode="overwrite")
    return read_csv(frame.sparkSession, path, frame.schema, header=header)


def read_json_arrays(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files that each contain one JSON array of records. A malformed file fails the job."""
    return spark.read.schema(schema).options(multiLine=True, mode="FAILFAST").json(path)


def write_json_arrays(
    frame: DataFrame,
    path: str,
    file_bytes: int = JSON_FILE_BYTES,
    partition_by: str | None = None,
) -> None:
    """Overwrite ``path`` with files that each contain one JSON array of up to about ``file_bytes``.

    Spark serializes the records and each task concatenates its own, so there is no shuffle.
    The ``partition_by`` column sets the partition directory and is omitted from the records.
    """
    key = partition_by or "_folder"

    def to_json_arrays(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(batches).group_by(key, use_threads=False)
        partitions = grouped.aggregate([("record", "list")])
        concatenated = pc.binary_join(partitions["record_list"], ",")
        arrays = pc.binary_join_element_wise("[", concatenated, "]", "")
        return pa.table({key: partitions[key], "record": arrays}).to_batches()

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(b.nbytes for b in buffer) >= file_bytes:
                yield from to_json_arrays(buffer)
                buffer = []
        if buffer:
            yield from to_json_arrays(buffer)

    record_json = F.to_json(
        F.struct(*frame.drop(key).columns), {"ignoreNullFields": "false"}
    )
    records = frame.select(
        partition_by or F.lit(0).alias(key), record_json.alias("record")
    )
    arrays = records.mapInArrow(pack_batches, records.schema.toNullable())
    writer = arrays.write.partitionBy(key) if partition_by else arrays.drop(key).write
    writer.option("maxRecordsPerFile", 1).mode("overwrite").text(
        claim_output_path(frame.sparkSession, path)
    )
