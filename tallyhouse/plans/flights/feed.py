"""Raw flight file I/O: JSON arrays of feed records and a headerless CSV of airports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.numbers import total
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.rows import union_by_name, union_with_label
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import read_csv, read_json_arrays, write_json_arrays
from tallyhouse.sources.schemas import SCHEMAS, STRING, build_schema
from tallyhouse.sources.tables import write_parquet

DIRECTIONS = ("arrival", "departure")

_RECORD_SCHEMA = SCHEMAS["flight_records"]
FEED_COLUMNS = [
    name for name in _RECORD_SCHEMA.names if name not in ("direction", "extract_date")
]


def _to_camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)


# The feed's twelve field names are camelCase, e.g. firstSeen and estArrivalAirport.
FEED_SCHEMA = build_schema(
    **{_to_camel_case(name): _RECORD_SCHEMA[name].dataType for name in FEED_COLUMNS}
)

_FOLDER_INDEX_SCHEMA = build_schema(direction=STRING, folder=STRING)


def read_flight_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read each direction's JSON array files and union them with a ``direction`` column."""
    records = {
        direction: read_json_arrays(spark, path, FEED_SCHEMA).toDF(*FEED_COLUMNS)
        for direction, path in paths.items()
    }
    return union_with_label(records, "direction")


def read_airport_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the airport CSV with all fourteen columns as strings."""
    return read_csv(spark, path, SCHEMAS["airport_rows"], header=False)


def write_flight_files(records: DataFrame, paths: Mapping[str, str]) -> None:
    """Write all extracts for each direction as one JSON dataset at that direction's path."""

    def write_direction(direction: str) -> None:
        flights = records.filter(F.col("direction") == direction).select(FEED_COLUMNS)
        write_json_arrays(flights.toDF(*FEED_SCHEMA.names), paths[direction])

    run_concurrently(records.sparkSession, write_direction, paths)


def write_flight_archive(records: DataFrame, path: str) -> None:
    """Write the records as JSON partitioned by direction, for any number of directions.

    Not every string is a valid directory name, so the partition key is a hash of the direction.
    A lookup table maps each hash back to its direction.
    """
    keyed_records = records.withColumn("folder", F.sha2("direction", 256))
    flights = keyed_records.select(*FEED_COLUMNS, "folder").toDF(
        *FEED_SCHEMA.names, "folder"
    )
    write_json_arrays(flights, f"{path}/flights", partition_by="folder")
    write_parquet(
        keyed_records.select(_FOLDER_INDEX_SCHEMA.names).distinct(), f"{path}/folders"
    )


def read_flight_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_flight_archive`` in one scan and restore ``direction``."""
    schema = StructType([*FEED_SCHEMA, _FOLDER_INDEX_SCHEMA["folder"]])
    flights = read_json_arrays(spark, f"{path}/flights", schema).toDF(
        *FEED_COLUMNS, "folder"
    )
    folder_index = spark.read.schema(_FOLDER_INDEX_SCHEMA).parquet(f"{path}/folders")
    return join_lookup(flights, folder_index, "folder").select(
        "direction", *FEED_COLUMNS
    )


def extract_coverage(records: DataFrame) -> DataFrame:
    """Count ``records`` and ``new_flights`` for each direction and calendar day.

    A day with 0 records indicates a missing extract. Flights are deduplicated on all feed columns
    and counted as new in their earliest extract, so the difference between the two counts reveals
    overlapping extracts and duplicate records.
    """
    extract_keys = ["direction", "extract_date"]
    date_spine = (
        records.agg(
            F.sequence(F.min("extract_date"), F.max("extract_date")).alias("days")
        )
        .select(F.explode("days").alias("extract_date"))
        .withColumn("direction", F.explode(F.lit(list(DIRECTIONS))))
    )
    flights = records.filter(F.col("direction").isin(*DIRECTIONS))
    first_occurrences = flights.groupBy("direction", *FEED_COLUMNS).agg(
        F.min("extract_date").alias("extract_date")
    )
    count_inputs = [
        date_spine,
        flights.select(*extract_keys, F.lit(1).alias("records")),
        first_occurrences.select(*extract_keys, F.lit(1).alias("new_flights")),
    ]
    return (
        union_by_name(count_inputs)
        .groupBy(extract_keys)
        .agg(
            total("records").alias("records"), total("new_flights").alias("new_flights")
        )
    )


def assemble_extracts(records: DataFrame, output_dir: str) -> DataFrame:
    """Concatenate the daily extracts into the report's input files, and return their coverage."""
    write_flight_files(
        records, {direction: f"{output_dir}/{direction}" for direction in DIRECTIONS}
    )
    return extract_coverage(records)
