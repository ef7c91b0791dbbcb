"""Build the six flight report outputs from raw files, or refresh them daily in a warehouse."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.operators.rows import union_with_label
from tallyhouse.plans.flights import enrichment
from tallyhouse.plans.flights.feed import read_airport_file, read_flight_files
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import create_database, swap_table, write_parquet

log = logging.getLogger(__name__)

DAYS_REPORTED = 365


class ResultNames(NamedTuple):
    """Names of the three outputs for one flight direction."""

    flights: str
    total: str
    countries: str


RESULT_NAMES = {
    "arrival": ResultNames(
        "arrival_airport", "num_flights_arriving", "top_countries_arriving"
    ),
    "departure": ResultNames(
        "departure_airport", "num_flights_departing", "top_countries_departing"
    ),
}


def save_results(
    records: DataFrame, airport_rows: DataFrame, output: str
) -> dict[str, DataFrame]:
    """Overwrite each direction's enriched flights, total and country counts; return them by name.

    Counts are derived from the saved flights, so the input is read once and the three outputs are
    always consistent.
    """
    enriched = enrichment.enrich_flights(
        enrichment.normalize_flights(records),
        enrichment.normalize_airports(airport_rows),
    )

    def save_direction(direction: str) -> dict[str, DataFrame]:
        names = RESULT_NAMES[direction]
        flights = enriched.filter(F.col("direction") == direction).drop("direction")
        saved = {names.flights: write_parquet(flights, f"{output}/{names.flights}")}

        country_counts = (
            saved[names.flights].groupBy("country").agg(F.count("*").alias("flights"))
        )
        sorted_counts = country_counts.orderBy(F.desc("flights"), "country")
        saved[names.countries] = write_parquet(
            sorted_counts, f"{output}/{names.countries}"
        )

        total_flights = saved[names.countries].agg(total("flights").alias("flights"))
        saved[names.total] = write_parquet(total_flights, f"{output}/{names.total}")
        return saved

    arrivals, departures = run_concurrently(
        records.sparkSession, save_direction, RESULT_NAMES
    )
    return arrivals | departures


@dataclass(frozen=True)
class FlightReportConfig:
    """Input and output paths for the flight report."""

    arrivals: str
    departures: str
    airports: str
    output: str


def run_flight_report(spark: SparkSession, config: FlightReportConfig) -> DataFrame:
    """Write the six outputs from raw files and return flight counts by direction and country."""
    records = read_flight_files(
        spark, {"arrival": config.arrivals, "departure": config.departures}
    )
    saved = save_results(
        records, read_airport_file(spark, config.airports), config.output
    )
    country_counts = {
        direction: saved[names.countries].withColumn(
            "direction_total", saved[names.total].scalar()
        )
        for direction, names in RESULT_NAMES.items()
    }
    return union_with_label(country_counts, "direction").orderBy(
        "direction", F.desc("flights"), "country"
    )


class WarehouseLoadError(RuntimeError):
    """Raised when the listed ``tables`` failed to load. All other tables loaded successfully."""

    def __init__(self, tables: list[str]) -> None:
        super().__init__(f"could not load {', '.join(tables)}")
        self.tables = tables


@dataclass(frozen=True)
class FlightWarehouse:
    """Six catalog tables in ``dataset``, with data files and saved results under ``folder``."""

    spark: SparkSession
    folder: str
    dataset: str

    def refresh(
        self,
        records: DataFrame,
        airport_rows: DataFrame,
        run_date: date,
        days: int = DAYS_REPORTED,
    ) -> None:
        """Recompute and load the results for extracts in the ``days`` ending on ``run_date``."""
        start_date = run_date - timedelta(days=days - 1)
        recent = records.filter(F.col("extract_date").between(start_date, run_date))
        self.replace_tables(
            save_results(recent, airport_rows, f"{self.folder}/results")
        )

    def replace_tables(self, results: Mapping[str, DataFrame]) -> None:
        """Overwrite each table with its result.

        A table that fails to load keeps its existing rows and does not block the others.
        ``WarehouseLoadError`` is raised after all loads have been attempted.
        """
        create_database(self.spark, self.dataset, f"{self.folder}/tables")

        def try_load_table(name: str) -> bool:
            try:
                swap_table(
                    results[name],
                    f"{self.dataset}.{name}",
                    f"{self.folder}/tables/{name}",
                )
            except (Py4JJavaError, PySparkException):
                log.exception("could not load %s.%s", self.dataset, name)
                return False
            return True

        outcomes = zip(
            results, run_concurrently(self.spark, try_load_table, results), strict=True
        )
        if failed := [name for name, loaded in outcomes if not loaded]:
            raise WarehouseLoadError(failed)

    def summary(self) -> DataFrame:
        """Return the row count and total number of flights for each loaded table."""
        counts = {
            name: self.spark.table(f"{self.dataset}.{name}").agg(
                F.count("*").alias("row_count"),
                (F.count("*") if name == names.flights else total("flights")).alias(
                    "flights"
                ),
            )
            for names in RESULT_NAMES.values()
            for name in names
        }
        return union_with_label(counts, "table_name")
