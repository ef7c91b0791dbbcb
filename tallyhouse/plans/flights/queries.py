"""Flight queries that run with default settings on the tables in a data directory."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.flights import enrichment, feed
from tallyhouse.plans.flights.reports import FlightWarehouse
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.workspace import new_run_dir


def _read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.normalize_flights(read_table(spark, data_dir, "flight_records"))


def _read_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.normalize_airports(read_table(spark, data_dir, "airport_rows"))


def enrich_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every arrival and departure with the location of its remote airport."""
    return enrichment.enrich_flights(
        _read_flights(spark, data_dir), _read_airports(spark, data_dir)
    )


def flights_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals from and departures to each country without writing any output."""
    return enrichment.flights_by_country(
        _read_flights(spark, data_dir), _read_airports(spark, data_dir)
    )


def monthly_flight_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly flight counts and mean duration per route for a dashboard."""
    return enrichment.monthly_flight_routes(
        _read_flights(spark, data_dir), _read_airports(spark, data_dir)
    )


def flight_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the airport lookup for unmatched flights and join fan-out."""
    return enrichment.flight_match_audit(
        _read_flights(spark, data_dir), _read_airports(spark, data_dir)
    )


def assemble_flight_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine daily extracts into a JSON dataset per direction and return coverage per extract."""
    records = read_table(spark, data_dir, "flight_records")
    return feed.assemble_extracts(records, new_run_dir(spark, "flight_extracts"))


def flight_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the warehouse for each of the feed's last two days and summarize its six tables."""
    records = read_table(spark, data_dir, "flight_records")
    airport_rows = read_table(spark, data_dir, "airport_rows")
    latest_date = (
        records.agg(F.max("extract_date")).first()[0] or datetime.now(UTC).date()
    )
    warehouse = FlightWarehouse(
        spark, new_run_dir(spark, "flight_warehouse"), "flight_warehouse"
    )
    for run_date in (latest_date - timedelta(days=1), latest_date):
        warehouse.refresh(records, airport_rows, run_date)
    return warehouse.summary()
