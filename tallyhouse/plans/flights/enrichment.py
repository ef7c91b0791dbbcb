"""Enrich flights with the location of their remote airport.

The remote airport is the origin of an arrival or the destination of a departure. Airport codes are
matched exactly, and duplicate codes in the airport table cause join fan-out, which
``flight_match_audit`` measures.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import classify
from tallyhouse.functions.dates import epoch_to_timestamp, utc_date
from tallyhouse.functions.numbers import finite, parse_number
from tallyhouse.operators.cleaning import blanks_to_null
from tallyhouse.operators.joins import join_lookup
from tallyhouse.plans.flights.feed import DIRECTIONS

# Airport file columns in file order: the retained columns, followed by the unused ones.
AIRPORT_COLUMNS = (
    "airport_id",
    "airport_name",
    "city",
    "country",
    "short_code",
    "airport_code",
    "latitude",
    "longitude",
    "altitude",
)
UNUSED_AIRPORT_COLUMNS = (
    "utc_offset",
    "summer_time_rule",
    "time_zone",
    "kind",
    "source",
)

_LOCATION_COLUMNS = ("city", "country", "latitude", "longitude")


def normalize_airports(airport_rows: DataFrame) -> DataFrame:
    """Name the airport columns, keep the first nine, and parse the coordinates as numbers."""
    airports = airport_rows.toDF(*AIRPORT_COLUMNS, *UNUSED_AIRPORT_COLUMNS).select(
        *AIRPORT_COLUMNS
    )
    return blanks_to_null(airports).withColumns(
        {
            name: finite(parse_number(F.col(name)))
            for name in ("latitude", "longitude", "altitude")
        }
    )


def normalize_flights(records: DataFrame) -> DataFrame:
    """Rename flight columns, convert epochs to timestamps, and drop the feed's match metadata."""
    return records.select(
        "direction",
        F.col("icao24").alias("icao24_code"),
        "callsign",
        F.col("est_departure_airport").alias("departure_airport"),
        F.col("est_arrival_airport").alias("arrival_airport"),
        epoch_to_timestamp(F.col("first_seen")).alias("first_seen_timestamp"),
        epoch_to_timestamp(F.col("last_seen")).alias("last_seen_timestamp"),
    )


def _with_remote_airport(flights: DataFrame) -> DataFrame:
    direction = F.col("direction")
    remote_airport = F.when(
        direction == "arrival", F.col("departure_airport")
    ).otherwise(F.col("arrival_airport"))
    return flights.filter(direction.isin(*DIRECTIONS)).withColumn(
        "airport_code", remote_airport
    )


def _count_by_remote_airport(flights: DataFrame) -> DataFrame:
    grouped = _with_remote_airport(flights).groupBy("direction", "airport_code")
    return grouped.agg(F.count("*").alias("flights"))


def enrich_flights(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the remote airport's city, country and coordinates to normalized flights.

    These columns are null for flights with no matching airport.
    """
    locations = airports.select("airport_code", *_LOCATION_COLUMNS)
    return join_lookup(_with_remote_airport(flights), locations, "airport_code").select(
        "direction",
        "arrival_airport",
        "departure_airport",
        *_LOCATION_COLUMNS,
        "first_seen_timestamp",
        "last_seen_timestamp",
    )


def flights_by_country(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Count enriched flights by direction and country (including null), highest count first.

    Flights are pre-aggregated by airport so that busy airports do not skew the join.
    """
    return (
        _count_by_remote_airport(flights)
        .join(airports.select("airport_code", "country"), "airport_code", "left")
        .groupBy("direction", "country")
        .agg(F.sum("flights").alias("flights"))
        .orderBy("direction", F.desc("flights"), "country")
    )


def monthly_flight_routes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute flight count and mean duration in minutes by direction, departure month and route.

    Each flight is counted once: a duplicate airport code uses its alphabetically first country.
    """
    departure_time = F.col("first_seen_timestamp")
    arrival_time = F.col("last_seen_timestamp")
    minutes = (F.unix_seconds(arrival_time) - F.unix_seconds(departure_time)) / 60
    month = F.trunc(utc_date(departure_time), "month").alias("month")
    route_keys = ("departure_airport", "arrival_airport")
    route_stats = (
        _with_remote_airport(flights)
        .groupBy("direction", month, *route_keys, "airport_code")
        .agg(
            F.count("*").alias("flights"),
            F.avg(F.when(minutes > 0, minutes)).alias("mean_minutes"),
        )
    )
    countries = airports.groupBy("airport_code").agg(F.min("country").alias("country"))
    return join_lookup(route_stats, countries, "airport_code").select(
        "direction", "month", *route_keys, "country", "flights", "mean_minutes"
    )


def flight_match_audit(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Count flights by direction and lookup outcome: null code, or zero, one or several matches."""
    match_counts = airports.groupBy("airport_code").agg(F.count("*").alias("matches"))
    outcome = classify(
        [
            ("no_code", F.col("airport_code").isNull()),
            ("unknown_code", F.col("matches").isNull()),
            ("one_match", F.col("matches") == 1),
        ],
        default="several_matches",
    )
    return (
        _count_by_remote_airport(flights)
        .join(match_counts, "airport_code", "left")
        .groupBy("direction", outcome.alias("outcome"))
        .agg(
            F.sum("flights").alias("flights"),
            F.count("airport_code").alias("codes"),
            F.sum(F.col("flights") * F.coalesce("matches", F.lit(1))).alias(
                "report_rows"
            ),
        )
    )
