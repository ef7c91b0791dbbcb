"""Job entry points. ``cli`` exposes each as a command, with keyword-only parameters as options.

``data`` is a directory of source tables, ``output`` is a path owned by the job, and ``topic`` is
either a directory of message files or ``kafka://host:port/name``. A job may return a result or
summary DataFrame for the CLI to display.
"""

import inspect
import json
from collections.abc import Callable
from dataclasses import is_dataclass, replace
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.customers import (
    cleaning,
    lifecycle,
    prospects,
    quality,
    recommendations,
    rfm,
    studies,
)
from tallyhouse.plans.customers import queries as customer_queries
from tallyhouse.plans.customers.exports import ALL_SPREADSHEETS
from tallyhouse.plans.flights import feed
from tallyhouse.plans.flights import queries as flight_queries
from tallyhouse.plans.flights.reports import (
    FlightReportConfig,
    FlightWarehouse,
    run_flight_report,
)
from tallyhouse.plans.web import conversion_model, facts, forecast, imports, reports
from tallyhouse.plans.web import queries as web_queries
from tallyhouse.plans.web.reach import PageReach
from tallyhouse.plans.web.scope import Period
from tallyhouse.plans.web.shop import Shop
from tallyhouse.plans.web.views import register_views
from tallyhouse.sources.database import Database
from tallyhouse.sources.incremental import BatchLog
from tallyhouse.sources.tables import read_table, stream_table, write_parquet
from tallyhouse.sources.topics import open_topic
from tallyhouse.streaming import queries as streaming_queries
from tallyhouse.streaming import sales
from tallyhouse.streaming.bounces import LandingBouncesPipeline
from tallyhouse.streaming.daily_sales import DailySalesPipeline
from tallyhouse.streaming.ingest import MessageIngestPipeline
from tallyhouse.streaming.publish import publish_transactions
from tallyhouse.streaming.runner import console_sink
from tallyhouse.streaming.sales_tables import (
    SALES_SCHEMA,
    SALES_TABLE,
    DatabaseSalesTable,
    ParquetSalesTable,
    SalesTable,
    non_finite_amounts,
)

Job = Callable[..., DataFrame | None]

JOBS: dict[str, Job] = {}

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (web_queries, customer_queries, flight_queries, streaming_queries)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

WEB_STUDIES = {
    "traffic": reports.traffic_report,
    "website": reports.website_report,
    "board": reports.board_report,
    "channel": reports.channel_report,
    "product": reports.product_report,
}
CUSTOMER_STUDIES = {
    "profile": [studies.profile_exports],
    "insights": [studies.customer_insights],
    "both": [studies.profile_exports, studies.customer_insights],
}


def job(function: Job) -> Job:
    """Register a function as a CLI command."""
    JOBS[function.__name__.replace("_", "-")] = function
    return function


def _get_choice(name: str, choices: dict[str, Any]) -> Any:
    if name not in choices:
        raise ValueError(f"{name!r} is not one of {', '.join(sorted(choices))}")
    return choices[name]


def _read_json(path: str) -> dict[str, Any]:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _apply_overrides(default: Any, override: Any) -> Any:
    """Apply a JSON override, preserving the default's structure and any unspecified fields."""
    if is_dataclass(default):
        changes = {
            name: _apply_overrides(getattr(default, name), override[name])
            for name in override
        }
        return replace(default, **changes)
    if isinstance(default, tuple):
        return tuple(override) if isinstance(override, list) else (override,)
    return override


@job
def query(
    spark: SparkSession, *, name: str, data: str, output: str | None = None
) -> DataFrame:
    """Run one named query with its default settings, and optionally write it as Parquet."""
    result = _get_choice(name, QUERIES)(spark, data)
    return result if output is None else write_parquet(result, output)


@job
def web_sql(
    spark: SparkSession, *, statement: str, data: str, output: str | None = None
) -> DataFrame:
    """Run an ad hoc Spark SQL query on the shop tables, and optionally write it as Parquet."""
    register_views(Shop(spark, data))
    result = spark.sql(statement)
    return result if output is None else write_parquet(result, output)


@job
def web_import(
    spark: SparkSession, *, source: str, output: str, jdbc_class: str | None = None
) -> DataFrame:
    """Validate and import the shop tables from a JDBC URL or a directory of Parquet exports."""
    if source.startswith("jdbc:"):
        tables = imports.read_database_tables(
            Database.configured(spark, source, jdbc_class)
        )
    else:
        tables = imports.read_exported_tables(spark, source)
    return imports.import_shop_tables(tables, output)


@job
def web_report(
    spark: SparkSession,
    *,
    study: str,
    data: str,
    output: str,
    settings: str | None = None,
) -> DataFrame:
    """Write the traffic, website, board, channel or product report.

    The settings are a JSON file that overrides the report's periods, segments and pages.
    """
    report = _get_choice(study, WEB_STUDIES)
    defaults = inspect.getfullargspec(report).kwonlydefaults
    overrides = _read_json(settings) if settings else {}
    options = {
        name: _apply_overrides(_get_choice(name, defaults), overrides[name])
        for name in overrides
    }
    return report(Shop(spark, data), output, **options)


@job
def session_facts(
    spark: SparkSession, *, data: str, output: str, table: str = "shop_session_facts"
) -> None:
    """Rebuild the session fact table in the catalog, with one row per session."""
    facts.store_session_facts(Shop(spark, data), output, table)


@job
def session_facts_load(
    spark: SparkSession,
    *,
    data: str,
    output: str,
    load: int,
    end: str,
    start: str | None = None,
) -> None:
    """Merge rows created from start to end (exclusive) into the session fact table."""
    period = Period(start, end, include_end=False)
    facts.SessionFactsTable(spark, output).load_period(load, Shop(spark, data), period)


@job
def page_reach_load(
    spark: SparkSession,
    *,
    data: str,
    output: str,
    load: int,
    end: str,
    start: str | None = None,
) -> None:
    """Add daily page summaries for pageviews created from start to end (exclusive)."""
    pageviews = Shop(spark, data).pageviews.filter(
        Period(start, end, include_end=False).covers()
    )
    PageReach(spark, output).add(pageviews, load)


@job
def page_reach(
    spark: SparkSession, *, summaries: str, first_day: date, last_day: date
) -> DataFrame:
    """Estimate sessions per page over a date range from the stored summaries."""
    reach = PageReach(spark, summaries).between(first_day, last_day)
    return reach.orderBy("approx_sessions", ascending=False)


@job
def conversion_scores(
    spark: SparkSession,
    *,
    data: str,
    output: str,
    trained_until: str = conversion_model.TRAINED_UNTIL,
) -> DataFrame:
    """Write conversion probabilities and model metrics for sessions after the training cutoff."""
    shop = Shop(spark, data)
    tables = (shop.sessions, shop.pageviews, shop.orders)
    return conversion_model.score_sessions(*tables, trained_until).store(output)[1]


@job
def traffic_forecast(
    spark: SparkSession,
    *,
    data: str,
    output: str,
    start: date = forecast.SEASON_START,
    days: int = forecast.SEASON_DAYS,
) -> DataFrame:
    """Write an hourly session forecast, with error metrics for it and a naive baseline."""
    return forecast.store_forecast(Shop(spark, data).sessions, output, start, days)[1]


@job
def customer_study(
    spark: SparkSession,
    *,
    demographics: str,
    addresses: str,
    transactions: str,
    prospects: str,
    output: str,
    study: str = "both",
) -> DataFrame:
    """Write a full data profile of the four CSV exports, an insights report, or both."""
    paths = (demographics, addresses, transactions, prospects)
    exports = dict(zip(ALL_SPREADSHEETS, paths, strict=True))
    results = [
        run(spark, exports, output) for run in _get_choice(study, CUSTOMER_STUDIES)
    ]
    return results[-1]


@job
def data_quality(
    spark: SparkSession,
    *,
    demographics: str,
    addresses: str,
    transactions: str,
    output: str,
    as_of: date = cleaning.AGES_AS_OF,
    recent_from: date = cleaning.RECENT_FROM,
    recent_to: date = cleaning.RECENT_TO,
) -> DataFrame:
    """Profile and clean the three customer CSV exports."""
    exports = quality.CustomerExports(demographics, addresses, transactions)
    return quality.run_data_quality(
        spark, exports, output, as_of, recent_from, recent_to
    )


@job
def target_prospects(
    spark: SparkSession,
    *,
    export: str,
    output: str,
    criteria: str | None = None,
    as_of: date = cleaning.AGES_AS_OF,
) -> DataFrame:
    """Write a ranked list of prospects to target. Criteria are read from a JSON file."""
    resolved_criteria = _apply_overrides(
        prospects.DEFAULT_CRITERIA, _read_json(criteria) if criteria else {}
    )
    return prospects.run_targeting(spark, export, output, resolved_criteria, as_of)


@job
def rfm_scores(
    spark: SparkSession, *, data: str, output: str, table: str = "customer_rfm_scores"
) -> DataFrame:
    """Rebuild the catalog table of customer RFM scores and value tiers."""
    transactions = read_table(spark, data, "customer_transactions")
    return rfm.rfm_tier_summary(rfm.store_rfm_scores(transactions, output, table))


@job
def tier_history(
    spark: SparkSession, *, data: str, output: str, table: str = "customer_tier_stays"
) -> None:
    """Rebuild the catalog table of each customer's value tier history."""
    lifecycle.store_tier_history(
        read_table(spark, data, "customer_transactions"), output, table
    )


@job
def product_offers(
    spark: SparkSession,
    *,
    data: str,
    output: str,
    table: str = "customer_offers",
    offers: int = recommendations.DEFAULT_NUM_OFFERS,
) -> None:
    """Rebuild the catalog table of product recommendations for each customer."""
    transactions = read_table(spark, data, "customer_transactions")
    recommendations.store_offers(transactions, output, table, offers)


@job
def prospect_scores(spark: SparkSession, *, data: str, output: str) -> DataFrame:
    """Write each prospect's probability of reaching a top tier, along with model metrics."""
    profiles = customer_queries.customer_profiles(spark, data)
    scored = prospects.score_prospects(
        profiles, customer_queries.clean_prospects(spark, data)
    )
    return scored.store(output)[1]


@job
def flight_extracts(spark: SparkSession, *, data: str, output: str) -> DataFrame:
    """Assemble the daily extracts into JSON files, and list the days that are missing."""
    coverage = feed.assemble_extracts(read_table(spark, data, "flight_records"), output)
    return coverage.filter("records = 0").orderBy("extract_date", "direction")


@job
def flight_report(spark: SparkSession, *, config: str) -> DataFrame:
    """Write the six flight report outputs.

    The JSON config specifies four paths: arrivals, departures, airports and output.
    """
    return run_flight_report(spark, FlightReportConfig(**_read_json(config)))


@job
def flight_refresh(
    spark: SparkSession,
    *,
    data: str,
    output: str,
    run_date: date,
    dataset: str = "flights",
) -> DataFrame:
    """Overwrite the six warehouse tables with the year of flights up to the run date."""
    warehouse = FlightWarehouse(spark, output, dataset)
    records = read_table(spark, data, "flight_records")
    warehouse.refresh(records, read_table(spark, data, "airport_rows"), run_date)
    return warehouse.summary()


@job
def sales_stream(
    spark: SparkSession,
    *,
    topic: str,
    output: str,
    jdbc_url: str | None = None,
    jdbc_class: str | None = None,
    console: bool = False,
    continuous: bool = False,
) -> None:
    """Stream finalized one-minute sales windows to Parquet or a database, and a monitoring sink.

    For a database, categories are lower-cased and trimmed, and those over 255 characters skipped.
    """
    table: SalesTable = ParquetSalesTable(spark, f"{output}/{SALES_TABLE}")
    if jdbc_url:
        table = DatabaseSalesTable(Database.configured(spark, jdbc_url, jdbc_class))
    monitor = (
        console_sink
        if console
        else BatchLog(spark, f"{output}/monitor", SALES_SCHEMA).append
    )
    messages = open_topic(topic).stream(spark)
    sales.start_sales_stream(
        messages, table, monitor, f"{output}/checkpoint", continuous=continuous
    ).awaitTermination()


@job
def sales_backfill(spark: SparkSession, *, topic: str, output: str) -> None:
    """Rebuild a Parquet sales table from all stored messages.

    Do not run this on the table of an active stream, which would treat open windows as final.
    """
    sales.backfill_sales(
        open_topic(topic).read(spark), ParquetSalesTable(spark, output)
    )


@job
def sales_merge(
    spark: SparkSession, *, topic: str, output: str, through: date | None = None
) -> None:
    """Merge each new day of messages into a sales table, by default up to yesterday."""
    last_day = through or datetime.now(UTC).date() - timedelta(days=1)
    sales.MergedSales(spark, output).merge_deliveries(
        open_topic(topic).read(spark), last_day
    )


@job
def sales_load(
    spark: SparkSession, *, topic: str, jdbc_url: str, jdbc_class: str | None = None
) -> DataFrame:
    """Load windowed sales from all stored messages into a database table."""
    table = DatabaseSalesTable(Database.configured(spark, jdbc_url, jdbc_class))
    windows = sales.load_sales(open_topic(topic).read(spark), table)
    return windows.agg(
        F.count("*").alias("windows"), non_finite_amounts().alias("stored_as_null")
    )


@job
def ingest_messages(
    spark: SparkSession, *, topic: str, output: str, continuous: bool = False
) -> None:
    """Ingest messages into a typed table, and quarantine malformed ones."""
    messages = open_topic(topic).stream(spark)
    MessageIngestPipeline(spark, output).start(
        messages, continuous=continuous
    ).awaitTermination()


@job
def daily_sales(
    spark: SparkSession, *, topic: str, output: str, continuous: bool = False
) -> None:
    """Maintain daily sales per category, deduplicating redelivered messages."""
    messages = open_topic(topic).stream(spark)
    DailySalesPipeline(spark, output).start(
        messages, continuous=continuous
    ).awaitTermination()


@job
def landing_bounces(
    spark: SparkSession, *, data: str, output: str, continuous: bool = False
) -> None:
    """Maintain daily entry and bounce counts per landing page as pageview files arrive."""
    pageviews = stream_table(spark, data, "website_pageviews")
    LandingBouncesPipeline(spark, output).start(
        pageviews, continuous=continuous
    ).awaitTermination()


@job
def publish(spark: SparkSession, *, data: str, topic: str) -> None:
    """Publish the customer transactions as keyed JSON messages."""
    publish_transactions(
        read_table(spark, data, "customer_transactions"), open_topic(topic)
    )
