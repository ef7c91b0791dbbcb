"""End-to-end profiling and customer insights pipelines, from CSV exports to saved results."""

from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.operators import profiling
from tallyhouse.operators.cleaning import drop_unnamed
from tallyhouse.operators.rows import union_by_name
from tallyhouse.plans.customers import audits, cleaning, profiles, prospects, rfm
from tallyhouse.plans.customers.cleaning import JUNK_TEXT_COLUMN, ROW_NO
from tallyhouse.plans.customers.exports import (
    ALL_SPREADSHEETS,
    CUSTOMER_TABLES,
    land_exports,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.results import Result, write_results
from tallyhouse.sources.tables import write_parquet
from tallyhouse.sources.workspace import materialize

_COLUMN_KEYS = ["table_name", "column_name"]


def _select_records(
    raw: profiling.Tables, names: Sequence[str] = CUSTOMER_TABLES
) -> profiling.Tables:
    return {name: raw[name].drop(ROW_NO) for name in names}


def _drop_junk_columns(tables: profiling.Tables, *columns: str) -> profiling.Tables:
    return {name: drop_unnamed(table).drop(*columns) for name, table in tables.items()}


# Builder for each profile section. Takes the four raw spreadsheets and optional precomputed stats.
PROFILE: dict[str, Callable[..., DataFrame]] = {
    "describe_numeric": lambda raw, stats=None: profiling.describe_numeric(
        _select_records(raw), stats
    ),
    "box_outliers": lambda raw, stats=None: profiling.box_outliers(
        _select_records(raw), tally=stats
    ),
    "profile_columns": lambda raw, stats=None: profiling.profile_columns(
        _select_records(raw, ALL_SPREADSHEETS), stats
    ),
    "describe_categorical": lambda raw, stats=None: profiling.describe_categorical(
        _select_records(raw), stats
    ),
    "value_counts": lambda raw, stats=None: profiling.value_counts(
        _drop_junk_columns(_select_records(raw), JUNK_TEXT_COLUMN), stats
    ),
    "numeric_histograms": lambda raw, stats=None: profiling.numeric_histograms(
        _select_records(raw), tally=stats
    ),
    "quality_scorecard": lambda raw, stats=None: audits.quality_scorecard(
        *map(raw.get, CUSTOMER_TABLES), stats
    ),
    "duplicate_rows": lambda raw, stats=None: profiling.count_duplicate_rows(
        _select_records(raw), stats
    ),
    "incomplete_row_rate": lambda raw, stats=None: profiling.incomplete_row_rate(
        _drop_junk_columns(_select_records(raw, ALL_SPREADSHEETS)), stats
    ),
}


def _materialize_numeric_stats(raw: profiling.Tables) -> DataFrame:
    return materialize(profiling.compute_numeric_stats(_select_records(raw)))


def _materialize_value_stats(raw: profiling.Tables) -> DataFrame:
    return materialize(
        profiling.compute_value_summary(_select_records(raw, ALL_SPREADSHEETS))
    )


def _materialize_record_stats(raw: profiling.Tables) -> profiling.Tables:
    stats = audits.compute_record_stats(*map(raw.get, CUSTOMER_TABLES))
    return {name: materialize(counts) for name, counts in stats.items()}


# Maps each stats function to the profile sections that share its output.
_SHARED_STATS_CONSUMERS = {
    _materialize_numeric_stats: (
        "describe_numeric",
        "box_outliers",
        "numeric_histograms",
    ),
    _materialize_value_stats: (
        "profile_columns",
        "describe_categorical",
        "value_counts",
    ),
    _materialize_record_stats: (
        "quality_scorecard",
        "duplicate_rows",
        "incomplete_row_rate",
    ),
}


def profile_exports(
    spark: SparkSession, exports: Mapping[str, str], output: str
) -> DataFrame:
    """Overwrite ``output/NAME`` for each ``PROFILE`` section and return a summary row per column.

    ``exports`` maps each of the four spreadsheets to its path.
    """
    raw = land_exports(spark, exports)

    def write_sections(compute_stats: Callable) -> dict[str, DataFrame]:
        names = _SHARED_STATS_CONSUMERS[compute_stats]
        stats = compute_stats(raw)

        def write_section(name: str) -> DataFrame:
            return write_parquet(PROFILE[name](raw, stats), f"{output}/{name}")

        return dict(
            zip(names, run_concurrently(spark, write_section, names), strict=True)
        )

    saved = ChainMap(*run_concurrently(spark, write_sections, _SHARED_STATS_CONSUMERS))
    outliers = (F.col("low_outliers") + F.col("high_outliers")).alias("outliers")
    column_stats = union_by_name(
        [
            saved["profile_columns"].select(
                *_COLUMN_KEYS, "null_count", "distinct_count"
            ),
            saved["describe_numeric"].select(*_COLUMN_KEYS, "mean", "median"),
            saved["describe_categorical"].select(
                *_COLUMN_KEYS, "top_value", "top_count"
            ),
            saved["box_outliers"].select(*_COLUMN_KEYS, outliers),
        ]
    )
    distributions = union_by_name(
        [saved["value_counts"], saved["numeric_histograms"]]
    ).select(_COLUMN_KEYS)
    return (
        union_by_name([column_stats, distributions.withColumn("listed", F.lit(1))])
        .groupBy(_COLUMN_KEYS)
        .agg(
            *(
                F.max(name).alias(name)
                for name in column_stats.drop(*_COLUMN_KEYS).columns
            ),
            total("listed").alias("distribution_rows"),
        )
    )


def customer_insights(
    spark: SparkSession,
    exports: Mapping[str, str],
    output: str,
    criteria: prospects.TargetCriteria = prospects.DEFAULT_CRITERIA,
    as_of: date = cleaning.AGES_AS_OF,
) -> DataFrame:
    """Overwrite seven customer value and prospect results in ``output`` and return their totals."""
    raw = land_exports(spark, exports)
    steps = [
        lambda: rfm.score_customers(raw["customer_transactions"]),
        lambda: cleaning.clean_demographics(raw["customer_demographics"], as_of),
        lambda: cleaning.clean_prospects(raw["prospects"], as_of),
    ]
    scores, demographics, leads = run_concurrently(
        spark, lambda step: materialize(step()), steps
    )
    targets = prospects.target_prospects(leads, criteria)
    addresses = cleaning.clean_addresses(raw["customer_addresses"])
    customers = materialize(profiles.customer_profiles(demographics, addresses, scores))
    profit_cents = (F.col("profit") * 100).cast("long")
    results = {
        "rfm_scores": Result(scores, F.col("rfm_code").cast("long")),
        "rfm_tier_summary": Result(rfm.rfm_tier_summary(scores), profit_cents),
        "rfm_segment_mix": Result(rfm.rfm_segment_mix(scores), "customers"),
        "customer_profiles": Result(customers, "age_class"),
        "tier_demographics": Result(profiles.tier_demographics(customers), "customers"),
        "target_prospects": Result(prospects.sort_by_rank(targets), "list_rank"),
        "prospect_distributions": Result(
            prospects.prospect_distributions(targets), "prospect_count"
        ),
    }
    return write_results(spark, output, results)
