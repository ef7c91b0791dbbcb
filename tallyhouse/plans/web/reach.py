"""Approximate distinct sessions per page over any date range, from compact daily summaries.

Daily distinct counts are not additive, but their HyperLogLog sketches can be merged.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_year_month
from tallyhouse.plans.web.rollups import created_on, normalize_url
from tallyhouse.plans.web.scope import SESSION_ID, URL
from tallyhouse.sources.incremental import BatchLog
from tallyhouse.sources.schemas import BINARY, DATE, LONG, STRING, build_schema

# 2**14 registers give a standard error of 0.8%; sketches for low-traffic pages stay far smaller.
SKETCH_BITS = 14

_SUMMARY_SCHEMA = build_schema(page=STRING, day=DATE, pageviews=LONG, sketch=BINARY)


def _merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.sum("pageviews").alias("pageviews"), F.hll_union_agg("sketch").alias("sketch")
    )


def _estimate_sessions(summaries: DataFrame) -> DataFrame:
    # A page cannot have more sessions than views, so capping the estimate also reduces its error.
    approx_sessions = F.least(F.hll_sketch_estimate("sketch"), F.col("pageviews"))
    return summaries.withColumn("approx_sessions", approx_sessions).drop("sketch")


class PageReach:
    """Stores and queries daily pageview counts and session sketches for each page."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._summaries = BatchLog(spark, path, _SUMMARY_SCHEMA)

    def add(self, pageviews: DataFrame, batch_id: int = 0) -> None:
        """Write daily summaries for a batch of pageviews.

        Batches must not share pageviews. Reusing a ``batch_id`` overwrites that batch's summaries.
        """
        summaries = (
            pageviews.filter(F.col(URL).isNotNull())
            .groupBy(normalize_url(URL).alias("page"), created_on().alias("day"))
            .agg(
                F.count("*").alias("pageviews"),
                F.hll_sketch_agg(SESSION_ID, SKETCH_BITS).alias("sketch"),
            )
        )
        self._summaries.append(summaries.sortWithinPartitions("day"), batch_id)

    def between(self, start_date: date, end_date: date) -> DataFrame:
        """Return pageviews and estimated sessions per page over an inclusive date range."""
        daily_summaries = self._summaries.read().filter(
            F.col("day").between(start_date, end_date)
        )
        return _estimate_sessions(_merge_summaries(daily_summaries, "page"))

    def monthly(self) -> DataFrame:
        """Return pageviews and estimated sessions per page, by month and for all time ('all')."""
        daily_summaries = self._summaries.read().withColumn(
            "month", format_year_month(F.col("day"))
        )
        period_summaries = _merge_summaries(
            daily_summaries, "page", "month"
        ).withColumn("period", F.explode(F.array("month", F.lit("all"))))
        return _estimate_sessions(_merge_summaries(period_summaries, "page", "period"))
