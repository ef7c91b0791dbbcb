"""Recency, frequency and monetary (RFM) customer scoring, using profit as the monetary value."""

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import classify
from tallyhouse.functions.numbers import MONEY_TYPE, percent
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.rows import top_k
from tallyhouse.plans.customers.cleaning import CUSTOMER, clean_transactions
from tallyhouse.sources.tables import save_table
from tallyhouse.sources.workspace import materialize

MEASURES = ("recency_days", "frequency", "monetary")
SCORES = ("r_score", "f_score", "m_score")
BEST_SCORE = 5

# Minimum mean score for each value tier, ordered from highest to lowest.
TIERS = {"Diamond": 4.5, "Platinum": 3.5, "Gold": 2.5, "Silver": 1.5, "Bronze": 0.0}


class SegmentRule(NamedTuple):
    """A behavioural segment and its minimum recency and frequency scores."""

    segment: str
    r_score: int = 1
    f_score: int = 1


SEGMENT_RULES = (
    SegmentRule("Champions", r_score=4, f_score=4),
    SegmentRule("Loyal Customers", r_score=3, f_score=3),
    SegmentRule("Potential Loyalists", r_score=3),
    SegmentRule("At Risk", f_score=3),
    SegmentRule("Hibernating"),
)


def rfm_metrics(transactions: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value from cleaned transactions.

    Recency is the number of days from the customer's last purchase to ``as_of``, which defaults to
    the latest transaction date across all customers. Purchases after ``as_of`` are excluded.
    """
    if as_of is not None:
        transactions = transactions.filter(F.col("transaction_date") <= as_of)
    customers = materialize(
        transactions.groupBy(CUSTOMER).agg(
            F.max("transaction_date").alias("last_purchase"),
            F.count("*").alias("frequency"),
            F.sum(F.col("list_price") - F.col("standard_cost"))
            .try_cast(MONEY_TYPE)
            .alias("monetary"),
        )
    )
    reference_date = F.lit(
        as_of or customers.agg(F.max("last_purchase")).first()[0]
    ).cast("date")
    recency = F.datediff(reference_date, "last_purchase").alias("recency_days")
    return customers.select(CUSTOMER, recency, "frequency", "monetary")


def rfm_scores(metrics: DataFrame) -> DataFrame:
    """Score each measure from 1 to 5 by exact quintile, and add the RFM code, mean score and tier.

    Values are compared with cut points, so ties get the same score and no ranking is needed.
    """
    values = metrics.unpivot([], list(MEASURES), "measure", "value").dropna()
    cut_points = exact_quantiles(values, "measure", parts=BEST_SCORE).collect()

    def count_cutoffs_exceeded(measure: str) -> Column:
        cutoffs = [point.lower for point in cut_points if point.measure == measure]
        return sum(
            ((F.col(measure) > cutoff).cast("int") for cutoff in sorted(cutoffs)),
            F.lit(0),
        )

    return with_scores(metrics, count_cutoffs_exceeded)


def with_scores(
    metrics: DataFrame, count_cutoffs_exceeded: Callable[[str], Column]
) -> DataFrame:
    """Add the RFM scores, code, mean and tier based on how many cut points each measure exceeds."""
    mean_score = sum(F.col(score) for score in SCORES) / len(SCORES)
    return metrics.withColumns(
        {
            "r_score": BEST_SCORE - count_cutoffs_exceeded("recency_days"),
            "f_score": 1 + count_cutoffs_exceeded("frequency"),
            "m_score": 1 + count_cutoffs_exceeded("monetary"),
        }
    ).withColumns(
        {
            "rfm_code": F.concat(*(F.col(score).cast("string") for score in SCORES)),
            "mean_score": mean_score,
            "tier": classify(
                (tier, mean_score >= min_score) for tier, min_score in TIERS.items()
            ),
        }
    )


def score_customers(raw_transactions: DataFrame) -> DataFrame:
    """Clean raw transactions and compute RFM scores for every customer with a purchase."""
    return rfm_scores(rfm_metrics(clean_transactions(raw_transactions)))


def store_rfm_scores(raw_transactions: DataFrame, path: str, table: str) -> DataFrame:
    """Overwrite the RFM scores catalog table, storing its files at ``path``."""
    return save_table(score_customers(raw_transactions), table, path)


def rfm_tier_summary(scores: DataFrame) -> DataFrame:
    """Return each tier's customer count and profit, with its percentage of each total."""
    tiers = scores.groupBy("tier").agg(
        F.count("*").alias("customers"),
        F.sum("monetary").try_cast(MONEY_TYPE).alias("profit"),
    )
    global_window = (
        Window.partitionBy()
    )  # Safe to leave unpartitioned: there are only five tiers.
    return tiers.withColumns(
        {
            "customer_percent": percent(
                "customers", F.sum("customers").over(global_window)
            ),
            "profit_percent": percent("profit", F.sum("profit").over(global_window)),
        }
    )


def rfm_segment_mix(
    scores: DataFrame, rules: Sequence[SegmentRule] = SEGMENT_RULES
) -> DataFrame:
    """Count customers by tier and behavioural segment, assigned by the first matching rule."""
    segment = classify(
        (
            rule.segment,
            (F.col("r_score") >= rule.r_score) & (F.col("f_score") >= rule.f_score),
        )
        for rule in rules
    )
    tier_total = F.sum("customers").over(Window.partitionBy("tier"))
    return (
        scores.groupBy("tier", segment.alias("segment"))
        .agg(F.count("*").alias("customers"))
        .withColumn("tier_percent", percent("customers", tier_total))
    )


def top_customers(metrics: DataFrame, count: int = 10) -> DataFrame:
    """Return the most profitable customers with a ``place`` rank, breaking ties by lowest id."""
    return top_k(metrics, [F.desc("monetary"), F.asc(CUSTOMER)], count, "place")
