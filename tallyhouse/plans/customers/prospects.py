"""Prospect targeting using rule-based criteria or a propensity model."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import all_of, any_of
from tallyhouse.operators.cleaning import standardize_values
from tallyhouse.operators.propensity import (
    ScoringResult,
    fit_propensity,
    evaluate_holdout,
)
from tallyhouse.operators.rows import count_breakdowns, union_with_label
from tallyhouse.plans.customers import cleaning
from tallyhouse.plans.customers.cleaning import CUSTOMER, ROW_NO
from tallyhouse.plans.customers.exports import read_export
from tallyhouse.plans.customers.profiles import PERSONAL_COLUMNS, ADDRESS_COLUMNS
from tallyhouse.sources.files import write_csv
from tallyhouse.sources.workspace import materialize

DIMENSIONS = (
    "age_class",
    "job_industry_category",
    "wealth_segment",
    "state",
    "property_valuation",
)
VALUABLE_TIERS = ("Diamond", "Platinum")
HOLDOUT_MODULUS = 5

_ATTRIBUTES = (*PERSONAL_COLUMNS, *ADDRESS_COLUMNS)


@dataclass(frozen=True)
class TargetCriteria:
    """Four targeting criteria based on common traits of the highest-value existing customers."""

    age_classes: tuple[int, ...] = (40, 50)
    industries: tuple[str, ...] = ("Manufacturing", "Financial Services", "Health")
    wealth_segment: str = "Mass Customers"
    state: str = "NSW"
    valuations: tuple[int, int] = (7, 10)
    require_all: bool = False

    def traits(self) -> list[Column]:
        """Return one condition per criterion. Wealth segment and state form a single criterion."""
        return [
            F.col("age_class").isin(*self.age_classes),
            F.col("job_industry_category").isin(*self.industries),
            (F.col("wealth_segment") == self.wealth_segment)
            & (F.col("state") == self.state),
            F.col("property_valuation").between(*self.valuations),
        ]


DEFAULT_CRITERIA = TargetCriteria()


def sort_by_rank(prospects: DataFrame) -> DataFrame:
    return prospects.orderBy("list_rank", ROW_NO)


def target_prospects(
    prospects: DataFrame, criteria: TargetCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Filter cleaned prospects by ``criteria``; ``meets_all`` flags those matching all of them."""
    conditions = criteria.traits()
    is_target = all_of(conditions) if criteria.require_all else any_of(conditions)
    return prospects.filter(is_target).withColumn("meets_all", all_of(conditions))


def run_targeting(
    spark: SparkSession,
    export_path: str,
    output_path: str,
    criteria: TargetCriteria = DEFAULT_CRITERIA,
    as_of: date = cleaning.AGES_AS_OF,
) -> DataFrame:
    """Read the prospects CSV export and write the matching targets to CSV, sorted by rank."""
    prospects = cleaning.clean_prospects(
        read_export(spark, export_path, "prospects"), as_of
    )
    # Sorting scans its input twice, so materialize it to avoid parsing the export twice.
    targets = sort_by_rank(materialize(target_prospects(prospects, criteria)))
    return sort_by_rank(write_csv(targets, output_path))


def prospect_distributions(
    prospects: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS
) -> DataFrame:
    """Count prospects by value for each dimension."""
    counts = count_breakdowns(
        prospects, {name: [name] for name in dimensions}, "prospect_count"
    )
    return counts.withColumnsRenamed(
        {"breakdown": "dimension", "value_1": "dimension_value"}
    )


def _bucketize_features(frame: DataFrame) -> DataFrame:
    """Bucket tenure and purchase count so each level has enough training examples."""
    return frame.withColumns(
        {
            "tenure": F.floor(F.col("tenure") / 5),
            "past_3_years_purchases": F.floor(F.col("past_3_years_purchases") / 10),
        }
    )


def score_prospects(profiles: DataFrame, prospects: DataFrame) -> ScoringResult:
    """Train a model on customer profiles to predict top-tier membership, and score clean prospects.

    Only features also available for prospects are used. Customers whose ID is a multiple of
    ``HOLDOUT_MODULUS`` are held out from training and scored to evaluate the model.
    """
    label = F.coalesce(F.col("tier").isin(*VALUABLE_TIERS), F.lit(False)).alias(
        "valuable"
    )
    labeled_customers = materialize(
        _bucketize_features(profiles).select(
            F.col(CUSTOMER).alias("person_id"), label, *_ATTRIBUTES
        )
    )
    prospect_features = (
        _bucketize_features(prospects)
        .transform(standardize_values, "gender", cleaning.GENDER_MAPPING)
        .transform(standardize_values, "state", cleaning.STATE_MAPPING)
        .select(F.col(ROW_NO).alias("person_id"), *_ATTRIBUTES)
    )

    is_holdout = F.col("person_id") % HOLDOUT_MODULUS == 0
    model = fit_propensity(
        labeled_customers.filter(~is_holdout), _ATTRIBUTES, "valuable"
    )
    holdout = model.score(labeled_customers.filter(is_holdout), "score")
    populations = {
        "holdout": holdout,
        "prospect": model.score(prospect_features, "score"),
    }
    scores = union_with_label(populations, "population").drop(*_ATTRIBUTES)
    return ScoringResult(scores, evaluate_holdout(holdout, "valuable", "score"))
