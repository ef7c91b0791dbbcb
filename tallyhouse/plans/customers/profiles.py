"""Deduplicated profiles of living customers, and demographic breakdowns by value tier."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.rows import count_breakdowns, latest_per_key
from tallyhouse.plans.customers.cleaning import CUSTOMER, ROW_NO
from tallyhouse.plans.customers.rfm import MEASURES

PERSONAL_COLUMNS = (
    "gender",
    "age_class",
    "job_industry_category",
    "wealth_segment",
    "owns_car",
    "tenure",
    "past_3_years_purchases",
)
ADDRESS_COLUMNS = ("state", "property_valuation")

TIER_BREAKDOWNS = {
    "age_gender": ("age_class", "gender"),
    "state": ("state",),
    "wealth_state": ("wealth_segment", "state"),
    "valuation": ("property_valuation",),
    "industry": ("job_industry_category",),
}


def customer_profiles(
    demographics: DataFrame, addresses: DataFrame, scores: DataFrame
) -> DataFrame:
    """Join each customer's latest cleaned demographics and address with their RFM results."""
    return (
        latest_per_key(demographics, CUSTOMER, ROW_NO, PERSONAL_COLUMNS)
        .join(
            latest_per_key(addresses, CUSTOMER, ROW_NO, ADDRESS_COLUMNS),
            CUSTOMER,
            "left",
        )
        .join(scores.select(CUSTOMER, *MEASURES, "tier"), CUSTOMER, "left")
    )


def tier_demographics(
    profiles: DataFrame,
    tier: str = "Diamond",
    breakdowns: Mapping[str, Sequence[str]] = TIER_BREAKDOWNS,
) -> DataFrame:
    """Count the customers in ``tier`` by each grouping set in ``breakdowns``."""
    return count_breakdowns(
        profiles.filter(F.col("tier") == tier), breakdowns, "customers"
    )
