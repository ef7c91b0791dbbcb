"""Customer queries that run with default settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import profiling, rows
from tallyhouse.plans.customers import (
    audits,
    cleaning,
    clusters,
    lifecycle,
    profiles,
    prospects,
    recommendations,
    rfm,
)
from tallyhouse.plans.customers.cleaning import CUSTOMER, ROW_NO
from tallyhouse.plans.customers.exports import ALL_SPREADSHEETS, CUSTOMER_TABLES
from tallyhouse.plans.customers.studies import PROFILE
from tallyhouse.sources.files import write_csv
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.workspace import materialize, new_run_dir


def _profile(spark: SparkSession, data_dir: str, part: str) -> DataFrame:
    return PROFILE[part](
        {name: read_table(spark, data_dir, name) for name in ALL_SPREADSHEETS}
    )


def _read_records(spark: SparkSession, data_dir: str) -> profiling.Tables:
    return {
        name: read_table(spark, data_dir, name).drop(ROW_NO)
        for name in ALL_SPREADSHEETS
    }


def _compute_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.score_customers(read_table(spark, data_dir, "customer_transactions"))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, null count and distinct count of every spreadsheet column."""
    return _profile(spark, data_dir, "profile_columns")


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type and missing value count of every spreadsheet column in one cheap scan."""
    return profiling.missing_by_column(_read_records(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts and quartiles for every spreadsheet column."""
    return profiling.approx_column_profile(_read_records(spark, data_dir))


def incomplete_row_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of rows with missing values in each spreadsheet."""
    return _profile(spark, data_dir, "incomplete_row_rate")


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows in each customer table."""
    return _profile(spark, data_dir, "duplicate_rows")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, spread and exact quartiles of the customer tables' numeric columns."""
    return _profile(spark, data_dir, "describe_numeric")


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cardinality and mode of the customer tables' string columns."""
    return _profile(spark, data_dir, "describe_categorical")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each string value, excluding junk columns, to reveal misspellings."""
    return _profile(spark, data_dir, "value_counts")


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram for each numeric column in the customer tables."""
    return _profile(spark, data_dir, "numeric_histograms")


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot fences and outlier counts for the customer tables' numeric columns."""
    return _profile(spark, data_dir, "box_outliers")


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of five customer records."""
    customers = read_table(spark, data_dir, "customer_demographics").select(
        ROW_NO, CUSTOMER, "first_name", "last_name", "gender", "dob"
    )
    return rows.sample_rows(customers, ROW_NO, size=5, seed=42)


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failing rows in the customer tables across seven data quality dimensions."""
    return _profile(spark, data_dir, "quality_scorecard")


def customer_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by which of the three tables contain them, showing what joins would drop."""
    tables = [read_table(spark, data_dir, name) for name in CUSTOMER_TABLES]
    return audits.customer_link_audit(*tables)


def transaction_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the transactions dropped by cleaning, with total list price per reason."""
    return audits.transaction_rejections(
        read_table(spark, data_dir, "customer_transactions")
    )


def clean_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return living customers with missing values filled, gender normalized and an age class."""
    return cleaning.clean_demographics(
        read_table(spark, data_dir, "customer_demographics")
    )


def clean_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses with state names abbreviated."""
    return cleaning.clean_addresses(read_table(spark, data_dir, "customer_addresses"))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete, uncancelled transactions with typed date and monetary columns."""
    return cleaning.clean_transactions(
        read_table(spark, data_dir, "customer_transactions")
    )


def recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the last quarter's cleaned transactions to CSV, newest first, and return them."""
    recent = materialize(
        cleaning.recent_transactions(clean_transactions(spark, data_dir))
    )
    write_csv(recent, new_run_dir(spark, "recent_transactions"))
    return recent


def clean_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete prospect records with an age class added."""
    return cleaning.clean_prospects(read_table(spark, data_dir, "prospects"))


def prospect_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count target prospects by age, industry, wealth, state and property value."""
    targets = prospects.target_prospects(clean_prospects(spark, data_dir))
    return prospects.prospect_distributions(targets)


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value (profit) for each customer."""
    return rfm.rfm_metrics(clean_transactions(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most profitable customers."""
    return rfm.top_customers(rfm_metrics(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's RFM scores and value tier, and save them to table ``rfm_scores``."""
    transactions = read_table(spark, data_dir, "customer_transactions")
    return rfm.store_rfm_scores(
        transactions, new_run_dir(spark, "rfm_scores"), "rfm_scores"
    )


def rfm_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer counts and profit by value tier."""
    return rfm.rfm_tier_summary(_compute_rfm_scores(spark, data_dir))


def rfm_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each value tier by behavioural segment to guide marketing."""
    return rfm.rfm_segment_mix(_compute_rfm_scores(spark, data_dir))


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer to one of five RFM score clusters, reported alongside their tier."""
    return clusters.rfm_clusters(_compute_rfm_scores(spark, data_dir))


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join demographics, addresses and RFM scores into one record per living customer."""
    return profiles.customer_profiles(
        clean_demographics(spark, data_dir),
        clean_addresses(spark, data_dir),
        _compute_rfm_scores(spark, data_dir),
    )


def tier_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the demographics of top-tier customers as a basis for targeting."""
    return profiles.tier_demographics(customer_profiles(spark, data_dir))


def prospect_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of reaching a top tier for prospects and held-out customers."""
    customers = customer_profiles(spark, data_dir)
    leads = clean_prospects(spark, data_dir)
    return prospects.score_prospects(customers, leads).store(
        new_run_dir(spark, "prospect_model")
    )[0]


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly active customers and profit for each first-purchase month cohort."""
    return lifecycle.retention_cohorts(clean_transactions(spark, data_dir))


def customer_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each customer's value tier changes to table ``customer_tier_history``."""
    raw = read_table(spark, data_dir, "customer_transactions")
    table = "customer_tier_history"
    return lifecycle.store_tier_history(raw, new_run_dir(spark, table), table)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each customer's top three recommendations to table ``product_recommendations``."""
    raw = read_table(spark, data_dir, "customer_transactions")
    table = "product_recommendations"
    return recommendations.store_offers(raw, new_run_dir(spark, table), table)
