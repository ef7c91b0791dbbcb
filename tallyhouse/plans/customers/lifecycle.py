"""Customer lifecycle analysis: cohort retention and value tier history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import MONEY_TYPE, ratio
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.plans.customers.cleaning import CUSTOMER, clean_transactions
from tallyhouse.plans.customers.rfm import BEST_SCORE, MEASURES, with_scores
from tallyhouse.sources.tables import save_table
from tallyhouse.sources.workspace import materialize


def _aggregate_customer_months(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions by customer and month to keep per-customer window partitions small."""
    return transactions.groupBy(
        CUSTOMER, F.trunc("transaction_date", "month").alias("month")
    ).agg(
        F.max("transaction_date").alias("last_purchase"),
        F.count("*").alias("transactions"),
        F.sum(F.col("list_price") - F.col("standard_cost")).alias("profit"),
    )


def retention_cohorts(transactions: DataFrame) -> DataFrame:
    """Compute retention, transaction count and profit by first-purchase month and month offset."""
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_customers = F.max("active_customers").over(
        Window.partitionBy("cohort_month")
    )
    return (
        _aggregate_customer_months(transactions)
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy(CUSTOMER)))
        .groupBy("cohort_month", months_since)
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("transactions").alias("transactions"),
            F.sum("profit").cast("decimal(38,2)").alias("profit"),
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_customers.alias("cohort_customers"),
            "active_customers",
            "transactions",
            "profit",
        )
        .withColumn("retention_rate", ratio("active_customers", "cohort_customers"))
    )


def _monthly_metrics(transactions: DataFrame) -> DataFrame:
    """Compute monthly RFM snapshots, indexed by ``step``, for customers with a purchase to date."""
    monthly_purchases = materialize(_aggregate_customer_months(transactions))
    # One row per month with purchases, so the size is bounded by the date range.
    calendar = materialize(
        monthly_purchases.groupBy("month")
        .agg(F.max("last_purchase").alias("as_of"))
        .withColumn("step", F.row_number().over(Window.orderBy("month")))
    )
    customer_window = Window.partitionBy(CUSTOMER).orderBy("step")
    next_purchase_step = F.lead("step", default=calendar.count() + 1).over(
        customer_window
    )
    return (
        monthly_purchases.join(F.broadcast(calendar), "month")
        .select(
            CUSTOMER,
            "last_purchase",
            F.sum("transactions").over(customer_window).alias("frequency"),
            F.sum("profit")
            .over(customer_window)
            .try_cast(MONEY_TYPE)
            .alias("monetary"),
            F.sequence("step", next_purchase_step - 1).alias("step"),
        )
        .withColumn("step", F.explode("step"))
        .join(F.broadcast(calendar), "step")
        .withColumn("recency_days", F.datediff("as_of", "last_purchase"))
        .select(CUSTOMER, "month", "step", *MEASURES)
    )


def tier_history(transactions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of customer tiers, rescoring all buyers at each month end."""
    metrics = materialize(_monthly_metrics(transactions))
    unpivoted = metrics.select(
        "step", F.posexplode(F.array(*MEASURES)).alias("measure", "value")
    )
    series_id = (F.col("step") * len(MEASURES) + F.col("measure")).alias("series")
    quintiles = exact_quantiles(
        unpivoted.select(series_id, "value").dropna(), "series", BEST_SCORE
    )
    monthly_thresholds = quintiles.groupBy(
        F.floor(F.col("series") / len(MEASURES)).alias("step")
    ).agg(
        *(
            F.collect_list(
                F.when(F.col("series") % len(MEASURES) == i, F.col("lower"))
            ).alias(f"{measure}_cuts")
            for i, measure in enumerate(MEASURES)
        )
    )

    def count_thresholds_exceeded(measure: str) -> Column:
        thresholds = [F.get(f"{measure}_cuts", i) for i in range(BEST_SCORE - 1)]
        return sum((F.col(measure) > threshold).cast("int") for threshold in thresholds)

    customer_window = Window.partitionBy(CUSTOMER).orderBy("month")
    return (
        with_scores(
            metrics.join(F.broadcast(monthly_thresholds), "step"),
            count_thresholds_exceeded,
        )
        .withColumn("previous_tier", F.lag("tier").over(customer_window))
        .filter(~F.col("tier").eqNullSafe(F.col("previous_tier")))
        .select(
            CUSTOMER,
            F.col("month").alias("valid_from"),
            F.lead("month").over(customer_window).alias("valid_to"),
            "tier",
            "previous_tier",
        )
    )


def store_tier_history(raw_transactions: DataFrame, path: str, table: str) -> DataFrame:
    """Overwrite the tier history catalog table, storing its data files at ``path``."""
    return save_table(tier_history(clean_transactions(raw_transactions)), table, path)
