"""Data quality audits of the raw customer tables, including rows lost to cleaning and joins."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import classify
from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.numbers import MONEY_TYPE, total
from tallyhouse.functions.records import any_not_null, any_null
from tallyhouse.operators import profiling
from tallyhouse.operators.cleaning import blanks_to_null, drop_unnamed, unnamed_columns
from tallyhouse.operators.rows import union_with_label
from tallyhouse.plans.customers import cleaning
from tallyhouse.plans.customers.cleaning import CUSTOMER, JUNK_TEXT_COLUMN, ROW_NO

_COST_PATTERN = r"^\$\d{1,3}(,\d{3})*\.\d{2}\z"


def compute_quality_counts(
    raw: DataFrame, rules: Mapping[str, Column], **extra_conditions: Column
) -> DataFrame:
    """Return one row with a table's ``duplicate_aggregates`` and the counts for ``score_table``.

    Each of ``extra_conditions`` adds a count of the rows that match it. Runs in a single scan.
    """
    table = raw.drop(ROW_NO)
    copies = F.col("copies")
    rules = {
        "completeness": any_null(drop_unnamed(table).drop(JUNK_TEXT_COLUMN).columns),
        **rules,
    }
    flag_cols = [
        condition.alias(name) for name, condition in (rules | extra_conditions).items()
    ]
    failure_counts = {dimension: total(copies, F.col(dimension)) for dimension in rules}
    failure_counts["uniqueness"] = total(copies - 1)
    dimension_structs = [
        F.struct(F.lit(dimension).alias("dimension"), count.alias("failing_rows"))
        for dimension, count in failure_counts.items()
    ]
    return profiling.distinct_records(table, CUSTOMER, *flag_cols).agg(
        *profiling.duplicate_aggregates(),
        *(total(copies, F.col(name)).alias(name) for name in extra_conditions),
        F.count_distinct(CUSTOMER).alias("customers"),
        F.array(*dimension_structs).alias("lines"),
    )


def score_table(
    raw: DataFrame, rules: Mapping[str, Column], quality_counts: DataFrame | None = None
) -> DataFrame:
    """Count the rows that fail the completeness check, the uniqueness check and each of ``rules``.

    ``rules`` maps each quality dimension to its failure condition. Scans the table once, unless
    ``quality_counts`` supplies the result of ``compute_quality_counts`` for the same rules.
    """
    if quality_counts is None:
        quality_counts = compute_quality_counts(raw, rules)
    scores = quality_counts.select(
        F.col("row_count").alias("records"), "customers", F.inline("lines")
    )
    return scores.select("dimension", "records", "customers", "failing_rows")


def _attach_quality_rules(
    demographics: DataFrame, addresses: DataFrame, transactions: DataFrame
) -> dict[str, tuple[DataFrame, dict[str, Column]]]:
    dob = F.col("dob")
    demographic_rules = {
        "accuracy": dob.isNotNull() & parse_date(dob).isNull(),
        "consistency": ~F.col("gender").isin(
            *sorted(set(cleaning.GENDER_MAPPING.values()))
        ),
        "currency": F.col("deceased_indicator").isin(*cleaning.DECEASED_VALUES),
        "relevancy": F.col(JUNK_TEXT_COLUMN).isNotNull(),
    }
    address_rules = {"consistency": F.col("state").isin(*cleaning.STATE_MAPPING)}
    transaction_rules = {
        "relevancy": any_not_null(unnamed_columns(transactions)),
        "validity": (F.col("product_id") == 0)
        | ~F.col("standard_cost").rlike(_COST_PATTERN),
    }
    return {
        "customer_demographics": (demographics, demographic_rules),
        "customer_addresses": (addresses, address_rules),
        "customer_transactions": (transactions, transaction_rules),
    }


def compute_record_stats(
    demographics: DataFrame, addresses: DataFrame, transactions: DataFrame
) -> profiling.Tables:
    """Compute the per-table counts shared by the data quality reports.

    Used by ``quality_scorecard``, ``count_duplicate_rows`` and ``incomplete_row_rate``.
    Row numbers are ignored, and nulls in unnamed columns do not make a record incomplete.
    """
    quality_counts = {}
    for name, (raw, rules) in _attach_quality_rules(
        demographics, addresses, transactions
    ).items():
        is_incomplete = any_null(drop_unnamed(raw).drop(ROW_NO).columns)
        quality_counts[name] = compute_quality_counts(
            raw, rules, incomplete_rows=is_incomplete
        )
    return quality_counts


def quality_scorecard(
    demographics: DataFrame,
    addresses: DataFrame,
    transactions: DataFrame,
    quality_counts: profiling.Tables | None = None,
) -> DataFrame:
    """Count failing rows for each raw table and applicable quality dimension."""
    scores = {
        name: score_table(raw, rules, quality_counts[name] if quality_counts else None)
        for name, (raw, rules) in _attach_quality_rules(
            demographics, addresses, transactions
        ).items()
    }
    return union_with_label(scores, "table_name")


def customer_link_audit(
    demographics: DataFrame, addresses: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Count customers and their transaction rows by which of the three tables contain their ID."""
    tables = {
        "demographics": demographics,
        "address": addresses,
        "transactions": transactions,
    }
    customer_ids = union_with_label(
        {name: tables[name].select(CUSTOMER) for name in tables}, "in"
    )
    return (
        customer_ids.filter(F.col(CUSTOMER).isNotNull())
        .groupBy(CUSTOMER)
        .agg(*(F.count_if(F.col("in") == name).alias(name) for name in tables))
        .groupBy(*((F.col(name) > 0).alias(f"has_{name}") for name in tables))
        .agg(
            F.count("*").alias("customers"),
            F.sum("transactions").alias("transaction_rows"),
        )
    )


def transaction_rejections(raw: DataFrame) -> DataFrame:
    """Summarize raw transactions by cleaning ``outcome``: 'kept' or the first rejection reason.

    Reasons are checked in order: 'cancelled', 'missing COLUMN', 'unreadable COLUMN'.
    """
    table = blanks_to_null(drop_unnamed(raw))
    conversions = cleaning.transaction_conversions()
    rejection_rules = [
        ("cancelled", F.col("order_status").isin(*cleaning.CANCELLED_STATUSES)),
        *((f"missing {name}", F.isnull(name)) for name in table.columns),
        *(
            (f"unreadable {name}", value.isNull())
            for name, value in conversions.items()
        ),
    ]
    return table.groupBy(
        classify(rejection_rules, default="kept").alias("outcome")
    ).agg(
        F.count("*").alias("row_count"),
        total(conversions["list_price"]).try_cast(MONEY_TYPE).alias("list_price"),
    )
