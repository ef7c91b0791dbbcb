"""Data quality job that cleans the raw customer exports and reconciles row counts."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import profiling
from tallyhouse.operators.rows import union_with_label
from tallyhouse.plans.customers import cleaning
from tallyhouse.plans.customers.cleaning import CUSTOMER, ROW_NO
from tallyhouse.plans.customers.exports import land_exports
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import write_csv


@dataclass(frozen=True)
class CustomerExports:
    """Paths to the three CSV exports. Each may be a single file or a directory."""

    demographics: str
    addresses: str
    transactions: str


def run_data_quality(
    spark: SparkSession,
    exports: CustomerExports,
    output_dir: str,
    as_of: date = cleaning.AGES_AS_OF,
    recent_from: date = cleaning.RECENT_FROM,
    recent_to: date = cleaning.RECENT_TO,
) -> DataFrame:
    """Profile and clean the exports, returning input and output row and customer counts.

    Overwrites the four CSV datasets in ``output_dir``. Reports in ``output_dir/reports`` cover
    duplicate rows before cleaning, and each column's type and missing values before and after.
    """
    staged = land_exports(
        spark, {f"customer_{name}": path for name, path in vars(exports).items()}
    )
    raw = {table.removeprefix("customer_"): frame for table, frame in staged.items()}
    transactions = cleaning.clean_transactions(raw["transactions"])
    output_builders: dict[str, Callable[[], DataFrame]] = {
        "reports/duplicates_before": lambda: profiling.count_duplicate_rows(
            _drop_row_no(raw)
        ),
        "reports/missing_before": lambda: profiling.missing_by_column(
            _drop_row_no(raw)
        ),
        "demographics": lambda: cleaning.clean_demographics(raw["demographics"], as_of),
        "addresses": lambda: cleaning.clean_addresses(raw["addresses"]),
        "transactions": lambda: transactions,
        "recent_transactions": lambda: cleaning.recent_transactions(
            transactions, recent_from, recent_to
        ),
    }

    def write_output(name: str) -> DataFrame:
        return write_csv(output_builders[name](), f"{output_dir}/{name}")

    outputs = zip(
        output_builders,
        run_concurrently(spark, write_output, output_builders),
        strict=True,
    )
    cleaned = {
        name: frame for name, frame in outputs if not name.startswith("reports/")
    }
    missing_after = profiling.missing_by_column(_drop_row_no(cleaned))
    write_csv(missing_after, f"{output_dir}/reports/missing_after")

    input_counts = _count_rows_and_customers(
        raw | {"recent_transactions": raw["transactions"]}, "in"
    )
    return input_counts.join(_count_rows_and_customers(cleaned, "out"), "dataset")


def _drop_row_no(tables: profiling.Tables) -> profiling.Tables:
    return {name: table.drop(ROW_NO) for name, table in tables.items()}


def _count_rows_and_customers(tables: profiling.Tables, suffix: str) -> DataFrame:
    counts = (
        F.count("*").alias(f"rows_{suffix}"),
        F.count_distinct(CUSTOMER).alias(f"customers_{suffix}"),
    )
    return union_with_label(
        {name: table.agg(*counts) for name, table in tables.items()}, "dataset"
    )
