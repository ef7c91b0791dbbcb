"""Cleaning rules for the four customer spreadsheets. String comparisons use exact matching."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    SERIAL_DATE_EPOCH,
    age_at,
    age_class,
    parse_date,
    serial_to_date,
)
from tallyhouse.functions.numbers import MONEY_TYPE, parse_currency, truncate
from tallyhouse.operators.cleaning import (
    blanks_to_null,
    drop_unnamed,
    exclude_status,
    fill_from_column,
    standardize_values,
)
from tallyhouse.operators.ordered import forward_fill
from tallyhouse.operators.rows import sort_with_salt, with_computed
from tallyhouse.sources.workspace import materialize

ROW_NO = "row_no"
CUSTOMER = "customer_id"
JUNK_TEXT_COLUMN = "default_text"

AGES_AS_OF = date(2022, 12, 20)
RECENT_FROM = date(2017, 10, 1)
RECENT_TO = date(2017, 12, 30)

# Map the variants found in the exports to their canonical values.
GENDER_MAPPING = {"F": "Female", "Femal": "Female", "U": "Female", "M": "Male"}
STATE_MAPPING = {"New South Wales": "NSW", "Victoria": "VIC"}
DECEASED_VALUES = ("Y", "Yes")
CANCELLED_STATUSES = ("Cancelled",)

FORWARD_FILL_COLUMNS = ("job_title", "job_industry_category", "dob", "tenure")


def _age_class(as_of: date) -> Column:
    return age_class(age_at(F.col("dob"), as_of))


def clean_demographics(
    raw: DataFrame,
    as_of: date = AGES_AS_OF,
    genders: Mapping[str, str] = GENDER_MAPPING,
) -> DataFrame:
    """Forward-fill nulls, standardize gender, drop deceased customers and add an age class.

    The forward fill runs before the filter, so values can come from a deceased customer's row.
    """
    return (
        raw.drop(JUNK_TEXT_COLUMN)
        .transform(blanks_to_null)
        .transform(fill_from_column, "last_name", "first_name")
        .transform(forward_fill, FORWARD_FILL_COLUMNS, ROW_NO)
        .transform(standardize_values, "gender", genders)
        .transform(exclude_status, "deceased_indicator", DECEASED_VALUES)
        .withColumns(
            {"dob": parse_date(F.col("dob")), "tenure": truncate(F.col("tenure"))}
        )
        .withColumn("age_class", _age_class(as_of))
    )


def clean_addresses(raw: DataFrame) -> DataFrame:
    """Replace full state names with their abbreviations."""
    return standardize_values(blanks_to_null(raw), "state", STATE_MAPPING)


def transaction_conversions(
    serial_epoch: date = SERIAL_DATE_EPOCH,
) -> dict[str, Column]:
    """Return expressions that parse transaction dates and amounts. Invalid values become null."""
    return {
        "transaction_date": parse_date(F.col("transaction_date")),
        "list_price": F.col("list_price").try_cast(MONEY_TYPE),
        "standard_cost": parse_currency(F.col("standard_cost")),
        "product_first_sold_date": serial_to_date(
            F.col("product_first_sold_date"), serial_epoch
        ),
    }


def clean_transactions(
    raw: DataFrame, serial_epoch: date = SERIAL_DATE_EPOCH
) -> DataFrame:
    """Parse dates and amounts, then drop incomplete or cancelled transactions."""
    return (
        raw.transform(drop_unnamed)
        .transform(blanks_to_null)
        .transform(with_computed, transaction_conversions(serial_epoch))
        .dropna()
        .transform(exclude_status, "order_status", CANCELLED_STATUSES)
    )


def sort_newest_first(transactions: DataFrame) -> DataFrame:
    """Sort by date descending, then by ID so a high-volume date can span multiple tasks."""
    return sort_with_salt(transactions, F.desc("transaction_date"), "transaction_id")


def recent_transactions(
    transactions: DataFrame, start_date: date = RECENT_FROM, end_date: date = RECENT_TO
) -> DataFrame:
    """Return cleaned transactions within an inclusive date range, newest first."""
    recent = transactions.filter(
        F.col("transaction_date").between(start_date, end_date)
    )
    # Sorting scans its input twice, so materialize it to avoid cleaning all transactions twice.
    return sort_newest_first(materialize(recent))


def clean_prospects(raw: DataFrame, as_of: date = AGES_AS_OF) -> DataFrame:
    """Parse birth dates, drop incomplete prospect records and add an age class."""
    return (
        raw.transform(drop_unnamed)
        .transform(blanks_to_null)
        .transform(fill_from_column, "last_name", "first_name")
        .transform(with_computed, {"dob": parse_date(F.col("dob"))})
        .dropna()
        .withColumn("age_class", _age_class(as_of))
    )
