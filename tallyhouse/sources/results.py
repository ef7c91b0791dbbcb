"""Write analysis results concurrently and report a row count and control total for each."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.operators.rows import union_with_label
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import write_parquet


class Result(NamedTuple):
    """A DataFrame to write, and the column summed as its control total for reconciliation."""

    rows: DataFrame
    control: str | Column = "sessions"


def write_results(
    spark: SparkSession, output_dir: str, results: Mapping[str, Result]
) -> DataFrame:
    """Overwrite ``output_dir/NAME`` for each result and return row counts and control totals."""

    def write_and_summarize(name: str) -> DataFrame:
        df, control_column = results[name]
        return write_parquet(df, f"{output_dir}/{name}").agg(
            F.count("*").alias("row_count"),
            total(control_column).alias("control_total"),
        )

    totals = run_concurrently(spark, write_and_summarize, results)
    return union_with_label(dict(zip(results, totals, strict=True)), "result_name")
