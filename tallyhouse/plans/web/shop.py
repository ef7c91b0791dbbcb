"""The five tables of the shop database."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.tables import read_table


@dataclass(frozen=True)
class Shop:
    """The shop tables in a directory. File listings are cached, so readers see the same files."""

    spark: SparkSession
    data_dir: str

    @cached_property
    def sessions(self) -> DataFrame:
        """One row per website session."""
        return read_table(self.spark, self.data_dir, "website_sessions")

    @cached_property
    def pageviews(self) -> DataFrame:
        """One row per pageview. Order within a session is defined by ID, not by timestamp."""
        return read_table(self.spark, self.data_dir, "website_pageviews")

    @cached_property
    def orders(self) -> DataFrame:
        """One row per order."""
        return read_table(self.spark, self.data_dir, "web_orders")

    @cached_property
    def items(self) -> DataFrame:
        """One row per item sold."""
        return read_table(self.spark, self.data_dir, "order_items")

    @cached_property
    def refunds(self) -> DataFrame:
        """One row per order item refund."""
        return read_table(self.spark, self.data_dir, "order_item_refunds")
