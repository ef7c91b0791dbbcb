"""The shop tables as temporary views, for analysts who write their own SQL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.web.shop import Shop


def _with_case_insensitive_collation(df: DataFrame) -> DataFrame:
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns(
        {name: F.collate(name, "UTF8_LCASE") for name in string_columns}
    )


def register_views(shop: Shop) -> None:
    """Register temporary views and a SQL function that mirror the shop's source database.

    The five tables use their source names, string comparisons are case-insensitive, and
    ``week(moment)`` returns the Sunday-based week number (0 to 53), matching ``sunday_week``.
    """
    tables = {
        "website_sessions": shop.sessions,
        "website_pageviews": shop.pageviews,
        "orders": shop.orders,
        "order_items": shop.items,
        "order_item_refunds": shop.refunds,
    }
    for name, df in (tables | {"web_orders": shop.orders}).items():
        _with_case_insensitive_collation(df).createOrReplaceTempView(name)
    shop.spark.sql(
        """CREATE OR REPLACE TEMPORARY FUNCTION week(moment TIMESTAMP) RETURNS INT
           RETURN (dayofyear(moment) + 7 - dayofweek(moment)) DIV 7"""
    )
