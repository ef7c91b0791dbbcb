"""Reconciliation of orders against line items, and revenue net of refunds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import classify
from tallyhouse.functions.numbers import MONEY_TYPE, ratio, total
from tallyhouse.plans.web.rollups import (
    lowercase_sessions,
    order_totals,
    year_and_month,
)
from tallyhouse.plans.web.scope import ALL_TIME, SESSION_ID, Period, channel_group


def order_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Reconcile orders against their line items and summarise by month and ``outcome``.

    Each row has the order count and the revenue totals from both tables. Revenue is reported from
    orders and refund rates from items, so the two should agree.
    """
    item_totals = items.groupBy("order_id").agg(
        F.count("*").alias("items"),
        F.count("price_usd").alias("priced_items"),
        F.sum("price_usd").alias("item_revenue"),
    )
    has_nulls = F.isnull("price_usd") | F.isnull("items_purchased")
    outcome = classify(
        [
            ("no_items", F.isnull("items")),
            ("missing_values", has_nulls | (F.col("priced_items") < F.col("items"))),
            ("count_differs", F.col("items") != F.col("items_purchased")),
            ("price_differs", F.col("item_revenue") != F.col("price_usd")),
        ],
        default="agrees",
    )
    return (
        orders.join(item_totals, "order_id", "left")
        .groupBy(*year_and_month(), outcome.alias("outcome"))
        .agg(
            F.count("*").alias("orders"),
            total("price_usd").cast(MONEY_TYPE).alias("order_revenue"),
            total("item_revenue").cast(MONEY_TYPE).alias("item_revenue"),
        )
    )


def channel_net_revenue(
    sessions: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    refunds: DataFrame,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Compute revenue, refunds and net revenue per session by channel group and device type.

    Refunds are attributed to the session that purchased the item, regardless of refund date.
    """
    refund_total = F.sum("refunded").alias("refunded")
    item_refunds = refunds.groupBy("order_item_id").agg(
        F.sum("refund_amount_usd").alias("refunded")
    )
    order_refunds = (
        items.join(item_refunds, "order_item_id").groupBy("order_id").agg(refund_total)
    )
    session_totals = order_totals(
        orders.join(order_refunds, "order_id", "left"), {"refunded": refund_total}
    )
    return (
        lowercase_sessions(sessions.filter(period.covers()))
        .select(SESSION_ID, channel_group().alias("channel_group"), "device_type")
        .join(session_totals, SESSION_ID, "left")
        .groupBy("channel_group", "device_type")
        .agg(
            F.count("*").alias("sessions"),
            total("orders").alias("orders"),
            *(
                total(name).cast(MONEY_TYPE).alias(name)
                for name in ("revenue", "refunded")
            ),
        )
        .withColumn(
            "net_per_session", ratio(F.col("revenue") - F.col("refunded"), "sessions")
        )
    )
