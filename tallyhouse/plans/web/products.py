"""Product analyses: sales, launches, cross-selling and refunds."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import (
    MONEY_TYPE,
    percent,
    ratio,
    rounded_percent,
    rounded_ratio,
    total,
)
from tallyhouse.operators.joins import GROUP_SALTS, filter_by_key_range
from tallyhouse.plans.web.rollups import (
    aggregate_by_month,
    lowercase_views,
    order_totals,
    year_and_month,
)
from tallyhouse.plans.web.scope import (
    ALL_TIME,
    CROSS_SELL_LAUNCH,
    FIRST_PRODUCT_PAGES,
    FIRST_PRODUCTS,
    SECOND_PRODUCT_LAUNCH,
    SESSION_ID,
    SITE,
    THIRD_PRODUCT_LAUNCH,
    PAGEVIEW_ID,
    Launch,
    Period,
    is_page,
)

# Low bits of the pageview id to ignore when salting, so a short session typically gets one salt.
_SALT_BITS = 12


def monthly_sales_margin(orders: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Aggregate order count, revenue and margin by order month."""
    return aggregate_by_month(
        orders.filter(period.covers()),
        F.count("*").alias("orders"),
        F.sum("price_usd").cast(MONEY_TYPE).alias("revenue"),
        F.sum(F.col("price_usd") - F.col("cogs_usd")).cast(MONEY_TYPE).alias("margin"),
    )


def product_launch_trend(
    sessions: DataFrame,
    orders: DataFrame,
    product_ids: tuple[int, int] = FIRST_PRODUCTS,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Compute conversion, revenue per session and two products' order counts by session month."""
    column_names = ("product_one_orders", "product_two_orders")
    product_aggs = {
        name: F.count_if(F.col("primary_product_id") == product_id)
        for name, product_id in zip(column_names, product_ids, strict=True)
    }
    return aggregate_by_month(
        sessions.filter(period.covers()).join(
            order_totals(orders, product_aggs), SESSION_ID, "left"
        ),
        F.count("*").alias("sessions"),
        total("orders").alias("orders"),
        rounded_percent(total("orders"), F.count("*")).alias("conversion_percent"),
        rounded_ratio(F.sum("revenue"), F.count("*")).alias("revenue_per_session"),
        *(total(name).alias(name) for name in product_aggs),
    )


def portfolio_expansion(
    sessions: DataFrame, orders: DataFrame, launch: Launch = THIRD_PRODUCT_LAUNCH
) -> DataFrame:
    """Compare conversion, order value, basket size and revenue per session pre- and post-launch."""
    session_count = F.count("*")
    order_count = total("orders")
    revenue = F.sum("revenue")
    launch_sessions = sessions.filter(launch.period().covers())
    return (
        launch_sessions.join(
            order_totals(filter_by_key_range(orders, launch_sessions, SESSION_ID)),
            SESSION_ID,
            "left",
        )
        .groupBy(launch.side())
        .agg(
            session_count.alias("sessions"),
            order_count.alias("orders"),
            percent(order_count, session_count).alias("conversion_percent"),
            ratio(revenue, order_count).alias("avg_order_value"),
            ratio(F.sum("items"), order_count).alias("products_per_order"),
            ratio(revenue, session_count).alias("revenue_per_session"),
        )
    )


def _prune_views_by_anchor_range(
    views: DataFrame, anchor_views: DataFrame
) -> DataFrame:
    """Prune the scan to id ranges covering the anchor views and later views in their sessions."""
    bounds = anchor_views.agg(
        F.min(PAGEVIEW_ID), F.min(SESSION_ID), F.max(SESSION_ID)
    ).first()
    min_view_id, min_session_id, max_session_id = map(F.lit, bounds)
    in_session_range = F.col(SESSION_ID).between(min_session_id, max_session_id)
    return views.filter(in_session_range & (F.col(PAGEVIEW_ID) >= min_view_id))


def _first_views(url: str, launch: Launch) -> Column:
    """Aggregate a page's first view id per launch period into ``(period, first_view)`` structs."""
    first_view_ids = {
        period: F.min(F.when(is_page(url) & in_period, F.col(PAGEVIEW_ID))).alias(
            "first_view"
        )
        for period, in_period in launch.sides().items()
    }
    structs = (
        F.struct(F.lit(period).alias("period"), view_id)
        for period, view_id in first_view_ids.items()
    )
    return F.array(*structs).alias("first_views")


def next_page_paths(
    pageviews: DataFrame,
    launch: Launch = SECOND_PRODUCT_LAUNCH,
    anchor_url: str = SITE.products,
    product_pages: tuple[str, str] = FIRST_PRODUCT_PAGES,
) -> DataFrame:
    """Count sessions by the page after their first ``anchor_url`` view, pre- and post-launch."""
    views = lowercase_views(pageviews)
    # Salt the join against crawler skew; anchors are replicated only to salts their session uses.
    salted_views = _prune_views_by_anchor_range(
        views, views.filter(is_page(anchor_url) & launch.period().covers())
    ).withColumn(
        "salt", F.pmod(F.hash(F.shiftright(PAGEVIEW_ID, _SALT_BITS)), GROUP_SALTS)
    )
    salted_anchors = (
        salted_views.groupBy(SESSION_ID)
        .agg(F.collect_set("salt").alias("salt"), _first_views(anchor_url, launch))
        .select(SESSION_ID, "salt", F.inline("first_views"))
        .filter(F.col("first_view").isNotNull())
        .withColumn("salt", F.explode("salt"))
    )
    # Shuffle two boolean flags instead of the full URL; a null URL yields null flags.
    product_flags = {
        "is_one": is_page(product_pages[0]),
        "is_two": is_page(product_pages[1]),
    }
    later_view_id = F.when(F.col(PAGEVIEW_ID) > F.col("first_view"), F.col(PAGEVIEW_ID))
    next_pages = (
        salted_views.withColumns(product_flags)
        .join(salted_anchors, [SESSION_ID, "salt"])
        .groupBy(SESSION_ID, "period")
        .agg(*(F.min_by(flag, later_view_id).alias(flag) for flag in product_flags))
    )
    session_count = F.count("*")
    next_page_count = F.count("is_one")
    product_one_count, product_two_count = map(F.count_if, product_flags)
    return next_pages.groupBy("period").agg(
        session_count.alias("sessions"),
        next_page_count.alias("with_next_page"),
        ratio(next_page_count, session_count).alias("next_page_rate"),
        product_one_count.alias("to_product_one"),
        rounded_percent(product_one_count, session_count).alias("product_one_percent"),
        product_two_count.alias("to_product_two"),
        rounded_percent(product_two_count, session_count).alias("product_two_percent"),
    )


def cross_sell_impact(
    pageviews: DataFrame,
    orders: DataFrame,
    launch: Launch = CROSS_SELL_LAUNCH,
    cart_url: str = SITE.cart,
) -> DataFrame:
    """Compare cart click-throughs, basket size and revenue pre- and post-launch."""
    views = lowercase_views(pageviews)
    cart_sessions = (
        _prune_views_by_anchor_range(
            views, views.filter(is_page(cart_url) & launch.period().covers())
        )
        .groupBy(SESSION_ID)
        .agg(F.max(PAGEVIEW_ID).alias("last_view"), _first_views(cart_url, launch))
        .join(order_totals(orders), SESSION_ID, "left")
        .select("last_view", "orders", "items", "revenue", F.inline("first_views"))
        .filter(F.col("first_view").isNotNull())
    )
    session_count = F.count("*")
    order_count = total("orders")
    item_count = F.sum("items")
    revenue = F.sum("revenue")
    return cart_sessions.groupBy("period").agg(
        session_count.alias("cart_sessions"),
        F.count_if(F.col("last_view") > F.col("first_view")).alias("click_throughs"),
        order_count.alias("orders"),
        item_count.alias("products_purchased"),
        ratio(item_count, order_count).alias("products_per_order"),
        revenue.cast(MONEY_TYPE).alias("revenue"),
        ratio(revenue, order_count).alias("avg_order_value"),
        ratio(revenue, session_count).alias("revenue_per_cart_session"),
    )


def cross_sell_pairs(
    orders: DataFrame,
    items: DataFrame,
    since: str | datetime = CROSS_SELL_LAUNCH.cutover,
) -> DataFrame:
    """Compute the order count and attach rate for each pair of primary and added products."""
    primary_product_id = F.col("primary_product_id")
    eligible_orders = orders.filter(
        Period(start=since).covers() & primary_product_id.isNotNull()
    )
    order_products = items.select(
        "order_id", F.col("product_id").alias("added_product_id")
    ).distinct()
    pair_counts = (
        eligible_orders.join(order_products, "order_id")
        .filter(F.col("added_product_id") != primary_product_id)
        .groupBy(primary_product_id, "added_product_id")
        .agg(F.count("*").alias("pair_orders"))
    )
    primary_counts = eligible_orders.groupBy(primary_product_id).agg(
        F.count("*").alias("primary_orders")
    )
    return pair_counts.join(primary_counts, "primary_product_id").withColumn(
        "attach_rate", ratio("pair_orders", "primary_orders")
    )


def product_refund_rates(
    items: DataFrame, refunds: DataFrame, period: Period = ALL_TIME
) -> DataFrame:
    """Compute the item refund rate by product and month of sale, regardless of refund date."""
    refunded_items = (
        refunds.select("order_item_id").distinct().withColumn("refunded", F.lit(True))
    )
    return (
        items.filter(period.covers())
        .join(refunded_items, "order_item_id", "left")
        .groupBy(*year_and_month(), "product_id")
        .agg(
            F.count("*").alias("items_sold"),
            F.count("refunded").alias("items_refunded"),
        )
        .withColumn("refund_rate", ratio("items_refunded", "items_sold"))
    )
