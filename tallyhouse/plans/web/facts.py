"""Session fact table (one row per session), built by full refresh or incremental loads."""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import MONEY_TYPE
from tallyhouse.plans.web.rollups import bounced, lowercase_sessions, order_totals
from tallyhouse.plans.web.scope import (
    SESSION_ID,
    URL,
    PAGEVIEW_ID,
    Period,
    channel_group,
)
from tallyhouse.plans.web.shop import Shop
from tallyhouse.sources.incremental import LayeredTable
from tallyhouse.sources.schemas import CENTS, INT, LONG, STRING, TIMESTAMP, build_schema
from tallyhouse.sources.tables import save_table

# Per-session state needed to merge in rows from later loads.
_STATE_SCHEMA = build_schema(
    website_session_id=LONG,
    created_at=TIMESTAMP,
    channel_group=STRING,
    device_type=STRING,
    first_view_id=LONG,
    landing_page=STRING,
    last_view_id=LONG,
    exit_page=STRING,
    pageviews=LONG,
    orders=LONG,
    revenue=CENTS,
    last_load=INT,
)


def _build_session_states(
    sessions: DataFrame, pageviews: DataFrame, orders: DataFrame, how: str
) -> DataFrame:
    attributes = lowercase_sessions(sessions).select(
        SESSION_ID, "created_at", channel_group().alias("channel_group"), "device_type"
    )
    view_totals = pageviews.groupBy(SESSION_ID).agg(
        F.min(PAGEVIEW_ID).alias("first_view_id"),
        F.lower(F.min_by(URL, PAGEVIEW_ID)).alias("landing_page"),
        F.max(PAGEVIEW_ID).alias("last_view_id"),
        F.lower(F.max_by(URL, PAGEVIEW_ID)).alias("exit_page"),
        F.count("*").alias("pageviews"),
    )
    return attributes.join(view_totals, SESSION_ID, how).join(
        order_totals(orders), SESSION_ID, how
    )


def _states_to_facts(states: DataFrame, *extra_columns: str) -> DataFrame:
    filled = states.withColumns(
        {
            name: F.coalesce(name, F.lit(0))
            for name in ("pageviews", "orders", "revenue")
        }
    )
    return filled.select(
        SESSION_ID,
        "created_at",
        "channel_group",
        "device_type",
        "landing_page",
        "exit_page",
        "pageviews",
        bounced().alias("bounced"),
        "orders",
        F.col("revenue").cast(MONEY_TYPE),
        *extra_columns,
    )


def session_facts(
    sessions: DataFrame, pageviews: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return each session's channel, device, landing and exit pages, views, orders and revenue."""
    return _states_to_facts(_build_session_states(sessions, pageviews, orders, "left"))


def store_session_facts(shop: Shop, path: str, table: str) -> DataFrame:
    """Fully refresh the session facts and save them as a catalog table at ``path``."""
    return save_table(
        session_facts(shop.sessions, shop.pageviews, shop.orders), table, path
    )


def _merge_states(states: DataFrame) -> DataFrame:
    return states.groupBy(SESSION_ID).agg(
        # These three columns are only populated by the load that contained the session row.
        *(
            F.max(name).alias(name)
            for name in ("created_at", "channel_group", "device_type")
        ),
        F.min("first_view_id").alias("first_view_id"),
        F.min_by("landing_page", "first_view_id").alias("landing_page"),
        F.max("last_view_id").alias("last_view_id"),
        F.max_by("exit_page", "last_view_id").alias("exit_page"),
        F.sum("pageviews").alias("pageviews"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").cast(MONEY_TYPE).alias("revenue"),
        F.max("last_load").alias("last_load"),
    )


class SessionFactsTable:
    """Incrementally maintained session fact table.

    Each load appends partial per-session aggregates without looking up existing state. These are
    merged on read or during compaction, so pageviews and orders may arrive before their session
    row or long after it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = LayeredTable(spark, path, _STATE_SCHEMA, period=F.lit("all"))

    def load(
        self, load_id: int, sessions: DataFrame, pageviews: DataFrame, orders: DataFrame
    ) -> None:
        """Merge in new rows, which must not overlap earlier loads. Idempotent per ``load_id``."""
        states = _build_session_states(sessions, pageviews, orders, "full")
        self._table.append(
            load_id, states.withColumn("last_load", F.lit(load_id)), _merge_states
        )

    def load_period(self, load_id: int, shop: Shop, period: Period) -> None:
        """Load the rows in ``period``, filtering each shop table on its own ``created_at``."""
        tables = (shop.sessions, shop.pageviews, shop.orders)
        self.load(load_id, *(table.filter(period.covers()) for table in tables))

    def catch_up(self, shop: Shop, cutoffs: Sequence[str | datetime]) -> None:
        """Backfill all history in loads split at the ascending ``cutoffs``, numbered from 1."""
        for load_id, (start, end) in enumerate(
            pairwise([None, *cutoffs, None]), start=1
        ):
            self.load_period(load_id, shop, Period(start, end, include_end=False))

    def read(self) -> DataFrame:
        """Return the facts, with the ID of the ``last_load`` that updated each session."""
        states = self._table.read_combined(SESSION_ID, _merge_states)
        return _states_to_facts(
            states.filter(F.col("created_at").isNotNull()), "last_load"
        )
