"""Daily session and bounce counts per landing page, updated incrementally from the clickstream.

Pageviews may arrive out of order and arbitrarily late, so session state never expires. To avoid a
full recompute, each micro-batch retracts its sessions' previous counts and adds their new ones.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import format_year_month, utc_date
from tallyhouse.functions.numbers import ratio
from tallyhouse.operators.rows import union_by_name
from tallyhouse.plans.web.scope import SESSION_ID, URL, PAGEVIEW_ID
from tallyhouse.sources.incremental import LayeredTable, UpsertTable
from tallyhouse.sources.schemas import DATE, LONG, STRING, build_schema
from tallyhouse.sources.workspace import materialize
from tallyhouse.streaming.runner import batch_timestamp, start_stream, totals_sink

_KEY_FIELDS = {"landing_date": DATE, "landing_page": STRING}
_COUNT_FIELDS = {"sessions": LONG, "bounced_sessions": LONG}
_LANDINGS_SCHEMA = build_schema(
    website_session_id=LONG, website_pageview_id=LONG, **_KEY_FIELDS
)


def session_changes(pageviews: DataFrame) -> DataFrame:
    """In update mode, emit the current landing and change flags of each session with new pageviews."""
    sessions = (
        pageviews.withColumns(
            {
                "landing_date": utc_date(F.col("created_at")),
                "landing_page": F.lower(URL),
                "stamp": batch_timestamp().cast("decimal(18,0)"),
            }
        )
        .groupBy(SESSION_ID)
        .agg(
            F.min_by(F.struct(PAGEVIEW_ID, *_KEY_FIELDS, "stamp"), PAGEVIEW_ID).alias(
                "landing"
            ),
            F.count("*").alias("views"),
            F.min("landing_date").alias("first_date"),
            F.max("landing_date").alias("last_date"),
            F.min("stamp").alias("least_stamp"),
            F.max("stamp").alias("greatest_stamp"),
            F.sum("stamp").alias("stamp_sum"),
        )
    )
    batch_ts = batch_timestamp()
    min_ts = F.col("least_stamp")
    max_ts = F.col("greatest_stamp")
    # Pageviews in this batch are at distance 0 from batch_ts, so the total distance equals the
    # timestamp range only when exactly one pageview came from another batch.
    total_distance = F.abs(
        F.col("stamp_sum") - F.col("views").cast("decimal(19,0)") * batch_ts
    )
    had_one_view = (
        (min_ts != max_ts)
        & batch_ts.isin(min_ts, max_ts)
        & (total_distance == max_ts - min_ts)
    )
    return sessions.select(
        SESSION_ID,
        *(F.col("landing")[name].alias(name) for name in (PAGEVIEW_ID, *_KEY_FIELDS)),
        "first_date",
        "last_date",
        (min_ts == max_ts).alias("is_new"),
        (F.col("landing.stamp") == batch_ts).alias("landed_now"),
        (F.col("views") == 1).alias("is_bounce"),
        had_one_view.alias("was_bounce"),
    )


def _count_deltas(sessions: DataFrame, sign: int, is_bounce: Column) -> DataFrame:
    return sessions.select(
        *_KEY_FIELDS,
        F.lit(sign).alias("sessions"),
        (is_bounce.cast("int") * sign).alias("bounced_sessions"),
    )


def _latest_landings(landings: DataFrame) -> DataFrame:
    """Return each session's latest landing record, which is the one with the lowest pageview ID."""
    first_pageview = F.min_by(F.struct(PAGEVIEW_ID, *_KEY_FIELDS), PAGEVIEW_ID).alias(
        "first"
    )
    return (
        landings.groupBy(SESSION_ID).agg(first_pageview).select(SESSION_ID, "first.*")
    )


class LandingBouncesPipeline:
    """Maintains daily bounce counts, session landings and the checkpoint under one directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._checkpoint = f"{folder}/checkpoint"
        month = format_year_month(F.col("landing_date"))
        self._landings = LayeredTable(
            spark, f"{folder}/landings", _LANDINGS_SCHEMA, month
        )
        self._counts = UpsertTable(
            spark,
            f"{folder}/daily_bounces",
            build_schema(**_KEY_FIELDS, **_COUNT_FIELDS),
            month,
        )
        self._add_counts = totals_sink(
            self._counts, tuple(_KEY_FIELDS), tuple(_COUNT_FIELDS)
        )

    def start(
        self, pageviews: DataFrame, *, continuous: bool = False
    ) -> StreamingQuery:
        """Start a query that updates the counts from a stream of pageviews."""
        changes = session_changes(pageviews)
        return start_stream(
            changes, self._apply, self._checkpoint, mode="update", continuous=continuous
        )

    def read(self) -> DataFrame:
        """Return the current counts with their bounce rate."""
        counts = self._counts.read().filter(F.col("sessions") > 0)
        return counts.withColumn("bounce_rate", ratio("bounced_sessions", "sessions"))

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        changes = materialize(batch)
        additions = _count_deltas(changes, 1, F.col("is_bounce"))
        retractions = _count_deltas(
            self._as_counted_before(changes), -1, F.col("was_bounce")
        )
        net_deltas = (
            union_by_name([additions, retractions])
            .groupBy(*_KEY_FIELDS)
            .agg(*(F.sum(name).alias(name) for name in _COUNT_FIELDS))
            .filter((F.col("sessions") != 0) | (F.col("bounced_sessions") != 0))
        )
        # Write the counts first: they depend on the landings as they were before this batch.
        self._add_counts(net_deltas, batch_id)
        self._landings.append(batch_id, changes.filter("landed_now"), _latest_landings)

    def _as_counted_before(self, changes: DataFrame) -> DataFrame:
        """Return the previously seen sessions with the landing they had before this batch.

        A landing changes only when a pageview with a lower ID arrives. Stored landings are read
        only in that case, and only for the months spanned by the affected sessions' pageviews.
        """
        existing_sessions = changes.filter(~F.col("is_new"))
        same_landing = existing_sessions.filter(~F.col("landed_now"))
        changed_landing = existing_sessions.filter("landed_now")
        first_date, last_date = changed_landing.agg(
            F.min("first_date"), F.max("last_date")
        ).first()
        if first_date is None:
            return same_landing
        stored_landings = self._landings.read(
            first_date.isoformat()[:7], last_date.isoformat()[:7]
        )
        landings_in_range = stored_landings.filter(
            F.col("landing_date").between(first_date, last_date)
        )
        previous_landings = _latest_landings(
            landings_in_range.join(changed_landing, SESSION_ID, "semi")
        )
        return union_by_name(
            [
                same_landing,
                previous_landings.join(
                    changed_landing.select(SESSION_ID, "was_bounce"), SESSION_ID
                ),
            ]
        )
