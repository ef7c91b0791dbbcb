"""Running daily sales totals per category, with resent messages deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import format_year_month, utc_date
from tallyhouse.sources.incremental import UpsertTable
from tallyhouse.sources.schemas import DATE, DOUBLE, LONG, STRING, build_schema
from tallyhouse.streaming.messages import sales_events
from tallyhouse.streaming.runner import batch_timestamp, start_stream, totals_sink

_KEY_COLUMNS = ("event_date", "category")
_TOTAL_FIELDS = {
    "total_sales": DOUBLE,
    "total_quantity": LONG,
    "num_transactions": LONG,
}


def deduplicate_messages(events: DataFrame) -> DataFrame:
    """Deduplicate messages by key and value in update mode, emitting each in its first micro-batch.

    ``dropDuplicates`` would send all duplicates of a message to one task. This aggregation combines
    them before the shuffle, and keeps a digest in state instead of the payload.
    """
    return (
        events.withColumns(
            {"digest": F.unhex(F.sha2("msg_value", 256)), "stamp": batch_timestamp()}
        )
        .groupBy("event_time", "msg_key", "digest", "category", "sales", "quantity")
        .agg(F.min("stamp").alias("first_stamp"), F.max("stamp").alias("last_stamp"))
        .filter(F.col("first_stamp") == F.col("last_stamp"))
        .select("event_time", "category", "sales", "quantity")
    )


def _aggregate_daily_totals(events: DataFrame) -> DataFrame:
    return events.groupBy(
        utc_date(F.col("event_time")).alias("event_date"), "category"
    ).agg(
        F.sum("sales").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.count("*").alias("num_transactions"),
    )


class DailySalesPipeline:
    """Maintains sales totals per event date and category, and the checkpoint, under one directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._checkpoint = f"{folder}/checkpoint"
        self._totals = UpsertTable(
            spark,
            f"{folder}/daily_sales",
            build_schema(event_date=DATE, category=STRING, **_TOTAL_FIELDS),
            format_year_month(F.col("event_date")),
        )

    def start(self, messages: DataFrame, *, continuous: bool = False) -> StreamingQuery:
        """Start a query that adds each micro-batch's new messages to the totals.

        There is no watermark, so producer clock skew never drops messages or evicts state. State
        therefore grows without bound and belongs in RocksDB, which ``build_session`` configures.
        """
        upsert_totals = totals_sink(self._totals, _KEY_COLUMNS, tuple(_TOTAL_FIELDS))
        return start_stream(
            deduplicate_messages(sales_events(messages)),
            lambda events, batch_id: upsert_totals(
                _aggregate_daily_totals(events), batch_id
            ),
            self._checkpoint,
            mode="update",
            continuous=continuous,
        )

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._totals.read()
