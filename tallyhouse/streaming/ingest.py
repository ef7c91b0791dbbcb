"""Ingest the message stream into a typed table and quarantine malformed payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.sources.incremental import BatchLog
from tallyhouse.sources.schemas import STRING, build_schema
from tallyhouse.sources.topics import MESSAGE_SCHEMA
from tallyhouse.streaming.messages import EVENT_FIELDS, MALFORMED, parse_messages
from tallyhouse.streaming.runner import start_stream

_LANDING_SCHEMA = StructType(
    [*MESSAGE_SCHEMA, *build_schema(status=STRING, **EVENT_FIELDS, table=STRING)]
)
_TYPED_COLUMNS = ("msg_offset", "status", *EVENT_FIELDS)


class MessageIngestPipeline:
    """Maintains typed transactions, quarantined raw messages and the checkpoint under one directory.

    Each batch is parsed and written once, partitioned by target table.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._checkpoint = f"{folder}/checkpoint"
        self._log = BatchLog(spark, f"{folder}/messages", _LANDING_SCHEMA)

    def start(self, messages: DataFrame, *, continuous: bool = False) -> StreamingQuery:
        """Start a query that writes each message exactly once, to transactions or quarantine."""
        is_malformed = F.col("status") == MALFORMED
        routed = parse_messages(messages).withColumns(
            {
                "msg_value": F.when(is_malformed, F.col("msg_value")),
                "table": F.when(is_malformed, "quarantine").otherwise("transactions"),
            }
        )
        return start_stream(
            routed,
            lambda batch, batch_id: self._log.append(batch, batch_id, ["table"]),
            self._checkpoint,
            continuous=continuous,
        )

    def transactions(self) -> DataFrame:
        """Return the successfully parsed messages as typed columns."""
        return (
            self._log.read()
            .filter(F.col("table") == "transactions")
            .select(*_TYPED_COLUMNS)
        )

    def quarantine(self) -> DataFrame:
        """Return the malformed messages in their raw form."""
        return (
            self._log.read()
            .filter(F.col("table") == "quarantine")
            .select(MESSAGE_SCHEMA.names)
        )

    def read(self) -> DataFrame:
        """Return one row per ingested message; quarantined rows have only an offset and status."""
        return self._log.read().select(*_TYPED_COLUMNS)
