"""Publish customer transactions as keyed messages for a stream consumer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.cleaning import drop_unnamed
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.topics import Topic
from tallyhouse.streaming.messages import encode_keyed_json


def publish_transactions(transactions: DataFrame, topic: Topic) -> None:
    """Publish raw transactions keyed by ID, dropping unnamed columns and rows without an ID."""
    topic.publish(encode_keyed_json(drop_unnamed(transactions), "transaction_id"))


def decode_transactions(messages: DataFrame, *columns: str) -> DataFrame:
    """Return each message's key and value, plus ``columns`` parsed from the JSON value."""
    schema = StructType([SCHEMAS["customer_transactions"][name] for name in columns])
    decoded = F.inline(F.array(F.from_json("msg_value", schema)))
    return messages.select("msg_key", "msg_value", decoded)
