"""Tests for streaming jobs across batches, restarts and crashes. All messages are synthetic."""

import json
import math
from datetime import date
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tallyhouse.sources.incremental import BatchLog, UpsertTable
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.tables import SchemaMismatchError, read_table, stream_parquet
from tallyhouse.streaming.bounces import LandingBouncesPipeline
from tallyhouse.streaming.daily_sales import DailySalesPipeline
from tallyhouse.streaming.ingest import MessageIngestPipeline
from tests.support import (
    create_arrow_table,
    assert_rows,
    utc_timestamp,
    create_source_df,
)


class StreamInputDir:
    """A streaming input directory that receives source table rows one Parquet file at a time."""

    def __init__(self, spark, folder, table="transaction_messages"):
        self.spark = spark
        self.folder = folder / "inbox"
        self.table = table
        self.folder.mkdir()

    def deliver(self, records):
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(create_arrow_table(self.table, records), self.folder / file_name)

    def stream(self):
        return stream_parquet(self.spark, str(self.folder), SCHEMAS[self.table])


def make_sale_message(epoch_seconds, key=None, **overrides):
    payload = {
        "category": "toys",
        "price": 2.5,
        "quantity": 2,
        "timestamp": epoch_seconds,
    } | overrides
    return {"msg_key": key, "msg_value": json.dumps(payload)}


def crash_after(target, method_name, run_stream):
    """Run a stream and crash it after the first call to a method, before the batch commits."""
    original = getattr(target, method_name)

    def call_then_raise(*args):
        original(*args)
        raise RuntimeError("simulated crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(target, method_name, call_then_raise)
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            run_stream()


def test_continuous_stream_stays_active(spark, tmp_path):
    source = StreamInputDir(spark, tmp_path)
    pipeline = MessageIngestPipeline(spark, str(tmp_path / "landing"))
    source.deliver([make_sale_message(10)])
    query = pipeline.start(source.stream(), continuous=True)
    try:
        while not query.lastProgress:
            assert not query.awaitTermination(1)
        assert query.isActive and pipeline.read().count() == 1
    finally:
        query.stop()


def test_ingest_writes_no_duplicates_after_crash(spark, tmp_path):
    source = StreamInputDir(spark, tmp_path)
    pipeline = MessageIngestPipeline(spark, str(tmp_path / "landing"))

    def run_stream():
        pipeline.start(source.stream()).awaitTermination()

    source.deliver(
        [
            make_sale_message(10) | {"msg_offset": 1},
            {"msg_offset": 2, "msg_value": '{"cut": '},
        ]
    )
    crash_after(BatchLog, "append", run_stream)
    source.deliver([make_sale_message(20) | {"msg_offset": 3}])
    run_stream()
    statuses_df = pipeline.read().select("msg_offset", "status")
    assert_rows(statuses_df, [(1, "incomplete"), (2, "malformed"), (3, "incomplete")])
    assert_rows(
        pipeline.quarantine().select("msg_offset", "msg_value"), [(2, '{"cut": ')]
    )


def test_daily_sales_counts_messages_exactly_once_regardless_of_event_time(
    spark, tmp_path
):
    source = StreamInputDir(spark, tmp_path)
    pipeline = DailySalesPipeline(spark, str(tmp_path / "totals"))

    def run_stream():
        pipeline.start(source.stream()).awaitTermination()

    today_start = 181 * 86_400
    future_message = make_sale_message(3_652 * 86_400)
    source.deliver(
        [
            make_sale_message(10, "a"),
            make_sale_message(10, "a"),
            make_sale_message(10, "b"),
            make_sale_message(10),
            make_sale_message(10),
            future_message,
        ]
    )
    run_stream()
    current_messages = [
        make_sale_message(today_start + second) for second in range(100)
    ]
    source.deliver(
        [
            make_sale_message(10, "a"),
            make_sale_message(10),
            make_sale_message(10, "a", quantity=4),
            *current_messages,
        ]
    )
    crash_after(UpsertTable, "upsert", run_stream)
    run_stream()
    source.deliver([make_sale_message(10, "b"), future_message, *current_messages])
    run_stream()
    assert_rows(
        pipeline.read(),
        [
            (date(1970, 1, 1), "toys", 25.0, 10, 4),
            (date(1970, 7, 1), "toys", 500.0, 200, 100),
            (date(1980, 1, 1), "toys", 5.0, 2, 1),
        ],
    )


def test_landing_page_update_reads_only_affected_month_partition(spark, tmp_path):
    source = StreamInputDir(spark, tmp_path, "website_pageviews")
    pipeline = LandingBouncesPipeline(spark, str(tmp_path / "bounces"))

    def process_pageviews(*pageviews):
        source.deliver(
            dict(zip(SCHEMAS[source.table].names, row, strict=True))
            for row in pageviews
        )
        pipeline.start(source.stream()).awaitTermination()

    process_pageviews(
        (10, 1, utc_timestamp("2013-01-05"), "/home"),
        (20, 2, utc_timestamp("2013-02-05"), "/cart"),
    )
    (january_file,) = tmp_path.glob("bounces/landings/*/period=2013-01/*.parquet")
    # Corrupt the file on purpose so that any attempt to read it fails.
    january_file.write_bytes(b"unreadable")
    process_pageviews((19, 2, utc_timestamp("2013-02-04"), "/home"))
    expected = [
        (date(2013, 1, 5), "/home", 1, 1, 1.0),
        (date(2013, 2, 4), "/home", 1, 0, 0.0),
    ]
    assert_rows(pipeline.read(), expected)
