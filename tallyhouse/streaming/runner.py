"""Start streaming queries, each with one checkpoint and any number of micro-batch sinks."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.rows import merge_additive
from tallyhouse.session import (
    SHUFFLE_PARTITIONS,
    is_untuned_local,
    get_shuffle_parallelism,
)
from tallyhouse.sources.incremental import UpsertTable

TRIGGER_SECONDS = 10

Sink = Callable[[DataFrame, int], None]


def start_stream(
    df: DataFrame,
    sink: Sink,
    checkpoint: str,
    *,
    mode: str = "append",
    continuous: bool = False,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch and its ID to ``sink``.

    The query triggers every ten seconds if ``continuous``; otherwise it processes the available
    data and stops. The last batch is replayed after a crash, so the sink must be idempotent. It
    must still consume the entire batch, because doing so commits the streaming state.
    """
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if continuous:
        writer = writer.trigger(processingTime=f"{TRIGGER_SECONDS} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    with _local_state_partitions(df.sparkSession):
        return writer.foreachBatch(sink).start()


@contextmanager
def _local_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Use one state store partition per core instead of 200 on an untuned local session.

    Streaming queries do not use adaptive query execution, and their partition count is fixed by
    the first run. On a cluster, the count is left to ``spark.sql.shuffle.partitions``.
    """
    if not is_untuned_local(spark):
        yield
        return
    spark.conf.set(SHUFFLE_PARTITIONS, get_shuffle_parallelism(spark))
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_PARTITIONS)


def fan_out(*sinks: Sink) -> Sink:
    """Return a sink that caches each batch and, unless it is empty, writes it to all ``sinks``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        try:
            if batch.persist().count():
                for sink in sinks:
                    sink(batch, batch_id)
        finally:
            batch.unpersist()

    return write_batch


def totals_sink(
    table: UpsertTable, keys: Sequence[str], sum_columns: Sequence[str]
) -> Sink:
    """Return a sink that adds each batch's ``sum_columns`` to the totals by key, exactly once."""
    merge = partial(merge_additive, keys=keys, added=sum_columns)
    return fan_out(lambda batch, batch_id: table.upsert(batch_id, batch, merge))


def console_sink(batch: DataFrame, batch_id: int) -> None:
    """Print a batch's row count and first rows."""
    print(f"batch {batch_id}: {batch.count()} rows")
    batch.show(truncate=False)


def batch_timestamp() -> Column:
    """Return the micro-batch start time in epoch milliseconds, which is unique to each batch.

    All rows in a batch share the value, which Spark stores in the checkpoint and reuses on replay.
    Aggregating it identifies what is new in a group's state. That lets a built-in streaming
    aggregation, which combines a hot key's rows before the shuffle, replace a custom stateful
    function.
    """
    return F.unix_millis(F.current_timestamp())
