"""Utilities for shuffling word-level records without the overhead of one Spark row per word.

Each task packs its records for a shard into a single row of arrays, and Spark groups those rows by
shard. The shard count scales with the corpus size so that each shard fits in a task's memory.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_binary_array, mix_hash, run_offsets, sum_by
from tallyhouse.llm.corpus import iter_chunks
from tallyhouse.session import get_shuffle_parallelism

# Optional session override for bytes per shard. A task needs about 20x this much memory.
SHARD_BYTES_SETTING = "spark.tallyhouse.llm.shardBytes"
MIN_SHARD_BYTES = 8 * 1024 * 1024

# Above this shard count, tasks process multiple shards sequentially.
_MAX_TASKS = 2**16

# Number of partial counts a task buffers before flushing.
_MAX_BUFFERED_COUNTS = 2_000_000


class RecordLayout:
    """A layout of fixed-width fields, given as ``name=dtype``."""

    def __init__(self, **fields: type) -> None:
        self._fields = fields
        self.schema = ", ".join(["shard int", *(f"{name} binary" for name in fields)])

    def pack(self, shard_ids: np.ndarray, *columns: np.ndarray | int) -> pa.RecordBatch:
        """Pack records into one row per non-empty shard. A scalar column applies to all records."""
        # Downcast because NumPy uses a linear-time radix sort for small integer types.
        downcast_ids = shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0)))
        order = np.argsort(downcast_ids, kind="stable")
        offsets = run_offsets(downcast_ids[order])
        packed = {"shard": downcast_ids[order[offsets[:-1]]].astype(np.int32)}
        for (name, dtype), column in zip(self._fields.items(), columns, strict=True):
            values = (
                column[order] if np.ndim(column) else np.full(len(order), column, dtype)
            )
            packed[name] = to_binary_array(values.astype(dtype, copy=False), offsets)
        return pa.record_batch(packed)

    def table(self, shard_ids: np.ndarray, *columns: np.ndarray | int) -> pa.Table:
        """Like ``pack``, but return an Arrow table for use in ``applyInArrow`` functions."""
        return pa.Table.from_batches([self.pack(shard_ids, *columns)])

    def unpack(self, rows: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
        """Unpack rows into one array per field."""
        return [
            np.frombuffer(b"".join(blob.as_buffer() for blob in rows[name]), dtype)
            for name, dtype in self._fields.items()
        ]


def shard_bytes(spark: SparkSession, total_bytes: int) -> int:
    """Return the target shard size in bytes for an input of ``total_bytes``.

    The shuffle is all-to-all, with one row per pair of shards. To keep several records in each row,
    the shard size grows with the square root of the input size above 1 TB, reaching 80 MB at 100 TB.
    """
    configured_bytes = spark.conf.get(SHARD_BYTES_SETTING, None)
    return (
        int(configured_bytes)
        if configured_bytes
        else max(MIN_SHARD_BYTES, 8 * math.isqrt(total_bytes))
    )


def shard_count(spark: SparkSession, total_bytes: int) -> int:
    """Return the shard count for ``total_bytes``, with the shuffle parallelism as a minimum."""
    return max(
        get_shuffle_parallelism(spark),
        -(-total_bytes // shard_bytes(spark, total_bytes)),
    )


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Hash each integer key to a shard ID."""
    return ((mix_hash(keys) >> 32) * num_shards) >> 32


def by_shard(df: DataFrame, num_shards: int) -> GroupedData:
    """Group rows by ``shard``, assigning shards round-robin to avoid hash partitioning skew."""
    return df.repartitionById(min(num_shards, _MAX_TASKS), "shard").groupBy("shard")


def shard_texts(
    texts: DataFrame, num_shards: int, key_col: str = "doc_id"
) -> GroupedData:
    """Shard texts evenly by a unique ``key_col``. All uses in a query reuse the same shuffle."""
    shard_id = F.pmod(F.xxhash64(key_col), F.lit(num_shards)).cast("int")
    return by_shard(texts.withColumn("shard", shard_id), num_shards)


def count_keys(
    texts: DataFrame, key_fn: Callable[[pa.RecordBatch], np.ndarray], num_shards: int
) -> DataFrame:
    """Return the exact ``count`` of each 64-bit ``key`` that ``key_fn`` extracts from text chunks."""
    return aggregate_counts(
        texts, lambda chunk: np.unique(key_fn(chunk), return_counts=True), num_shards
    )


def aggregate_counts(
    texts: DataFrame,
    count_fn: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    num_shards: int,
    count_type: str = "long",
) -> DataFrame:
    """Sum the per-chunk (keys, counts) from ``count_fn`` into a total ``count`` per ``key``.

    Map-side pre-aggregation prevents frequent keys from causing skew.
    ``count_type`` is "long" by default; use "double" if the sums might overflow.
    """
    layout = RecordLayout(
        key=np.int64, count={"long": np.int64, "double": np.float64}[count_type]
    )

    def flush(buffer: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, counts = map(np.concatenate, zip(*buffer, strict=True))
        buffer.clear()
        keys, counts = sum_by(counts, keys)
        return layout.pack(assign_shards(keys, num_shards), keys, counts)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in iter_chunks(batches):
            buffer.append(count_fn(chunk))
            if sum(len(keys) for keys, _ in buffer) >= _MAX_BUFFERED_COUNTS:
                yield flush(buffer)
        if buffer:
            yield flush(buffer)

    def merge_counts(rows: pa.Table) -> pa.Table:
        keys, counts = layout.unpack(rows)
        return pa.table(list(sum_by(counts, keys)), ["key", "count"])

    partial_counts = texts.mapInArrow(count_partition, layout.schema)
    return partial_counts.groupBy("shard").applyInArrow(
        merge_counts, f"key long, count {count_type}"
    )
