"""Score texts against a model table of any size, loaded into tasks as sorted hash arrays."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import distinct
from tallyhouse.llm.corpus import iter_chunks, has_duplicate_ids, text_bytes
from tallyhouse.llm.shards import (
    RecordLayout,
    by_shard,
    shard_count,
    assign_shards,
    shard_texts,
)
from tallyhouse.sources.workspace import materialize

_ENTRIES = RecordLayout(key=np.int64, value=np.float64)
_REQUESTS = RecordLayout(key=np.int64, sender=np.int32)


class SortedHashArray:
    """A lookup table from 64-bit hashes to numeric values, using binary search."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._values = values[order]

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's value, or 0 if missing. Lookups are fastest in ascending order."""
        if not len(self._hashes):
            return np.zeros(len(hashes))
        indices = np.searchsorted(self._hashes[:-1], hashes)
        return np.where(self._hashes[indices] == hashes, self._values[indices], 0.0)


Scorer = Callable[[pa.RecordBatch, SortedHashArray], pa.RecordBatch]


def broadcast_table(table: DataFrame) -> "Broadcast[SortedHashArray]":
    """Collect and broadcast a (key, value) table. The caller must check its size first."""
    keys, values = (
        column.to_numpy() for column in table.select("key", "value").toArrow().columns
    )
    return table.sparkSession.sparkContext.broadcast(SortedHashArray(keys, values))


def score_by_shards(
    texts: DataFrame,
    table: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], np.ndarray],
    scorer: Scorer,
    schema: str,
) -> DataFrame:
    """Score chunks against a sharded (key, value) table instead of broadcasting it.

    Each text shard requests its distinct keys and receives only the matching entries, so a key is
    shuffled once per shard regardless of how often it occurs.
    """
    num_shards = shard_count(texts.sparkSession, text_bytes(texts))

    def pack_entries(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = batch["key"].to_numpy()
        return _ENTRIES.pack(
            assign_shards(keys, num_shards), keys, batch["value"].to_numpy()
        )

    def build_requests(rows: pa.Table) -> pa.Table:
        keys = distinct(
            np.concatenate(
                [extract_keys(chunk) for chunk in iter_chunks(rows.to_batches())]
            )
        )
        return _REQUESTS.table(
            assign_shards(keys, num_shards), keys, rows["shard"][0].as_py()
        )

    def serve_lookups(requests: pa.Table, entries: pa.Table) -> pa.Table:
        keys, senders = _REQUESTS.unpack(requests)
        values = SortedHashArray(*_ENTRIES.unpack(entries))[keys]
        found = values != 0
        return _ENTRIES.table(senders[found], keys[found], values[found])

    def score_shard(rows: pa.Table, responses: pa.Table) -> pa.Table:
        entries = SortedHashArray(*_ENTRIES.unpack(responses))
        return pa.Table.from_batches(
            scorer(chunk, entries) for chunk in iter_chunks(rows.to_batches())
        )

    if has_duplicate_ids(texts):
        # Shard by a surrogate key so duplicate rows do not cause skew. Checkpoint to keep it stable.
        with_row_ids = materialize(
            texts.withColumn("serial", F.monotonically_increasing_id())
        )
        grouped = shard_texts(with_row_ids, num_shards, "serial")
    else:
        grouped = shard_texts(texts, num_shards)
    packed_entries = table.mapInArrow(
        lambda batches: map(pack_entries, batches), _ENTRIES.schema
    )
    requests = by_shard(
        grouped.applyInArrow(build_requests, _REQUESTS.schema), num_shards
    )
    responses = requests.cogroup(by_shard(packed_entries, num_shards)).applyInArrow(
        serve_lookups, _ENTRIES.schema
    )
    return grouped.cogroup(by_shard(responses, num_shards)).applyInArrow(
        score_shard, schema
    )
