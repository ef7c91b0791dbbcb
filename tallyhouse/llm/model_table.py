"""Score texts against a model comparable in size to the corpus.

The model is stored in a bucketed Spark table, so joins do not reshuffle it. Each row is a block of
entries. An entry is a 64-bit hash key with integer values whose meaning depends on the block's kind.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import parcels
from tallyhouse.llm.arrays import (
    make_hash_searcher,
    lengths_to_offsets,
    release_arrow_memory,
    run_offsets,
    sort_hashes,
)
from tallyhouse.llm.corpus import SMALL_CHUNK_BYTES, iter_chunks, has_duplicate_ids
from tallyhouse.llm.parcels import ShuffleBlock
from tallyhouse.llm.shards import by_shard, shard_texts
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.workspace import materialize, get_shared_dir

_MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"

# Maps an entry kind and indices into a chunk's keys to value columns, with 0 for missing keys.
LookupFn = Callable[[int, np.ndarray], list[np.ndarray]]
# Returns a chunk's lookup keys and its scoring function. A text's keys must not depend on other
# texts in the chunk. A task keeps the scoring functions for all its chunks in memory at once.
ChunkReader = Callable[
    [pa.RecordBatch], tuple[np.ndarray, Callable[[LookupFn], pa.RecordBatch]]
]


def get_range_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Return each signed hash's shard. Range partitioning keeps a shard's hashes close together."""
    return ((hashes >> 32) + 2**31) * shards >> 32


def pack_entries(
    kind: int, keys: np.ndarray, values: Sequence[np.ndarray], shards: int
) -> Iterator[ShuffleBlock]:
    """Pack entries into one block per target shard, with delta-encoded keys."""
    order, keys = sort_hashes(keys)
    shard_ids = get_range_shards(keys, shards)
    for start, end in pairwise(run_offsets(shard_ids)):
        columns = (column[order[start:end]] for column in values)
        yield parcels.pack(
            shard_ids[start], kind, [np.diff(keys[start:end], prepend=0), *columns]
        )


def unpack_entries(blocks: Sequence[ShuffleBlock]) -> list[np.ndarray]:
    """Decode one or more blocks of the same kind into a key column followed by value columns."""
    keys = [
        parcels.unpack((*header, columns[:1]))[0].cumsum()
        for *header, columns in blocks
    ]
    values = parcels.unpack(*((*header, columns[1:]) for *header, columns in blocks))
    return [np.concatenate(keys), *values]


def _serve_lookups(requests: pa.Table, entries: pa.Table) -> pa.Table:
    """For each request and kind, return a bitmap of the matched keys along with their values."""
    decoded_requests = [
        (sender, parcels.unpack(request)[0].cumsum())
        for sender, (request,) in parcels.group_by_kind(requests).items()
    ]
    responses = []
    for kind, blocks in (
        parcels.group_by_kind(entries).items() if decoded_requests else ()
    ):
        keys, *values = unpack_entries(blocks)
        order, keys = sort_hashes(keys)
        search = make_hash_searcher(keys)
        for sender, requested_keys in decoded_requests:
            indices = search(requested_keys)
            is_match = keys[indices] == requested_keys
            indices = order[indices[np.flatnonzero(is_match)]]
            matched_values = (column[indices] for column in values)
            request = np.array(
                [requested_keys[0], len(requested_keys), requested_keys.sum()]
            )
            responses.append(
                parcels.pack(
                    sender, kind, [request, np.packbits(is_match), *matched_values]
                )
            )
    return parcels.to_rows(responses)


def _decode_responses(
    requested_keys: np.ndarray, responses: Sequence[ShuffleBlock], width: int
) -> np.ndarray:
    """Return a row of values per requested key (0 if missing), in the smallest dtype that fits."""
    result = np.zeros((len(requested_keys), width), np.uint8)
    for response in responses:
        (first_key, length, checksum), bitmap, *values = parcels.unpack(response)
        start = np.searchsorted(requested_keys, first_key)
        if requested_keys[start : start + length].sum() != checksum:
            raise RuntimeError("the texts need other keys than they asked for")
        matched_indices = np.flatnonzero(
            np.unpackbits(bitmap.astype(np.uint8)).view(bool)
        )
        values = np.column_stack(values).view(np.uint64)
        dtype = np.promote_types(
            result.dtype, np.min_scalar_type(values.max(initial=0))
        )
        result = result.astype(dtype, copy=False)
        result[start + matched_indices] = values
    return result


def _unique_with_inverse(key_arrays: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct keys and inverse indices. Clears ``key_arrays`` to free memory."""
    keys = np.concatenate(key_arrays)
    key_arrays.clear()
    order, keys = sort_hashes(keys)
    is_new = np.append(True, keys[1:] != keys[:-1])
    keys = keys[np.flatnonzero(is_new)]
    is_new[0] = False
    inverse = np.empty(len(order), np.int32)
    inverse[order] = np.cumsum(is_new, dtype=np.int32)
    return keys, inverse


@dataclass(frozen=True)
class ModelTable:
    """A catalog table of entry blocks, split into ``shards`` key ranges and bucketed by shard."""

    spark: SparkSession
    name: str
    path: str
    shards: int

    def append(self, entries: DataFrame) -> None:
        """Append rows produced by ``pack_entries``. Keys must be unique within each kind."""
        num_buckets = min(self.shards, int(self.spark.conf.get(_MAX_BUCKETS_SETTING)))
        # Blocks are large and already compressed, so Parquet's default batching and encodings fit poorly.
        options = {
            "compression": "none",
            "parquet.enable.dictionary": "false",
            "parquet.page.size.row.check.min": "1",
        }
        writer = entries.write.bucketBy(num_buckets, "shard").options(
            path=self.path, **options
        )
        writer.saveAsTable(self.name, "parquet", "append")

    def read(self, *kinds: int) -> DataFrame:
        """Read the stored blocks of the given kinds."""
        return self.spark.table(self.name).filter(F.col("kind").isin(*kinds))

    def score(
        self,
        texts: DataFrame,
        read_chunk: ChunkReader,
        widths: Mapping[int, int],
        schema: str,
        passes: int,
        extract_keys: Callable[[pa.RecordBatch], np.ndarray] | None = None,
    ) -> DataFrame:
        """Return materialized scores for all texts. ``widths`` maps kinds to value column counts.

        Each of the ``passes`` scores a subset of the texts. Every text shard requests its
        distinct keys and receives only their values. ``extract_keys`` is an optional, cheaper
        way to compute the same keys as ``read_chunk``.
        """
        shards, extract_keys = self.shards, extract_keys or (
            lambda chunk: read_chunk(chunk)[0]
        )

        def read_all_chunks(reader: Callable, rows: pa.Table) -> list:
            release_arrow_memory()
            return [*map(reader, iter_chunks(rows.to_batches(), SMALL_CHUNK_BYTES))]

        def build_requests(rows: pa.Table) -> pa.Table:
            keys = np.concatenate(read_all_chunks(extract_keys, rows))
            keys.sort()
            keys = keys[run_offsets(keys)[:-1]]
            sender = rows["shard"][0].as_py()
            shard_ids = get_range_shards(keys, shards)
            return parcels.to_rows(
                parcels.pack(
                    shard_ids[start], sender, [np.diff(keys[start:end], prepend=0)]
                )
                for start, end in pairwise(run_offsets(shard_ids))
            )

        def score_shard(rows: pa.Table, responses: pa.Table) -> pa.Table:
            keys, scorers = map(
                list, zip(*read_all_chunks(read_chunk, rows), strict=True)
            )
            starts = lengths_to_offsets([*map(len, keys)])[:-1]
            (keys, inverse), blocks_by_kind = _unique_with_inverse(
                keys
            ), parcels.group_by_kind(responses)
            values_by_kind = {
                kind: _decode_responses(keys, blocks_by_kind.get(kind, ()), n)
                for kind, n in widths.items()
            }

            def make_lookup(start: int) -> LookupFn:
                def look_up(kind: int, indices: np.ndarray) -> list[np.ndarray]:
                    values = values_by_kind[kind].take(
                        inverse[start:].take(indices), axis=0
                    )
                    return [column.astype(np.int64) for column in values.T]

                return look_up

            pairs = zip(scorers, starts, strict=True)
            return pa.Table.from_batches(
                scorer(make_lookup(start)) for scorer, start in pairs
            )

        shard_key = "doc_id"
        if has_duplicate_ids(texts):
            # Shard by a surrogate key so duplicate rows do not cause skew. Checkpoint to keep it stable.
            shard_key = "serial"
            texts = materialize(
                texts.withColumn(shard_key, F.monotonically_increasing_id())
            )
        scores = []
        for pass_index in range(passes):
            grouped = shard_texts(
                texts.filter(F.pmod(F.hash(shard_key), passes) == pass_index),
                shards,
                shard_key,
            )
            requests = grouped.applyInArrow(build_requests, parcels.SCHEMA).groupBy(
                "shard"
            )
            entries = self.read(*widths).groupBy("shard")
            responses = requests.cogroup(entries).applyInArrow(
                _serve_lookups, parcels.SCHEMA
            )
            cogrouped = grouped.cogroup(by_shard(responses, shards))
            scores.append(materialize(cogrouped.applyInArrow(score_shard, schema)))
        return reduce(DataFrame.unionByName, scores)


@contextmanager
def model_table(spark: SparkSession, shards: int) -> Iterator[ModelTable]:
    """Yield a temporary table in the shared directory, dropping it and its files on exit."""
    name = f"model_{uuid.uuid4().hex}"
    folder = Folder(spark, get_shared_dir(spark))
    try:
        yield ModelTable(spark, name, f"{folder.uri}/{name}", shards)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        folder.remove(name)
