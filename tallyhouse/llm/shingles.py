"""Represent documents as sets of word shingles, keeping only those shared with other documents.

Shingles that occur in exactly the same documents are interchangeable in any intersection, so they
are merged into one weighted token. A near-duplicate of a long text then needs only a few tokens,
and documents with too little overlap to reach the similarity threshold are pruned.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    to_list_array,
    mix_hash,
    lengths_to_offsets,
    find_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
    sum_by,
)
from tallyhouse.llm.corpus import map_chunks
from tallyhouse.llm.shards import (
    RecordLayout,
    by_shard,
    count_keys,
    shard_bytes,
    shard_count,
    assign_shards,
)
from tallyhouse.llm.words import Words

# A shingle is hot if it occurs at least HOT_SIGHTINGS times in a 1-in-HOT_STRIDE document sample.
# This affects only partitioning, never the results.
HOT_STRIDE = 64
HOT_SIGHTINGS = 32
HOT_SHINGLES = 2_000_000

_HOT_DOC_FREQUENCY = 2**62
_POSTINGS = RecordLayout(shingle=np.int64, doc_id=np.int64)
_TOKEN_WEIGHTS = RecordLayout(
    doc_id=np.int64, holders=np.int64, token=np.int64, weight=np.int32
)


def _shingle_sets(
    chunk: pa.RecordBatch, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated, and the count per text."""
    words = Words(pc.ascii_lower(chunk["text"]))
    counts = words.window_counts(shingle_size)
    short_rows = np.flatnonzero((words.counts > 0) & (counts == 0))
    lengths = words.counts[short_rows]
    positional_hashes = mix_hash(
        words.hashes[concat_ranges(words.offsets[short_rows], lengths)]
        + mix_hash(concat_ranges(0, lengths))
    )
    text_hashes = segment_sums(positional_hashes, lengths_to_offsets(lengths))
    hashes = np.insert(
        words.windows(shingle_size)[1],
        lengths_to_offsets(counts)[short_rows],
        text_hashes,
    ).view(np.int64)
    counts[short_rows] = 1

    offsets = lengths_to_offsets(counts)
    for segment in np.split(hashes, offsets[1:-1]):
        segment.sort()
    unique_indices = run_offsets(
        hashes, np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    )[:-1]
    return hashes[unique_indices], np.diff(np.searchsorted(unique_indices, offsets))


def fingerprint_sets(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Return ``n_shingles`` and a set fingerprint (``print_1``, ``print_2``) per ``doc_id``."""

    def fingerprint_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        shingles, counts = _shingle_sets(chunk, shingle_size)
        offsets = lengths_to_offsets(counts)
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": counts,
                "print_1": segment_sums(shingles, offsets),
                "print_2": segment_sums(mix_hash(shingles), offsets).view(np.int64),
            }
        )

    schema = "doc_id long, n_shingles long, print_1 long, print_2 long"
    return map_chunks(texts, fingerprint_chunk, schema)


def _find_hot_shingles(
    texts: DataFrame, shingle_size: int, num_shards: int
) -> Broadcast:
    """Broadcast up to ``HOT_SHINGLES`` shingles too frequent for one task, with sample counts."""
    sample = texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(HOT_STRIDE)) == 0)
    counts = count_keys(
        sample, lambda chunk: _shingle_sets(chunk, shingle_size)[0], num_shards
    )
    hot_shingles = (
        counts.filter(F.col("count") >= HOT_SIGHTINGS)
        .orderBy(F.desc("count"))
        .limit(HOT_SHINGLES)
    )
    arrays = [column.to_numpy() for column in hot_shingles.toArrow().columns]
    return texts.sparkSession.sparkContext.broadcast(arrays)


def _compute_shared_token_weights(
    texts: DataFrame, shingle_size: int, num_shards: int, chunk_bytes: int
) -> DataFrame:
    """Return each document's shared tokens and partial weights, packed and sharded by document."""
    hot_shingles = _find_hot_shingles(texts, shingle_size, num_shards)

    def build_postings(chunk: pa.RecordBatch) -> pa.RecordBatch:
        shingles, counts = _shingle_sets(chunk, shingle_size)
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), counts)
        # Partition hot shingles by document to avoid skew. Each remains a separate token.
        shard_keys = np.where(
            find_indices(shingles, hot_shingles.value[0]) < 0, shingles, doc_ids
        )
        return _POSTINGS.pack(assign_shards(shard_keys, num_shards), shingles, doc_ids)

    def merge_shingles(rows: pa.Table) -> pa.Table:
        shingles, doc_ids = _POSTINGS.unpack(rows)
        order = np.argsort(shingles)
        offsets = run_offsets(shingles[order])
        shingles = shingles[order[offsets[:-1]]]
        lengths = np.diff(offsets)
        hot_counts = np.append(hot_shingles.value[1], 0)[
            find_indices(shingles, hot_shingles.value[0])
        ]

        shared = np.flatnonzero((lengths > 1) | (hot_counts > 0))
        lengths = lengths[shared]
        hot_counts = hot_counts[shared]
        doc_ids = doc_ids[order[concat_ranges(offsets[shared], lengths)]]
        posting_hashes = segment_sums(
            mix_hash(doc_ids), lengths_to_offsets(lengths)
        ).view(np.int64)
        tokens = np.repeat(
            np.where(hot_counts > 0, shingles[shared], posting_hashes), lengths
        )
        doc_freqs = np.repeat(
            np.where(hot_counts > 0, _HOT_DOC_FREQUENCY + hot_counts, lengths), lengths
        )
        doc_ids, *token_columns = sum_by(
            np.ones(len(doc_ids), np.int64), doc_ids, doc_freqs, tokens
        )
        return _TOKEN_WEIGHTS.table(
            assign_shards(doc_ids, num_shards), doc_ids, *token_columns
        )

    postings = map_chunks(texts, build_postings, _POSTINGS.schema, chunk_bytes)
    return by_shard(postings, num_shards).applyInArrow(
        merge_shingles, _TOKEN_WEIGHTS.schema
    )


def _min_hashes(
    tokens: np.ndarray, weights: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a weighted MinHash per set, with the collision probability of a shingle MinHash."""
    exponential_draws = (
        -np.log1p(-(mix_hash(tokens) >> 11).astype(np.float64) / 2**53) / weights
    )
    return np.minimum.reduceat(exponential_draws, offsets[:-1]).view(np.int64)


def find_shared_tokens(
    texts: DataFrame,
    sets: DataFrame,
    shingle_size: int,
    threshold: Fraction,
    total_shingles: int,
) -> DataFrame:
    """Return the ``sets`` (doc_id, n_shingles, copies) that overlap enough to be match candidates.

    Each row includes its ``tokens``, rarest first, and their ``weights``. ``n_short`` and ``n_long``
    are prefix filter lengths: if two sets are similar, their first common token is within the first
    ``n_short`` tokens of the smaller set and the first ``n_long`` of the other. ``cell`` and ``kin``
    are two MinHashes of the set's core: just enough of its most frequent tokens to reach
    ``threshold``. Hashing only the core keeps an edit shared by a few duplicates from separating
    them from the rest of their cluster.
    """
    spark = texts.sparkSession
    total_bytes = 8 * total_shingles
    num_shards = shard_count(spark, total_bytes)
    numerator = threshold.numerator
    denominator = threshold.denominator
    set_layout = RecordLayout(doc_id=np.int64, n_shingles=np.int64, copies=np.int64)

    def pack_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = [column.to_numpy() for column in batch.columns]
        return set_layout.pack(assign_shards(columns[0], num_shards), *columns)

    def build_token_sets(set_rows: pa.Table, token_rows: pa.Table) -> pa.Table:
        doc_ids, sizes, copies = set_layout.unpack(set_rows)
        token_doc_ids, doc_freqs, tokens, weights = _TOKEN_WEIGHTS.unpack(token_rows)
        rows = find_indices(token_doc_ids, doc_ids)
        selected = np.flatnonzero(rows >= 0)
        selected = selected[doc_freqs[selected] > copies[rows[selected]]]
        shared_counts = np.bincount(
            rows[selected], weights[selected], len(doc_ids)
        ).astype(np.int64)
        selected = selected[
            (denominator * shared_counts >= numerator * sizes)[rows[selected]]
        ]
        rows, _, tokens, weights = sum_by(
            weights[selected], rows[selected], doc_freqs[selected], tokens[selected]
        )

        offsets = run_offsets(rows)
        cumulative_weights = lengths_to_offsets(weights)
        # Upper bound on the overlap if this token is the first one two sets have in common.
        max_overlap = (
            np.repeat(cumulative_weights[offsets[1:]], np.diff(offsets))
            - cumulative_weights[:-1]
        )
        scaled_min_overlap = numerator * sizes[rows]
        candidate_rows = rows[offsets[:-1]]
        is_core = denominator * (max_overlap - weights) < scaled_min_overlap
        core_offsets = run_offsets(rows[is_core])
        return pa.table(
            {
                "doc_id": doc_ids[candidate_rows],
                "n_shingles": sizes[candidate_rows],
                "copies": copies[candidate_rows],
                "tokens": to_list_array(tokens, offsets),
                "weights": to_list_array(weights.astype(np.int32), offsets),
                "n_short": segment_sums(
                    (numerator + denominator) * max_overlap >= 2 * scaled_min_overlap,
                    offsets,
                ),
                "n_long": segment_sums(
                    denominator * max_overlap >= scaled_min_overlap, offsets
                ),
                "cell": _min_hashes(tokens[is_core], weights[is_core], core_offsets),
                "kin": _min_hashes(
                    mix_hash(tokens[is_core]), weights[is_core], core_offsets
                ),
            }
        )

    packed_sets = sets.select("doc_id", "n_shingles", "copies").mapInArrow(
        lambda batches: map(pack_sets, batches), set_layout.schema
    )
    token_weights = _compute_shared_token_weights(
        texts, shingle_size, num_shards, shard_bytes(spark, total_bytes) // 2
    )
    cogrouped = packed_sets.groupBy("shard").cogroup(token_weights.groupBy("shard"))
    return cogrouped.applyInArrow(
        build_token_sets,
        "doc_id long, n_shingles long, copies long, tokens array<long>, weights array<int>,"
        " n_short long, n_long long, cell long, kin long",
    )
