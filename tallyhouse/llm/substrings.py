"""Cross-document substring deduplication using fixed-block anchors.

Documents are split into blocks of half the window size, so every window contains a complete block.
It is therefore enough to index those blocks, probe the index with the n-gram at every position, and
extend the hits. Hits are extended by hashing the surrounding windows, so a passage shared by a
million documents produces a million rows to group and needs no pairwise comparison.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tallyhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    distinct,
    factorize,
    merge_windows,
    lengths_to_offsets,
    find_indices,
    concat_ranges,
    segment_sums,
)
from tallyhouse.llm.corpus import deduplicate_by_id, text_bytes, select_texts
from tallyhouse.llm.shards import (
    RecordLayout,
    by_shard,
    shard_count,
    assign_shards,
    shard_texts,
)
from tallyhouse.llm.words import Words

WINDOW_WORDS = 50

# A 32-bit tag is enough within a shard: false positives are discarded when hits are extended.
_ANCHORS = RecordLayout(tag=np.uint32, is_block=np.bool_, sender=np.int32)
_HITS = RecordLayout(anchor=np.uint64)
_WINDOWS = RecordLayout(
    hash=np.uint64, doc_id=np.int64, word=np.int32, sender=np.int32, known=np.bool_
)
_DUPLICATES = RecordLayout(word=np.int32)


def _load_shard(rows: pa.Table) -> tuple[int, np.ndarray, Words]:
    """Return the shard ID, document IDs and words, sorted to keep word indices stable on retries."""
    rows = rows.sort_by("doc_id")
    return rows["shard"][0].as_py(), rows["doc_id"].to_numpy(), Words(rows["text"])


def _compute_anchors(
    words: Words, block_size: int, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and packed (shard, tag) key of each n-gram of ``block_size`` words."""
    starts, hashes = words.windows(block_size)
    return starts, assign_shards(hashes, num_shards) << 32 | hashes >> 32


def _find_hits(texts: GroupedData, block_size: int, num_shards: int) -> DataFrame:
    """Return each text shard's anchors that match an indexed block and occur more than once."""

    def emit_anchors(rows: pa.Table) -> pa.Table:
        shard_id, _, words = _load_shard(rows)
        anchors = _compute_anchors(words, block_size, num_shards)[1]
        blocks = distinct(
            anchors[concat_ranges(0, words.window_counts(block_size)) % block_size == 0]
        )
        # Two occurrences are enough for a hit, so each shard emits at most two probes per anchor.
        anchors.sort()
        keys = np.concatenate(
            [blocks, anchors[:2], anchors[2:][anchors[2:] != anchors[:-2]]]
        )
        return _ANCHORS.table(
            keys >> 32, keys, np.arange(len(keys)) < len(blocks), shard_id
        )

    def probe_blocks(rows: pa.Table) -> pa.Table:
        tags, is_block, source_shards = _ANCHORS.unpack(rows)
        block_indices = find_indices(tags, tags[is_block])
        matches = np.flatnonzero((block_indices >= 0) & ~is_block)
        # Every block matches itself, so require more than one matching probe.
        matches = matches[
            np.bincount(block_indices[matches])[block_indices[matches]] > 1
        ]
        return _HITS.table(
            source_shards[matches],
            np.uint64(rows["shard"][0].as_py() << 32) | tags[matches],
        )

    packed_anchors = texts.applyInArrow(emit_anchors, _ANCHORS.schema)
    return by_shard(packed_anchors, num_shards).applyInArrow(probe_blocks, _HITS.schema)


def _has_earlier_occurrence(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that also occur with a smaller document ID."""
    unique_hashes, codes = factorize(hashes)
    min_doc_ids = np.full(len(unique_hashes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


def _extend_hits(
    texts: GroupedData,
    hits: DataFrame,
    block_size: int,
    window_size: int,
    num_shards: int,
) -> DataFrame:
    """Return, per text shard, the start indices of windows that occur in an earlier document."""

    def emit_candidate_windows(rows: pa.Table, shard_hits: pa.Table) -> pa.Table:
        shard_id, doc_ids, words = _load_shard(rows)
        anchor_starts, anchors = _compute_anchors(words, block_size, num_shards)
        is_hit = np.zeros(len(words.hashes), bool)
        is_hit[anchor_starts] = find_indices(anchors, *_HITS.unpack(shard_hits)) >= 0
        cumulative_hits = lengths_to_offsets(is_hit)

        starts, hashes = words.windows(window_size)
        contains_hit = (
            cumulative_hits[starts + window_size - block_size + 1]
            > cumulative_hits[starts]
        )
        starts = starts[contains_hit]
        hashes = hashes[contains_hit]
        window_doc_ids = doc_ids[words.text_of(starts)]
        # To avoid hot keys, a window leaves this shard only for the earliest document containing it.
        # Windows are partitioned by their first block's hash, which adds bits to the comparison.
        is_local_duplicate = _has_earlier_occurrence(hashes, window_doc_ids)
        target_shards = np.where(
            is_local_duplicate,
            shard_id,
            anchors[np.searchsorted(anchor_starts, starts)] >> 32,
        )
        return _WINDOWS.table(
            target_shards, hashes, window_doc_ids, starts, shard_id, is_local_duplicate
        )

    def find_duplicate_windows(rows: pa.Table) -> pa.Table:
        hashes, doc_ids, starts, source_shards, is_local_duplicate = _WINDOWS.unpack(
            rows
        )
        is_duplicate = is_local_duplicate | _has_earlier_occurrence(hashes, doc_ids)
        return _DUPLICATES.table(source_shards[is_duplicate], starts[is_duplicate])

    windows = texts.cogroup(by_shard(hits, num_shards)).applyInArrow(
        emit_candidate_windows, _WINDOWS.schema
    )
    return by_shard(windows, num_shards).applyInArrow(
        find_duplicate_windows, _DUPLICATES.schema
    )


def _remove_spans(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return the texts with the given word spans and their trailing whitespace removed."""
    rows = words.text_of(starts)
    text_ends = words.text_offsets[1:] - 1
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], text_ends[rows]
    )

    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    keep_mask[text_ends] = False
    lengths = text_ends - words.text_offsets[:-1]
    np.subtract.at(lengths, rows, byte_ends - byte_starts)
    return to_binary_array(words.data[keep_mask], lengths_to_offsets(lengths)).view(
        pa.string()
    )


def remove_duplicate_substrings(
    docs: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Remove each window of ``window_size`` words that also occurs in a document with a smaller ID.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` (the ``start``
    and ``end`` word of each maximal span of overlapping duplicate windows) and the remaining
    ``text``, with its whitespace preserved.

    Words are split on ASCII whitespace and compared by hash, without normalization. Duplicates are
    detected against the original input, and repeats within a single document are kept. Null text is
    treated as empty. Rows with a null ID are dropped; for duplicate IDs, the greatest text is used.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one word")
    texts = deduplicate_by_id(select_texts(docs))
    block_size = (window_size + 1) // 2
    num_shards = shard_count(docs.sparkSession, text_bytes(texts))
    sharded_texts = shard_texts(texts, num_shards)
    duplicates = _extend_hits(
        sharded_texts,
        _find_hits(sharded_texts, block_size, num_shards),
        block_size,
        window_size,
        num_shards,
    )

    def deduplicate_shard(rows: pa.Table, shard_duplicates: pa.Table) -> pa.Table:
        _, doc_ids, words = _load_shard(rows)
        starts, ends = merge_windows(
            np.sort(*_DUPLICATES.unpack(shard_duplicates)), window_size
        )
        offsets = np.searchsorted(starts, words.offsets)
        doc_starts = words.offsets[words.text_of(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": doc_ids,
                "n_words": words.counts,
                "n_removed": segment_sums(ends - starts, offsets),
                "repeats": to_list_array(spans, offsets),
                "text": _remove_spans(words, starts, ends),
            }
        )

    return sharded_texts.cogroup(by_shard(duplicates, num_shards)).applyInArrow(
        deduplicate_shard,
        "doc_id long, n_words long, n_removed long, repeats array<struct<start:long,end:long>>,"
        " text string",
    )
