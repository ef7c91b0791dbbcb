"""Sequence packing by power-of-two decomposition (Pouransari et al., 2024).

Each document is split according to the binary representation of its token count. Every segment is
a complete sequence, and batches are sampled from buckets of equal-length sequences. This avoids
both padding and cross-document attention.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_binary_array, lengths_to_offsets
from tallyhouse.llm.corpus import iter_chunks, deduplicate_by_id, select_texts
from tallyhouse.llm.tokenizing import Encoder, read_tokenizer
from tallyhouse.session import get_shuffle_parallelism
from tallyhouse.sources.workspace import materialize

TOKENIZER = "word_bpe_49k.json"
MAX_LENGTH = 2048
EOS_TOKEN_ID = 1

# Smaller than other operators' chunks, since the tokenizer shares the task's memory.
_CHUNK_BYTES = 1024 * 1024

# Target segments per slice when assigning IDs, and the maximum hash bits used to select a slice.
_SLICE_PIECES, _MAX_SLICE_BITS = 2**20, 16


def _decompose(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, max_length: int
) -> pa.RecordBatch:
    token_counts = np.diff(offsets)
    powers = max_length >> np.arange(max_length.bit_length())
    segment_counts = token_counts[:, None] // powers
    segment_counts[:, 1:] %= 2
    doc_indices = np.repeat(np.arange(len(token_counts)), segment_counts.sum(axis=1))
    lengths = np.repeat(np.tile(powers, len(token_counts)), segment_counts.ravel())
    segment_offsets = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": segment_offsets[:-1] - offsets[doc_indices],
            "length": lengths,
            "doc_tokens": token_counts[doc_indices],
            "ids": to_binary_array(token_ids, segment_offsets),
        }
    )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: str = TOKENIZER,
    max_length: int = MAX_LENGTH,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it into segments, longest first.

    Columns: ``doc_id``; ``start``, the token offset within the document; ``length``, a power of two
    up to ``max_length``; ``doc_tokens``; and token ``ids`` as little-endian unsigned 32-bit integers.

    Null or empty texts yield only ``end_id``. Rows with a null ID are dropped, and duplicate IDs
    keep the lexicographically greatest text. The tokenizer is read on the driver and broadcast.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer)
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            encoder = encoder or Encoder(broadcast_tokenizer.value)
            token_ids, offsets = encoder.encode(chunk["text"])
            with_eos = np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )
            yield _decompose(chunk["doc_id"], *with_eos, max_length)
        # The Python worker outlives the task and would otherwise retain freed memory while idle.
        del encoder
        pa.default_memory_pool().release_unused()

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return deduplicate_by_id(select_texts(docs)).mapInArrow(tokenize_partition, schema)


def bucket_by_length(segments: DataFrame) -> DataFrame:
    """Add ``sequence_id`` and an in-sequence ``offset`` (always 0) to ``tokenize_and_split`` rows.

    IDs are consecutive from 0, with buckets in descending length order, so a batch is an ID range.
    Within a bucket, the order is pseudorandom but deterministic. IDs are assigned per hash slice,
    starting at the row count of all preceding slices; that table has at most 2^16 rows per length.
    """
    materialized = materialize(
        segments.drop("sequence_id", "offset").select(F.struct("*").alias("piece"))
    )
    target_slices = max(
        4 * get_shuffle_parallelism(segments.sparkSession),
        materialized.count() // _SLICE_PIECES,
    )
    sort_key = F.xxhash64("piece.doc_id", "piece.start")
    slice_id = F.shiftright(
        sort_key, 64 - min(target_slices.bit_length(), _MAX_SLICE_BITS)
    )
    sliced = materialized.select("piece", "piece.length", slice_id.alias("slice"))

    preceding_count = F.sum("count").over(
        Window.orderBy(F.desc("length"), "slice")
    ) - F.col("count")
    slice_offsets = (
        sliced.groupBy("length", "slice")
        .count()
        .withColumn("first", preceding_count)
        .drop("count")
    )
    slice_window = Window.partitionBy("length", "slice").orderBy(
        sort_key, "piece.doc_id", "piece.start"
    )
    return sliced.join(F.broadcast(slice_offsets), ["length", "slice"]).select(
        "piece.*",
        (F.col("first") + F.row_number().over(slice_window) - 1).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
