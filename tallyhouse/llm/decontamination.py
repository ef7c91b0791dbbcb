"""Detect exact and approximate matches of test items in documents using pigeonhole filtering.

If an item is split into k + 1 segments, k edits leave at least one segment unchanged. Exact segment
hits therefore locate every match, and edit distance is only needed for the words around a hit.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import find_indices, concat_ranges, run_offsets
from tallyhouse.llm.corpus import iter_chunks, null_to_empty, text_bytes, select_texts
from tallyhouse.llm.edit_distance import find_closest_substring
from tallyhouse.llm.words import ALPHANUMERIC, Words

ERROR_PERCENT = 20
MIN_ITEM_WORDS = 5
ITEM_BLOCK_BYTES = 16 * 1024 * 1024

# Latin-1, general and CJK punctuation and spaces, which delimit words like their ASCII equivalents.
_PUNCTUATION = r"[\x{A0}-\x{A9}\x{AB}\x{BB}\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
_LEAK_COLUMNS = ("doc_id", "item_id", "distance", "start", "end")


def _words(texts: pa.Array) -> Words:
    return Words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _PUNCTUATION, " "),
        ALPHANUMERIC,
    )


class _SegmentIndex:
    """Index of the segments in a block of items, keyed by length in words and then by hash."""

    def __init__(self, items: pa.Table, error_percent: int, min_words: int) -> None:
        self._ids = items["item_id"].to_pylist()
        self._words = _words(items["text"])
        lengths = self._words.counts
        self._budgets = lengths * error_percent // 100

        n_segments = np.where(lengths >= max(min_words, 1), self._budgets + 1, 0)
        item = np.repeat(np.arange(len(n_segments)), n_segments)
        segment = concat_ranges(0, n_segments)
        starts = segment * lengths[item] // n_segments[item]
        sizes = (segment + 1) * lengths[item] // n_segments[item] - starts

        self._by_size = {}
        for size in np.unique(sizes).tolist():
            item_indices = item[sizes == size]
            offsets = starts[sizes == size]
            window_starts, hashes = self._words.windows(size)
            hashes = hashes[
                np.searchsorted(
                    window_starts, self._words.offsets[item_indices] + offsets
                )
            ]
            order = np.argsort(hashes)
            self._by_size[size] = hashes[order], item_indices[order], offsets[order]

    def _hits(self, words: Words) -> np.ndarray:
        """Return sorted (text, item, implied item start) rows for the exact segment hits."""
        candidates = [np.empty((0, 3), np.int64)]
        for size, (segment_hashes, item_indices, offsets) in self._by_size.items():
            window_starts, hashes = words.windows(size)
            indices = find_indices(hashes, segment_hashes)
            hits = np.flatnonzero(indices >= 0)
            counts = (
                np.searchsorted(segment_hashes, hashes[hits], "right") - indices[hits]
            )
            segments = concat_ranges(indices[hits], counts)
            pos = np.repeat(window_starts[hits], counts)
            candidates.append(
                np.column_stack(
                    [
                        words.text_of(pos),
                        item_indices[segments],
                        pos - offsets[segments],
                    ]
                )
            )
        return np.unique(np.concatenate(candidates), axis=0)

    def leaks(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        """Return the best match of each item in each text, if within the item's edit budget."""
        words, best_matches = _words(chunk["text"]), {}
        rows, items, starts = self._hits(words).T
        # Verify hits with overlapping search windows together, so no word is read twice per item.
        is_gap = (
            np.diff(starts, prepend=0)
            > self._words.counts[items] + 2 * self._budgets[items]
        )
        for run_start, run_end in pairwise(run_offsets(rows, items, np.cumsum(is_gap))):
            row, item = rows[run_start], items[run_start]
            pattern = self._words.hashes[
                self._words.offsets[item] : self._words.offsets[item + 1]
            ]
            max_edits = self._budgets[item]
            low = max(starts[run_start] - max_edits, words.offsets[row])
            high = min(
                starts[run_end - 1] + len(pattern) + max_edits, words.offsets[row + 1]
            )
            if result := find_closest_substring(
                pattern.tolist(), words.hashes[low:high].tolist(), max_edits
            ):
                offset = low - words.offsets[row]
                match = (result[0], offset + result[1], offset + result[2])
                best_matches[row, item] = min(
                    match, best_matches.get((row, item), match)
                )

        ids = chunk["doc_id"].to_pylist()
        leaks = [
            (ids[row], self._ids[item], *match)
            for (row, item), match in best_matches.items()
        ]
        row_type = pa.struct(dict.fromkeys(_LEAK_COLUMNS, pa.int64()))
        return pa.RecordBatch.from_struct_array(pa.array(leaks, row_type))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_percent: int = ERROR_PERCENT,
    min_words: int = MIN_ITEM_WORDS,
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Return one row for each document row and each test item (``item_id``, ``text``) it matches.

    An item matches if some span of the text differs from it by at most ``error_percent`` word edits
    per 100 item words, ignoring case and punctuation. Columns: ``doc_id``, ``item_id``, and the
    ``distance``, ``start`` and ``end`` word offsets of the best match (the earliest on a tie).

    Null and empty texts never match. Items shorter than ``min_words`` words are skipped, as they
    could occur in any text by chance. Null and duplicate ids are passed through. Items are
    broadcast in blocks of about ``block_bytes``; each block needs one corpus scan and no shuffle.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be from 0 to 99")
    texts, items = select_texts(docs), items.select(
        F.col("item_id").cast("long"), null_to_empty("text")
    )
    n_blocks = max(1, -(-text_bytes(items) // block_bytes))

    def search_block(block: int) -> DataFrame:
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        )
        items_bc = docs.sparkSession.sparkContext.broadcast(
            block_items.distinct().toArrow()
        )

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return map(
                _SegmentIndex(items_bc.value, error_percent, min_words).leaks,
                iter_chunks(batches),
            )

        return texts.mapInArrow(
            search, ", ".join(f"{name} long" for name in _LEAK_COLUMNS)
        )

    return reduce(DataFrame.union, map(search_block, range(n_blocks)))


def summarize_contamination(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Aggregate ``find_leaks`` results per distinct ``doc_id``, including clean documents.

    Columns: ``contaminated``, ``n_items``, and the ``distance`` and ``item_id`` of the closest item
    (the smallest id on a tie; null for a clean document).
    """
    best_match = F.min(
        F.when(F.col("distance").isNotNull(), F.struct("distance", "item_id"))
    )
    return (
        docs.select(F.col("doc_id").cast("long"))
        .unionByName(leaks, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            (F.count("distance") > 0).alias("contaminated"),
            F.count_distinct("item_id").alias("n_items"),
            best_match["distance"].alias("distance"),
            best_match["item_id"].alias("item_id"),
        )
    )
