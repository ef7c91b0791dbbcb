"""Per-language, full-vocabulary modified Kneser-Ney models for scoring their own training texts.

Scoring is leave-one-out: each occurrence is excluded from the counts of every order, so a string
that occurs nowhere else is an unseen word. Tokens and n-grams are 64-bit hashes. Every lookup key
was seen in training, so the table omits singletons and a missing key means a count of one.

An n-gram's pivot is its second-to-last token. Its lower-order n-grams and their contexts share that
pivot, so n-grams can be counted exactly in several passes, each covering a subset of the pivots.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import parcels
from tallyhouse.llm.arrays import (
    find_hashes,
    mix_hash,
    lengths_to_offsets,
    concat_ranges,
    release_arrow_memory,
    approx_argsort,
    run_offsets,
    sort_hashes,
)
from tallyhouse.llm.copy_weights import WeightedTexts
from tallyhouse.llm.corpus import SMALL_CHUNK_BYTES, iter_chunks
from tallyhouse.llm.kneser_ney import compute_discount
from tallyhouse.llm.model_table import (
    LookupFn,
    ModelTable,
    get_range_shards,
    pack_entries,
    unpack_entries,
)
from tallyhouse.llm.parcels import ShuffleBlock
from tallyhouse.llm.shards import by_shard, count_keys
from tallyhouse.llm.words import WordCounts, Words
from tallyhouse.sources.workspace import materialize

# An n-gram entry holds its count. A context entry holds the total count of its n-grams, the number
# of distinct n-grams, and how many of them have a count of one and of two.
COUNTS, CONTEXTS = 0, 1
ENTRY_WIDTHS = {COUNTS: 1, CONTEXTS: 4}

# The other shuffle block kinds. For partial sums, the number of tokens is added to the base kind.
_SUMMARY = 2
_WORD_WEIGHTS = 3
_GRAM_SUMS = 10
_CONTEXT_SUMS = 20

# Discount estimation only distinguishes counts below this cap.
_COUNT_CAP = 5
_MAX_BUFFERED_NGRAMS = 750_000
_NUM_TOKEN_CODES = 2**16
_SAMPLE_BYTES = 16 * 1024 * 1024
_LEAST_SAMPLE = 1 / 64
_COMMON_COUNT = 100_000
# A shard aggregates its pivots in slices of about this many n-grams, which fit in the CPU cache.
_SLICE_GRAMS = 50_000

# Maps each entry kind to the keys and values produced by each slice.
_Entries = dict[int, list[list[np.ndarray]]]


def _boundary_tokens(languages: np.ndarray) -> np.ndarray:
    return mix_hash(languages).view(np.int64)


def _padded_tokens(chunk: pa.RecordBatch, words: Words, order: int) -> np.ndarray:
    """Return all tokens, padding each text with ``order - 1`` boundary tokens before and one after."""
    pad_indices = np.concatenate(
        [*[words.offsets[:-1]] * (order - 1), words.offsets[1:]]
    )
    tokens = np.insert(words.hashes.view(np.int64), pad_indices, 0)
    tokens += np.repeat(
        _boundary_tokens(chunk["language"].to_numpy()), words.counts + order
    )
    return tokens


def _extend_ngram_keys(keys: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix_hash(keys).view(np.int64) + tokens


def _select_entries(keys: np.ndarray, values: list[np.ndarray]) -> list[np.ndarray]:
    indices = np.flatnonzero(values[0] > 1)
    return [column[indices] for column in (keys, *values)]


@dataclass(frozen=True)
class _Sums:
    """Partial sums for either n-grams or contexts, depending on ``kind``."""

    kind: int
    languages: np.ndarray
    tokens: list[np.ndarray]
    values: list[np.ndarray]

    @property
    def keys(self) -> np.ndarray:
        return reduce(_extend_ngram_keys, self.tokens)

    @property
    def pivots(self) -> np.ndarray:
        return self.tokens[
            -2 if self.kind == _GRAM_SUMS and len(self.tokens) > 1 else -1
        ]

    def take(self, indices: np.ndarray) -> "_Sums":
        tokens, values = (
            [column[indices] for column in columns]
            for columns in (self.tokens, self.values)
        )
        return _Sums(self.kind, self.languages[indices], tokens, values)

    def added_up(self) -> tuple[np.ndarray, "_Sums"]:
        return self.add_runs(*sort_hashes(self.keys))

    def add_runs(
        self, order: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, "_Sums"]:
        """Return the key and sum of each run of equal ``keys``, whose row indices are ``order``."""
        run_ends = run_offsets(keys)[1:] - 1
        values = [
            np.diff(column.take(order).cumsum()[run_ends], prepend=0)
            for column in self.values
        ]
        indices = order[run_ends]
        tokens = [column.take(indices) for column in self.tokens]
        return keys[run_ends], _Sums(
            self.kind, self.languages.take(indices), tokens, values
        )


@dataclass(frozen=True)
class _NgramCounter:
    """Executor-side functions for distributed n-gram counting.

    All n-grams of a pivot go to one task, unless the pivot is a hot key listed in ``common``. Those
    n-grams are reshuffled for each order, so that no task holds all neighbours of a hot word. Tokens
    in ``codes`` are dictionary-encoded for the shuffle, and all others are sent as full hashes.
    """

    order: int
    full_weight: int
    shards: int
    codes: np.ndarray
    common: np.ndarray
    least_counts: np.ndarray | None = None

    @property
    def width(self) -> int:
        """The window size in tokens. A pivot's own count needs the preceding token at any order."""
        return max(self.order, 3)

    def read(
        self,
        get_weights: Callable[[pa.RecordBatch, Words], np.ndarray],
        pass_index: int,
        passes: int,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Emit the weighted n-grams whose pivots belong to this pass."""
        release_arrow_memory()
        buffer = []
        in_pass = np.arange(_NUM_TOKEN_CODES) % passes == pass_index

        def flush() -> list[pa.RecordBatch]:
            languages, weights, *tokens = map(np.concatenate, zip(*buffer, strict=True))
            buffer.clear()
            grams = _Sums(_GRAM_SUMS, languages, tokens, [weights])
            return parcels.to_rows(self._pack(grams)).to_batches()

        for chunk in iter_chunks(batches, SMALL_CHUNK_BYTES):
            words = Words(chunk["text"])
            tokens = _padded_tokens(chunk, words, self.width)
            starts = lengths_to_offsets(words.counts + self.width)
            is_pivot = in_pass[tokens & _NUM_TOKEN_CODES - 1]
            # A boundary token is a pivot only if it immediately precedes a text.
            is_pivot[
                concat_ranges(starts[:-1] - 1, np.full(len(chunk), self.width - 1))
            ] = False
            pivots = np.flatnonzero(is_pivot)
            pivots_per_text = np.diff(np.searchsorted(pivots, starts))
            text_columns = chunk["language"].cast(pa.int16()).to_numpy(), get_weights(
                chunk, words
            )
            grams = (tokens[pivots + offset] for offset in range(2 - self.width, 2))
            buffer.append(
                [
                    *(np.repeat(column, pivots_per_text) for column in text_columns),
                    *grams,
                ]
            )
            if sum(len(columns[0]) for columns in buffer) >= _MAX_BUFFERED_NGRAMS:
                yield from flush()
        if buffer:
            yield from flush()

    def count(self, rows: pa.Table) -> pa.Table:
        """Aggregate a shard's partial sums, and emit the results and the sums derived from them."""
        release_arrow_memory()
        output = []
        entries = {kind: [] for kind in ENTRY_WIDTHS}
        for kind, blocks in parcels.group_by_kind(rows).items():
            if kind < _GRAM_SUMS:
                output += blocks
                continue
            sums = self._unpack(kind, blocks)
            if kind == _GRAM_SUMS + self.width:
                sums = self._finish_rare(sums, output, entries)
            for derived_sums in self._finish(sums, output, entries):
                output += self._pack(derived_sums)
        for kind, parts in entries.items():
            if parts:
                keys, *values = map(np.concatenate, zip(*parts, strict=True))
                output += pack_entries(kind, keys, values, self.shards)
        return parcels.to_rows(output)

    def _finish_rare(
        self, grams: _Sums, output: list[ShuffleBlock], entries: _Entries
    ) -> _Sums:
        """Aggregate all orders locally for non-hot pivots, and return the n-grams of hot pivots."""
        hot_indices = []
        num_slices = -(-len(grams.pivots) // _SLICE_GRAMS)
        for _, indices in parcels.group_indices_by_shard(
            (grams.pivots & _NUM_TOKEN_CODES - 1) * num_slices // _NUM_TOKEN_CODES
        ):
            part = grams.take(indices)
            output += self._word_weights(part)
            is_hot = self._is_common(part.pivots)
            hot_indices.append(indices[is_hot])
            pending = [part.take(~is_hot)]
            while pending:
                pending += self._finish(pending.pop(), output, entries)
        return grams.take(np.concatenate(hot_indices))

    def _is_common(self, tokens: np.ndarray) -> np.ndarray:
        return find_hashes(tokens, self.common) >= 0

    def _routes(self, sums: _Sums, keys: np.ndarray) -> np.ndarray:
        """Return each sum's partition key, which is its own key except for full-width n-grams.

        Those use the first non-hot token among the pivot and its neighbours, if any. All
        contributions to a bigram with a rare word then reach one task, which emits a single sum.
        """
        if len(sums.tokens) < self.width:
            return keys
        partition_keys = sums.pivots.copy()
        hot_indices = np.flatnonzero(self._is_common(partition_keys))
        for neighbours in (sums.tokens[-1], sums.tokens[-3]):
            partition_keys[hot_indices] = candidates = neighbours[hot_indices]
            hot_indices = hot_indices[np.flatnonzero(self._is_common(candidates))]
        partition_keys[hot_indices] = keys[hot_indices]
        return partition_keys

    def _pack(self, sums: _Sums) -> Iterator[ShuffleBlock]:
        """Combine partial sums into one block per shard, clustered by pivot to compress well."""
        keys = sums.keys
        shard_ids = get_range_shards(self._routes(sums, keys), self.shards)
        offsets = lengths_to_offsets(np.bincount(shard_ids))
        bits = 63 - (self.shards * _NUM_TOKEN_CODES).bit_length()
        groups = shard_ids * _NUM_TOKEN_CODES | sums.pivots & _NUM_TOKEN_CODES - 1
        order = approx_argsort(groups << bits | keys & 2**bits - 1)
        for shard in np.flatnonzero(np.diff(offsets)):
            indices = order[offsets[shard] : offsets[shard + 1]]
            part = sums.add_runs(indices, keys[indices])[1]
            columns = [part.languages]
            for tokens in part.tokens:
                codes = tokens & _NUM_TOKEN_CODES - 1
                codes *= self.codes[codes] == tokens
                columns += [codes, tokens[np.flatnonzero(codes == 0)]]
            yield parcels.pack(
                shard, sums.kind + len(sums.tokens), columns + part.values
            )

    def _unpack(self, kind: int, blocks: list[ShuffleBlock]) -> _Sums:
        languages, *columns = parcels.unpack(*blocks)
        size, tokens = kind % _GRAM_SUMS, []
        for _ in range(size):
            codes, raw_tokens, *columns = columns
            tokens.append(self.codes[codes])
            tokens[-1][np.flatnonzero(codes == 0)] = raw_tokens
        return _Sums(kind - size, languages.astype(np.int16), tokens, columns)

    def _finish(
        self, sums: _Sums, output: list[ShuffleBlock], entries: _Entries
    ) -> list[_Sums]:
        """Record the entries and summary of complete sums, and return the derived partial sums."""
        keys, sums = sums.added_up()
        languages = sums.languages
        tokens = sums.tokens
        weights = sums.values[0]
        size, ones = len(tokens), np.ones(len(keys), bool)
        if sums.kind == _CONTEXT_SUMS:
            if size < self.order:
                entries[CONTEXTS].append(_select_entries(keys, sums.values))
            if size != 2:
                return []
            unigrams = _Sums(
                _GRAM_SUMS,
                languages,
                tokens[1:],
                [weights if self.order == 1 else ones],
            )
            return [
                unigrams.take(np.flatnonzero(tokens[1] != _boundary_tokens(languages)))
            ]

        counts = -(-weights // self.full_weight) if size == self.order else weights
        if size <= self.order:
            entries[COUNTS].append(_select_entries(keys, [counts]))
            output += self._summary(size, keys, languages, counts)
        if size == 1:
            return []
        # Lower orders use continuation counts: the number of distinct tokens preceding an n-gram.
        suffix_weights = weights if size > self.order else ones
        context_stats = [counts, ones, counts == 1, counts == 2]
        contexts = _Sums(_CONTEXT_SUMS, languages, tokens[:-1], context_stats)
        if size > 2:
            return [
                _Sums(_GRAM_SUMS, languages, tokens[1:], [suffix_weights]),
                contexts,
            ]
        # The end-of-text token is never a pivot, so its count is summed across passes, as size 0.
        ends = np.flatnonzero(tokens[1] == _boundary_tokens(languages))
        output += self._summary(
            0, keys[ends], languages[ends], suffix_weights[ends].astype(np.int64)
        )
        return [contexts]

    def _word_weights(self, grams: _Sums) -> Iterator[ShuffleBlock]:
        """Emit the weights of pivots that reach ``least_counts``, or might do so across shards."""
        if self.least_counts is not None:
            unigrams = _Sums(_GRAM_SUMS, grams.languages, [grams.pivots], grams.values)
            unigrams = unigrams.add_runs(np.arange(len(grams.pivots)), grams.pivots)[1]
            tokens, unigrams = unigrams.added_up()
            languages = unigrams.languages
            weights = unigrams.values[0]
            hashes = tokens - _boundary_tokens(languages)
            meets_min_count = (
                -(-weights // self.full_weight) >= self.least_counts[languages]
            )
            indices = np.flatnonzero(
                (meets_min_count | self._is_common(tokens)) & (hashes != 0)
            )
            columns = [languages[indices], hashes[indices], weights[indices]]
            yield parcels.pack(tokens.sum() % self.shards, _WORD_WEIGHTS, columns)

    def _summary(
        self, size: int, keys: np.ndarray, languages: np.ndarray, counts: np.ndarray
    ) -> Iterator[ShuffleBlock]:
        """Emit the counts of counts and their totals per language, binned up to ``_COUNT_CAP``."""
        if len(keys):
            bins = (
                languages.astype(np.int64) * _COUNT_CAP
                + np.minimum(counts, _COUNT_CAP)
                - 1
            )
            histogram = np.bincount(bins)
            totals = np.zeros_like(histogram)
            nonempty = np.flatnonzero(histogram)
            np.add.at(totals, bins, counts)
            bin_columns = (
                nonempty // _COUNT_CAP,
                np.full(len(nonempty), size),
                nonempty % _COUNT_CAP + 1,
            )
            columns = [*bin_columns, histogram[nonempty], totals[nonempty]]
            yield parcels.pack(keys[0] % self.shards, _SUMMARY, columns)

    def gather(self, rows: pa.Table) -> pa.Table:
        """Run ``count`` and merge its output into one block per kind, for storage in this shard."""
        blocks_by_kind = parcels.group_by_kind(self.count(rows))
        shard = rows["shard"][0].as_py()
        merged = []
        for kind, blocks in blocks_by_kind.items():
            if kind in ENTRY_WIDTHS:
                keys, *values = unpack_entries(blocks)
                merged += pack_entries(kind, keys, values, self.shards)
            else:
                merged.append(parcels.pack(shard, kind, parcels.unpack(*blocks)))
        return parcels.to_rows(merged)

    def send_stored(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Repack the partial sums stored by ``gather`` for another shuffle."""
        for batch in batches:
            for kind, blocks in parcels.group_by_kind(batch).items():
                for block in blocks:
                    sums = self._unpack(kind, [block])
                    yield from parcels.to_rows(self._pack(sums)).to_batches()


def _find_frequent_tokens(
    texts: DataFrame, size: int, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent token for each code, and the hot tokens that would overload a task.

    Both are estimated from a sample. They affect how n-grams are shuffled, but not their counts.
    """
    fraction = min(1.0, max(_LEAST_SAMPLE, _SAMPLE_BYTES / max(size, 1)))
    sample = texts.sample(fraction, seed=0)
    counts = count_keys(
        sample, lambda chunk: _padded_tokens(chunk, Words(chunk["text"]), 1), num_shards
    )
    hot_tokens = F.collect_list(
        F.when(F.col("count") >= _COMMON_COUNT * fraction, F.col("key"))
    )
    tokens_by_code = (
        counts.groupBy(F.col("key").bitwiseAND(_NUM_TOKEN_CODES - 1).alias("code"))
        .agg(F.max_by("key", "count").alias("token"), hot_tokens.alias("common"))
        .toArrow()
    )
    codes = np.zeros(_NUM_TOKEN_CODES, np.int64)
    codes[tokens_by_code["code"].to_numpy()] = tokens_by_code["token"].to_numpy()
    return codes, pc.list_flatten(tokens_by_code["common"]).to_numpy()


def needed_keys(chunk: pa.RecordBatch, words: Words, order: int) -> np.ndarray:
    """Return the lookup keys for scoring: for each order, the n-gram ending at each token."""
    tokens = _padded_tokens(chunk, words, order)
    starts = lengths_to_offsets(words.counts + order)[:-1]
    keys_by_order = np.tile(tokens, (order, 1))
    for lower_order_keys, keys in pairwise(keys_by_order):
        keys[1:] += mix_hash(lower_order_keys[:-1]).view(np.int64)
        # Keys must not span two texts, because row order after a shuffle is nondeterministic.
        keys[starts] = tokens[starts]
    return keys_by_order.ravel()


@dataclass(frozen=True)
class SmoothingParams:
    """Per-language smoothing parameters.

    Holds each language's discounts by order and count (0 to 3), its empty-context entry, and its
    end-of-text count.
    """

    discounts: np.ndarray
    empty_contexts: np.ndarray
    ends: np.ndarray

    def log_probabilities(
        self, chunk: pa.RecordBatch, words: WordCounts, lookup: LookupFn
    ) -> np.ndarray:
        """Return log10 P(token | context) for each word and end-of-text token of training texts.

        ``lookup`` takes indices into the ``needed_keys`` of those texts.
        """
        order = self.discounts.shape[1]
        languages = chunk["language"].to_numpy()
        starts = lengths_to_offsets(words.counts + order)
        lengths = words.counts + 1
        indices = concat_ranges(starts[:-1] + order - 1, lengths)
        row_offsets = np.repeat(4 * languages, lengths)
        probability, backoff_weight, held_out = 0, 1, 1
        for size in range(order, 0, -1):
            (counts,) = lookup(COUNTS, indices + (size - 1) * starts[-1])
            if size > 1:
                total, n_successors, n_1, n_2 = lookup(
                    CONTEXTS, indices + ((size - 2) * starts[-1] - 1)
                )
                is_singleton = total == 0
                total = total + is_singleton
                n_successors = n_successors + is_singleton
                n_1 = n_1 + is_singleton
            else:
                total, n_successors, n_1, n_2 = np.repeat(
                    self.empty_contexts[languages].T, lengths, 1
                )
                counts[lengths.cumsum() - 1] = self.ends[languages]
            counts = np.maximum(counts, 1)
            discounts = self.discounts[:, size - 1]
            d_1, d_2, d_3 = np.repeat(discounts[languages, 1:].T, lengths, 1)
            remaining_counts = counts - held_out
            remaining_total = total - held_out
            discount = discounts.take(row_offsets + np.minimum(remaining_counts, 3))
            discount_mass = d_1 * n_1 + d_2 * n_2 + d_3 * (n_successors - n_1 - n_2)
            discount_mass += discount - discounts.take(
                row_offsets + np.minimum(counts, 3)
            )
            denominator = np.maximum(remaining_total, 1.0)
            probability = (
                probability
                + backoff_weight * (remaining_counts - discount) / denominator
            )
            backoff_weight = backoff_weight * np.where(
                remaining_total > 0, discount_mass / denominator, 1
            )
            # The lower-order continuation count drops only if this n-gram has no other occurrence.
            held_out = remaining_counts == 0
        return np.log10(probability + backoff_weight / n_successors)


def _unpack_records(rows: DataFrame, *names: str) -> DataFrame:
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blocks in parcels.group_by_kind(batch).values():
                yield pa.record_batch(parcels.unpack(*blocks), list(names))

    return rows.mapInArrow(unpack, ", ".join(f"{name} long" for name in names))


def read_word_weights(table: ModelTable) -> DataFrame:
    """Read partial ``weight`` sums by ``language`` and ``hash`` for words ``estimate`` recorded."""
    return _unpack_records(table.read(_WORD_WEIGHTS), "language", "hash", "weight")


def _build_smoothing_params(
    summaries: DataFrame, num_languages: int, order: int, full_weight: int
) -> SmoothingParams:
    def count_ngrams_with(count: int) -> Column:
        return F.sum(F.when(F.col("count") == count, F.col("grams")).otherwise(0))

    histogram = materialize(
        _unpack_records(summaries, "language", "size", "count", "grams", "total")
    )
    unit = full_weight if order == 1 else 1
    end_counts = histogram.filter("size = 0").groupBy("language")
    end_counts = end_counts.agg(
        F.expr(f"(sum(total) + {unit - 1}) div {unit}").alias("total")
    )
    unigram_columns = {
        "size": F.lit(1),
        "count": F.col("total"),
        "grams": F.lit(1),
        "end": F.col("total"),
    }
    stats_by_order = (
        histogram.filter("size > 0")
        .unionByName(end_counts.withColumns(unigram_columns), allowMissingColumns=True)
        .groupBy("language", "size")
        .agg(
            F.array(
                *(compute_discount(count, count_ngrams_with) for count in (1, 2, 3))
            ),
            F.array(
                F.sum("total"),
                F.sum("grams"),
                count_ngrams_with(1),
                count_ngrams_with(2),
            ),
            F.max("end"),
        )
    )
    smoothing = SmoothingParams(
        np.zeros((num_languages, order, 4)),
        np.zeros((num_languages, ENTRY_WIDTHS[CONTEXTS]), np.int64),
        np.zeros(num_languages, np.int64),
    )
    for language, size, discounts, context, end_count in stats_by_order.collect():
        smoothing.discounts[language, size - 1, 1:] = discounts
        if size == 1:
            smoothing.empty_contexts[language], smoothing.ends[language] = (
                context,
                end_count,
            )
    return smoothing


def estimate(
    weighted: WeightedTexts,
    sizes: list[int],
    order: int,
    table: ModelTable,
    passes: int,
    min_counts: np.ndarray | None = None,
) -> SmoothingParams:
    """Populate an empty table from texts with a ``language``; ``sizes`` gives bytes per language.

    A highest-order n-gram's count is its weight divided by the full weight, rounded up. Each pass
    scans all texts but shuffles only the n-grams of its own pivots. Every word occurrence is a pivot
    once, so words reaching their language's ``min_counts`` are also saved for ``read_word_weights``.
    """
    texts, num_shards = weighted.texts, table.shards
    frequent_tokens = _find_frequent_tokens(texts, sum(sizes), num_shards)
    counter = _NgramCounter(
        order, weighted.full_weight, num_shards, *frequent_tokens, min_counts
    )

    # Wrap the methods: Spark checks a grouped UDF's arity and would mistake ``self`` for the key.
    def count(rows: pa.Table) -> pa.Table:
        return counter.count(rows)

    def gather(rows: pa.Table) -> pa.Table:
        return counter.gather(rows)

    def store(blocks: DataFrame) -> None:
        table.append(by_shard(blocks, num_shards).applyInArrow(gather, parcels.SCHEMA))

    for pass_index in range(passes):
        emit_ngrams = partial(counter.read, weighted.weights_of, pass_index, passes)
        blocks = texts.mapInArrow(emit_ngrams, parcels.SCHEMA)
        for _ in range(2, counter.width):
            blocks = by_shard(blocks, num_shards).applyInArrow(count, parcels.SCHEMA)
        store(blocks)
    # Only the single-token sums of hot words are still partial. Their final shuffle runs separately,
    # because running it within a pass would also reshuffle all the finished entries.
    if len(counter.common):
        partial_sums = table.read(_GRAM_SUMS + 1, _CONTEXT_SUMS + 1)
        store(partial_sums.mapInArrow(counter.send_stored, parcels.SCHEMA))
    return _build_smoothing_params(
        table.read(_SUMMARY), len(sizes), order, weighted.full_weight
    )
