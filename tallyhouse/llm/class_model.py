"""A class-based bigram language model (Brown et al., 1992).

P(word | previous) = P(class | previous class) * P(word | class). Counts for all distinct words are
stored in a distributed table that is never collected in full. Words seen at least ``MIN_COUNT``
times are clustered individually by their bigram context. Rare and out-of-vocabulary words are
bucketed by a hash of their suffix.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import factorize, mix_hash, segment_sums
from tallyhouse.llm.corpus import text_bytes, select_texts
from tallyhouse.llm.exchange_clustering import MIN_PARTITIONS, UNIT_BITS, cluster_units
from tallyhouse.llm.lookups import SortedHashArray, score_by_shards
from tallyhouse.llm.shards import count_keys, shard_count
from tallyhouse.llm.words import Words
from tallyhouse.session import short_lived_shuffles
from tallyhouse.sources.workspace import materialize

NUM_CLASSES = 64
MIN_COUNT = 5
NUM_SWEEPS = 4

# Bytes of text per clustering partition, sized so that its bigram contexts fit in one task.
_PARTITION_BYTES = 4 * 1024 * 1024

# A token is a word hash with the suffix bucket in its low bits. Token 0 marks the end of a text.
_SUFFIX_BUCKETS = 512
_END_TOKEN = 0


def _tokenize(chunk: pa.RecordBatch) -> np.ndarray:
    """Return a flat array of word tokens, with an end token after each text."""
    words = Words(pc.ascii_lower(chunk["text"]))
    suffix_bytes = np.zeros(len(words.ends), np.uint32)
    for offset in (3, 2, 1):
        suffix_bytes = (
            suffix_bytes << 8
            | words.data[np.maximum(words.ends - offset, words.starts)]
        )
    suffix_buckets = 1 + ((mix_hash(suffix_bytes) >> 32) * (_SUFFIX_BUCKETS - 1) >> 32)
    tokens = words.hashes.view(np.int64) & -_SUFFIX_BUCKETS | suffix_buckets.view(
        np.int64
    )
    return np.insert(tokens, words.offsets[1:], _END_TOKEN)


def _map_tokens_to_units(tokens: np.ndarray, word_units: SortedHashArray) -> np.ndarray:
    """Map each token to its word's clustering unit, falling back to its suffix bucket."""
    unique_tokens, inverse = factorize(tokens)
    unit_ids = word_units[unique_tokens].astype(np.int64)
    return np.where(unit_ids > 0, unit_ids, unique_tokens & (_SUFFIX_BUCKETS - 1))[
        inverse
    ]


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model. Tasks hold 13 bytes per individually clustered word."""

    word_counts: DataFrame
    word_units: Broadcast[SortedHashArray]
    unit_classes: np.ndarray
    class_pairs: np.ndarray
    class_words: np.ndarray

    @property
    def n_tokens(self) -> int:
        """The number of training tokens."""
        return int(self.class_pairs.sum())

    def transitions(self) -> np.ndarray:
        """Return P(class | previous class), Witten-Bell interpolated with the class frequencies."""
        class_counts = self.class_pairs.sum(axis=1)
        n_successors = np.maximum(np.count_nonzero(self.class_pairs, axis=1), 1)
        backoff = np.outer(n_successors, (class_counts + 1) / (class_counts + 1).sum())
        return (self.class_pairs + backoff) / (class_counts + n_successors)[:, None]

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full text of every row. Null or empty text is scored as a single end token.

        Columns: ``doc_id`` (passed through, even if null or duplicated), ``n_tokens``, ``n_known``
        (tokens seen in training), ``score`` (the text's log10 probability), ``perplexity`` (per
        token) and ``unigram_score`` (a baseline using add-one smoothed word frequencies). Emission
        probabilities also use add-one smoothing, with one entry per class for unknown words.
        """
        units_bc = self.word_units
        classes_bc = docs.sparkSession.sparkContext.broadcast(self.unit_classes)
        emission_totals = self.class_pairs.sum(axis=1) + self.class_words + 1
        log_weights = np.log10(self.transitions() / emission_totals)
        log_total = np.log10(self.n_tokens + self.class_words.sum() + 1)

        def score_chunk(
            chunk: pa.RecordBatch, word_counts: SortedHashArray
        ) -> pa.RecordBatch:
            tokens = _tokenize(chunk)
            offsets = np.append(0, np.flatnonzero(tokens == _END_TOKEN) + 1)
            unique_tokens, inverse = factorize(tokens)
            counts = word_counts[unique_tokens]
            class_ids = classes_bc.value[
                _map_tokens_to_units(unique_tokens, units_bc.value)
            ][inverse]
            log_count_sums = segment_sums(np.log10(counts + 1)[inverse], offsets)
            lengths = np.diff(offsets)
            # The chunk ends with an end token, so np.roll also gives the first text its boundary.
            scores = log_count_sums + segment_sums(
                log_weights[np.roll(class_ids, 1), class_ids], offsets
            )
            return pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": lengths,
                    "n_known": segment_sums((counts > 0)[inverse], offsets),
                    "score": scores,
                    "perplexity": 10 ** (-scores / lengths),
                    "unigram_score": log_count_sums - lengths * log_total,
                }
            )

        return score_by_shards(
            select_texts(docs),
            self.word_counts.toDF("key", "value"),
            _tokenize,
            score_chunk,
            "doc_id long, n_tokens long, n_known long, score double, perplexity double,"
            " unigram_score double",
        )


def fit_class_model(
    docs: DataFrame,
    classes: int = NUM_CLASSES,
    min_count: int = MIN_COUNT,
    sweeps: int = NUM_SWEEPS,
) -> ClassModel:
    """Count words and bigrams across all rows, including duplicates, and cluster the words.

    Text is ASCII-lowercased and split on ASCII whitespace. Words that occur at least ``min_count``
    times are clustered individually. Empty input produces a model with an empty vocabulary.
    """
    # The bigram shuffle files are larger than the texts and would otherwise stay on disk
    # during scoring.
    with short_lived_shuffles(docs.sparkSession):
        return _fit(select_texts(docs), classes, min_count, sweeps)


def _fit(texts: DataFrame, classes: int, min_count: int, sweeps: int) -> ClassModel:
    n_bytes = text_bytes(texts)
    n_shards = shard_count(texts.sparkSession, n_bytes)
    word_counts = materialize(count_keys(texts, _tokenize, n_shards))

    # Assign unit IDs by descending word frequency, the order in which clustering reassigns them.
    frequent_words = word_counts.filter(
        (F.col("count") >= min_count) & (F.col("key") != _END_TOKEN)
    ).toArrow()
    frequent_keys = frequent_words.sort_by(
        [("count", "descending"), ("key", "ascending")]
    )["key"].to_numpy()
    n_units = _SUFFIX_BUCKETS + len(frequent_keys)
    unit_lookup = SortedHashArray(
        frequent_keys, np.arange(_SUFFIX_BUCKETS, n_units, dtype=np.int32)
    )
    word_units = texts.sparkSession.sparkContext.broadcast(unit_lookup)

    def extract_bigrams(chunk: pa.RecordBatch) -> np.ndarray:
        units = _map_tokens_to_units(_tokenize(chunk), word_units.value)
        return np.roll(units, 1) << UNIT_BITS | units

    bigrams = count_keys(texts, extract_bigrams, n_shards)
    n_partitions = max(MIN_PARTITIONS, n_bytes // _PARTITION_BYTES)
    unit_classes, class_pairs = cluster_units(
        bigrams, n_units, classes, sweeps, n_partitions
    )

    words_per_unit = np.append(
        -np.bincount(frequent_keys % _SUFFIX_BUCKETS, None, _SUFFIX_BUCKETS),
        np.ones(len(frequent_keys)),
    )
    for suffix_bucket, count in (
        word_counts.groupBy(F.pmod("key", F.lit(_SUFFIX_BUCKETS))).count().collect()
    ):
        words_per_unit[suffix_bucket] += count
    words_per_class = np.bincount(unit_classes, words_per_unit, classes)
    return ClassModel(
        word_counts, word_units, unit_classes, class_pairs, words_per_class
    )
