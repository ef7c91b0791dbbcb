"""Perplexity-based document quality filtering, with per-language thresholds.

Each text is scored by two n-gram models. The word model uses the language's full vocabulary, and
its upper bound filters out gibberish. The form model keeps function words and maps every other word
to its shape. Keyword lists, all-caps text and repeated words fall below its lower bound, and noise
exceeds its upper bound.

Word perplexity has no lower bound: it is low for any texts that share long passages, and rejecting
them all would remove every copy of that content.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.llm import kneser_ney, parcels, word_model
from tallyhouse.llm.arrays import (
    factorize,
    find_hashes,
    mix_hash,
    lengths_to_offsets,
    segment_sums,
)
from tallyhouse.llm.copy_weights import WeightedTexts, downweight_duplicates
from tallyhouse.llm.corpus import select_texts
from tallyhouse.llm.kneser_ney import BOUNDARY_TOKEN, LANGUAGE_SHIFT, TOKEN_BITS
from tallyhouse.llm.lookups import SortedHashArray, broadcast_table
from tallyhouse.llm.model_table import LookupFn, ModelTable, model_table, pack_entries
from tallyhouse.llm.shards import aggregate_counts, shard_bytes, shard_count
from tallyhouse.llm.text_statistics import STATISTICS, text_statistics
from tallyhouse.llm.words import WordCounts, Words
from tallyhouse.session import short_lived_shuffles
from tallyhouse.sources.workspace import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_MAX_LANGUAGES = 2 ** (63 - LANGUAGE_SHIFT) - 1

# Entry kind that identifies the form model when it shares a table with the word model.
_FORM_MODEL_KIND = -1

# A word shape combines the character classes of the first and last bytes with a length bucket.
# Classes: lowercase or non-ASCII, uppercase, digits, periods and commas, and everything else.
_CHAR_CLASSES = (
    [*range(97, 123), *range(128, 256)],
    range(65, 91),
    b"0123456789",
    b".,",
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (k for k, char_class in enumerate(_CHAR_CLASSES, 1) if byte in char_class),
            0,
        )
        for byte in range(256)
    ]
)
_LENGTH_TO_BUCKET = np.digitize(np.arange(32), (5, 9, 31))
_SHAPE_AXES = (
    len(_CHAR_CLASSES) + 1,
    len(_CHAR_CLASSES) + 1,
    _LENGTH_TO_BUCKET[-1] + 1,
)

# Token IDs, in order: boundary, repeat of the previous word, word shapes, function words.
_ECHO = BOUNDARY_TOKEN + 1
_FIRST_SHAPE = BOUNDARY_TOKEN + 2
_FIRST_WORD_ID = _FIRST_SHAPE + np.prod(_SHAPE_AXES)


@dataclass(frozen=True)
class QualitySettings:
    """Settings for model training and perplexity bounds.

    A function word occurs at least once per ``function_word_bytes`` of its language's text.
    Languages with fewer than ``min_documents`` documents are pooled with null-language rows and
    share their models. Bounds extend ``spreads`` interquartile ranges to either side of the
    language's median log perplexity. That margin is clamped between ``narrowest`` and ``widest``,
    both fractions of the median.

    Words are counted and scored in one pass per ``pass_bytes`` of text, up to ``max_passes``. More
    passes use less disk space but take longer, and do not change the result.
    """

    order: int = 3
    function_word_bytes: int = 2500
    min_documents: int = 10
    spreads: float = 4.0
    narrowest: float = 0.3
    widest: float = 0.4
    broadcast_entries: int = 2_000_000
    pass_bytes: int = 64 * 1024 * 1024
    max_passes: int = 6


DEFAULT_SETTINGS = QualitySettings()


def _index_languages(
    docs: DataFrame, min_documents: int
) -> tuple[DataFrame, list[int]]:
    """Return the texts with a ``language`` ID (0 if pooled), and the total bytes for each ID."""
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    texts = select_texts(docs, lang.cast("string").alias("lang"))
    lang_stats = materialize(
        texts.groupBy("lang").agg(
            F.count("*").alias("documents"),
            F.sum(F.octet_length("text") + 1).alias("bytes"),
        )
    )
    total_bytes = lang_stats.agg(total("bytes")).first()[0]
    has_min_docs = F.col("documents") >= min_documents
    unpooled = (
        lang_stats.filter(F.col("lang").isNotNull() & has_min_docs)
        .toArrow()
        .sort_by("lang")
    )
    if len(unpooled) > _MAX_LANGUAGES:
        raise ValueError(
            f"lang names {len(unpooled)} languages; a key can number {_MAX_LANGUAGES}"
        )
    lang_ids = pa.table(
        {"lang": unpooled["lang"], "language": np.arange(1, len(unpooled) + 1)}
    )
    indexed = texts.join(
        F.broadcast(docs.sparkSession.createDataFrame(lang_ids)), "lang", "left"
    )
    unpooled_bytes = unpooled["bytes"].to_pylist()
    indexed = indexed.select(
        "doc_id", "text", F.zeroifnull("language").alias("language")
    )
    return indexed, [total_bytes - sum(unpooled_bytes), *unpooled_bytes]


def _weighted_counts(
    weighted: WeightedTexts,
    key_fn: Callable[[pa.RecordBatch, Words], np.ndarray],
    num_shards: int,
) -> DataFrame:
    """Return the weighted ``count`` per ``key``, divided by ``full_weight`` and rounded up.

    ``key_fn`` must return one key per word, plus one for the end of each text.
    """
    weight_fn = weighted.weights_of

    def count_chunk(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = Words(chunk["text"])
        keys, codes = factorize(key_fn(chunk, words))
        weights = np.repeat(weight_fn(chunk, words), words.counts + 1)
        return keys, np.bincount(codes, weights)

    weight_sums = aggregate_counts(weighted.texts, count_chunk, num_shards, "double")
    return weight_sums.withColumn(
        "count", F.ceil(F.col("count") / weighted.full_weight)
    )


def _word_keys(chunk: pa.RecordBatch, words: Words) -> np.ndarray:
    language_bits = np.repeat(
        chunk["language"].to_numpy() << LANGUAGE_SHIFT, words.counts
    )
    return language_bits | (words.hashes >> 64 - LANGUAGE_SHIFT).view(np.int64)


def _min_function_word_counts(
    language_bytes: list[int], function_word_bytes: int
) -> np.ndarray:
    """Return the minimum count for a function word in each language."""
    # Words take at least two bytes, so a language has at most ``function_word_bytes / 2`` function words.
    if _FIRST_WORD_ID + function_word_bytes // 2 >= 1 << TOKEN_BITS:
        raise ValueError(
            "function_word_bytes allows more words than a token can number"
        )
    return np.array(
        [
            max(size / function_word_bytes, 5) if function_word_bytes > 0 else np.inf
            for size in language_bytes
        ]
    )


def _find_function_words(
    word_weights: DataFrame, full_weight: int, min_counts: np.ndarray
) -> np.ndarray:
    """Return the sorted keys of the function words, encoded as in ``_word_keys``."""
    word_bits = F.shiftrightunsigned("hash", 64 - LANGUAGE_SHIFT)
    key = F.shiftleft("language", LANGUAGE_SHIFT).bitwiseOR(word_bits).alias("key")
    count = F.ceil(F.sum(F.col("weight").cast("double")) / full_weight).alias("count")
    counts = word_weights.groupBy("language", key).agg(count)
    frequent = counts.filter(F.col("count") >= F.lit(min_counts)[F.col("language")])
    return np.sort(frequent.toArrow()["key"].to_numpy())


def _hash_form_ngrams(
    chunk: pa.RecordBatch, words: Words, vocabulary: np.ndarray, order: int
) -> np.ndarray:
    languages = chunk["language"].to_numpy()
    length_bucket = _LENGTH_TO_BUCKET.take(words.ends - words.starts, mode="clip")
    first_class, last_class = (
        _BYTE_TO_CHAR_CLASS.take(words.data.take(pos))
        for pos in (words.starts, words.ends - 1)
    )
    tokens = (
        _FIRST_SHAPE
        + (first_class * _SHAPE_AXES[1] + last_class) * _SHAPE_AXES[2]
        + length_bucket
    )

    vocab_indices = find_hashes(_word_keys(chunk, words), vocabulary)
    lang_offsets = np.searchsorted(vocabulary, languages << LANGUAGE_SHIFT)
    tokens = np.where(
        vocab_indices < 0,
        tokens,
        vocab_indices + np.repeat(_FIRST_WORD_ID - lang_offsets, words.counts),
    )
    repeat_indices = np.setdiff1d(
        np.flatnonzero(np.diff(words.hashes) == 0) + 1, words.offsets
    )
    tokens[repeat_indices] = _ECHO
    return kneser_ney.hash_ngrams(tokens, words.offsets, languages, order)


def _fit_form_model(
    weighted: WeightedTexts, vocabulary: np.ndarray, num_shards: int, order: int
) -> DataFrame:
    """Fit the per-language Kneser-Ney form models and return them as a materialized table."""
    ngram_fn = partial(_hash_form_ngrams, vocabulary=vocabulary, order=order)
    ngram_counts = _weighted_counts(weighted, ngram_fn, num_shards)
    # Exclude the occurrence being scored, or one-off noise would get a low perplexity.
    leave_one_out_counts = ngram_counts.withColumn("count", F.col("count") - 1).filter(
        "count > 0"
    )
    return materialize(kneser_ney.estimate(materialize(leave_one_out_counts), order))


def _write_form_model(form_model: DataFrame, table: ModelTable) -> None:
    num_shards = table.shards

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = mix_hash(batch["key"].to_numpy())
            values = batch["value"].to_numpy()
            entries = pack_entries(
                _FORM_MODEL_KIND,
                keys.view(np.int64),
                [values.view(np.int64)],
                num_shards,
            )
            yield from parcels.to_rows(entries).to_batches()

    table.append(
        form_model.mapInArrow(pack_batches, parcels.SCHEMA).repartition("shard")
    )


def compute_perplexities(
    docs: DataFrame, settings: QualitySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return ``doc_id``, ``language`` ID, ``weight``, ``STATISTICS`` and perplexities for each row.

    ``word_perplexity`` comes from the word model, and ``perplexity`` from the form model.

    Both models are trained on all rows, with each duplicate cluster weighted as one document. The
    word model uses sharded lookups. The form model is broadcast, or sharded if it exceeds
    ``broadcast_entries``; the result is the same either way.
    ``docs`` is scanned many times, so it should be materialized.
    """
    with short_lived_shuffles(docs.sparkSession):
        return _compute_perplexities(docs, settings)


def _compute_perplexities(docs: DataFrame, settings: QualitySettings) -> DataFrame:
    texts, language_bytes = _index_languages(docs, settings.min_documents)
    spark = docs.sparkSession
    total_bytes = sum(language_bytes)
    order = settings.order
    num_shards = shard_count(spark, total_bytes)
    min_counts = _min_function_word_counts(language_bytes, settings.function_word_bytes)
    weighted = downweight_duplicates(texts, num_shards, settings.broadcast_entries)
    num_passes = min(settings.max_passes, total_bytes // settings.pass_bytes + 1)
    # Each pass runs several stages, so avoid the overhead of nearly empty shards.
    shards_per_pass = -(-total_bytes // (num_passes * shard_bytes(spark, total_bytes)))
    with model_table(
        spark, max(spark.sparkContext.defaultParallelism, shards_per_pass)
    ) as table:
        smoothing = word_model.estimate(
            weighted, language_bytes, order, table, num_passes, min_counts
        )
        word_weights = word_model.read_word_weights(table)
        vocabulary = _find_function_words(
            word_weights, weighted.full_weight, min_counts
        )
        form_model = _fit_form_model(weighted, vocabulary, num_shards, order)
        return _score(
            weighted, table, smoothing, vocabulary, form_model, num_passes, settings
        )


def _perplexity(log_probs: np.ndarray, words: WordCounts) -> np.ndarray:
    lengths = words.counts + 1
    return 10 ** (-segment_sums(log_probs, lengths_to_offsets(lengths)) / lengths)


def _score(
    weighted: WeightedTexts,
    table: ModelTable,
    smoothing: word_model.SmoothingParams,
    vocabulary: np.ndarray,
    form_model: DataFrame,
    num_passes: int,
    settings: QualitySettings,
) -> DataFrame:
    num_languages = len(smoothing.ends)
    order = settings.order
    vocab_sizes = (
        _FIRST_WORD_ID
        - 1
        + np.bincount(vocabulary >> LANGUAGE_SHIFT, None, num_languages)
    )
    broadcast_model = (
        broadcast_table(form_model)
        if form_model.count() <= settings.broadcast_entries
        else None
    )
    weight_fn = weighted.weights_of

    def get_chunk_keys(chunk: pa.RecordBatch) -> np.ndarray:
        words = Words(chunk["text"])
        keys = word_model.needed_keys(chunk, words, order)
        return (
            keys
            if broadcast_model
            else append_form_keys(
                keys, _hash_form_ngrams(chunk, words, vocabulary, order)
            )[0]
        )

    def append_form_keys(
        keys: np.ndarray, ngrams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        form_keys = kneser_ney.get_lookup_keys(ngrams, order)
        return np.concatenate([keys, mix_hash(form_keys).view(np.int64)]), form_keys

    def prepare_chunk(
        chunk: pa.RecordBatch,
    ) -> tuple[np.ndarray, Callable[[LookupFn], pa.RecordBatch]]:
        # Compute everything that needs no lookup now, so the tokenized words can be freed.
        words = Words(chunk["text"])
        keys = word_model.needed_keys(chunk, words, order)
        word_counts = WordCounts(words.counts)
        ngrams = _hash_form_ngrams(chunk, words, vocabulary, order)
        base_columns = {name: chunk[name] for name in ("doc_id", "language")}
        base_columns |= {"weight": weight_fn(chunk, words), **text_statistics(words)}

        def compute_form_perplexity(model: SortedHashArray) -> np.ndarray:
            log_probs = kneser_ney.log_probabilities(ngrams, model, vocab_sizes, order)
            return _perplexity(log_probs, word_counts)

        def score_chunk(
            form_perplexity: np.ndarray, lookup_fn: LookupFn
        ) -> pa.RecordBatch:
            word_perplexity = _perplexity(
                smoothing.log_probabilities(chunk, word_counts, lookup_fn), word_counts
            )
            return pa.record_batch(
                base_columns
                | {"word_perplexity": word_perplexity, "perplexity": form_perplexity}
            )

        if broadcast_model:
            return keys, partial(
                score_chunk, compute_form_perplexity(broadcast_model.value)
            )
        keys, form_keys = append_form_keys(keys, ngrams)
        form_indices = np.arange(len(keys) - len(form_keys), len(keys))

        def score_with_form_lookup(lookup_fn: LookupFn) -> pa.RecordBatch:
            values = lookup_fn(_FORM_MODEL_KIND, form_indices)[0].view(np.float64)
            return score_chunk(
                compute_form_perplexity(SortedHashArray(form_keys, values)), lookup_fn
            )

        return keys, score_with_form_lookup

    long_fields = "".join(
        f"{name} long, " for name in ("doc_id", "language", "weight", *STATISTICS)
    )
    schema = f"{long_fields}word_perplexity double, perplexity double"
    entry_widths = word_model.ENTRY_WIDTHS
    if not broadcast_model:
        _write_form_model(form_model, table)
        entry_widths = entry_widths | {_FORM_MODEL_KIND: 1}
    return table.score(
        weighted.texts, prepare_chunk, entry_widths, schema, num_passes, get_chunk_keys
    )


def _perplexity_bounds(
    col_name: str, settings: QualitySettings
) -> tuple[Column, Column]:
    """Return aggregate expressions for the lower and upper bounds of a perplexity column."""
    # Round to three decimals so the exact percentile buffers only a few thousand distinct values.
    quartiles = F.percentile(
        F.round(F.log10(col_name), 3), [0.25, 0.5, 0.75], F.col("weight")
    )
    median = quartiles[1]
    scaled_iqr = settings.spreads * (quartiles[2] - quartiles[0])
    margin = F.greatest(
        settings.narrowest * median, F.least(scaled_iqr, settings.widest * median)
    )
    return F.pow(10, median - margin), F.pow(10, median + margin)


def evaluate_quality(
    docs: DataFrame, settings: QualitySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run quality checks on each row of ``docs`` (``doc_id``, ``text`` and optionally ``lang``).

    Returns ``doc_id``, the ``STATISTICS``, the perplexities with their bounds, and two flags.
    ``base_failed`` is true if the text has fewer than ``MIN_WORDS`` words or more than
    ``MAX_REPEAT_PERCENT`` percent of its words are in repeats. ``kept`` is true if the base checks
    pass, the form ``perplexity`` is between ``lower`` and ``upper``, and ``word_perplexity`` is at
    most ``word_upper``. Bounds are computed per language from all rows that pass the base checks,
    and are null if there are none.

    Null or empty texts have no words and fail. Null and duplicate IDs are passed through.
    """
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
    scored = materialize(
        compute_perplexities(docs, settings).withColumn("base_failed", base_failed)
    )

    lower, upper = _perplexity_bounds("perplexity", settings)
    word_upper = _perplexity_bounds("word_perplexity", settings)[1]
    bounds = (
        scored.filter(~F.col("base_failed"))
        .groupBy("language")
        .agg(lower.alias("lower"), upper.alias("upper"), word_upper.alias("word_upper"))
    )
    word_in_bounds = F.col("word_perplexity") <= F.col("word_upper")
    form_in_bounds = F.col("perplexity").between(F.col("lower"), F.col("upper"))
    passes_checks = ~F.col("base_failed") & word_in_bounds & form_in_bounds
    score_cols = ("perplexity", "lower", "upper", "word_perplexity", "word_upper")
    return scored.join(F.broadcast(bounds), "language", "left").select(
        "doc_id", *STATISTICS, "base_failed", passes_checks.alias("kept"), *score_cols
    )
