"""Interpolated modified Kneser-Ney n-gram models (Chen and Goodman, 1998), one per language.

An n-gram's hash packs its language and token ids into 64 bits, so there are no collisions. Token
ids start at 1: leading zeros denote a lower-order n-gram, and a trailing zero denotes a context.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import factorize
from tallyhouse.llm.lookups import SortedHashArray

TOKEN_BITS, MAX_ORDER = 12, 4
LANGUAGE_SHIFT = TOKEN_BITS * MAX_ORDER
BOUNDARY_TOKEN = 1

_CONTEXT_MASK = -1 << TOKEN_BITS


def _suffix_mask(n: int) -> int:
    """Return the bit mask that keeps an n-gram's language and last ``n`` tokens."""
    return -1 << LANGUAGE_SHIFT | (1 << TOKEN_BITS * n) - 1


def hash_ngrams(
    tokens: np.ndarray, offsets: np.ndarray, languages: np.ndarray, order: int
) -> np.ndarray:
    """Hash the n-gram ending at each token of each text, plus each end-of-text n-gram."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    lagged = np.insert(tokens.astype(np.int64), offsets[1:], BOUNDARY_TOKEN)
    text_starts = offsets[:-1] + np.arange(len(languages))
    hashes = np.repeat(languages << LANGUAGE_SHIFT, np.diff(offsets) + 1) | lagged
    for lag in range(1, order):
        lagged = np.roll(lagged, 1)
        lagged[text_starts] = BOUNDARY_TOKEN
        hashes |= lagged << TOKEN_BITS * lag
    return hashes


def compute_discount(count: int, count_of_counts: Callable[[int], Column]) -> Column:
    """Estimate the discount for n-grams with this count from the counts of counts.

    Fall back to ``count / 2`` if the estimate is undefined or out of range.
    """
    n_1, n_2, n_k, n_next = map(count_of_counts, (1, 2, count, count + 1))
    discount = count - (count + 1) * F.try_divide(n_1, n_1 + 2 * n_2) * F.try_divide(
        n_next, n_k
    )
    return F.when((discount > 0) & (discount < count), discount).otherwise(count / 2)


def estimate(counts: DataFrame, order: int) -> DataFrame:
    """Fit the model (``key``, ``value``) from the ``count`` of each ``key`` from ``hash_ngrams``.

    An n-gram's value is its discounted probability given its context. A context's value is the sum
    of those probabilities; the remaining probability mass goes to the next lower order.
    """
    levels = [counts.withColumn("tokens", F.lit(order))]
    for n in range(order - 1, 0, -1):
        # Lower orders use continuation counts: the number of distinct preceding tokens.
        suffix = F.col("key").bitwiseAND(_suffix_mask(n)).alias("key")
        levels.append(levels[-1].groupBy(suffix).count().withColumn("tokens", F.lit(n)))
    ngrams = reduce(DataFrame.unionByName, levels).withColumns(
        {
            "language": F.shiftright("key", LANGUAGE_SHIFT),
            "context": F.col("key").bitwiseAND(_CONTEXT_MASK),
        }
    )

    # The broadcast has one row per language and order; a context window has at most one per token.
    estimates = (
        compute_discount(c, lambda k: F.count_if(F.col("count") == k))
        for c in (1, 2, 3)
    )
    discounts = ngrams.groupBy("language", "tokens").agg(
        F.array(*estimates).alias("discounts")
    )
    discount = F.element_at("discounts", F.least("count", F.lit(3)).cast("int"))
    by_context = Window.partitionBy("context")
    window = by_context.orderBy("key").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum("count").over(window)
    probs = ngrams.join(F.broadcast(discounts), ["language", "tokens"]).select(
        F.struct("key", ((F.col("count") - discount) / total).alias("value")).alias(
            "gram"
        ),
        F.struct(
            F.col("context").alias("key"),
            (1 - F.sum(discount).over(window) / total).alias("value"),
        ).alias("its_context"),
        (F.col("key") == F.min("key").over(window)).alias("is_first"),
    )
    entries = F.when(F.col("is_first"), F.array("its_context", "gram")).otherwise(
        F.array("gram")
    )
    return probs.select(F.inline(entries))


def get_lookup_keys(hashes: np.ndarray, order: int) -> np.ndarray:
    """Return all model keys that ``log_probabilities`` looks up for these n-grams."""
    ngrams = factorize(hashes)[0]
    suffixes = np.concatenate([ngrams & _suffix_mask(n) for n in range(1, order + 1)])
    return factorize(np.concatenate([suffixes, suffixes & _CONTEXT_MASK]))[0]


def log_probabilities(
    hashes: np.ndarray, model: SortedHashArray, vocab_sizes: np.ndarray, order: int
) -> np.ndarray:
    """Return log10 P(last token | context) per n-gram; ``vocab_sizes`` is indexed by language."""
    ngrams, ngram_indices = factorize(hashes)
    sort_order = np.argsort(ngrams)
    ngrams = ngrams[sort_order]
    probs = 1 / vocab_sizes[ngrams >> LANGUAGE_SHIFT]
    for n in range(1, order + 1):
        keys, inverse = factorize(ngrams & _suffix_mask(n))
        probs = (
            model[keys][inverse] + (1 - model[keys & _CONTEXT_MASK])[inverse] * probs
        )
    log_probs = np.empty(len(ngrams))
    log_probs[sort_order] = np.log10(probs)
    return log_probs[ngram_indices]
