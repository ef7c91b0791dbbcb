"""Document weights that make each group of duplicates count as one document.

A model that gave every duplicate full weight would memorize the text and then score it as too
predictable. Exact duplicates, and most near-duplicates, share the same minimum shingle hash.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import segment_sums
from tallyhouse.llm.lookups import SortedHashArray, broadcast_table, score_by_shards
from tallyhouse.llm.shards import count_keys
from tallyhouse.llm.words import Words
from tallyhouse.sources.workspace import materialize

# Weights are integers so that their sums do not depend on summation order.
_MIN_FULL_WEIGHT = 2**16
_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class WeightedTexts:
    """Texts, a function that returns the weights for a chunk, and the weight of a unique text."""

    texts: DataFrame
    weights_of: Callable[[pa.RecordBatch, Words], np.ndarray]
    full_weight: int


def _compute_signatures(words: Words) -> np.ndarray:
    signatures = segment_sums(words.hashes, words.offsets)
    signatures[words.counts >= _SHINGLE_WORDS] = words.least_windows(_SHINGLE_WORDS)
    return signatures.view(np.int64)


def downweight_duplicates(
    texts: DataFrame, n_shards: int, broadcast_limit: int
) -> WeightedTexts:
    """Split one full weight across each duplicate group, for any number and size of groups.

    Up to ``broadcast_limit`` groups are broadcast, and the texts are not shuffled. Above that
    limit, the texts are materialized with a weight column.
    """

    def get_keys(chunk: pa.RecordBatch) -> np.ndarray:
        return _compute_signatures(Words(chunk["text"]))

    counts = count_keys(texts, get_keys, n_shards)
    groups = materialize(counts.filter("count > 1").toDF("key", "value"))
    n_groups, max_group_size = groups.agg(F.count("*"), F.max("value")).first()
    full_weight = max(_MIN_FULL_WEIGHT, max_group_size or 0)

    def get_weights(words: Words, sizes: SortedHashArray) -> np.ndarray:
        return full_weight // sizes[_compute_signatures(words)].clip(1).astype(np.int64)

    if n_groups <= broadcast_limit:
        sizes_bc = broadcast_table(groups)
        return WeightedTexts(
            texts, lambda _, words: get_weights(words, sizes_bc.value), full_weight
        )

    def add_weights(chunk: pa.RecordBatch, sizes: SortedHashArray) -> pa.RecordBatch:
        weights = pa.array(get_weights(Words(chunk["text"]), sizes))
        return chunk.select(columns).append_column("weight", weights)

    columns = texts.columns
    ddl = "".join(f"{name} {dtype}, " for name, dtype in texts.dtypes)
    weighted = materialize(
        score_by_shards(texts, groups, get_keys, add_weights, f"{ddl}weight long")
    )
    return WeightedTexts(
        weighted, lambda chunk, _: chunk["weight"].to_numpy(), full_weight
    )
