import math
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tallyhouse.llm import parcels, word_model
from tallyhouse.llm.arrays import (
    find_hashes,
    make_hash_searcher,
    lengths_to_offsets,
    find_indices,
    segment_sums,
    sort_hashes,
)
from tallyhouse.llm.copy_weights import WeightedTexts
from tallyhouse.llm.model_table import model_table, unpack_entries
from tallyhouse.llm.quality import compute_perplexities
from tallyhouse.llm.shards import by_shard
from tallyhouse.llm.words import Words
from tallyhouse.sources.folders import Folder
from tests.support import assert_same_result, create_df

FULL_WEIGHT = 4


def reference_log_probabilities(
    texts: list[list[str]], weights: list[int], order: int
) -> list[float]:
    padded = [[""] * (order - 1) + text + [""] for text in texts]
    grams = [
        [tuple(doc[i : i + order]) for i in range(len(doc) - order + 1)]
        for doc in padded
    ]
    weight_sums = Counter(
        gram
        for doc_grams, n in zip(grams, weights, strict=True)
        for gram in doc_grams * n
    )
    counts_by_order = {
        order: Counter(
            {gram: math.ceil(n / FULL_WEIGHT) for gram, n in weight_sums.items()}
        )
    }
    for size in range(order - 1, 0, -1):
        counts_by_order[size] = Counter(gram[1:] for gram in counts_by_order[size + 1])
    discounts = {}
    counts_by_context = defaultdict(Counter)
    for size, counts in counts_by_order.items():
        n, discounts[size] = Counter(counts.values()), [0]
        for k in (1, 2, 3):
            ratio = n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] if n[k] and n[1] else 0
            discounts[size].append(
                k - (k + 1) * ratio if 0 < (k + 1) * ratio < k else k / 2
            )
        for gram, count in counts.items():
            counts_by_context[gram[:-1]][gram] = count

    def compute_probability(gram: tuple, leave_one_out: bool) -> float:
        if not gram:
            return 1 / len(counts_by_order[1])
        counts = counts_by_context[gram[:-1]] - Counter({gram: leave_one_out})
        discount = discounts[len(gram)]
        backoff_prob = compute_probability(gram[1:], counts[gram] == 0)
        if not counts:
            return backoff_prob
        backoff_mass = sum(discount[min(n, 3)] for n in counts.values())
        return (
            counts[gram] - discount[min(counts[gram], 3)] + backoff_mass * backoff_prob
        ) / counts.total()

    return [
        sum(math.log10(compute_probability(gram, True)) for gram in doc_grams)
        for doc_grams in grams
    ]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_multi_pass_model_with_common_words_matches_reference(
    spark, monkeypatch, order
):
    monkeypatch.setattr(word_model, "_COMMON_COUNT", 30)
    rng = random.Random(order)
    texts = [
        [f"w{int(rng.paretovariate(0.6))}" for _ in range(n % 29)] for n in range(90)
    ]
    weights = [rng.randint(1, FULL_WEIGHT) for _ in texts]
    rows = [(n, " ".join(text), n % 2, weights[n]) for n, text in enumerate(texts)]
    docs_df = create_df(
        spark, "doc_id long, text string, language long, weight long", rows
    )
    weighted = WeightedTexts(
        docs_df, lambda chunk, _: chunk["weight"].to_numpy(), FULL_WEIGHT
    )

    def read_chunk(chunk):
        words = Words(chunk["text"])

        def score(lookup):
            log_probs = smoothing.log_probabilities(chunk, words, lookup)
            sums = segment_sums(log_probs, lengths_to_offsets(words.counts + 1))
            return pa.record_batch({"doc_id": chunk["doc_id"], "log": sums})

        return word_model.needed_keys(chunk, words, order), score

    with model_table(spark, 3) as table:
        smoothing = word_model.estimate(weighted, [1, 1], order, table, passes=2)
        scores_df = table.score(
            docs_df,
            read_chunk,
            word_model.ENTRY_WIDTHS,
            "doc_id long, log double",
            passes=2,
        )
    assert not Folder(spark, table.path).exists() and not spark.catalog.tableExists(
        table.name
    )
    actual = [log_prob for _, log_prob in sorted(scores_df.collect())]
    for language in (0, 1):
        expected = reference_log_probabilities(
            texts[language::2], weights[language::2], order
        )
        assert actual[language::2] == pytest.approx(expected, rel=1e-9)


def test_finalized_entries_are_shuffled_at_most_once(spark, monkeypatch):
    shuffle_counts = Counter()

    def by_shard_spy(df, shards):
        for kind, packed in parcels.group_by_kind(df.toArrow()).items():
            if kind in word_model.ENTRY_WIDTHS:
                shuffle_counts.update(
                    (kind, key) for key in unpack_entries(packed)[0].tolist()
                )
        return by_shard(df, shards)

    monkeypatch.setattr(word_model, "by_shard", by_shard_spy)
    monkeypatch.setattr(word_model, "_COMMON_COUNT", 30)
    rows = [(f"a{n % 5} the b{n % 4}", 0, FULL_WEIGHT) for n in range(60)]
    docs_df = create_df(spark, "text string, language long, weight long", rows)
    weighted = WeightedTexts(
        docs_df, lambda chunk, _: chunk["weight"].to_numpy(), FULL_WEIGHT
    )
    with model_table(spark, 3) as table:
        word_model.estimate(weighted, [1], 3, table, passes=1)
    assert set(shuffle_counts.values()) == {1}


def test_common_word_threshold_does_not_affect_scores_of_null_empty_or_duplicate_rows(
    spark, monkeypatch
):
    edge_case_rows = [
        (None, "the b1 the"),
        (1, None),
        (2, ""),
        (3, "a3 the b3"),
        (None, None),
    ]
    rows = [(n, f"a{n % 9} the b{n % 4}") for n in range(40)] + edge_case_rows
    docs_df = create_df(spark, "doc_id long, text string", rows)
    expected = compute_perplexities(docs_df).toArrow()
    monkeypatch.setattr(word_model, "_COMMON_COUNT", 10)
    assert len(expected) == len(rows)
    assert_same_result(compute_perplexities(docs_df), expected)


def test_lookup_keys_do_not_depend_on_text_order():
    def get_keys(texts):
        chunk = pa.record_batch(
            {"text": texts, "language": [len(text) % 2 for text in texts]}
        )
        return set(word_model.needed_keys(chunk, Words(chunk["text"]), 3))

    texts = ["a b c", "", "dd e", "f", "gg"]
    assert get_keys(texts) == set().union(*(get_keys([text]) for text in texts))


def test_pack_and_unpack_round_trip_int64_values():
    columns = [[], [0, 0], [255, 256, 3], [-1, 2**63 - 1, -(2**63)]]
    block = parcels.pack(1, 2, [np.array(column, np.int64) for column in columns])
    actual = parcels.unpack(*parcels.group_by_kind(parcels.to_rows([block, block]))[2])
    assert [column.tolist() for column in actual] == [column * 2 for column in columns]


def test_sorts_hashes_that_differ_only_in_low_bits():
    hashes = np.array([3, 2**62, 1, -5, 2, -6, 1])
    order, sorted_hashes = sort_hashes(hashes)
    assert sorted_hashes.tolist() == hashes[order].tolist() == sorted(hashes.tolist())


def run_first_shuffle(
    texts: list[str], common_word: str, shards: int
) -> dict[int, list[parcels.ShuffleBlock]]:
    """Run the first trigram shuffle and return all shards' output blocks, grouped by kind."""
    chunk = pa.record_batch(
        {"text": [common_word, *texts], "language": [0] * (len(texts) + 1)}
    )
    token = word_model._padded_tokens(chunk, Words(chunk["text"]), 1)[:1]
    counter = word_model._NgramCounter(3, 1, shards, np.zeros(2**16, np.int64), token)
    map_output = counter.read(
        lambda batch, _: np.ones(len(batch), np.int64), 0, 1, [chunk.slice(1)]
    )
    table = pa.Table.from_batches(map_output)
    shard_outputs = [
        counter.count(table.filter(pc.field("shard") == shard))
        for shard in range(shards)
    ]
    return parcels.group_by_kind(pa.concat_tables(shard_outputs))


@pytest.mark.parametrize("shards", [2, 32])
def test_common_word_partial_sums_do_not_depend_on_shard_count(shards):
    texts = [f"a{before} the b{after}" for before in range(50) for after in range(20)]
    bigram_blocks = run_first_shuffle(texts, "the", shards)[word_model._GRAM_SUMS + 2]
    assert parcels.unpack(*bigram_blocks)[-1].tolist() == [50] * 20


def test_aggregates_frequent_word_weights_during_trigram_counting(spark, monkeypatch):
    monkeypatch.setattr(word_model, "_COMMON_COUNT", 100)
    rng = random.Random(6)
    texts = [
        [f"w{int(rng.paretovariate(0.6))}" for _ in range(n % 29)] for n in range(90)
    ]
    rows = [(" ".join(text), n % 2, 1 + n % 3) for n, text in enumerate(texts)]
    docs_df = create_df(spark, "text string, language long, weight long", rows)
    weighted = WeightedTexts(
        docs_df, lambda chunk, _: chunk["weight"].to_numpy(), FULL_WEIGHT
    )
    min_counts = np.array([2, 5])
    exact_weights = Counter()
    for text, language, weight in rows:
        for word in Words(pa.array([text])).hashes.view(np.int64).tolist():
            exact_weights[language, word] += weight

    with model_table(spark, 3) as table:
        word_model.estimate(weighted, [1, 1], 3, table, 2, min_counts)
        sums = (
            word_model.read_word_weights(table)
            .groupBy("language", "hash")
            .sum("weight")
            .collect()
        )
    actual = {(language, word): weight for language, word, weight in sums}
    frequent = {
        key
        for key, n in exact_weights.items()
        if math.ceil(n / FULL_WEIGHT) >= min_counts[key[0]]
    }
    assert actual.items() < exact_weights.items() and frequent <= actual.keys()


@pytest.mark.parametrize("reach", [1, 300, 2**63 - 1])
def test_hash_search_handles_narrow_and_wide_value_ranges(reach):
    hashes = np.random.default_rng(1).integers(-reach, reach, 2000)
    sorted_keys = np.unique(hashes[:500])
    probes = np.append(hashes, [-(2**63), 2**63 - 1])
    assert (
        make_hash_searcher(sorted_keys)(probes).tolist()
        == np.searchsorted(sorted_keys[:-1], probes).tolist()
    )
    for keys in (sorted_keys, sorted_keys[:0]):
        assert find_hashes(probes, keys).tolist() == find_indices(probes, keys).tolist()


def test_sort_peak_memory_is_bounded_with_few_hash_prefix_collisions():
    hashes = np.append(
        np.random.default_rng(2).integers(-(2**63), 2**63, 500_000), [3, 2, 1]
    )
    tracemalloc.start()
    order, sorted_hashes = sort_hashes(hashes)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(sorted_hashes, np.sort(hashes)) and np.array_equal(
        sorted_hashes, hashes[order]
    )
    assert peak_bytes < 2.5 * hashes.nbytes


def test_counting_in_slices_gives_the_same_entries(monkeypatch):
    rng = random.Random(7)
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(40))
        for _ in range(90)
    ]
    unsliced = run_first_shuffle(texts, "w1", 2)
    monkeypatch.setattr(word_model, "_SLICE_GRAMS", 50)
    sliced = run_first_shuffle(texts, "w1", 2)
    assert all(sliced[kind] == unsliced[kind] for kind in word_model.ENTRY_WIDTHS)
