"""Tests for word hashing, edit distance, signature trees, sharding and connected components."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import corpus, signature_tree
from tallyhouse.llm.columns import prefix_scan
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.edit_distance import find_closest_substring
from tallyhouse.llm.shards import count_keys, shard_bytes, shard_count
from tallyhouse.llm.words import Words
from tests.llm.support import ngrams, split_words
from tests.support import assert_rows, create_df, physical_plan


@settings(deadline=None)
@given(st.lists(st.text("ab\x00é \n", max_size=40), max_size=6), st.integers(1, 7))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, size):
    words = Words(pa.array(["sliced off", *texts]).slice(1))
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    expected = [gram for text in texts for gram in ngrams(split_words(text), size)]
    hashes = words.windows(size)[1].tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


@settings(deadline=None)
@given(st.lists(st.text("abc ", max_size=40), max_size=6), st.integers(1, 7))
def test_min_ngram_hash_is_independent_of_adjacent_texts(texts, size):
    hashes_per_text = [Words(pa.array([text])).windows(size)[1] for text in texts]
    actual = Words(pa.array(texts, pa.string())).least_windows(size)
    assert actual.tolist() == [
        hashes.min() for hashes in hashes_per_text if len(hashes)
    ]


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * pos + "b" + "a" * (99 - pos) for pos in range(100)]
    assert len(set(Words(pa.array([" ".join(variants)])).hashes)) == 100


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (left != right))
            )
    return row[-1]


@settings(deadline=None, max_examples=200)
@given(st.text("abc", min_size=1, max_size=8), st.text("abc", max_size=12))
def test_closest_substring_matches_brute_force(pattern, text):
    spans = [(start, end) for end in range(len(text) + 1) for start in range(end + 1)]
    distance, end, start = min(
        (levenshtein(pattern, text[a:b]), b, -a) for a, b in spans
    )
    assert find_closest_substring(pattern, text, distance) == (distance, -start, end)
    assert find_closest_substring(pattern, text, distance - 1) is None


def test_closest_substring_supports_patterns_longer_than_a_machine_word():
    pattern = list(range(300))
    assert find_closest_substring(
        pattern, [-1, *pattern[:70], *pattern[72:], -1], 5
    ) == (2, 1, 299)


SETS = st.lists(st.frozensets(st.integers(60, 67), min_size=1), min_size=1, max_size=40)


def build_leaves(sets):
    set_ids, bits = np.array(
        [(n, bit) for n, members in enumerate(sets) for bit in members]
    ).T
    return signature_tree.leaves(
        set_ids, bits, np.array([len(members) for members in sets]), 1024
    )


@settings(deadline=None, max_examples=40)
@given(SETS, SETS, st.sampled_from([Fraction(1, 3), Fraction(4, 5), Fraction(1)]))
def test_dual_traversal_finds_exactly_the_similar_pairs(left, right, threshold):
    def actual(a, b):
        batches = signature_tree.find_similar_pairs(a, b, threshold)
        return sorted(pair for batch in batches for pair in zip(*batch, strict=True))

    def expected(pairs):
        return [
            (i, j) for (i, a), (j, b) in pairs if len(a & b) >= threshold * len(a | b)
        ]

    tree = build_leaves(left)
    assert actual(tree, build_leaves(right)) == expected(
        product(enumerate(left), enumerate(right))
    )
    assert actual(tree, tree) == expected(combinations(enumerate(left), 2))


def test_traversal_prunes_unrelated_subtrees(monkeypatch):
    compared, may_link = [], signature_tree._may_link
    monkeypatch.setattr(
        signature_tree,
        "_may_link",
        lambda *args: compared.extend(args[1]) or may_link(*args),
    )
    tree = build_leaves([range(4 * n, 4 * n + 4) for n in range(256)])
    assert not any(
        len(a) for a, _ in signature_tree.find_similar_pairs(tree, tree, Fraction(4, 5))
    )
    assert len(compared) < 4 * 256


def test_count_keys_returns_exact_counts(spark):
    texts = [(" ".join("x" * (1 + n * k % 7) for k in range(n)),) for n in range(60)]

    def word_lengths(chunk):
        words = Words(chunk["text"])
        return words.ends - words.starts

    expected = Counter(len(word) for (text,) in texts for word in text.split())
    assert_rows(
        count_keys(create_df(spark, "text string", texts), word_lengths, 300),
        expected.items(),
    )


def test_select_texts_replaces_invalid_utf8(spark):
    # Synthetic text with deliberately invalid UTF-8.
    docs = create_df(spark, "doc_id int, text binary", [(1, b"caf\xe9 noir")])
    assert_rows(corpus.select_texts(docs), [(1, "caf\N{REPLACEMENT CHARACTER} noir")])


def test_shard_size_scales_with_corpus_size(spark):
    assert (
        shard_bytes(spark, 10**14) == 80 * 10**6 == 10**14 // shard_count(spark, 10**14)
    )


def test_prefix_scan_accumulates_across_block_boundaries(spark):
    df = create_df(
        spark, "values array<int>", [([1] * n,) for n in (0, 1, 256, 257, 700)]
    )
    totals = df.select(prefix_scan(F.col("values"), lambda acc, x: acc + x))
    assert_rows(totals, [(list(range(1, n + 1)),) for n in (0, 1, 256, 257, 700)])


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [*pairwise(path), *((999, leaf) for leaf in range(500, 600)), (7000, 7000)]
    expected = [(node, 0) for node in range(1, 100)] + [
        (n, 500) for n in [*range(501, 600), 999]
    ]
    assert_rows(
        connected_components(create_df(spark, "a long, b long", edges)), expected
    )


def test_annotations_are_broadcast_only_below_size_threshold(spark, monkeypatch):
    texts = spark.range(10**9).toDF("doc_id")
    annotations = create_df(spark, "doc_id long", [(1,)]).mapInArrow(
        lambda batches: batches, "doc_id long"
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert "Broadcast" in physical_plan(
            corpus.join_annotations(texts, annotations, "doc_id", "left")
        )
        monkeypatch.setattr(corpus, "BROADCAST_BYTES", 5)
        joined = corpus.join_annotations(texts, annotations, "doc_id", "left")
        assert "Broadcast" not in physical_plan(joined)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
