from itertools import combinations

import pytest

from tallyhouse.llm import forest
from tallyhouse.llm.jaccard import find_similarity_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    ascii_lower,
    create_documents_df,
    ngrams,
    split_words,
)
from tests.support import assert_rows


def brute_force(rows: list[tuple], size: int, percent: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = split_words(ascii_lower(text))
        shingles[doc_id] = set(ngrams(words, min(size, len(words)))) if words else set()
    link_counts, groups = dict.fromkeys(shingles, 0), {
        doc_id: {doc_id} for doc_id in shingles
    }
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        if (overlap := len(left & right)) and 100 * overlap >= percent * len(
            left | right
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            if groups[a] is not groups[b]:
                merged = groups[a] | groups[b]
                groups |= dict.fromkeys(merged, merged)
    return [(n, len(shingles[n]), min(groups[n]), link_counts[n]) for n in shingles]


def generate_near_duplicate_corpus() -> list[tuple]:
    generator = TextGenerator(3)
    texts = []
    boilerplate = generator.words(40)
    revision = generator.words(120)
    for length in (6, 14, 40, 90, 300):
        original = generator.words(length)
        texts += [generator.edited(original, n % (2 + length // 30)) for n in range(30)]
    for n in range(40):
        texts += [
            boilerplate + generator.words(n // 3),
            revision := generator.edited(revision, 2),
        ]
    # Exact-duplicate pairs that share a template but do not match the other pairs,
    # with and without the template itself in the corpus.
    for include_template in (1, 0):
        template = generator.words(44)
        texts += [template + generator.words(7) for _ in range(5)] * 2 + [
            template
        ] * include_template
    # Threshold boundary: 8 of 10 shared shingles is a match, 7 of 10 is not.
    numbered = [f"w{n}" for n in range(14)]
    texts += [
        numbered,
        numbered[:12],
        numbered[3:],
        ["a", "b"],
        ["b", "a"],
        ["A", "\n", "B"],
    ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "again " * 5]
    return list(
        zip(
            generator.random.sample(range(-(2**61), 2**61), len(texts)),
            texts,
            strict=True,
        )
    )


@pytest.mark.parametrize(("size", "percent", "tree_sets"), [(5, 80, 7), (2, 55, 1024)])
def test_links_and_components_match_brute_force(spark, size, percent, tree_sets):
    rows = generate_near_duplicate_corpus()
    actual = find_similarity_groups(
        create_documents_df(spark, rows), size, percent / 100, tree_sets
    )
    assert_rows(actual, brute_force(rows, size, percent))


def generate_near_duplicates(
    generator: TextGenerator, original: list[str], count: int, edits: int = 1
) -> list[str]:
    return [" ".join(generator.edited(original, edits)) for _ in range(count)]


@pytest.fixture
def traversals(monkeypatch) -> list[tuple[int, int]]:
    """Record the number of trees and tree pairs in each traversal during the test."""
    calls, traverse = [], forest._traverse

    def traverse_spy(trees, pairs, threshold):
        calls.append((trees.select("tree").distinct().count(), pairs.count()))
        return traverse(trees, pairs, threshold)

    monkeypatch.setattr(forest, "_traverse", traverse_spy)
    return calls


def test_components_without_link_counts_match_brute_force(spark, traversals):
    # Two clusters connected by a single bridge document, a separate third cluster,
    # and some more heavily edited variants of the first.
    generator = TextGenerator(5)
    words = generator.words(190)
    first, bridge, second, third = (
        words[start : start + 124] for start in (0, 11, 22, 44)
    )
    texts = [
        text
        for base in (first, second, third)
        for text in generate_near_duplicates(generator, base, 70)
    ]
    texts += [
        " ".join(bridge),
        *generate_near_duplicates(generator, first, 40, edits=4),
    ]
    rows = [*generate_near_duplicate_corpus(), *enumerate(texts)]

    expected = [row[:3] for row in brute_force(rows, 5, 80)]
    assert {component for doc_id, _, component in expected if 0 <= doc_id < 210} == {
        0,
        140,
    }
    assert_rows(
        find_similarity_groups(
            create_documents_df(spark, rows), tree_sets=5, count_links=False
        ),
        expected,
    )
    assert len(traversals) == 2


def test_large_near_duplicate_cluster_needs_few_traversals_per_tree(spark, traversals):
    generator = TextGenerator(6)
    n_copies = 2400
    tree_sets = 16
    docs = create_documents_df(
        spark,
        enumerate(
            generate_near_duplicates(generator, generator.words(200), n_copies, edits=2)
        ),
    )
    actual = find_similarity_groups(docs, tree_sets=tree_sets, count_links=False)
    assert_rows(actual.groupBy("component_id").count(), [(0, n_copies)])

    min_trees = n_copies // tree_sets
    assert traversals[-1][0] < 1.2 * min_trees
    assert sum(n_pairs for _, n_pairs in traversals) < 8 * min_trees


def test_handles_skewed_groups(spark):
    generator = TextGenerator(4)
    exact, near, header = (" ".join(generator.words(count)) for count in (30, 60, 12))
    rows = [
        (n, [exact, f"{near} {n}", f"{header} {n} a b c d e f"][n % 3])
        for n in range(3 * 3000)
    ]
    expected = [
        [(n, 26, 0, 2999), (n, 57, 1, 2999), (n, 15, n, 0)][n % 3] for n, _ in rows
    ]
    assert_rows(find_similarity_groups(create_documents_df(spark, rows)), expected)


def test_deduplicates_by_doc_id(spark):
    rows = [(1, "b"), (1, "b"), (1, "a"), (2, "b"), (3, "a"), (None, "a")]
    actual = find_similarity_groups(create_documents_df(spark, rows))
    assert_rows(actual, [(1, 1, 1, 1), (2, 1, 1, 1), (3, 1, 3, 0)])
