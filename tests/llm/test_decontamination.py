import re

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import summarize_contamination, find_leaks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    create_documents_df,
    read_rows,
)
from tests.support import assert_rows, physical_plan

ITEMS_DDL = "item_id long, text string"


def normalize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def min_edit_distance(item: list[str], text: list[str]) -> int:
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (item_word != text_word),
                )
            )
    return min(row)


@pytest.mark.parametrize(
    ("percent", "block_bytes"), [(20, 2**20), (35, 500), (0, 2**20)]
)
def test_leaks_match_brute_force_edit_distance(spark, percent, block_bytes):
    generator = TextGenerator(5)
    items = [generator.words(length) for length in (3, 5, 9, 14, 20, 33, 70)] + [
        ["again"] * 10
    ]
    texts = [
        generator.words(n % 7)
        + generator.edited(item, n * len(item) // 40)
        + generator.words(n % 3)
        for item in items
        for n in range(20)
    ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS]
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if len(item) >= 5
        and (distance := min_edit_distance(item, normalize_words(text)))
        <= len(item) * percent // 100
    ]
    benchmark = create_documents_df(
        spark, enumerate([*map(" ".join, items), None, ""]), ITEMS_DDL
    )
    leaks = find_leaks(
        create_documents_df(spark, enumerate(texts)), benchmark, percent, 5, block_bytes
    )
    assert "Exchange" not in physical_plan(leaks)
    assert_rows(leaks.select("doc_id", "item_id", "distance"), expected)


def test_matching_ignores_case_and_punctuation_and_preserves_ids(spark):
    item = "Où est l'école, s'il vous plaît ?"
    variant = "Q: «OÙ EST L’ÉCOLE S’IL VOUS PLAÎT»"
    docs = create_documents_df(
        spark, [(1, variant), (1, variant), (None, item), (2, "Où est la gare ?")]
    )
    leaks = find_leaks(
        docs, create_documents_df(spark, [(7, item), (7, item)], ITEMS_DDL)
    )
    assert_rows(leaks, [(1, 7, 0, 1, 9), (1, 7, 0, 1, 9), (None, 7, 0, 0, 8)])
    expected = [(1, True, 1, 0, 7), (None, True, 1, 0, 7), (2, False, 0, None, None)]
    assert_rows(summarize_contamination(docs, leaks), expected)


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        " ".join(normalize_words(text))
        for _, text in read_rows(sample_dir, "benchmark")
    ]
    texts = {row[0]: " ".join(normalize_words(row[1])) for row in read_rows(sample_dir)}
    exact_matches = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    actual = collect_by_id(queries.benchmark_leaks(spark, sample_dir))
    flagged = {doc_id for doc_id, row in actual.items() if row["contaminated"]}
    assert actual.keys() == texts.keys() and exact_matches and exact_matches <= flagged
    assert all(actual[doc_id]["distance"] > 0 for doc_id in flagged - exact_matches)
