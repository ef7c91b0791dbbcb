import pytest

from tallyhouse.llm.substrings import remove_duplicate_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    create_documents_df,
    ngrams,
    split_words,
)
from tests.support import assert_rows


def reference_deduplicated_words(
    rows: list[tuple], window: int
) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(rows):
        words = split_words(text)
        doc_grams = ngrams(words, window)
        removed = {
            i + k
            for i, gram in enumerate(doc_grams)
            if gram in seen
            for k in range(window)
        }
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in removed
        ]
        seen.update(doc_grams)
    return deduplicated


@pytest.mark.parametrize("window", [1, 7, 50])
def test_deduplication_matches_brute_force_at_every_alignment(spark, window):
    generator = TextGenerator(6)
    shared_words = generator.words(3 * window)
    texts = []
    for shift in range(60):
        passage = generator.words(window - 1 + shift % 3)
        texts += [
            generator.words(shift) + passage,
            passage + generator.words(shift % 4),
        ]
        texts.append(
            generator.words(shift % 9)
            + generator.edited(shared_words, shift % 3)
            + passage * 2
        )
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rows = list(
        zip(
            generator.random.sample(range(-(2**61), 2**61), len(texts)),
            texts,
            strict=True,
        )
    )

    actual = collect_by_id(
        remove_duplicate_substrings(create_documents_df(spark, rows), window)
    )
    expected = reference_deduplicated_words(rows, window)
    assert actual.keys() == expected.keys()
    for doc_id, text in rows:
        row = actual[doc_id]
        assert split_words(row["text"]) == expected[doc_id]
        assert (
            row["n_words"]
            == len(split_words(text))
            == row["n_removed"] + len(expected[doc_id])
        )


def test_removes_maximal_duplicate_spans_and_preserves_whitespace(spark):
    first = "a b c d e f"
    second = " x\n\na b  c d e\tA y "
    rows = [(2, second), (1, first), (1, first), (1, ""), (None, second), (3, None)]
    expected = [(1, 6, 0, [], first), (2, 8, 5, [{"start": 1, "end": 6}], " x\n\nA y ")]
    assert_rows(
        remove_duplicate_substrings(create_documents_df(spark, rows), 3),
        [*expected, (3, 0, 0, [], "")],
    )
