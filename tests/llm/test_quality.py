import math
import os
import random
import string
import tracemalloc
from collections import Counter
from contextlib import suppress
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import kneser_ney, queries
from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.lookups import SortedHashArray
from tallyhouse.llm.model_table import ModelTable
from tallyhouse.llm.quality import (
    DEFAULT_SETTINGS,
    evaluate_quality,
    compute_perplexities,
)
from tallyhouse.llm.text_statistics import STATISTICS, text_statistics
from tallyhouse.llm.words import Words
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.workspace import get_shared_dir
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    create_documents_df,
    ngrams,
    read_rows,
    split_words,
)
from tests.support import assert_rows, assert_same_result, create_df


def plain_statistics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = ngrams(words, 8)
    counts = Counter(windows)
    repeated = {
        i + k for i, gram in enumerate(windows) if counts[gram] > 1 for k in range(8)
    }
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a b c ", "a ", "é#", "\n", "\r\n", " "]), max_size=40
        )
    )
)
def test_text_statistics_match_reference(parts):
    texts = [*map("".join, parts), *EDGE_CASE_TEXTS[1:7]]
    actual = text_statistics(Words(pa.array(texts)))
    assert list(zip(*actual.values(), strict=True)) == list(
        map(plain_statistics, texts)
    )


def reference_probability(
    counts_by_order: dict[int, Counter], gram: tuple, vocab_size: int
) -> float:
    if not gram:
        return 1 / vocab_size
    counts = counts_by_order[len(gram)]
    backoff_prob = reference_probability(counts_by_order, gram[1:], vocab_size)
    n, discounts = Counter(counts.values()), [0]
    for k in (1, 2, 3):
        value = (
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
            if n[k] and n[1]
            else 0
        )
        discounts.append(value if 0 < value < k else k / 2)
    context_counts = [
        count for other, count in counts.items() if other[:-1] == gram[:-1]
    ]
    if not context_counts:
        return backoff_prob
    backoff_mass = sum(discounts[min(count, 3)] for count in context_counts)
    return (
        counts[gram] - discounts[min(counts[gram], 3)] + backoff_mass * backoff_prob
    ) / sum(context_counts)


def test_model_matches_reference_modified_kneser_ney(spark):
    rng, vocab_size = random.Random(1), 30
    weights = [1 / rank**1.5 for rank in range(1, vocab_size)]
    texts = [
        rng.choices(range(2, vocab_size + 1), weights, k=n % 40) for n in range(80)
    ]

    def hash_trigrams(sequences):
        tokens = np.array(sum(sequences, []))
        offsets = lengths_to_offsets([len(text) for text in sequences])
        return kneser_ney.hash_ngrams(
            tokens, offsets, np.ones(len(sequences), np.int64), 3
        )

    def extract_trigrams(sequences):
        return [gram for text in sequences for gram in ngrams([1, 1, *text, 1], 3)]

    counts_df = create_df(
        spark,
        "key long, count long",
        Counter(hash_trigrams(texts[10:]).tolist()).items(),
    )
    table = kneser_ney.estimate(counts_df, 3).toArrow()
    model = SortedHashArray(table["key"].to_numpy(), table["value"].to_numpy())
    counts_by_order = {3: Counter(extract_trigrams(texts[10:]))}
    for size in (2, 1):
        counts_by_order[size] = Counter(gram[1:] for gram in counts_by_order[size + 1])

    def compute_log_probs(hashes):
        return kneser_ney.log_probabilities(hashes, model, np.array([1, vocab_size]), 3)

    eval_texts = [*texts[:12], [30, 29, 28]]
    expected = [
        math.log10(reference_probability(counts_by_order, g, vocab_size))
        for g in extract_trigrams(eval_texts)
    ]
    assert compute_log_probs(hash_trigrams(eval_texts)) == pytest.approx(expected)
    continuation_hashes = hash_trigrams(
        [[2, 3, token] for token in range(1, vocab_size + 1)]
    )[2::4]
    assert (10 ** compute_log_probs(continuation_hashes)).sum() == pytest.approx(1)


def test_word_perplexity_matches_leave_one_out_reference(spark):
    def count_by_order(trigrams):
        bigrams = Counter(gram[1:] for gram in trigrams)
        return [Counter(gram[1:] for gram in bigrams), bigrams, trigrams]

    def compute_discounts(counts):
        n = Counter(counts.values())
        ratio = n[1] / (n[1] + 2 * n[2])
        values = {
            k: k - (k + 1) * ratio * n[k + 1] / n[k] if n[k] else 0 for k in (1, 2, 3)
        }
        return [0, *(value if 0 < value < k else k / 2 for k, value in values.items())]

    def log_probability(gram):
        prob = 1 / len(corpus_counts[0])
        for size, counts in enumerate(
            count_by_order(corpus_counts[2] - Counter([gram])), 1
        ):
            count, discount = counts[gram[-size:]], discounts[size - 1]
            if context_counts := [
                n for other, n in counts.items() if other[:-1] == gram[-size:-1]
            ]:
                backoff_mass = sum(discount[min(n, 3)] for n in context_counts)
                prob = (count - discount[min(count, 3)] + backoff_mass * prob) / sum(
                    context_counts
                )
        return math.log10(prob)

    rng = random.Random(4)
    texts = [
        [f"w{int(rng.paretovariate(0.6))}" for _ in range(n)]
        for n in (0, 1, *range(9, 30))
    ]
    trigrams = [ngrams(["", "", *text, ""], 3) for text in texts]
    corpus_counts = count_by_order(
        Counter(gram for doc_grams in trigrams for gram in doc_grams)
    )
    discounts = [*map(compute_discounts, corpus_counts)]
    rows = [(n, " ".join(text), "aa") for n, text in enumerate(texts)] + [
        (-1, "w1 w1 w2", "bb")
    ]
    actual = collect_by_id(
        compute_perplexities(
            create_documents_df(spark, rows, "doc_id long, text string, lang string")
        )
    )
    assert len({row["weight"] for row in actual.values()}) == 1
    expected = [
        10 ** -np.mean([*map(log_probability, doc_grams)]) for doc_grams in trigrams
    ]
    assert [actual[n]["word_perplexity"] for n in range(len(texts))] == pytest.approx(
        expected
    )


def test_rejects_random_letters_even_when_duplicated(spark, sample_dir):
    # Synthetic data: strings of random letters labelled as English.
    rng = random.Random(5)
    letters = string.ascii_lowercase
    noise = [
        " ".join(
            "".join(rng.choices(letters, k=rng.randint(2, 12))) for _ in range(200)
        )
        for _ in range(10)
    ]
    rows = [row[:3] for row in read_rows(sample_dir)]
    rows += [(-n, text, "en") for n, text in enumerate(noise + noise[:3], 1)]
    quality_df = evaluate_quality(
        create_documents_df(spark, rows, "doc_id long, text string, lang string")
    )
    actual = quality_df.filter("doc_id < 0").collect()
    assert [(row.base_failed, row.kept) for row in actual] == [(False, False)] * 13
    assert all(row.word_perplexity > row.word_upper for row in actual)


def test_quality_rules_keep_clean_and_reject_low_quality_sample_documents(
    spark, sample_dir
):
    actual = collect_by_id(queries.quality_rules(spark, sample_dir))
    for doc_id, text, *_ in read_rows(sample_dir):
        row, expected = actual[doc_id], plain_statistics(text)
        assert tuple(row[name] for name in STATISTICS) == expected
        assert row["base_failed"] == (
            expected[0] < 20 or 100 * expected[-1] > 30 * expected[0]
        )
        assert not (row["base_failed"] and row["kept"])
    confusion_matrix = Counter(
        (quality, actual[doc_id]["kept"])
        for doc_id, quality, _ in read_rows(sample_dir, "labels")
        if not actual[doc_id]["base_failed"]
    )
    assert confusion_matrix[1, True] >= 99 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 9 * confusion_matrix[0, True]


def test_applies_lower_and_upper_perplexity_bounds_per_language(spark):
    # Synthetic data: a keyword list and a line of noise mixed in with prose.
    generators = {
        "aa": TextGenerator(1),
        "bb": TextGenerator(2, "xyzwvu"),
        None: TextGenerator(3, "qjhfc"),
    }
    rows = [
        (n, generators[lang].prose(25), lang)
        for n, lang in enumerate([*generators] * 80)
    ]
    rows = [(n, text.lower() if lang == "bb" else text, lang) for n, text, lang in rows]
    rows += [(-1, " | ".join(f"keyword{n}" for n in range(300)), "aa")]
    rows += [
        (
            -2,
            "7 Q% ,x 9A A9, zzzzZ .. (a) AAAAA 1. x7 _ Z ,, 77777 b) X, -1 aB 5% .a",
            "aa",
        )
    ]
    docs_df = create_documents_df(spark, rows, "doc_id long, text string, lang string")
    quality_df = evaluate_quality(docs_df)
    actual = collect_by_id(quality_df)
    assert all(actual[n]["kept"] for n in range(240))
    assert (
        actual[0]["lower"]
        == actual[3]["lower"]
        != actual[1]["lower"]
        == actual[4]["lower"]
    )
    assert actual[-1]["perplexity"] < actual[-1]["lower"] and not actual[-1]["kept"]
    assert actual[-2]["perplexity"] > actual[-2]["upper"] and not actual[-2]["kept"]
    assert_same_result(
        evaluate_quality(docs_df, replace(DEFAULT_SETTINGS, broadcast_entries=0)),
        quality_df,
    )


def test_model_does_not_overfit_to_duplicates(spark):
    generator = TextGenerator(8)
    duplicate_text = generator.prose(8)
    base_words = generator.prose(25).split()
    factories = (
        lambda: duplicate_text,
        lambda: " ".join(generator.edited(base_words, 1)),
        lambda: generator.prose(15),
    )
    quality_df = evaluate_quality(
        create_documents_df(spark, [(n, factories[n % 3]()) for n in range(1500)])
    )
    assert quality_df.filter("NOT kept").collect() == []


@pytest.mark.parametrize("broadcast_entries", [0, DEFAULT_SETTINGS.broadcast_entries])
def test_weight_is_divided_by_duplicate_count_in_large_corpus(spark, broadcast_entries):
    group_expr = "CASE WHEN id < 2 THEN 0 WHEN id < 70002 THEN 2 ELSE id END"
    docs_df = spark.range(210_000).selectExpr(
        "id AS doc_id", f"concat('text ', {group_expr}) AS text"
    )
    scores_df = compute_perplexities(
        docs_df, replace(DEFAULT_SETTINGS, broadcast_entries=broadcast_entries)
    )
    doc_counts_by_weight = dict(scores_df.groupBy("weight").count().collect())
    full_weight = max(doc_counts_by_weight)
    assert doc_counts_by_weight == {
        full_weight // 2: 2,
        full_weight // 70_000: 70_000,
        full_weight: 139_998,
    }


def test_language_gets_separate_model_regardless_of_corpus_share(spark):
    rows = [(n, "x" * 200_000, "aa") for n in range(10)]
    rows += [(n, f"b{n}", "bb") for n in range(10, 20)] + [
        (20, "c", "cc"),
        (21, "d", None),
    ]
    actual = collect_by_id(
        compute_perplexities(
            create_documents_df(spark, rows, "doc_id long, text string, lang string")
        )
    )
    assert [actual[n]["language"] for n in (0, 10, 20, 21)] == [1, 2, 0, 0]


def test_rejects_edge_case_rows_without_language(spark):
    quality_df = evaluate_quality(
        create_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    expected = [(None, True, False, None)] * (2 * len(EDGE_CASE_TEXTS))
    assert_rows(quality_df.select("doc_id", "base_failed", "kept", "lower"), expected)


def test_evaluate_quality_leaves_no_word_shuffle_files_or_text_copies_on_disk(spark):
    def get_file_sizes() -> dict[Path, int]:
        block_manager = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        )
        shared_dir = Folder(spark, get_shared_dir(spark)).uri.removeprefix("file:")
        sizes = {}
        for root in (shared_dir, *block_manager.localDirsString()):
            for path in (
                Path(dirpath, name)
                for dirpath, _, names in os.walk(root)
                for name in names
            ):
                with suppress(FileNotFoundError):
                    sizes[path] = path.stat().st_size
        return sizes

    generator = TextGenerator(9)
    rows = [(n, generator.prose(100)) for n in range(300)]
    existing_files = get_file_sizes()
    quality_df = evaluate_quality(
        create_documents_df(spark, rows),
        replace(DEFAULT_SETTINGS, pass_bytes=1, max_passes=2),
    )
    added_bytes = sum(
        size for path, size in get_file_sizes().items() if path not in existing_files
    )
    assert added_bytes < sum(len(text) for _, text in rows)
    assert quality_df.filter("kept").count() == len(rows)


def test_function_words_require_no_extra_scan(spark):
    generator = TextGenerator(10)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = create_documents_df(spark, [(n, generator.prose(10)) for n in range(20)])
    assert (
        compute_perplexities(docs_df.mapInArrow(count_rows, docs_df.schema)).count()
        == 20
    )
    # One scan each for sizes, duplicates, sampling, words, forms, IDs and scores.
    assert rows_read.value == 7 * 20


def test_chunk_retains_no_per_word_state_while_awaiting_count_lookup(
    spark, monkeypatch
):
    texts = [TextGenerator(11).prose(500)] * 20
    monkeypatch.setattr(ModelTable, "score", lambda table, texts, read, *args: read)
    read_chunk = compute_perplexities(create_documents_df(spark, enumerate(texts)))
    chunk = pa.record_batch({"doc_id": range(20), "text": texts, "language": [0] * 20})
    read_chunk(chunk)
    tracemalloc.start()
    score = read_chunk(chunk)[1]
    retained_bytes = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert callable(score) and retained_bytes < sum(
        len(split_words(text)) for text in texts
    )
