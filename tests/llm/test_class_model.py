import math
import random
import zlib
from collections import Counter
from contextlib import suppress
from pathlib import Path

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.class_model import fit_class_model
from tallyhouse.llm.exchange_clustering import (
    UNIT_BITS,
    _likelihood_gains,
    cluster_units,
    log_likelihood,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    ascii_lower,
    collect_by_id,
    create_documents_df,
    read_rows,
    split_words,
    write_corpus,
)
from tests.support import create_df


def test_counts_are_exact_and_model_beats_unigram_on_held_out_texts(
    spark, tmp_path, small_dir
):
    texts = [*EDGE_CASE_TEXTS, *(row[1] for row in read_rows(small_dir))]
    data_dir = write_corpus(spark, tmp_path, documents=enumerate(texts))
    actual = collect_by_id(queries.class_model_scores(spark, data_dir))

    tokenized = [[*split_words(ascii_lower(text)), None] for text in texts]
    held_out = {n for n in range(len(texts)) if zlib.crc32(str(n).encode()) % 7 == 2}
    counts = Counter(
        token
        for n, tokens in enumerate(tokenized)
        if n not in held_out
        for token in tokens
    )
    total = counts.total()
    for n, tokens in enumerate(tokenized):
        row = actual[n]
        assert (row["held_out"], row["train_tokens"]) == (n in held_out, total)
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(t in counts for t in tokens),
        )
        unigram = sum(
            math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens
        )
        assert row["base_score"] == pytest.approx(unigram, rel=1e-9)
        assert row["perplexity"] == pytest.approx(10 ** (-row["score"] / len(tokens)))
    assert sum(actual[n]["score"] - actual[n]["base_score"] for n in held_out) > 0


def test_exchange_clustering_recovers_true_classes(spark):
    rng = random.Random(1)
    labels = {unit: rng.randrange(3) for unit in range(1, 61)}
    bigrams = [
        (a << UNIT_BITS | b, 10)
        for a in labels
        for b in labels
        if labels[b] == (labels[a] + 1) % 3
    ]
    classes, pair_counts = cluster_units(
        create_df(spark, "key long, count long", bigrams), 61, 9, 6
    )
    assert pair_counts.sum() == 10 * len(bigrams)
    assert len({(classes[unit], labels[unit]) for unit in labels}) == len(
        set(classes[1:])
    )


def test_gains_match_recomputed_likelihood_for_each_move():
    rng = np.random.default_rng(3)
    counts = rng.poisson(0.6, (12, 12)).astype(float)
    assignments = rng.integers(4, size=12)

    def count_class_pairs(classes):
        return np.eye(4)[classes].T @ counts @ np.eye(4)[classes]

    self_loops = np.diag(counts)
    one_hot = np.eye(4)[assignments]
    off_diag = counts - np.diag(self_loops)
    gains = _likelihood_gains(
        count_class_pairs(assignments),
        assignments,
        off_diag @ one_hot,
        off_diag.T @ one_hot,
        self_loops,
    )
    for unit, actual in enumerate(gains):
        moves = [
            np.where(np.arange(12) == unit, target, assignments) for target in range(4)
        ]
        expected = np.array(
            [log_likelihood(count_class_pairs(classes)) for classes in moves]
        )
        assert actual - actual[0] == pytest.approx(expected - expected[0])


def test_many_words_with_same_suffix_are_clustered_independently(spark):
    def make_phrase(n, variant):
        return ("the {} sits", "we {} now")[variant % 2].format(f"w{n}ing")

    model = fit_class_model(
        create_documents_df(spark, [(None, make_phrase(n, n)) for n in range(4000)] * 5)
    )
    rows = [
        (2 * n + wrong, make_phrase(n, n + wrong))
        for n in range(4000)
        for wrong in (0, 1)
    ]
    scores = collect_by_id(model.score(create_documents_df(spark, rows)))
    assert (
        sum(
            scores[2 * n]["score"] > scores[2 * n + 1]["score"] + 1 for n in range(4000)
        )
        == 4000
    )


def test_score_depends_on_word_order_and_transitions_sum_to_one(spark):
    rng = random.Random(2)
    slots = [("the", "a"), ("cat", "dog", "hen"), ("runs", "sits", "naps")]
    rows = [(None, " ".join(rng.choice(slot) for slot in slots * 4)) for _ in range(80)]
    model = fit_class_model(create_documents_df(spark, rows), classes=8, sweeps=2)
    assert np.allclose(model.transitions().sum(axis=1), 1)
    assert (model.n_tokens, model.class_words.sum()) == (80 * 13, 9)

    scores = collect_by_id(
        model.score(
            create_documents_df(spark, [(1, "The hen naps"), (None, "naps hen the")])
        )
    )
    assert scores[1]["unigram_score"] == pytest.approx(scores[None]["unigram_score"])
    assert scores[1]["score"] > scores[None]["score"] + 3


def test_model_fitted_on_empty_corpus_can_score(spark):
    scored = fit_class_model(create_documents_df(spark, [])).score(
        create_documents_df(spark, [(1, "a b")] * 2)
    )
    first, second = scored.collect()
    assert (
        first == second
        and (first.n_known, first.unigram_score) == (0, 0)
        and first.score < 0
    )


def test_fit_cleans_up_bigram_shuffle_files(spark):
    def get_shuffle_file_sizes() -> dict[Path, int]:
        block_manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager()
        sizes = {}
        for root in block_manager.diskBlockManager().localDirsString():
            for path in Path(root).glob("*/shuffle_*"):
                with suppress(FileNotFoundError):
                    sizes[path] = path.stat().st_size
        return sizes

    generator = TextGenerator(3)
    rows = [(n, generator.prose(100)) for n in range(200)]
    before = get_shuffle_file_sizes()
    model = fit_class_model(create_documents_df(spark, rows), classes=8, sweeps=1)
    added_bytes = sum(
        size for path, size in get_shuffle_file_sizes().items() if path not in before
    )
    assert added_bytes < sum(len(text) for _, text in rows) / 10
    assert model.score(create_documents_df(spark, rows)).filter(
        "n_known = n_tokens"
    ).count() == len(rows)
