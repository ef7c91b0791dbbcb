import zlib

import numpy as np

from tallyhouse.llm import queries
from tallyhouse.llm.language_id import fit_language_classifier, fit_svm
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    create_documents_df,
    read_rows,
)
from tests.support import assert_rows, physical_plan

LABELLED_DDL = "doc_id long, text string, lang string"


def test_held_out_accuracy_on_the_sample(spark, sample_dir):
    result = queries.language_id(spark, sample_dir)
    assert "Exchange" not in physical_plan(result) and "lang#" not in physical_plan(
        result
    )
    actual = collect_by_id(result)
    labels = {row[0]: row[2] for row in read_rows(sample_dir)}
    held_out = {n for n in labels if zlib.crc32(str(n).encode()) % 4 == 2}
    assert {n for n, row in actual.items() if row["held_out"]} == held_out
    assert all(0 <= row["score"] <= 1 for row in actual.values())
    assert sum(actual[n]["lang_pred"] == labels[n] for n in held_out) >= 0.98 * len(
        held_out
    )


def test_classifies_related_and_unlisted_languages(spark):
    alphabets = {
        "es": "aeiostñ",
        "pt": "aeiostã",
        "it": "aeiostz",
        "ru": "аеиостн",
        "x-own": "kwuy",
    }
    generators = {
        code: TextGenerator(seed, alphabet)
        for seed, (code, alphabet) in enumerate(alphabets.items())
    }
    codes = [*alphabets] * 40 + ["es"] * 200
    rows = [(n, generators[code].prose(3), code) for n, code in enumerate(codes)]
    classifier = fit_language_classifier(
        create_documents_df(spark, rows[50:], LABELLED_DDL), examples=25
    )
    assert classifier.families == [["es", "it", "pt"], ["ru"], ["x-own"]]

    mixed_language_row = (
        -1,
        f"{generators['ru'].prose(100)} {generators['it'].prose(2000)}",
        "it",
    )
    held_out = [*rows[:50], mixed_language_row]
    predicted = classifier.predict(
        create_documents_df(spark, held_out, LABELLED_DDL).drop("lang")
    )
    expected = [(n, code) for n, _, code in held_out]
    assert_rows(predicted.select("doc_id", "lang_pred"), expected)


def test_edge_case_texts_with_single_language_or_no_labels(spark):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = 15 \U0001f600"]
    docs = create_documents_df(
        spark, [(None, text, "en") for text in texts] * 2, LABELLED_DDL
    )
    expected = [
        (None, "en" if any(map(str.isalpha, text or "")) else "und") for text in texts
    ]
    assert_rows(fit_language_classifier(docs).predict(docs).drop("score"), expected * 2)

    unlabelled = create_documents_df(spark, [(1, "words", None)], LABELLED_DDL)
    assert_rows(
        fit_language_classifier(unlabelled).predict(unlabelled), [(1, "und", 0.0)]
    )


def test_svm_minimizes_squared_hinge_loss():
    rng = np.random.default_rng(0)
    labels = np.tile([1, -1], 50)
    features = (rng.normal(size=(100, 5)) + labels[:, None] / 2).astype(np.float32) / 3
    weights = fit_svm(features, labels)

    def loss(w):
        return w @ w / 2 + np.square(np.maximum(1 - labels * (features @ w), 0)).sum()

    assert all(
        loss(weights) < loss(weights + step) for step in rng.normal(0, 0.1, (50, 5))
    )
