import random
import re

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.license_templates import NOTICES, Template
from tallyhouse.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    ascii_lower,
    collect_by_id,
    create_documents_df,
    read_rows,
    write_corpus,
)
from tests.support import assert_rows

PHRASES = {
    "mit": ["under", "the", "mit", "license"],
    "apache-2": ["apache", "license", "version", "2"],
    "cc-by-nc": ["cc", "by", "nc"],
}


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def test_detects_license_declarations_at_any_position(spark, tmp_path, small_dir):
    parts = [
        "CC-BY-NC",
        "cc",
        "by nc",
        "Under the MIT",
        "the mit",
        "license",
        "apache license",
    ]
    parts += ["version 2.0", "version 20", "é", "_", "\n"]
    rng = random.Random(2)
    texts = [rng.choice(" -é").join(rng.choices(parts, k=20)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "cc by nc " * 2000,
        *(row[1] for row in read_rows(small_dir)),
    ]
    data_dir = write_corpus(spark, tmp_path, documents=enumerate(texts))
    actual = collect_by_id(queries.license_scan(spark, data_dir))

    for doc_id, text in enumerate(texts):
        row, words = actual[doc_id], tokenize(text)
        labels_by_pos = {
            pos: label
            for pos in range(len(words))
            for label, phrase in PHRASES.items()
            if words[pos : pos + len(phrase)] == phrase
        }
        assert (row["n_words"], row["n_base"]) == (len(words), len(labels_by_pos))
        assert row["first_word"] == min(labels_by_pos, default=None)
        assert row["last_word"] == max(labels_by_pos, default=None)
        assert row["base_labels"] == ",".join(sorted(set(labels_by_pos.values())))
        assert set(labels_by_pos.values()) <= set(row["labels"].split(","))
        assert row["score"] == bool(row["labels"])


def test_detects_edited_notices_across_alignment_diagonals(spark):
    generator, cases = TextGenerator(1), []
    for notice in [notice for notice in NOTICES if notice.tolerance] * 10:
        words = tokenize(notice.text)
        variant = generator.edited(words, len(words) * notice.tolerance // 100)
        cases.append(
            (
                notice.label,
                " ".join(generator.words(30) + variant + generator.words(30)),
            )
        )
    actual = collect_by_id(
        scan_licenses(create_documents_df(spark, enumerate(text for _, text in cases)))
    )
    for doc_id, (label, _) in enumerate(cases):
        (match,) = actual[doc_id]["matches"]
        assert (
            match["label"] == label
            and match["score"] >= 0.8
            and abs(match["start"] - 30) <= 6
        )


def test_verifies_candidate_matches_and_deduplicates_by_doc_id(spark):
    template = Template("own", "a b c d e f g h i j")
    rows = [
        (1, "x a b c d e y f g h i j"),
        (2, "a b c d e f"),
        (3, None),
        (None, template.text),
    ]
    actual = scan_licenses(
        create_documents_df(spark, [*rows, rows[0], (1, "a")]), [template]
    )
    match = {"start": 1, "end": 12, "template": 0, "label": "own", "score": 0.9}
    assert_rows(actual, [(1, 12, [match]), (2, 6, []), (3, 0, [])])


def test_rejects_template_too_short_to_match(spark):
    with pytest.raises(ValueError, match="too short"):
        scan_licenses(create_documents_df(spark, []), [Template("own", "two words")])
