"""Tests for PII detection and masking. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

from tallyhouse.llm import queries
from tallyhouse.llm.pii import find_pii, mask_pii
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    read_rows,
    write_corpus,
)
from tests.support import assert_rows, physical_plan


def is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", match))]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= sum(map(str.isdigit, match)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(matches)]


def test_spans_match_reference_regexes(spark, tmp_path, small_dir):
    parts = [
        *(
            "a@b.c",
            "@",
            "x",
            "_",
            "%",
            ".",
            "-",
            " ",
            "\n",
            "+",
            "(",
            ")",
            "\U0001f600",
            "é",
        ),
        *(
            "1.2.3.4",
            "256",
            "0000000000000255",
            "4111 1111 1111 1111",
            "0",
            "+1 (555) 010-0199",
        ),
        *(" version ", " order "),
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS, *(row[1] for row in read_rows(small_dir))]
    result = queries.personal_data(
        spark, write_corpus(spark, tmp_path, documents=enumerate(texts))
    )
    assert not re.search("Exchange|Python|Arrow", physical_plan(result))

    actual = collect_by_id(result)
    for doc_id, text in enumerate(texts):
        row, spans = actual[doc_id], reference_spans(text)
        assert [
            s for s in row["spans"].split(",") if s.split(":")[0] in REFERENCE_RULES
        ] == spans, text
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        for kind in REFERENCE_RULES:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)


def test_masks_only_validated_spans(spark):
    cases = {
        "\U0001f600 ann@mail.example\ufeff é 10.0.0.1.": "\U0001f600 [EMAIL]\ufeff é [IP].",
        "\ufeff4111-1111-1111-1111, 4111-1111-1111-1112": "\ufeff[CARD], 4111-1111-1111-1112",
        "to GB82 WEST 1234 5698 7654 32 or GB82WEST12345698765432": "to [IBAN] or [IBAN]",
        "BE68 5390 0754 7034 BIC": "[IBAN] BIC",
        "to GB83WEST12345698765432": "to GB83WEST12345698765432",
        "SSN 123-45-6789, SSN 666-45-6789": "SSN [SSN], SSN 666-45-6789",
        "part 123-45-6789 and 555-010-0199": "part 123-45-6789 and 555-010-0199",
        "call (555) 010-0199 or +1 (555) 010-0199": "call [LOCAL_PHONE] or [PHONE]",
        'api_key = "0a1b2c3d4e5f6a7b8c9d0e1f"': 'api_key = "[SECRET]"',
        "commit 0a1b2c3d4e5f6a7b8c9d0e1f": "commit 0a1b2c3d4e5f6a7b8c9d0e1f",
        "<1.2.3.4@5.6.7.8.example> end": "<[EMAIL]> end",
    } | {text: text for text in EDGE_CASE_TEXTS}
    docs = create_documents_df(spark, enumerate(cases))
    masked = mask_pii(docs)
    assert masked.dtypes == docs.dtypes
    assert_rows(masked.select("doc_id", "text"), enumerate(cases.values()))


def test_context_words_adjust_confidence_score(spark):
    rows = [(1, "server 1.2.3.4"), (1, "observer 1.2.3.4"), (None, "version 1.2.3.4")]
    scores = find_pii(create_documents_df(spark, rows)).select("doc_id", "spans.score")
    assert_rows(scores, [(1, [1.0]), (1, [0.75]), (None, [0.55])])


def test_pathological_inputs_do_not_hang_or_overflow(spark):
    texts = [
        "a" * 300_000 + " @",
        "1" * 300_000 + " 1.1",
        "1 " * 100_000,
        "a@b" + ".c" * 100_000,
    ]
    docs = create_documents_df(spark, enumerate([*texts, "é a@b.c " * 20_000]))
    expected = [*texts[:3], "[EMAIL]", "é [EMAIL] " * 20_000]
    assert_rows(mask_pii(docs).select("doc_id", "text"), enumerate(expected))
