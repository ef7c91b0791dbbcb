"""Detect and mask PII using only built-in column functions, without a shuffle.

A regular expression finds candidate spans, a validator checks them, and context keywords adjust
their scores. Offsets are zero-based code point positions, with exclusive ends.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import checksums
from tallyhouse.llm.columns import let, prefix_scan

MIN_SCORE = 0.5
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
CUE_BONUS, DOUBT_PENALTY = 0.35, 0.2

# Keywords suggesting that a nearby number is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "release",
    "order",
    "invoice",
    "isbn",
    "serial",
    "tracking",
    "commit",
)

# Countries whose IBANs end in a full group of four, where a generic match could include the next word.
IBAN_LENGTHS = {
    16: "BE",
    20: "AT BA EE KZ LT LU XK",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    28: "AL AZ BY CY DO GT HU LB PL SV",
}

_SPANS_TYPE = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    ``pattern`` is matched left to right without overlaps, only in texts that match the cheaper
    ``trigger`` prefilter. Matches that fail ``is_valid`` are dropped without retrying substrings.
    Valid matches get the base ``score``, boosted if a keyword from ``cues`` appears nearby.
    """

    kind: str
    trigger: str
    pattern: str
    score: float
    cues: tuple[str, ...]
    is_valid: Callable[[Column], Column] = F.isnotnull


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on any input.
EMAIL = Recognizer(
    "email",
    "@",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    0.9,
    ("email", "e-mail", "mail", "contact", "write"),
)
IP = Recognizer(
    "ip",
    r"[0-9]\.[0-9]",
    r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    0.75,
    ("ip", "address", "host", "server", "client"),
    checksums.is_ipv4,
)
CARD = Recognizer(
    "card",
    "[0-9][ -]?[0-9]",
    "[0-9](?:[ -]?[0-9])++",
    0.75,
    ("card", "credit", "debit", "visa", "mastercard", "amex", "payment"),
    checksums.is_card_number,
)
PHONE = Recognizer(
    "phone",
    r"\+[0-9]",
    r"\+[0-9][ ().0-9-]+[0-9]",
    0.75,
    ("phone", "telephone", "tel", "mobile", "call", "fax"),
    checksums.is_phone_number,
)
_IBAN_FULL_GROUPS_PATTERN = "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: [A-Z0-9]{{4}}){{{length // 4 - 1}}}"
    for length, countries in IBAN_LENGTHS.items()
)
_GENERIC_IBAN_PATTERN = (
    "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)"
)
IBAN = Recognizer(
    "iban",
    "[A-Z][0-9]{2}",
    rf"\b(?:{_IBAN_FULL_GROUPS_PATTERN}|{_GENERIC_IBAN_PATTERN})\b",
    0.75,
    ("iban", "account", "bank", "transfer"),
    checksums.is_iban,
)
# The next three have no check digits, so they need a context keyword to reach MIN_SCORE.
SSN = Recognizer(
    "ssn",
    "-[0-9]{4}",
    r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    0.4,
    ("ssn", "social security", "taxpayer"),
    checksums.is_social_security_number,
)
LOCAL_PHONE = Recognizer(
    "local_phone",
    "[0-9][ .-][0-9]{4}",
    r"(?<![\w+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
    0.4,
    PHONE.cues,
)
SECRET = Recognizer(
    "secret",
    "[0-9][A-Za-z]",
    r"(?<![\w-])[\w-]{20,}+",
    0.4,
    ("key", "apikey", "token", "secret", "password", "bearer", "credential"),
    checksums.looks_random,
)
RECOGNIZERS = (EMAIL, IP, CARD, PHONE, IBAN, SSN, LOCAL_PHONE, SECRET)


def _contains_keyword(context: Column, keywords: Sequence[str]) -> Column:
    alternatives = "|".join(rf"\Q{keyword}\E" for keyword in keywords) or "(?!)"
    return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{alternatives})(?!\p{{L}})").cast("int")


def _recognize(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return one recognizer's valid spans, with offsets from cumulative match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            before = F.right(gaps[index], F.lit(CONTEXT_BEFORE))
            context = F.concat_ws(
                " ", before, F.left(gaps[index + 1], F.lit(CONTEXT_AFTER))
            )
            score = (
                recognizer.score
                + CUE_BONUS * _contains_keyword(context, recognizer.cues)
                - DOUBT_PENALTY * _contains_keyword(context, NEGATIVE_CONTEXT_WORDS)
            )
            candidate = F.struct(
                (end - F.length(matches[index])).alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                F.least(F.round(score, 6), F.lit(1.0)).alias("score"),
            )
            return F.when(recognizer.is_valid(matches[index]), candidate)

        offset_deltas = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return F.filter(
            F.transform(prefix_scan(offset_deltas, lambda a, b: a + b), build_span),
            F.isnotnull,
        )

    matches = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    spans = let(build_spans, matches, F.split(text, recognizer.pattern))
    return F.when(text.rlike(recognizer.trigger), spans).otherwise(
        F.array().cast(_SPANS_TYPE)
    )


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return sorted (start, rank, end, kind, score) spans; ``rank`` is the recognizer's index.

    Spans of different kinds may overlap. Null or empty texts yield an empty array.
    """
    spans = F.concat(
        *(
            _recognize(text, recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        )
    )
    return F.sort_array(F.filter(spans, lambda span: span.score >= min_score))


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with its kind, e.g. ``[EMAIL]``. Overlapping spans share a mask."""

    def replace_spans(spans: Column, utf32_bytes: Column) -> Column:
        # Slicing is O(length) in UTF-32, whereas UTF-8 requires a scan to the offset. The
        # decoder strips one byte order mark, so prepend one to preserve any in the text itself.
        def slice_text(start: Column, end: Column) -> Column:
            content = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), content), "UTF-32")

        def build_masked_text(running_max_ends: Column) -> Column:
            def build_fragment(span: Column, index: Column) -> Column:
                mask = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
                start = running_max_ends[index]
                return F.when(
                    span.start >= start, F.concat(slice_text(start, span.start), mask)
                )

            suffix = slice_text(F.element_at(running_max_ends, -1), F.length(text))
            return F.concat(
                F.array_join(F.transform(spans, build_fragment), ""), suffix
            )

        return let(
            build_masked_text, F.array_prepend(prefix_scan(spans.end, F.greatest), 0)
        )

    def apply_masks(spans: Column) -> Column:
        masked = let(replace_spans, spans, F.encode(text, "UTF-32"))
        return F.when(F.size(spans) > 0, masked).otherwise(text)

    return let(apply_masks, spans)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` that ``find_pii_spans`` detects in each row's full text.

    Rows are processed independently, so duplicate rows and rows with a null ID are preserved.
    """
    spans = find_pii_spans(F.col("text").cast("string"), recognizers, min_score)
    return docs.select("doc_id", spans.alias("spans"))


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Mask PII in ``text``, preserving all rows and columns of ``docs``. Null texts remain null."""
    text = F.col("text").cast("string")
    return docs.withColumn(
        "text", mask_spans(text, find_pii_spans(text, recognizers, min_score))
    )
