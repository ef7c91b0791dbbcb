"""Hierarchical language identification: predict the family, then the language within it.

Each family has a one-vs-rest linear SVM. Within the predicted family, one-vs-one SVMs vote on the
language, so each can focus on the features that distinguish its pair of languages.
The features are hashed byte n-grams of the full text.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import to_binary_array, lengths_to_offsets
from tallyhouse.llm.corpus import iter_chunks, select_texts
from tallyhouse.sources.tables import create_local_relation

UNDETERMINED = "und"
MAX_EXAMPLES = 1000
MAX_LANGUAGES = 1000
FEATURE_BITS = 12

# ISO 639-1 codes of languages that are easily confused. Any other label is a family of its own.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indic": ("as", "bn", "hi", "mr", "ne", "sa"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}

_LETTER = r"\p{L}"
_NUM_FEATURES = (1 << FEATURE_BITS) + 1
_BATCH_SIZE = 64


def _iter_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        yield from (
            chunk.slice(start, _BATCH_SIZE)
            for start in range(0, len(chunk), _BATCH_SIZE)
        )


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return square roots of each text's relative byte 2- and 3-gram frequencies, plus a bias term."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), "  ", ""
    )
    lengths = pc.binary_length(padded).to_numpy()
    ends = lengths_to_offsets(lengths)[1:]
    content = b"".join([padded.buffers()[2][: ends[-1]], b"   "])
    ngrams = np.ndarray(ends[-1], "<u4", content, strides=(1,)).copy()
    ngrams[ends - 1] = ngrams[ends - 2] = 0

    row_offsets = np.repeat(np.arange(len(texts)) * _NUM_FEATURES, lengths)
    counts = np.zeros(len(texts) * _NUM_FEATURES, np.float32)
    for mask in (0xFFFF, 0xFFFFFF):
        buckets = (ngrams & mask) * 0x9E3779B1 >> 32 - FEATURE_BITS
        counts += np.bincount(row_offsets + buckets, None, len(counts))
    counts = counts.reshape(-1, _NUM_FEATURES)
    # Discount the n-grams zeroed at text boundaries, which all hash to bucket 0.
    counts[:, 0] -= 4
    features = np.sqrt(counts / counts.sum(axis=1, keepdims=True))
    features[:, -1] = 0.1
    return features


def fit_svm(features: np.ndarray, labels: np.ndarray, cost: float = 1.0) -> np.ndarray:
    """Fit squared-hinge linear SVM weights by dual coordinate descent (Hsieh et al., 2008).

    Class weights are balanced, so both classes contribute equally regardless of their size.
    """
    class_fractions = np.where(labels > 0, np.mean(labels > 0), np.mean(labels < 0))
    regularization = class_fractions / cost
    signed_features = features * labels[:, None].astype(np.float32)
    hessian_diag = np.square(signed_features).sum(axis=1) + regularization
    duals = np.zeros(len(labels))
    weights = np.zeros(features.shape[1], np.float32)
    rng = np.random.default_rng(0)
    for _ in range(200):
        max_violation = 0.0
        for i in rng.permutation(len(labels)):
            gradient = signed_features[i] @ weights - 1 + regularization[i] * duals[i]
            if step := max(-gradient / hessian_diag[i], -duals[i]):
                duals[i] += step
                weights += np.float32(step) * signed_features[i]
                max_violation = max(max_violation, abs(step) * hessian_diag[i])
        if max_violation < 0.02:
            break
    return weights


def _build_binary_problems(
    families: Sequence[Sequence[str]],
) -> list[tuple[Sequence[str], Sequence[str]]]:
    """Return each SVM's (positive, negative) languages: family-vs-rest, then within-family pairs."""
    languages = [language for family in families for language in family]
    one_vs_rest = [
        (family, [other for other in languages if other not in family])
        for family in families
    ]
    return one_vs_rest + [
        ([a], [b]) for family in families for a, b in combinations(family, 2)
    ]


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted model: languages grouped by family, and one row of ``weights`` per binary SVM."""

    families: Sequence[Sequence[str]]
    weights: np.ndarray

    def _decide(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted language and that language's minimum decision margin."""
        rows = np.arange(len(margins))
        pair_offset = len(self.families)
        best_families = margins[:, :pair_offset].argmax(axis=1)
        min_margins = (
            margins[rows, best_families]
            if pair_offset > 1
            else np.full(len(rows), np.inf)
        )
        languages = np.empty(len(rows), object)
        for family_index, family in enumerate(self.families):
            family_rows, (a, b) = rows[best_families == family_index], np.triu_indices(
                len(family), 1
            )
            pair_margins = np.full((len(family_rows), len(family), len(family)), np.inf)
            pair_margins[:, a, b] = margins[
                family_rows, pair_offset : pair_offset + len(a)
            ]
            pair_margins[:, b, a] = -pair_margins[:, a, b]
            pair_offset += len(a)
            # Rank by one-vs-one votes; break ties by largest minimum margin, then by code order.
            pair_minima = pair_margins.min(axis=2)
            best = ((pair_margins > 0).sum(axis=2) + np.tanh(pair_minima) / 4).argmax(
                axis=1
            )
            languages[family_rows] = np.array(family, object)[best]
            min_margins[family_rows] = np.minimum(
                min_margins[family_rows], pair_minima[np.arange(len(family_rows)), best]
            )
        return languages, min_margins

    def _predict(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        languages = np.full(len(rows), UNDETERMINED, object)
        scores = np.zeros(len(rows))
        has_letter = pc.match_substring_regex(rows["text"], _LETTER).to_numpy(
            zero_copy_only=False
        )
        if self.families and has_letter.any():
            features = _extract_features(rows["text"].filter(has_letter)).astype(
                np.float64
            )
            languages[has_letter], min_margins = self._decide(features @ self.weights.T)
            scores[has_letter] = np.round((1 + np.tanh(2 * min_margins)) / 2, 6)
        columns = [rows["doc_id"], pa.array(languages, pa.string()), scores]
        return pa.record_batch(columns, ["doc_id", "lang_pred", "score"])

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and a ``score`` in [0, 1] per row, using only its text.

        The score is a logistic function of the minimum margin. Texts that are null or have no
        letters get ``und`` with score 0, as do all texts if the model is empty. Null and duplicate
        IDs are preserved. No shuffle is required.
        """
        return select_texts(docs).mapInArrow(
            lambda batches: map(self._predict, _iter_slices(batches)),
            "doc_id long, lang_pred string, score double",
        )


def _sample_per_group(
    rows: DataFrame, group_cols: Sequence[str], limit: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy("draw"))
    return (
        rows.withColumn("place", row_number)
        .filter(F.col("place") <= limit)
        .drop("place")
    )


def _sample_key() -> Column:
    """Return a deterministic sampling key in [0, 1) for each row."""
    return (
        F.pmod(F.xxhash64("doc_id", "text", "lang"), F.lit(2**52)) / 2**52
    ).alias("draw")


def _featurize(rows: pa.RecordBatch) -> pa.RecordBatch:
    vectors = to_binary_array(
        _extract_features(rows["text"]).ravel(),
        np.arange(len(rows) + 1) * _NUM_FEATURES,
    )
    return pa.record_batch(
        {"lang": rows["lang"], "draw": rows["draw"], "features": vectors}
    )


def _train_binary_classifier(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by("draw")
    features = np.frombuffer(b"".join(examples["features"].to_pylist()), np.float32)
    weights = fit_svm(features.reshape(-1, _NUM_FEATURES), examples["sign"].to_numpy())
    return pa.table(
        {"machine": examples["machine"][:1], "weights": [weights.tobytes()]}
    )


def fit_language_classifier(
    docs: DataFrame,
    examples: int = MAX_EXAMPLES,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
) -> LanguageClassifier:
    """Fit a classifier on the rows of ``docs`` with a non-null ``lang`` and a letter in ``text``.

    Each SVM is trained in its own task, on a deterministic sample of at most ``examples``
    full texts per class. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` distinct labels.
    """
    spark = docs.sparkSession
    labelled = select_texts(docs, F.col("lang").cast("string"))
    labelled = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    counts = dict(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    family_by_code = {code: name for name, codes in families.items() for code in codes}
    codes_by_family: dict[tuple, list[str]] = {}
    for code in sorted(counts):
        codes_by_family.setdefault(
            (code in family_by_code, family_by_code.get(code, code)), []
        ).append(code)
    problems = _build_binary_problems(list(codes_by_family.values()))

    # Downsample first to avoid sorting every row of a frequent language.
    rates = [(code, examples / count) for code, count in counts.items()]
    rates = create_local_relation(
        spark, rates, StructType.fromDDL("lang string, rate double")
    )
    candidates = labelled.select("lang", "text", _sample_key()).join(
        F.broadcast(rates), "lang"
    )
    sample = candidates.filter("draw < rate").mapInArrow(
        lambda batches: map(_featurize, _iter_slices(batches)),
        "lang string, draw double, features binary",
    )
    class_labels = [
        (svm_id, code, sign)
        for svm_id, classes in enumerate(problems)
        for sign, class_codes in zip((1, -1), classes, strict=True)
        for code in class_codes
    ]
    class_labels = create_local_relation(
        spark, class_labels, StructType.fromDDL("machine int, lang string, sign int")
    )
    training_data = _sample_per_group(
        sample.join(F.broadcast(class_labels), "lang"), ["machine", "sign"], examples
    )

    weights = np.zeros((len(problems), _NUM_FEATURES))
    grouped = training_data.repartitionById(max(len(problems), 1), "machine").groupBy(
        "machine"
    )
    trained = grouped.applyInArrow(
        _train_binary_classifier, "machine int, weights binary"
    )
    for svm_id, weight_bytes in trained.collect():
        weights[svm_id] = np.frombuffer(weight_bytes, np.float32)
    return LanguageClassifier(list(codes_by_family.values()), weights)
