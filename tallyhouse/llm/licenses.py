"""License detection using n-gram matching and diagonal voting.

A word n-gram at position p of a document and q of a template votes for diagonal p - q. An exact
match puts all votes on one diagonal; each inserted or deleted word shifts later votes by one.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.arrays import to_list_array, lengths_to_offsets
from tallyhouse.llm.corpus import (
    join_annotations,
    map_chunks,
    deduplicate_by_id,
    select_texts,
)
from tallyhouse.llm.edit_distance import find_closest_substring
from tallyhouse.llm.license_templates import TEMPLATES, Template
from tallyhouse.llm.words import ALPHANUMERIC, Words

GRAM_WORDS = 3

_MATCH_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "template": pa.int64(),
        "label": pa.string(),
        "score": pa.float64(),
    }
)


def _words(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), ALPHANUMERIC)


def _template_ngrams(
    template_words: Words, edit_limits: np.ndarray, ngram_size: int
) -> pa.Table:
    """Return the n-gram at each template position, with the minimum votes required for a match."""
    starts, hashes = template_words.windows(ngram_size)
    template_ids = template_words.text_of(starts)
    # A single edit affects at most ngram_size n-grams.
    min_votes = template_words.window_counts(ngram_size) - ngram_size * edit_limits
    if (min_votes < 1).any():
        raise ValueError(
            f"a template is too short or too tolerant for {ngram_size}-grams"
        )
    return pa.table(
        {
            "gram": hashes.view(np.int64),
            "template": template_ids,
            "template_position": starts - template_words.offsets[template_ids],
            "budget": edit_limits[template_ids],
            "quorum": min_votes[template_ids],
        }
    )


def _document_ngrams(texts: DataFrame, ngram_size: int) -> DataFrame:
    def hash_ngrams(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = _words(chunk["text"])
        hashes = words.windows(ngram_size)[1].view(np.int64)
        ngrams = to_list_array(
            hashes, lengths_to_offsets(words.window_counts(ngram_size))
        )
        return pa.record_batch({"doc_id": chunk["doc_id"], "grams": ngrams})

    hashed = map_chunks(texts, hash_ngrams, "doc_id long, grams array<long>")
    return hashed.select("doc_id", F.posexplode("grams").alias("position", "gram"))


def _find_candidate_bands(hits: DataFrame) -> DataFrame:
    """Return each document's bands of nearby diagonals that meet their template's vote threshold."""
    diagonal = (F.col("position") - F.col("template_position")).alias("diagonal")
    votes = hits.groupBy("doc_id", "template", "budget", "quorum", diagonal).count()

    window = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    is_band_start = F.col("diagonal") - F.lag("diagonal").over(window) > F.col("budget")
    return (
        votes.repartition("doc_id")
        .withColumn("band", F.count_if(is_band_start).over(window))
        .groupBy("doc_id", "template", "quorum", "band")
        .agg(
            F.sum("count").alias("votes"),
            F.min("diagonal").alias("low"),
            F.max("diagonal").alias("high"),
        )
        .where(F.col("votes") >= F.col("quorum"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("template", "low", "high")).alias("bands"))
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = GRAM_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and template ``matches`` (in text order) for each document.

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. Each
    match has zero-based ``start`` and ``end`` word offsets, a ``template`` index into ``templates``,
    a ``label``, and a ``score`` of 1 - (word edit distance / template word count).

    Null or empty texts have no words. Rows with a null ID are dropped, and duplicate IDs keep the
    lexicographically greatest text. Templates are broadcast since they do not grow with the corpus.
    """
    spark = docs.sparkSession
    texts = deduplicate_by_id(select_texts(docs))
    template_words = _words(
        pa.array([template.text for template in templates], pa.string())
    )
    edit_limits = (
        template_words.counts
        * np.array([template.tolerance for template in templates], np.int64)
        // 100
    )
    ngrams = spark.createDataFrame(
        _template_ngrams(template_words, edit_limits, ngram_size)
    )
    bands = _find_candidate_bands(
        _document_ngrams(texts, ngram_size).join(F.broadcast(ngrams), "gram")
    )

    patterns = [
        pattern.tolist()
        for pattern in np.split(template_words.hashes, template_words.offsets[1:-1])
    ]
    labels = [template.label for template in templates]

    def verify_band(
        hashes: np.ndarray, template: int, low: int, high: int
    ) -> tuple | None:
        pattern = patterns[template]
        max_edits = int(edit_limits[template])
        offset = max(0, low - max_edits)
        candidate = hashes[offset : high + len(pattern) + max_edits].tolist()
        if (match := find_closest_substring(pattern, candidate, max_edits)) is None:
            return None
        distance, start, end = match
        return (
            offset + start,
            offset + end,
            template,
            labels[template],
            1 - distance / len(pattern),
        )

    def verify_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words, matches = _words(chunk["text"]), []
        for row, bands in enumerate(chunk["bands"].to_pylist()):
            hashes = words.hashes[words.offsets[row] : words.offsets[row + 1]]
            matches.append(
                sorted({verify_band(hashes, **band) for band in bands or ()} - {None})
            )
        columns = [
            chunk["doc_id"],
            words.counts,
            pa.array(matches, pa.list_(_MATCH_TYPE)),
        ]
        return pa.record_batch(columns, ["doc_id", "n_words", "matches"])

    schema = f"doc_id long, n_words long, matches array<{from_arrow_type(_MATCH_TYPE).simpleString()}>"
    return map_chunks(
        join_annotations(texts, bands, "doc_id", "left"), verify_chunk, schema
    )
