"""Queries that run each corpus operator with default settings on a data directory's full tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import pii, warc
from tallyhouse.llm.class_model import fit_class_model
from tallyhouse.llm.decontamination import summarize_contamination, find_leaks
from tallyhouse.llm.jaccard import find_similarity_groups
from tallyhouse.llm.language_id import fit_language_classifier
from tallyhouse.llm.license_templates import DECLARATIONS, NOTICES
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.packing import bucket_by_length, tokenize_and_split
from tallyhouse.llm.quality import evaluate_quality
from tallyhouse.llm.substrings import remove_duplicate_substrings
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.tables import table_path
from tallyhouse.sources.workspace import new_run_dir

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}

_HELD_OUT_FOLD = 2
_REPARTITION_BYTES_RANGE = range(8 * 1024**2, 128 * 1024**2)


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table listed in ``TABLE_SCHEMAS``.

    A single file that may contain only one row group is repartitioned across all cores.
    """
    path = table_path(data_dir, name)
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    source = Folder(spark, path)
    if source.is_file() and source.size() in _REPARTITION_BYTES_RANGE:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def _is_held_out(num_folds: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string")) % num_folds == _HELD_OUT_FOLD
    ).alias("held_out")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base PII types."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    base_kinds = [
        recognizer.kind for recognizer in (pii.EMAIL, pii.IP, pii.CARD, pii.PHONE)
    ]
    return pii.find_pii(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and the positions of verbatim license declarations."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches.label)), ",")

    declarations = F.filter("matches", lambda match: match.template < len(DECLARATIONS))
    return scan_licenses(read_corpus(spark, data_dir), DECLARATIONS + NOTICES).select(
        "doc_id",
        "n_words",
        F.size(declarations).cast("long").alias("n_base"),
        F.array_min(declarations.start).alias("first_word"),
        F.array_max(declarations.start).alias("last_word"),
        format_labels(declarations).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and its number of similar documents."""
    return find_similarity_groups(read_corpus(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the best-matching item."""
    docs = read_corpus(spark, data_dir)
    return summarize_contamination(
        docs, find_leaks(docs, read_corpus(spark, data_dir, "benchmark"))
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based language model, holding out one of seven folds."""
    docs = read_corpus(spark, data_dir)
    held_out = _is_held_out(7)
    model = fit_class_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings, returning removed word counts and digests of the remaining text."""
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return remove_duplicate_substrings(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_corpus(spark, data_dir)
    held_out = _is_held_out(4)
    predictions = fit_language_classifier(docs.filter(~held_out)).predict(docs)
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def warc_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files in shared storage and read back each record's metadata."""
    output_dir = new_run_dir(spark, "warc")
    index = warc.write_archives(read_corpus(spark, data_dir, "pages"), output_dir)
    return warc.read_records(index, output_dir).drop("url", "payload")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training sequences from the documents, replacing token IDs with a checksum."""
    sequences = tokenize_and_split(read_corpus(spark, data_dir))
    checksum = F.crc32("ids").alias("ids_crc32")
    return bucket_by_length(
        sequences.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, perplexities and quality filter result."""
    return evaluate_quality(read_corpus(spark, data_dir))


QUERIES = (
    personal_data,
    license_scan,
    jaccard_join,
    benchmark_leaks,
    class_model_scores,
    substring_dedup,
    language_id,
    warc_archive,
    sequence_packing,
    quality_rules,
)
