"""Convert raw documents into training sequences in five stages, materializing each in turn.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of input tables. All but
the last preserve the input columns. Stages drop rows with a null ``doc_id`` and deduplicate by
``doc_id``, keeping the greatest row. Empty input produces empty output.

Run it as ``spark-submit corpus_pipeline.py --data FOLDER --output PATH``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import join_annotations, deduplicate_by_id
from tallyhouse.llm.decontamination import find_leaks
from tallyhouse.llm.jaccard import find_similarity_groups
from tallyhouse.llm.packing import bucket_by_length, tokenize_and_split
from tallyhouse.llm.pii import mask_pii
from tallyhouse.llm.quality import evaluate_quality
from tallyhouse.llm.queries import read_corpus
from tallyhouse.session import build_session
from tallyhouse.sources.workspace import new_run_dir


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return join_annotations(docs, rejected.select("doc_id"), "doc_id", "left_anti")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, empty, too short, repetitive or outside their perplexity range."""
    docs = deduplicate_by_id(docs)
    return _exclude_rejected(docs, evaluate_quality(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest ID. Texts with no words are all kept."""
    docs = deduplicate_by_id(docs)
    groups = find_similarity_groups(docs, count_links=False)
    return _exclude_rejected(docs, groups.filter("component_id <> doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    docs = deduplicate_by_id(docs)
    return _exclude_rejected(
        docs, find_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))
    )


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``. Rows with null text keep their original count."""
    masked = mask_pii(deduplicate_by_id(docs))
    if "n_chars" not in docs.columns:
        return masked
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked.withColumn("n_chars", F.coalesce(length, "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of ``ids`` per training sequence. Null or empty text yields only an end ID."""
    return bucket_by_length(tokenize_and_split(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("pii", mask_private_data),
    ("packing", pack_sequences),
]


def materialize_stages(
    spark: SparkSession, sf_dir: str, folder: str
) -> dict[str, DataFrame]:
    """Run the ``STAGES``, write each to a new ``folder/NAME`` and return the outputs by name."""
    docs, outputs = read_corpus(spark, sf_dir), {}
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = outputs[name] = spark.read.parquet(f"{folder}/{name}")
    return outputs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize all stages in the shared directory and return the training sequences."""
    return materialize_stages(spark, sf_dir, new_run_dir(spark, "corpus"))["packing"]


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Materialize all stages using ``spark`` or a new session, and print their row counts."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="the folder of NAME.parquet tables"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the stages' results"
    )
    options = parser.parse_args(arguments)
    spark = spark or build_session("tallyhouse corpus pipeline")
    for name, result in materialize_stages(spark, options.data, options.output).items():
        print(f"{name}: {result.count()} rows")


if __name__ == "__main__":
    main()
