"""Tests for the corpus pipeline. The email address and low-quality texts are synthetic."""

import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from tallyhouse.llm.packing import bucket_by_length, tokenize_and_split
from tallyhouse.llm.queries import TABLE_SCHEMAS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    write_corpus,
)
from tests.support import assert_rows, collect_rows


def test_pipeline_applies_all_stages(spark, tmp_path):
    generator = TextGenerator(7)
    item = generator.prose(3)
    clean_texts = {n: generator.prose(20) for n in range(40)}
    rejected_texts = {
        100: "Too short.",
        101: " | ".join(f"keyword{n}" for n in range(300)),
        102: clean_texts[1],
        103: f"{clean_texts[2]} Read more.",
        104: f"{generator.prose(10)} {item} {generator.prose(10)}",
        105: None,
    }
    pii_prefix = generator.prose(20)
    texts = clean_texts | rejected_texts | {106: f"{pii_prefix} ann@mail.example"}
    data_dir = write_corpus(
        spark, tmp_path, documents=texts.items(), benchmark=[(1, item)]
    )

    expected = create_documents_df(
        spark, (clean_texts | {106: f"{pii_prefix} [EMAIL]"}).items()
    )
    packed = corpus_pipeline.run(spark, data_dir).drop("ids_crc32")
    assert_rows(packed, collect_rows(bucket_by_length(tokenize_and_split(expected))))


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", []),
        ("jaccard_join", [0, 1, 2, 3, 5, 6, 7, 8]),
        ("decontamination", range(8)),
        ("pii", range(9)),
    ],
)
def test_stages_preserve_schema_on_edge_case_rows(spark, tmp_path, name, kept):
    rows = [
        (n, text, None, None, None)
        for n, text in [*enumerate(EDGE_CASE_TEXTS), (None, "no id")]
    ]
    docs = create_documents_df(spark, rows * 2, TABLE_SCHEMAS["documents"])
    docs = docs.selectExpr(
        "*", "map(1, 2) AS `un.ordered`", "struct(1 AS doc_id) AS texts"
    )
    data_dir = write_corpus(
        spark, tmp_path, benchmark=[(None, "again " * 9), (1, None)]
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    assert result.dtypes == docs.dtypes
    expected = [(n, EDGE_CASE_TEXTS[n], "extra") for n in kept]
    assert_rows(result.select("doc_id", "text", "score"), expected)


def test_masking_updates_n_chars(spark):
    docs = create_documents_df(
        spark, [(1, "é ann@mail.example", "en", "a", 18)], TABLE_SCHEMAS["documents"]
    )
    masked = corpus_pipeline.mask_private_data(spark, docs, "")
    assert_rows(masked.select("text", "n_chars"), [("é [EMAIL]", 9)])


def test_cli_reports_row_counts_and_does_not_overwrite_output(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[2:4])
    item = "one two three four five six"
    data_dir = write_corpus(
        spark, tmp_path, documents=[(1, item), (2, "")], benchmark=[(1, item)]
    )
    argv = ["--data", data_dir, "--output", f"{tmp_path}/stages"]
    corpus_pipeline.main(argv, spark)
    assert capsys.readouterr().out == "decontamination: 1 rows\npii: 1 rows\n"
    with pytest.raises(AnalysisException, match="already exists"):
        corpus_pipeline.main(argv, spark)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []
