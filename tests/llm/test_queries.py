"""Test the corpus queries against their reference SQL and on empty tables."""

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.__main__ import main
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_rows,
    run_reference_query,
    write_corpus,
)
from tests.support import assert_same_result


@pytest.mark.parametrize("name", ["jaccard_join", "substring_dedup", "warc_archive"])
def test_query_matches_reference_sql(spark, tmp_path, small_dir, name):
    edge_case_rows = list(enumerate(EDGE_CASE_TEXTS * 2, start=10**12))
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=read_rows(small_dir) + edge_case_rows,
        pages=read_rows(small_dir, "pages")
        + [(n, None, html) for n, html in edge_case_rows],
    )
    actual = getattr(queries, name)(spark, data_dir).toArrow()
    expected = run_reference_query(name, data_dir)
    assert_same_result(actual, expected)


@pytest.mark.parametrize("query", queries.QUERIES)
def test_empty_tables_give_empty_results(spark, tmp_path, query):
    assert query(spark, write_corpus(spark, tmp_path)).collect() == []


def test_cli_writes_result_to_parquet(spark, small_dir, tmp_path):
    main(
        ["license_scan", "--data", small_dir, "--output", str(tmp_path / "scan")], spark
    )
    assert spark.read.parquet(str(tmp_path / "scan")).count() == len(
        read_rows(small_dir)
    )
