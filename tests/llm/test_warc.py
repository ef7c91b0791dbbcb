import gzip
import hashlib
import re
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from tallyhouse.llm.warc import (
    STRIPE_BYTES,
    coalesce_ranges,
    read_full_records,
    read_records,
    write_archives,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, create_documents_df
from tests.support import assert_rows

PAGES_DDL = "page_id long, url string, html string"

# Synthetic data: a payload and a URL that mimic WARC record framing.
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
URLS = ["http://a.example/é?q=1", None, "", "http://a.example/\r\nWARC-Type: revisit"]


def test_pages_round_trip_through_archives(spark, tmp_path):
    payloads = [*EDGE_CASE_TEXTS, FAKE_WARC_HEADER, "é" * 50, "e" * 99] * 2 + [
        "<p>hot</p>" * 20
    ] * 900
    rows = [(1000 - n, URLS[n % 4], html) for n, html in enumerate(payloads)]
    pages_df = create_documents_df(spark, [*rows, rows[3], (None, "", "")], PAGES_DDL)
    output_dir = f"{tmp_path}/a b"
    index_df = write_archives(pages_df, output_dir, archive_bytes=1)
    assert index_df.select("archive").distinct().count() > 3

    actual = collect_by_id(read_records(index_df, output_dir), "page_id")
    min_id_by_html = {html: n for n, _, html in rows}
    assert len(actual) == len(rows)
    for page_id, _, html in rows:
        record = actual[page_id]
        payload = (html or "").encode()
        assert record["payload_bytes"] == len(payload)
        assert record["payload_digest"] == hashlib.sha256(payload).hexdigest()
        is_revisit = len(payload) >= 100 and min_id_by_html[html] < page_id
        expected = (
            ("revisit", min_id_by_html[html], None)
            if is_revisit
            else ("response", None, payload)
        )
        assert (
            record["record_type"],
            record["refers_to"],
            record["payload"],
        ) == expected
    assert [actual[n]["url"] for n in (1000, 999)] == [
        "http://a.example/%C3%A9?q=1",
        "about:blank",
    ]


def test_revisits_resolve_payload_from_unselected_response(spark, tmp_path):
    payloads = [*EDGE_CASE_TEXTS, *["<p>hot</p>" * 20] * 300, *EDGE_CASE_TEXTS]
    pages_df = create_documents_df(
        spark, [(n, None, html) for n, html in enumerate(payloads)], PAGES_DDL
    )
    index_df = write_archives(pages_df, str(tmp_path))
    records_df = read_full_records(index_df.filter("page_id >= 20"), str(tmp_path))
    expected = {n: (html or "").encode() for n, html in enumerate(payloads) if n >= 20}
    assert {
        n: row["payload"] for n, row in collect_by_id(records_df, "page_id").items()
    } == expected
    assert (
        read_full_records(index_df.filter("page_id < 0"), str(tmp_path)).collect() == []
    )


def test_writes_standard_warc_and_reads_only_selected_ranges(spark, tmp_path):
    pages_df = create_documents_df(
        spark, [(n, URLS[0], f"<p>{n % 4}</p>" * 20) for n in range(5)], PAGES_DDL
    )
    index_df = write_archives(
        pages_df.coalesce(1), str(tmp_path), datetime(2020, 1, 2, tzinfo=UTC)
    )
    (archive,) = tmp_path.glob("archives/*.warc.gz")
    content = gzip.decompress(archive.read_bytes()).decode()
    assert (
        content.count("WARC/1.1\r\n")
        == content.count("WARC-Date: 2020-01-02T00:00:00Z")
        == 5
    )
    assert f"WARC-Record-ID: {re.search('WARC-Refers-To: (.*)', content)[1]}" in content
    with pytest.raises(AnalysisException):
        write_archives(pages_df, str(tmp_path))

    # Deliberately corrupt one record; only reads that include it should fail.
    entry = collect_by_id(index_df, "page_id")[2]
    corrupted = bytearray(archive.read_bytes())
    corrupted[entry["offset"] + entry["length"] - 6] ^= 1
    archive.write_bytes(corrupted)
    selected_df = read_records(index_df.filter("page_id IN (1, 3)"), str(tmp_path))
    assert_rows(selected_df.select("page_id"), [(1,), (3,)])
    with pytest.raises(PythonException, match="CRC"):
        read_records(index_df, str(tmp_path)).collect()
    wrong_digest_df = index_df.filter("page_id = 1").withColumn(
        "payload_digest", F.lit("0")
    )
    with pytest.raises(PythonException, match="differs from its index"):
        read_records(wrong_digest_df, str(tmp_path)).collect()


def test_coalesces_nearby_ranges_within_a_stripe():
    offsets = [[0, 10, 25], [41], [STRIPE_BYTES - 10], [STRIPE_BYTES]]
    entries = [
        {"offset": offset, "length": 10} for group in offsets for offset in group
    ]
    groups = coalesce_ranges(entries, gap_bytes=5)
    assert [[entry["offset"] for entry in group] for group in groups] == offsets
