"""Tests for readers and writers: round trips, input validation and idempotency."""

import json
from functools import partial
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.rows import merge_additive
from tallyhouse.sources import files, tables, workspace
from tallyhouse.sources.database import Database
from tallyhouse.sources.incremental import BatchLog, LayeredTable, UpsertTable
from tests.awkward import EDGE_CASE_STRINGS
from tests.support import assert_rows, utc_timestamp, create_df, collect_rows

JOB_FAILURE = (Py4JJavaError, PySparkException)

TEXT_PAIRS = [
    (left, right)
    for left in EDGE_CASE_STRINGS[1:]
    for right in [*EDGE_CASE_STRINGS[1:], None]
]


@pytest.mark.parametrize("header", [True, False])
@pytest.mark.parametrize(
    "first", ["plain", "lone\rreturn", "two\r\nlines", "﻿mark", "nul\0"]
)
def test_csv_round_trip_preserves_edge_case_strings_and_null_rows(
    spark, tmp_path, header, first
):
    rows = [
        (first, first),
        *TEXT_PAIRS,
        (None, None),
        ("a", "b"),
        ("x" * 100_000, None),
    ]
    df = create_df(spark, "a string, b string", rows)
    assert_rows(files.write_csv(df, str(tmp_path / "csv"), header=header), rows)


def test_reads_csv_with_crlf_and_bom(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(b'\xef\xbb\xbfa,b\r\n1,x\r\n,""\r\n')
    df = files.read_csv(spark, str(tmp_path), StructType.fromDDL("a int, b string"))
    assert_rows(df, [(1, "x"), (None, None)])


def test_reads_headerless_quoted_csv_with_crlf(spark, tmp_path):
    (tmp_path / "list.csv").write_bytes(b'1,"x"\r\n2,"y, z"\r\n')
    schema = StructType.fromDDL("a int, b string")
    assert_rows(
        files.read_csv(spark, str(tmp_path), schema, header=False),
        [(1, "x"), (2, "y, z")],
    )


@pytest.mark.parametrize(
    "text", ["a,c\n1,2\n", "a,b\none,2\n"], ids=["heading", "cell"]
)
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "export.csv").write_text(text)
    with pytest.raises(JOB_FAILURE):
        files.read_csv(
            spark, str(tmp_path), StructType.fromDDL("a int, b int")
        ).collect()


def test_row_order_is_preserved_across_files_of_different_sizes(spark, tmp_path):
    values_by_file = {
        "a 1.csv": range(3),
        "a 2.csv": range(3, 5_000),
        "a 3.csv": range(5_000, 5_100),
    }
    for name, values in values_by_file.items():
        (tmp_path / name).write_text("\n".join(["n", *map(str, values)]))
    df = files.read_csv(spark, str(tmp_path), StructType.fromDDL("n int"))
    value_by_row_no = dict(
        collect_rows(files.with_file_order(df, "row_no").select("row_no", "n"))
    )
    assert [value_by_row_no[row_no] for row_no in sorted(value_by_row_no)] == list(
        range(5_100)
    )


def test_json_output_is_split_by_size_into_one_array_per_file(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    rows = [*TEXT_PAIRS, ("", None), (None, None), (None, None)]
    df = create_df(session, "a string, b string", rows).coalesce(2)
    files.write_json_arrays(df, str(tmp_path / "json"), file_bytes=2_000)

    arrays = [
        json.loads(path.read_text()) for path in (tmp_path / "json").glob("part-*")
    ]
    assert len(arrays) > 2 and sum(map(len, arrays)) == len(rows)
    assert_rows(
        files.read_json_arrays(session, str(tmp_path / "json"), df.schema), rows
    )


def test_reading_truncated_json_fails(spark, tmp_path):
    # Synthetic JSON, truncated on purpose.
    (tmp_path / "feed.json").write_text('[{"a": 1}, {"a"')
    with pytest.raises(JOB_FAILURE):
        files.read_json_arrays(
            spark, str(tmp_path), StructType.fromDDL("a int")
        ).collect()


def test_stream_table_fails_on_missing_table(spark, tmp_path):
    with pytest.raises(AnalysisException):
        tables.stream_table(spark, str(tmp_path), "transaction_messages")


def test_save_table_overwrites_existing_table(spark, tmp_path):
    for count in (5, 2):
        tables.save_table(spark.range(count), "saved_twice", str(tmp_path / "table"))
    assert_rows(spark.sql("SELECT * FROM saved_twice"), [(0,), (1,)])


def test_save_table_rejects_overwrite_on_schema_mismatch(spark, tmp_path):
    tables.save_table(spark.range(1), "taken_name", str(tmp_path / "first"))
    with pytest.raises(tables.SchemaMismatchError):
        tables.save_table(
            spark.range(1).toDF("other"), "taken_name", str(tmp_path / "second")
        )


@pytest.mark.parametrize(
    "write", [tables.write_parquet, files.write_csv, files.write_json_arrays]
)
def test_writers_do_not_overwrite_unmanaged_files(spark, tmp_path, write):
    unmanaged_file = tmp_path / "notes.txt"
    unmanaged_file.write_text("keep me")
    for path in (tmp_path, unmanaged_file):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(path))
    assert unmanaged_file.read_text() == "keep me"


def test_batch_log_append_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), spark.range(0).schema)
    assert log.read().isEmpty()
    for batch_id in (0, 1, 1):
        log.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_rows(log.read(), [(0,), (1,)])


class TestUpsertTable:
    COLUMNS = "day string, amount bigint"
    add = staticmethod(partial(merge_additive, keys=["day"], added=["amount"]))

    @pytest.fixture
    def table(self, spark, tmp_path):
        table = UpsertTable(
            spark, str(tmp_path), StructType.fromDDL(self.COLUMNS), F.col("day")
        )
        table.upsert(
            1, create_df(spark, self.COLUMNS, [("mon", 1), ("tue", 2)]), self.add
        )
        return table

    def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(
        self, spark, table, tmp_path
    ):
        for _ in range(2):
            table.upsert(5, create_df(spark, self.COLUMNS, [("tue", 10)]), self.add)
        assert_rows(table.read(), [("mon", 1), ("tue", 12)])
        assert [path.name for path in tmp_path.glob("load-5-*/period=*")] == [
            "period=tue"
        ]

    def test_failed_upsert_is_not_committed_and_can_be_retried(self, spark, table):
        updates_df = create_df(spark, self.COLUMNS, [("tue", 10)])
        with pytest.raises(JOB_FAILURE):
            error_expr = F.raise_error("stopped").cast("bigint")
            table.upsert(
                2,
                updates_df,
                lambda existing_df, _: existing_df.withColumn("amount", error_expr),
            )
        assert_rows(table.read(), [("mon", 1), ("tue", 2)])
        table.upsert(2, updates_df, self.add)
        assert_rows(table.read(), [("mon", 1), ("tue", 12)])

    def test_upsert_can_empty_a_partition(self, spark, table):
        table.upsert(
            2,
            create_df(spark, self.COLUMNS, [("tue", 0)]),
            lambda existing_df, _: existing_df.limit(0),
        )
        assert_rows(table.read(), [("mon", 1)])

    def test_rejects_out_of_order_load_id(self, spark, table):
        with pytest.raises(ValueError, match="comes after"):
            table.upsert(0, create_df(spark, self.COLUMNS, [("mon", 1)]), self.add)

    def test_repeated_upserts_retain_a_bounded_number_of_versions(
        self, spark, table, tmp_path
    ):
        previous_run_paths = set(tmp_path.rglob("*"))
        writer = UpsertTable(
            spark, str(tmp_path), table.read().schema, F.col("day"), grace_loads=2
        )
        for load_id in range(2, 52):
            snapshot_df = writer.read()
            writer.upsert(
                load_id, create_df(spark, self.COLUMNS, [("tue", 1)]), self.add
            )
        assert_rows(writer.read(), [("mon", 1), ("tue", 52)])
        assert_rows(snapshot_df, [("mon", 1), ("tue", 51)])
        assert [
            len(list(tmp_path.glob(pattern)))
            for pattern in ("load-*", "_commits/[0-9]*")
        ] == [4, 4]
        assert previous_run_paths <= set(tmp_path.rglob("*")) and table.has_load(7)


def test_layered_table_compacts_small_layers_without_rewriting_large_layer(
    spark, tmp_path
):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("amount").alias("amount"))

    base_df = spark.range(1_000).withColumn("amount", F.lit(1).cast("long"))
    table = LayeredTable(
        spark, str(tmp_path), sum_by_id(base_df).schema.toNullable(), F.lit("all"), 0
    )
    table.append(0, base_df, sum_by_id)
    base_files = set(table.read().inputFiles())
    for load_id in (*range(1, 9), 8):
        table.append(load_id, base_df.filter(F.col("id").isin(0, load_id)), sum_by_id)
    assert (
        base_files < set(table.read().inputFiles())
        and len(list(tmp_path.glob("load-*"))) <= 3
    )
    expected = [(0, 9), *((n, 2 if n < 9 else 1) for n in range(1, 1_000))]
    assert_rows(table.read_combined("id", sum_by_id), expected)


class TestDatabase:
    def test_jdbc_driver_class_is_configurable(self, spark):
        url = Database.embedded(spark).url
        database = Database(
            spark, url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
        )
        database.execute("CREATE TABLE numbers (id BIGINT)")
        database.append(spark.range(2), "numbers")
        assert_rows(database.read("numbers"), [(0,), (1,)])
        with pytest.raises(ConnectionError):
            Database(
                spark, url, {"driver": "no.such.Class"}, retry_seconds=0
            ).check_connection()

    def test_append_new_recovers_from_partial_insert(self, spark):
        class FlakyDatabase(Database):
            def append(self, df, table):
                if self.read(table).isEmpty():
                    # Simulate a task that is lost after committing its rows and is then retried.
                    super().append(spark.range(3), table)
                    super().append(spark.range(3), table)
                super().append(df, table)

        database = FlakyDatabase(spark, Database.embedded(spark).url, retry_seconds=0)
        assert not database.has_table("numbers")
        database.execute("CREATE TABLE numbers (id BIGINT PRIMARY KEY)")
        assert database.has_table("numbers")

        database.append_new(
            spark.range(2_500), "numbers", database.read("numbers"), ["id"]
        )
        stored_df = database.read("numbers", split_by="id")
        assert_rows(stored_df, [(number,) for number in range(2_500)])
        assert stored_df.rdd.getNumPartitions() == database.max_connections

    def test_unreachable_database_raises_connection_error(self, spark):
        with pytest.raises(ConnectionError):
            Database(spark, "jdbc:nowhere:sales", retry_seconds=0).check_connection()

    def test_repr_hides_credentials(self, spark):
        # Dummy password, used only in this test.
        database = Database(
            spark, "jdbc:x:db?password=made-up", {"password": "made-up"}
        )
        assert "made-up" not in repr(database)


class TestWorkspace:
    def test_run_dirs_are_unique_and_under_shared_dir(self, spark):
        first, second = (workspace.new_run_dir(spark, "trial") for _ in range(2))
        assert first != second
        assert Path(first).parent == Path(workspace.get_shared_dir(spark))

    @pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
    def test_cluster_requires_configured_shared_dir(self, spark, monkeypatch, master):
        monkeypatch.setattr(
            workspace, "SHARED_FOLDER_SETTING", "spark.tallyhouse.unset"
        )
        monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
        monkeypatch.setattr(spark.sparkContext, "master", master)
        with pytest.raises(RuntimeError, match="all executors share"):
            workspace.get_shared_dir(spark)
