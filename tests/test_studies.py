"""Tests for the full export profile, whose reports reuse shared counts."""

import pytest

from tallyhouse.plain_sql import plain_sql
from tallyhouse.plans.customers import studies
from tallyhouse.plans.customers.exports import ALL_SPREADSHEETS, CUSTOMER_TABLES
from tallyhouse.sources.tables import read_table
from tests.support import assert_same_result, run_sql


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_full_profile_scans_each_table_at_most_seven_times(
    request, spark, monkeypatch, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    tables = {name: read_table(spark, data_dir, name) for name in ALL_SPREADSHEETS}
    rows_read = {name: spark.sparkContext.accumulator(0) for name in tables}

    def track_rows_read(name):
        def count_rows(batches):
            for batch in batches:
                rows_read[name].add(len(batch))
                yield batch

        return tables[name].mapInArrow(count_rows, tables[name].schema)

    tracked_tables = {name: track_rows_read(name) for name in tables}
    monkeypatch.setattr(studies, "land_exports", lambda spark, exports: tracked_tables)
    studies.profile_exports(spark, {}, str(tmp_path))

    for report_name in studies.PROFILE:
        report_df = spark.read.parquet(str(tmp_path / report_name))
        assert_same_result(report_df, run_sql(plain_sql(report_name), data_dir))
    for name, df in tables.items():
        # One scan each for records, strings and distinct numeric values. Customer tables need
        # four more: one for moments, one for bins and two for quartiles.
        expected_scans = 7 if name in CUSTOMER_TABLES else 3
        assert rows_read[name].value == expected_scans * df.count()
