"""Data profiling for arbitrary tables, given as a mapping from name to DataFrame.

Tables are unpivoted to one row per cell and grouped by column, so the number of scans does not
depend on the number of columns. Empty strings and NaN count as missing, and strings are compared
exactly. Per-column results have one row per column, so they are safe to broadcast.

Several profiles share the same aggregates. To compute more than one, materialize the aggregates
once and pass them to each as ``tally``; otherwise each profile computes its own.
"""

from collections.abc import Callable, Mapping
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StructField

from tallyhouse.functions.numbers import finite, rounded_percent, total
from tallyhouse.functions.records import any_null, fingerprint, quote_identifier
from tallyhouse.operators.cleaning import blanks_to_null
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.rows import union_by_name, union_with_label
from tallyhouse.sources.schemas import INT, STRING, build_schema
from tallyhouse.sources.tables import create_local_relation
from tallyhouse.sources.workspace import materialize

Tables = Mapping[str, DataFrame]

HISTOGRAM_BINS = 50
WHISKER_LENGTH = 1.5
# Sized for a standard error of 0.8% on distinct counts and a rank error under 0.2% on quartiles.
DISTINCT_SKETCH_BITS = 14
QUARTILE_SKETCH_SIZE = 1_500

_COLUMN_INDEX = "column_no"
_NAME_COLUMNS = ("table_name", "column_name")
_QUARTILES = ("q1", "median", "q3")


def column_kind(data_type: DataType) -> str:
    """Classify a data type as 'numeric' or 'categorical'."""
    return "numeric" if isinstance(data_type, NumericType) else "categorical"


def _as_text(field: StructField) -> str:
    value = quote_identifier(field.name)
    if isinstance(field.dataType, DoubleType | FloatType):
        # Adding zero normalizes -0.0 to 0.0, so that equal numbers cast to the same string.
        value = f"nanvl({value}, NULL) + 0"
    return f"CAST({value} AS STRING)"


def _as_number(field: StructField) -> str:
    is_numeric = column_kind(field.dataType) == "numeric"
    return f"CAST({quote_identifier(field.name) if is_numeric else 'NULL'} AS DOUBLE)"


def _as_hash(field: StructField) -> str:
    """Return SQL that hashes the exact value, or yields null if it is missing or not finite."""
    is_valid = f"{_as_text(field)} != ''"
    if column_kind(field.dataType) == "numeric":
        is_valid = f"abs({_as_number(field)}) < double('Infinity')"
    return f"if({is_valid}, xxhash64({quote_identifier(field.name)}), NULL)"


class _ColumnCatalog:
    """An index of the columns across a set of tables, optionally restricted to one kind."""

    def __init__(self, tables: Tables, kind: str | None = None) -> None:
        self._tables = tables
        selected = [
            (name, field)
            for name, table in tables.items()
            for field in table.schema
            if kind in (None, column_kind(field.dataType))
        ]
        if not selected:
            raise ValueError(
                f"{list(tables)} have no columns of kind {kind!r} to profile"
            )
        self._numbered = [(index, *column) for index, column in enumerate(selected)]

    def cells(self, **converters: Callable[[StructField], str]) -> DataFrame:
        """Unpivot to one row per cell, with its column index and the result of each converter's SQL."""
        first_name, *other_names = converters
        dfs = []
        for table_name, entries in groupby(self._numbered, key=lambda entry: entry[1]):
            indices, _, fields = zip(*entries, strict=True)
            array_exprs = [
                f"array({', '.join(map(convert, fields))}) AS {name}"
                for name, convert in converters.items()
            ]
            element_exprs = [f"{name}[pos] AS {name}" for name in other_names]
            dfs.append(
                self._tables[table_name]
                .selectExpr(*array_exprs)
                .selectExpr(
                    f"posexplode_outer({first_name}) AS (pos, {first_name})",
                    *other_names,
                )
                .selectExpr(
                    f"pos + {indices[0]} AS {_COLUMN_INDEX}", first_name, *element_exprs
                )
            )
        return union_by_name(dfs)

    def texts(self) -> DataFrame:
        """Return all cells as strings, with null for missing values."""
        return self.cells(value=_as_text).withColumn(
            "value", F.nullif("value", F.lit(""))
        )

    def numbers(self) -> DataFrame:
        """Return the finite numeric cells as doubles."""
        return self.cells(value=_as_number).filter(finite(F.col("value")).isNotNull())

    def named(self, results: DataFrame) -> DataFrame:
        """Replace the column index with the table and column names."""
        return self._labelled(
            results.join(F.broadcast(self._catalog()), _COLUMN_INDEX), results
        )

    def each(self, results: DataFrame, *metadata_columns: str) -> DataFrame:
        """Like ``named``, for at most one result per column; a column without one gets nulls."""
        joined = self._catalog().join(F.broadcast(results), _COLUMN_INDEX, "left")
        return self._labelled(joined, results, *metadata_columns)

    def numbered(self, results: DataFrame) -> DataFrame:
        """Replace names with the column index, dropping results for columns not in the catalog."""
        index_lookup = self._catalog().select(_COLUMN_INDEX, *_NAME_COLUMNS)
        return results.join(F.broadcast(index_lookup), list(_NAME_COLUMNS)).drop(
            *_NAME_COLUMNS
        )

    def _catalog(self) -> DataFrame:
        rows = [
            (index, name, field.name, column_kind(field.dataType))
            for index, name, field in self._numbered
        ]
        schema = build_schema(
            column_no=INT, table_name=STRING, column_name=STRING, kind=STRING
        )
        return create_local_relation(
            next(iter(self._tables.values())).sparkSession, rows, schema
        )

    @staticmethod
    def _labelled(
        joined: DataFrame, results: DataFrame, *metadata_columns: str
    ) -> DataFrame:
        metric_columns = [name for name in results.columns if name != _COLUMN_INDEX]
        return joined.select(*_NAME_COLUMNS, *metadata_columns, *metric_columns)


def _count_frequencies(cells: DataFrame) -> DataFrame:
    return cells.groupBy(_COLUMN_INDEX, "value").agg(F.count("*").alias("frequency"))


def _profile_aggregates() -> dict[str, Column]:
    """Return the aggregates that compute a column profile from ``_count_frequencies`` output."""
    return {
        "row_count": total("frequency"),
        "null_count": total("frequency", F.col("value").isNull()),
        "distinct_count": F.count("value"),
    }


def compute_value_summary(tables: Tables) -> DataFrame:
    """Compute the ``tally`` for ``profile_columns``, ``describe_categorical`` and ``value_counts``.

    The tables must include both numeric and categorical columns, and the result can be reused for
    any subset of the tables. Each categorical value gets its own row, with the value in ``listed``;
    all other cells of a column are aggregated into one row.
    """
    categorical = _ColumnCatalog(tables, "categorical")
    numeric = _ColumnCatalog(tables, "numeric")
    categorical_counts = _count_frequencies(categorical.texts()).selectExpr(
        _COLUMN_INDEX,
        "value AS listed",
        "frequency AS row_count",
        "if(value IS NULL, frequency, 0) AS null_count",
        "if(value IS NULL, 0, 1) AS distinct_count",
    )
    aggregates = (expr.alias(name) for name, expr in _profile_aggregates().items())
    numeric_counts = (
        _count_frequencies(numeric.texts()).groupBy(_COLUMN_INDEX).agg(*aggregates)
    )
    return union_by_name(
        [categorical.named(categorical_counts), numeric.named(numeric_counts)]
    )


def _categorical_frequencies(
    catalog: _ColumnCatalog, tally: DataFrame | None
) -> DataFrame:
    if tally is None:
        return _count_frequencies(catalog.texts().dropna())
    categorical_counts = catalog.numbered(tally.dropna(subset="listed"))
    return categorical_counts.selectExpr(
        _COLUMN_INDEX, "listed AS value", "row_count AS frequency"
    )


def _null_percent() -> Column:
    return rounded_percent("null_count", "row_count", half_even=True).alias(
        "null_percent"
    )


def _sort_by_null_count(profile: DataFrame) -> DataFrame:
    return profile.orderBy("table_name", F.desc("null_count"), "column_name")


def profile_columns(tables: Tables, tally: DataFrame | None = None) -> DataFrame:
    """Return each column's kind, missing value count and exact distinct count."""
    catalog, aggregates = _ColumnCatalog(tables), _profile_aggregates()
    if tally is None:
        partial_counts = _count_frequencies(catalog.texts())
    else:
        partial_counts, aggregates = catalog.numbered(tally), {
            name: total(name) for name in aggregates
        }
    counts = partial_counts.groupBy(_COLUMN_INDEX).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return _sort_by_null_count(
        catalog.each(counts, "kind")
        .fillna(0)
        .select(
            *_NAME_COLUMNS,
            "kind",
            "row_count",
            "null_count",
            _null_percent(),
            "distinct_count",
        )
    )


def missing_by_column(tables: Tables) -> DataFrame:
    """Return each column's type and missing count. Unlike ``profile_columns``, this shuffles no data."""

    def count_missing(table: DataFrame) -> DataFrame:
        null_counts_sql = ", ".join(
            f"count(*) - count({quote_identifier(name)})" for name in table.columns
        )
        names, types = (
            F.lit(list(labels)) for labels in zip(*table.dtypes, strict=True)
        )
        return (
            blanks_to_null(table)
            .selectExpr("count(*) AS row_count", f"array({null_counts_sql}) AS nulls")
            .selectExpr("row_count", "posexplode(nulls) AS (pos, null_count)")
            .withColumns(
                {"column_name": names[F.col("pos")], "data_type": types[F.col("pos")]}
            )
            .select("column_name", "data_type", "row_count", "null_count")
        )

    counts = union_with_label(
        {name: count_missing(table) for name, table in tables.items()}, "table_name"
    )
    return _sort_by_null_count(counts.select("*", _null_percent()))


def incomplete_row_rate(tables: Tables, tally: Tables | None = None) -> DataFrame:
    """Return the percentage of rows in each table that have any missing value.

    A table is not scanned if ``tally`` has a row with its ``row_count`` and ``incomplete_rows``.
    """

    def count_incomplete(name: str) -> DataFrame:
        if tally and name in tally:
            return tally[name].select("row_count", "incomplete_rows")
        return blanks_to_null(tables[name]).agg(
            F.count("*").alias("row_count"),
            F.count_if(any_null(tables[name].columns)).alias("incomplete_rows"),
        )

    counts = {name: count_incomplete(name) for name in tables}
    return union_with_label(counts, "table_name").withColumn(
        "incomplete_percent",
        rounded_percent("incomplete_rows", "row_count", half_even=True),
    )


def distinct_records(table: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return one row per distinct record, with ``extra_columns`` and its count in ``copies``.

    Rows are compared by fingerprint, so only a few bytes per row are shuffled regardless of width.
    """
    grouped = blanks_to_null(table).groupBy(*fingerprint(table.columns), *extra_columns)
    return grouped.agg(F.count("*").alias("copies"))


def duplicate_aggregates() -> list[Column]:
    """Return the aggregates that ``count_duplicate_rows`` computes over ``distinct_records``."""
    occurrences = F.col("copies")
    return [
        total(occurrences).alias("row_count"),
        F.count_if(occurrences > 1).alias("repeated_records"),
        total(occurrences - 1).alias("surplus_rows"),
    ]


def count_duplicate_rows(tables: Tables, tally: Tables | None = None) -> DataFrame:
    """Count each table's duplicated records and the rows that deduplication would remove.

    A table is not scanned if ``tally`` has a row with its ``duplicate_aggregates``.
    """

    def count_duplicates(name: str) -> DataFrame:
        if tally and name in tally:
            return tally[name].select("row_count", "repeated_records", "surplus_rows")
        return distinct_records(tables[name]).agg(*duplicate_aggregates())

    counts = {name: count_duplicates(name) for name in tables}
    has_duplicates = F.col("surplus_rows") > 0
    return union_with_label(counts, "table_name").withColumn(
        "has_duplicates", has_duplicates
    )


def value_counts(tables: Tables, tally: DataFrame | None = None) -> DataFrame:
    """Return the frequency of each value in each categorical column, most frequent first."""
    catalog = _ColumnCatalog(tables, "categorical")
    return (
        catalog.named(_categorical_frequencies(catalog, tally))
        .withColumnRenamed("value", "column_value")
        .orderBy(*_NAME_COLUMNS, F.desc("frequency"), "column_value")
    )


def describe_categorical(tables: Tables, tally: DataFrame | None = None) -> DataFrame:
    """Return each categorical column's counts and mode, breaking ties by the smallest value."""
    catalog = _ColumnCatalog(tables, "categorical")
    summary = (
        _categorical_frequencies(catalog, tally)
        .groupBy(_COLUMN_INDEX)
        .agg(
            F.sum("frequency").alias("value_count"),
            F.count("*").alias("distinct_count"),
            F.min(F.struct(-F.col("frequency"), "value"))["value"].alias("top_value"),
            F.max("frequency").alias("top_count"),
        )
    )
    return catalog.each(summary).fillna(0, ["value_count", "distinct_count"])


def _compute_quartiles(values: DataFrame) -> DataFrame:
    return (
        exact_quantiles(values, _COLUMN_INDEX, parts=4)
        .groupBy(_COLUMN_INDEX)
        .agg(
            *(
                F.max(F.when(F.col("cut") == cut, F.col("quantile"))).alias(name)
                for cut, name in enumerate(_QUARTILES, start=1)
            )
        )
    )


def _min_max_aggregates() -> list[Column]:
    return [F.min("value").alias("min_value"), F.max("value").alias("max_value")]


def compute_numeric_stats(tables: Tables, whisker: float = WHISKER_LENGTH) -> DataFrame:
    """Compute the ``tally`` for ``describe_numeric``, ``box_outliers`` and ``numeric_histograms``.

    The result is valid only for these exact tables, and has one row per numeric column with at
    least one finite value.
    """
    values = _ColumnCatalog(tables, "numeric").numbers()
    fence_offset = (F.col("q3") - F.col("q1")) * whisker
    fences = {
        "lower_fence": F.col("q1") - fence_offset,
        "upper_fence": F.col("q3") + fence_offset,
    }
    return (
        values.join(
            F.broadcast(_compute_quartiles(values).withColumns(fences)), _COLUMN_INDEX
        )
        .groupBy(_COLUMN_INDEX)
        .agg(
            F.count("*").alias("value_count"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std_dev"),
            *_min_max_aggregates(),
            *(F.any_value(name).alias(name) for name in (*_QUARTILES, *fences)),
            F.count_if(F.col("value") < F.col("lower_fence")).alias("low_outliers"),
            F.count_if(F.col("value") > F.col("upper_fence")).alias("high_outliers"),
        )
    )


def describe_numeric(tables: Tables, tally: DataFrame | None = None) -> DataFrame:
    """Return each numeric column's mean, sample standard deviation, min, max and exact quartiles."""
    if tally is None:
        tally = compute_numeric_stats(tables)
    summary = tally.select(
        _COLUMN_INDEX,
        "value_count",
        "mean",
        "std_dev",
        "min_value",
        *_QUARTILES,
        "max_value",
    )
    return _ColumnCatalog(tables, "numeric").each(summary).fillna(0, ["value_count"])


def box_outliers(
    tables: Tables, whisker: float = WHISKER_LENGTH, tally: DataFrame | None = None
) -> DataFrame:
    """Count each numeric column's values more than ``whisker`` times the IQR below Q1 or above Q3.

    If ``tally`` is given, the whisker length it was computed with is used instead.
    """
    if tally is None:
        tally = compute_numeric_stats(tables, whisker)
    count_columns = ["low_outliers", "high_outliers"]
    outliers = tally.select(
        _COLUMN_INDEX, "q1", "q3", "lower_fence", "upper_fence", *count_columns
    )
    return _ColumnCatalog(tables, "numeric").each(outliers).fillna(0, count_columns)


def numeric_histograms(
    tables: Tables, bins: int = HISTOGRAM_BINS, tally: DataFrame | None = None
) -> DataFrame:
    """Return an equal-width histogram of each numeric column, including empty bins.

    A constant column gets a single bin.
    """
    catalog = _ColumnCatalog(tables, "numeric")
    values = catalog.numbers()
    low = F.col("low")
    span = F.col("span")
    bin_no = F.col("bin_no")
    if tally is None:
        tally = materialize(values.groupBy(_COLUMN_INDEX).agg(*_min_max_aggregates()))
    ranges = tally.selectExpr(
        _COLUMN_INDEX, "min_value AS low", "max_value - min_value AS span"
    )
    bin_index = F.coalesce(
        F.floor(F.try_divide(bins * (F.col("value") - low), span)), F.lit(0)
    )
    counts = (
        values.join(F.broadcast(ranges), _COLUMN_INDEX)
        .groupBy(
            _COLUMN_INDEX,
            (F.least(bin_index, F.lit(bins - 1)) + 1).cast("int").alias("bin_no"),
        )
        .agg(F.count("*").alias("frequency"))
    )
    all_bins = F.explode(F.sequence(F.lit(1), F.when(span > 0, bins).otherwise(1)))
    return catalog.named(
        ranges.withColumn("bin_no", all_bins)
        .join(F.broadcast(counts), [_COLUMN_INDEX, "bin_no"], "left")
        .select(
            _COLUMN_INDEX,
            bin_no,
            (low + (bin_no - 1) * span / bins).alias("bin_start"),
            (low + bin_no * span / bins).alias("bin_end"),
            F.coalesce("frequency", F.lit(0)).alias("frequency"),
        )
    )


def approx_column_profile(tables: Tables) -> DataFrame:
    """Estimate each column's distinct count and quartiles in one scan, shuffling only sketches."""
    catalog = _ColumnCatalog(tables)
    sketches = (
        catalog.cells(hash=_as_hash, number=_as_number)
        .filter(F.col("hash").isNotNull())
        .groupBy(_COLUMN_INDEX)
        .agg(
            F.count("*").alias("value_count"),
            F.hll_sketch_agg("hash", DISTINCT_SKETCH_BITS).alias("hashes"),
            F.kll_sketch_agg_double("number", QUARTILE_SKETCH_SIZE).alias("numbers"),
        )
    )
    quartiles = F.when(
        F.kll_sketch_get_n_double("numbers") > 0,
        F.kll_sketch_get_quantile_double("numbers", F.lit([0.25, 0.5, 0.75])),
    )
    summary = sketches.select(
        _COLUMN_INDEX,
        "value_count",
        F.least(F.hll_sketch_estimate("hashes"), "value_count").alias(
            "approx_distinct"
        ),
        *(quartiles[i].alias(f"approx_{name}") for i, name in enumerate(_QUARTILES)),
    )
    return catalog.each(summary).fillna(0, ["value_count", "approx_distinct"])
