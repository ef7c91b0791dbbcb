"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable
from itertools import accumulate
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.queries import TABLE_SCHEMAS
from tallyhouse.plain_sql import plain_sql
from tallyhouse.sources.tables import table_path
from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "É é İ ß Σ \U0001f600\U0001f600 中文 no\xa0break e\u0301 \x1c \x85",
    "\ufeffnul\x00byte nul nul\x00",
    "x" * 20_000,
    "again " * 3_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "bands count draw key language length offset piece row salt score shard spans".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating ``None`` as an empty string."""
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(words: list[str], size: int) -> list[tuple[str, ...]]:
    """Return all n-grams of ``size`` consecutive words."""
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


class TextGenerator:
    """Generates text by sampling a synthetic vocabulary with a Zipf distribution."""

    def __init__(self, seed: int, alphabet: str = "aeioubdgklmnprst") -> None:
        self.random = random.Random(seed)
        lengths = [
            self.random.randint(2, 4 if rank < 30 else 12) for rank in range(3000)
        ]
        self._vocabulary = [
            "".join(self.random.choices(alphabet, k=length)) for length in lengths
        ]
        self._weights = list(accumulate(1 / (rank + 3) for rank in range(3000)))

    def words(self, count: int) -> list[str]:
        """Sample ``count`` words independently."""
        return self.random.choices(self._vocabulary, cum_weights=self._weights, k=count)

    def prose(self, num_sentences: int) -> str:
        """Generate capitalized sentences, each ending in a period."""
        sentences = (
            self.words(self.random.randint(3, 18)) for _ in range(num_sentences)
        )
        return " ".join(f"{' '.join(words).capitalize()}." for words in sentences)

    def edited(self, words: list[str], num_edits: int) -> list[str]:
        """Return a copy of ``words`` with random substitutions, deletions and insertions."""
        edited_words = list(words)
        for _ in range(num_edits):
            position = self.random.randrange(len(edited_words) + 1)
            num_deleted, num_inserted = self.random.choice([(1, 1), (1, 0), (0, 1)])
            edited_words[position : position + num_deleted] = self.words(num_inserted)
        return edited_words


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], ddl: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows``, with extra columns to expose name collisions in operators."""
    return (
        create_df(spark, ddl, rows)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))
        .coalesce(3)
    )


def write_corpus(spark: SparkSession, folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables; omitted tables are empty, and short rows are padded with nulls."""
    for name, ddl in TABLE_SCHEMAS.items():
        num_columns = ddl.count(",") + 1
        rows = [
            (*row, *[None] * (num_columns - len(row))) for row in tables.get(name, [])
        ]
        pq.write_table(
            create_df(spark, ddl, rows).toArrow(), table_path(str(folder), name)
        )
    return str(folder)


def read_rows(data_dir: str, name: str = "documents") -> list[tuple]:
    """Read a Parquet table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(data_dir, name)).to_pylist()
    ]


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    """Collect rows into a dictionary keyed by ID, asserting that the IDs are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.sql(plain_sql(name)).to_arrow_table()
