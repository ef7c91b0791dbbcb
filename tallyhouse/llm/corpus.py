"""Helpers for normalizing input documents and passing their text to tasks in Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import run_offsets
from tallyhouse.sources.workspace import materialize

CHUNK_BYTES = 2 * 1024 * 1024
# For work that does not benefit from larger chunks: at this size the arrays fit in the CPU cache.
SMALL_CHUNK_BYTES = 384 * 1024
BROADCAST_BYTES = 16 * 1024 * 1024

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def null_to_empty(name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def select_texts(docs: DataFrame, *others: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and any additional columns.

    Null text becomes the empty string, and invalid UTF-8 becomes the replacement character. Also
    sets the session's Arrow batch size to 8 MB unless it is already configured: at the default of
    64 MB, each task uses several times that much off-heap memory.
    """
    if docs.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        docs.sparkSession.conf.set(_BATCH_BYTES_SETTING, "8m")
    text = F.make_valid_utf8(null_to_empty("text")).alias("text")
    return docs.select(F.col("doc_id").cast("long"), text, *others)


def has_duplicate_ids(rows: DataFrame, key: str = "doc_id") -> bool:
    """Return whether any id, including null, occurs more than once. Only the ids are shuffled."""
    return rows.groupBy(key).count().filter("count > 1").count() > 0


def deduplicate_by_id(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and keep the row that sorts last for each id."""
    rows = rows.filter(F.col(key).isNotNull())
    if not has_duplicate_ids(rows, key):
        return rows
    # Maps are not orderable, so only scalar columns are compared.
    scalar_cols = [
        rows[i] for i, (_, dtype) in enumerate(rows.dtypes) if "<" not in dtype
    ]
    max_row = F.max_by(F.struct("*"), F.struct(*scalar_cols))
    return rows.groupBy(key).agg(max_row.alias("row")).select("row.*")


def text_bytes(texts: DataFrame) -> int:
    """Return the total size of the texts in UTF-8 bytes, plus one byte per text."""
    return texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks of about ``size`` bytes of text to bound task memory."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(run_offsets(end_offsets // size)):
            yield batch.slice(start, end - start)


def map_chunks(
    texts: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of ``texts`` without a shuffle."""
    return texts.mapInArrow(
        lambda batches: map(func, iter_chunks(batches, size)), schema
    )


def join_annotations(
    texts: DataFrame, annotations: DataFrame, key: str, how: str
) -> DataFrame:
    """Join texts to a narrow table of annotations.

    The annotations are materialized and measured. They are broadcast if they fit within
    ``BROADCAST_BYTES``; otherwise both sides are shuffled by id, which partitions evenly.
    """
    annotations = materialize(annotations)
    size = (
        annotations.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if size <= BROADCAST_BYTES:
        annotations = F.broadcast(annotations)
    # Join on a condition instead of a column name to preserve the column order.
    left = F.col(f"texts.{key}")
    right = F.col(f"findings.{key}")
    return (
        texts.alias("texts")
        .join(annotations.alias("findings"), left == right, how)
        .drop(right)
    )
