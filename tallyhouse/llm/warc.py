"""Write WARC archives and read them through an index, without scanning them.

The writer stores each record's archive, offset, length, URL and digest in a Parquet index. To read,
filter that index: the selected byte ranges are sorted, and nearby ones are fetched in one request.
"""

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.corpus import join_annotations, deduplicate_by_id, null_to_empty
from tallyhouse.llm.warc_records import decode_record, encode_record
from tallyhouse.operators.joins import GROUP_SALTS, with_group_aggregates
from tallyhouse.session import get_shuffle_parallelism
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.workspace import materialize

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1024**3

# A gap up to GAP_BYTES costs less to read than to skip. No request spans two stripes of an archive.
GAP_BYTES, STRIPE_BYTES = 64 * 1024, 2 * 1024**2

_PAGE_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
}
_INDEX_SCHEMA = pa.schema(
    _PAGE_FIELDS | {"archive": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(_PAGE_FIELDS | {"payload": pa.binary()})


def _archive_uri(spark: SparkSession, folder: str) -> str:
    """Return the URI of the archive directory in a form that Arrow's file systems accept."""
    return re.sub(
        "^s3[an]:", "s3:", quote(Folder(spark, f"{folder}/archives").uri, safe=":/@")
    )


def _with_record_types(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    columns = (
        F.col("page_id").cast("long"),
        null_to_empty("html"),
        F.col("url").cast("string"),
    )
    records = deduplicate_by_id(pages.select(*columns), "page_id").select(
        "page_id",
        "url",
        F.octet_length("html").cast("long").alias("payload_bytes"),
        F.sha2("html", 256).alias("payload_digest"),
        F.col("html").cast("binary").alias("payload"),
    )
    digests = records.where(F.col("payload_bytes") >= min_revisit_bytes).select(
        "page_id", F.unhex("payload_digest").alias("digest")
    )
    aggregates = {"refers_to": F.min("page_id")}
    with_original_ids = with_group_aggregates(
        materialize(digests), "digest", aggregates, "page_id"
    )
    revisits = with_original_ids.where("refers_to < page_id").drop("digest")
    record_type = F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")
    return join_annotations(records, revisits, "page_id", "left").withColumn(
        "record_type", record_type
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in a new ``folder``, and return the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id is stored
    as a response and the others as revisits of it. Null html becomes an empty payload. URLs are
    percent-encoded in the records, with ``about:blank`` for a null or empty URL. Rows with a null id
    are dropped, and for duplicate ids the greatest html is kept. Fails if the index already exists.

    Each task attempt writes archives under unique names, and Spark commits index rows only for
    successful attempts, so files orphaned by a lost executor are never read.
    """
    spark, crawl_id = pages.sparkSession, uuid.uuid4()
    uri = _archive_uri(spark, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        slices = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        for first_slice in slices:
            fs.create_dir(path)
            name = f"{uuid.uuid4().hex}.warc.gz"
            with fs.open_output_stream(f"{path}/{name}", None, STRIPE_BYTES) as archive:
                for rows in chain([first_slice], slices):
                    entries = rows.to_pylist()
                    for entry in entries:
                        member = encode_record(
                            entry, entry.pop("payload"), crawl_id, date
                        )
                        entry |= {
                            "archive": name,
                            "offset": archive.tell(),
                            "length": len(member),
                        }
                        archive.write(member)
                    yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)
                    if archive.tell() >= archive_bytes:
                        break

    records = _with_record_types(pages, min_revisit_bytes)
    records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: one row per record with page fields, ``archive``, ``offset`` and ``length``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def coalesce_ranges(
    entries: Iterable[dict], gap_bytes: int = GAP_BYTES
) -> Iterator[list[dict]]:
    """Coalesce one archive's index entries, sorted by offset, into one group per range request."""
    group: list[dict] = []
    for entry in entries:
        if group and (
            entry["offset"] - group[-1]["offset"] - group[-1]["length"] > gap_bytes
            or entry["offset"] // STRIPE_BYTES != group[0]["offset"] // STRIPE_BYTES
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _fetch_records(archive: pa.NativeFile, entries: list[dict]) -> pa.RecordBatch:
    start = entries[0]["offset"]
    content = archive.read_at(
        entries[-1]["offset"] + entries[-1]["length"] - start, start
    )
    records = []
    for entry in entries:
        offset = entry["offset"] - start
        records.append(
            record := decode_record(content[offset : offset + entry["length"]])
        )
        if record["payload"] is not None:
            record["payload_digest"] = hashlib.sha256(record["payload"]).hexdigest()
        if record["payload_digest"] != entry["payload_digest"]:
            raise ValueError(
                f"{entry['archive']} differs from its index at {entry['offset']}"
            )
    return pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def read_records(
    selection: DataFrame, folder: str, gap_bytes: int = GAP_BYTES
) -> DataFrame:
    """Read the record for each row of ``selection``, a subset of the index in ``folder``.

    Columns: ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and ``payload``, which is null for a revisit. All values come from the archives.
    The job fails if a payload does not match its digest in the index.
    """
    uri = _archive_uri(selection.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for name, archive_entries in groupby(entries, itemgetter("archive")):
            with fs.open_input_file(f"{path}/{name}") as archive:
                yield from (
                    _fetch_records(archive, group)
                    for group in coalesce_ranges(archive_entries, gap_bytes)
                )

    # Set the partition count explicitly, because AQE would size the tasks by the small index rows.
    stripe = F.floor(F.col("offset") / STRIPE_BYTES)
    return (
        selection.select("archive", "offset", "length", "payload_digest")
        .repartition(get_shuffle_parallelism(selection.sparkSession), "archive", stripe)
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def read_full_records(
    selection: DataFrame, folder: str, gap_bytes: int = GAP_BYTES
) -> DataFrame:
    """Read records like ``read_records``, filling in each revisit's payload from its response.

    The response need not be in ``selection`` and is fetched once for all its revisits. The join is
    salted to avoid skew, since one response may have very many revisits.
    """
    salt = F.pmod(F.hash("page_id"), F.lit(GROUP_SALTS)).alias("salt")
    revisits = selection.where("refers_to IS NOT NULL")
    join_keys = revisits.select("refers_to", salt).distinct()
    originals = read_index(selection.sparkSession, folder).join(
        join_keys.select(F.col("refers_to").alias("page_id")), "page_id", "semi"
    )
    # Force a sort-merge join: Spark would size payloads by their small index rows and broadcast them.
    payloads = read_records(originals, folder, gap_bytes).hint("merge")
    salted_payloads = payloads.selectExpr("page_id AS refers_to", "payload").join(
        join_keys, "refers_to"
    )
    salted_revisits = (
        read_records(revisits, folder, gap_bytes).drop("payload").select("*", salt)
    )
    resolved_revisits = salted_revisits.join(
        salted_payloads.hint("merge"), ["refers_to", "salt"]
    ).drop("salt")
    return read_records(
        selection.where("refers_to IS NULL"), folder, gap_bytes
    ).unionByName(resolved_revisits)
