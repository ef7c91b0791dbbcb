"""Compressed integer columns for shuffles and tables that would otherwise exceed the corpus size.

A block is one Spark row holding a task's records of one ``kind`` for one ``shard``. Columns are
split into byte planes before compression, so small values take only a few bits regardless of dtype.
"""

import struct
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import run_offsets

SCHEMA = "shard int, kind int, columns array<binary>"
ShuffleBlock = tuple[int, int, list[bytes]]

_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int32(), "kind": pa.int32(), "columns": pa.list_(pa.binary())}
)
# Each column's header stores its length and number of byte planes.
_HEADER_FORMAT = "<IB"


def _encode(column: np.ndarray) -> bytes:
    column = np.ascontiguousarray(column, "<i8")
    width = (int(column.view(np.uint64).max(initial=0)).bit_length() + 7) // 8
    planes = np.ascontiguousarray(column.view(np.uint8).reshape(-1, 8)[:, :width].T)
    return struct.pack(_HEADER_FORMAT, len(column), width) + pa.compress(
        planes.ravel(), "zstd", True
    )


def _decode(blobs: Sequence[bytes]) -> np.ndarray:
    shapes = [struct.unpack_from(_HEADER_FORMAT, blob) for blob in blobs]
    buffer = np.zeros((sum(length for length, _ in shapes), 8), np.uint8)
    start = 0
    for blob, (length, width) in zip(blobs, shapes, strict=True):
        content = pa.decompress(
            blob[struct.calcsize(_HEADER_FORMAT) :], length * width, "zstd", True
        )
        for byte_index, plane in enumerate(
            np.frombuffer(content, np.uint8).reshape(width, length)
        ):
            buffer[start : start + length, byte_index] = plane
        start += length
    return buffer.ravel().view("<i8")


def pack(shard: int, kind: int, columns: Iterable[np.ndarray]) -> ShuffleBlock:
    """Encode columns into a block. The columns may differ in length."""
    return int(shard), kind, [_encode(column) for column in columns]


def unpack(*blocks: ShuffleBlock) -> list[np.ndarray]:
    """Decode blocks of the same kind, concatenating each column into an int64 array."""
    return [
        _decode(blobs)
        for blobs in zip(*(columns for _, _, columns in blocks), strict=True)
    ]


def group_indices_by_shard(shard_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-empty shard's ID and its record indices in ascending order."""
    downcast_ids = shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0)))
    order = np.argsort(downcast_ids, kind="stable")
    for start, end in pairwise(run_offsets(downcast_ids[order])):
        yield downcast_ids[order[start]], order[start:end]


def to_rows(blocks: Iterable[ShuffleBlock]) -> pa.Table:
    """Convert blocks to an Arrow table matching ``SCHEMA``."""
    return pa.table(
        list(zip(*blocks, strict=True)) or [[], [], []], schema=_ARROW_SCHEMA
    )


def group_by_kind(rows: pa.Table | pa.RecordBatch) -> dict[int, list[ShuffleBlock]]:
    """Group the blocks in ``rows`` by kind."""
    blocks_by_kind = {}
    for block in zip(
        *(rows[name].to_pylist() for name in _ARROW_SCHEMA.names), strict=True
    ):
        blocks_by_kind.setdefault(block[1], []).append(block)
    return blocks_by_kind
