"""NumPy helpers for the flat arrays that hold a batch of documents within a task."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Map integers to unsigned 64-bit hashes with the bijective SplitMix64 mixer."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN
    hashes ^= hashes >> 30
    hashes *= _MIX_1
    hashes ^= hashes >> 27
    hashes *= _MIX_2
    hashes ^= hashes >> 31
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, values.dtype if values.itemsize == 8 else np.int64
    )
    nonempty = offsets[:-1] < offsets[1:]
    sums[nonempty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][nonempty], dtype=sums.dtype
    )
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sum_by(values: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sum ``values`` grouped by ``keys``. Return the key columns in ascending order, then sums."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0])
    keys = [key[order] for key in keys]
    offsets = run_offsets(*keys)
    return *(key[offsets[:-1]] for key in keys), segment_sums(values[order], offsets)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than ``np.unique`` on hashes."""
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def _index_mask(hashes: np.ndarray) -> int:
    return (1 << len(hashes).bit_length()) - 1


def approx_argsort(hashes: np.ndarray) -> np.ndarray:
    """Argsort signed hashes, ignoring their lowest ``len(hashes).bit_length()`` bits."""
    # Pack each index into the low bits of its hash, which rarely affect the sort order.
    mask = _index_mask(hashes)
    order = hashes & ~mask
    order |= np.arange(len(hashes), dtype=np.min_scalar_type(~mask))
    order.sort()
    order &= mask
    return order


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort signed hashes, returning the indices and values. Much faster than ``np.argsort``."""
    order = approx_argsort(hashes)
    mask = _index_mask(hashes)
    sorted_hashes = hashes.take(order)
    # Re-sort only the runs that are out of order in their low bits, to avoid a full copy.
    prefixes = distinct(
        sorted_hashes[np.flatnonzero(sorted_hashes[1:] < sorted_hashes[:-1])] & ~mask
    )
    starts = np.searchsorted(sorted_hashes, prefixes)
    indices = concat_ranges(
        starts, np.searchsorted(sorted_hashes, prefixes | mask, "right") - starts
    )
    sorted_indices = indices[np.argsort(sorted_hashes[indices], kind="stable")]
    order[indices], sorted_hashes[indices] = (
        order[sorted_indices],
        sorted_hashes[sorted_indices],
    )
    return order, sorted_hashes


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance, and each value's index into them."""
    encoded = pc.dictionary_encode(pa.array(values))
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def find_indices(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in ``lookup``, or -1 if absent."""
    return pc.index_in(pa.array(values), pa.array(lookup)).fill_null(-1).to_numpy()


def find_hashes(hashes: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    """Return an index of each signed hash in ``lookup``, or -1 if absent.

    Much faster than ``find_indices`` when ``lookup`` is small, but may not return the first match.
    """
    if not len(lookup):
        return np.full(len(hashes), -1)
    slots = np.full(16 << min(len(lookup).bit_length(), 14), -1)
    slots[lookup & len(slots) - 1] = np.arange(len(lookup))
    indices = slots.take(hashes & len(slots) - 1)
    collisions = np.flatnonzero(
        (indices >= 0) & (lookup.take(indices, mode="clip") != hashes)
    )
    indices[collisions] = find_indices(hashes[collisions], lookup)
    return indices


def make_hash_searcher(sorted_hashes: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that acts like ``np.searchsorted`` on ``sorted_hashes[:-1]``.

    Hashes are signed. Most lookups use a bucket index on the high bits instead of a binary search.
    """
    span = int(sorted_hashes[-1]) - int(sorted_hashes[0])
    shift = max(span.bit_length() - len(sorted_hashes).bit_length(), 1)
    min_prefix = sorted_hashes[0] >> shift
    bucket_starts = lengths_to_offsets(
        np.bincount((sorted_hashes >> shift) - min_prefix)
    )[:-1]

    def search(hashes: np.ndarray) -> np.ndarray:
        indices = bucket_starts.take((hashes >> shift) - min_prefix, mode="clip")
        for _ in range(2):
            indices += sorted_hashes.take(indices, mode="clip") < hashes
        unresolved = np.flatnonzero(sorted_hashes.take(indices, mode="clip") < hashes)
        indices[unresolved] = np.searchsorted(sorted_hashes[:-1], hashes[unresolved])
        return indices

    return search


def merge_windows(starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping windows into interval starts and ends. ``starts`` must be ascending."""
    offsets = run_offsets(np.cumsum(np.diff(starts, prepend=starts[:1]) >= size))
    return starts[offsets[:-1]], starts[offsets[1:] - 1] + size


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow array with the raw bytes of each segment."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def release_arrow_memory() -> None:
    """Release Arrow pool memory left by a worker's earlier tasks, since NumPy cannot reuse it."""
    pa.default_memory_pool().release_unused()
