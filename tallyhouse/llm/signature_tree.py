"""Signature trees and a dual-tree traversal for set similarity joins.

Each leaf stores one set as a bitmap. Each internal node stores the bitwise OR of its children's
bitmaps and their minimum and maximum set sizes. These give an upper bound on the overlap, and
therefore the similarity, of any two sets under a pair of nodes.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

FANOUT = 4

# Number of 64-bit bitmap words compared per batch.
_WORDS_PER_BATCH = 2**19


class Level(NamedTuple):
    """The nodes at one depth. Node ``i``'s children start at ``FANOUT * i`` in the level below."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


def leaves(
    set_indices: np.ndarray, bit_indices: np.ndarray, sizes: np.ndarray, num_bits: int
) -> Level:
    """Build leaves of ``num_bits`` bits, setting ``bit_indices[i]`` for set ``set_indices[i]``.

    ``sizes`` holds the full set sizes, so tokens absent from the other tree do not need a bit.
    """
    num_words = num_bits // 64 + 1
    bitmaps = np.zeros(len(sizes) * num_words, np.uint64)
    np.bitwise_or.at(
        bitmaps,
        set_indices * num_words + bit_indices // 64,
        1 << (bit_indices % 64).astype(np.uint64),
    )
    return Level(bitmaps.reshape(-1, num_words), sizes, sizes)


def _build_parent_level(level: Level) -> Level:
    child_offsets = np.arange(0, len(level.bitmaps), FANOUT)
    return Level(
        np.bitwise_or.reduceat(level.bitmaps, child_offsets),
        np.minimum.reduceat(level.smallest, child_offsets),
        np.maximum.reduceat(level.largest, child_offsets),
    )


def _may_link(
    left: Level, a: np.ndarray, right: Level, b: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a mask of node pairs whose similarity could reach ``threshold``; exact for leaves."""
    common_bits = np.bitwise_count(left.bitmaps[a] & right.bitmaps[b]).sum(
        axis=1, dtype=np.int64
    )
    max_overlap = np.minimum(common_bits, np.minimum(left.largest[a], right.largest[b]))
    union_size = (
        np.maximum(left.smallest[a], max_overlap)
        + np.maximum(right.smallest[b], max_overlap)
        - max_overlap
    )
    return threshold.denominator * max_overlap >= threshold.numerator * union_size


def find_similar_pairs(
    left: Level, right: Level, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (left, right) leaf indices with Jaccard similarity of at least ``threshold``.

    For a self-join (``left is right``), each pair is yielded once and self-pairs are excluded.
    """
    is_self_join = left is right
    levels = [(left, right)]
    while max(len(side.bitmaps) for side in levels[-1]) > 1:
        levels.append(tuple(map(_build_parent_level, levels[-1])))

    batch_size = max(1, _WORDS_PER_BATCH // (left.bitmaps.shape[1] + FANOUT**2))
    left_offsets, right_offsets = np.divmod(np.arange(FANOUT**2), FANOUT)
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        height, a, b = stack.pop()
        is_candidate = _may_link(levels[height][0], a, levels[height][1], b, threshold)
        if height == 0:
            is_candidate &= (a != b) | (not is_self_join)
            yield a[is_candidate], b[is_candidate]
            continue

        a = (a[is_candidate, None] * FANOUT + left_offsets).ravel()
        b = (b[is_candidate, None] * FANOUT + right_offsets).ravel()
        num_left, num_right = (len(side.bitmaps) for side in levels[height - 1])
        is_valid = (a < num_left) & (b < num_right) & ((a <= b) | (not is_self_join))
        a, b = a[is_valid], b[is_valid]
        for start in range(0, len(a), batch_size):
            stack.append(
                (
                    height - 1,
                    a[start : start + batch_size],
                    b[start : start + batch_size],
                )
            )
