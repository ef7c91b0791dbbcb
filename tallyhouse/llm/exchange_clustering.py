"""Distributed exchange clustering on a table of bigram counts (Uszkoreit and Brants, 2008).

Each unit in turn moves to the class that maximizes the likelihood of the class bigram model. Units
are split into partitions that are processed in parallel, after which the exact class counts are
recomputed. Rare units barely affect those counts, so a partition reassigns a block of them at once,
scoring each unit on its own neighbours.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import run_offsets
from tallyhouse.llm.shards import RecordLayout, by_shard
from tallyhouse.sources.workspace import materialize

MIN_PARTITIONS = 8
UNIT_BITS = 31

_BATCHES_PER_FLUSH = 16
# Maximum units per block, and the fraction of all occurrences within which they must all start.
_BLOCK_UNITS, _BLOCK_SHARE = 256, 2**-14

_NEIGHBOURS = RecordLayout(
    unit=np.int32, other=np.int32, follows=np.bool_, count=np.int64
)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def log_likelihood(pairs: np.ndarray) -> float:
    """Return the part of the corpus log likelihood that depends on class bigram counts ``pairs``."""
    return _x_log_x(pairs).sum() - 2 * _x_log_x(pairs.sum(axis=1)).sum()


def _partition_bigrams(bigrams: DataFrame, n_partitions: int) -> DataFrame:
    """Return one packed row per partition with its units' left and right neighbours, by unit."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Buffer several batches so that each packed row holds more records.
        while buffered := list(islice(batches, _BATCHES_PER_FLUSH)):
            rows = pa.Table.from_batches(buffered)
            first, second = np.divmod(rows["key"].to_numpy(), 1 << UNIT_BITS)
            units = np.concatenate([first, second])
            neighbours = np.concatenate([second, first])
            follows = np.arange(len(units)) < len(first)
            counts = np.tile(rows["count"], 2)
            yield _NEIGHBOURS.pack(
                units % n_partitions, units, neighbours, follows, counts
            )

    def sort_partition(rows: pa.Table) -> pa.Table:
        units, neighbours, follows, counts = _NEIGHBOURS.unpack(rows)
        order = np.argsort(
            (units.astype(np.int64) << 1 | follows) << UNIT_BITS | neighbours
        )
        columns = [column[order] for column in (units, neighbours, follows, counts)]
        return _NEIGHBOURS.table(columns[0] % n_partitions, *columns)

    packed = bigrams.mapInArrow(pack_batches, _NEIGHBOURS.schema)
    return materialize(
        by_shard(packed, n_partitions).applyInArrow(sort_partition, packed.schema)
    )


def _count_class_bigrams(
    n_classes: int, classes: np.ndarray, team: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat indices of the class bigram matrix and their counts in partition ``team``."""
    units, neighbours, follows, counts = _NEIGHBOURS.unpack(team)
    cells = (
        classes[units[follows]].astype(np.int64) * n_classes
        + classes[neighbours[follows]]
    )
    return np.arange(n_classes**2), np.bincount(cells, counts[follows], n_classes**2)


def _side_gains(
    pairs: np.ndarray,
    current: np.ndarray,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    loops: np.ndarray,
) -> np.ndarray:
    """Return the gain from adding each unit's ``outgoing`` counts to each row of ``pairs``.

    Gains are computed with the unit removed from its ``current`` class.
    """
    # Removing a unit subtracts all its incoming counts from its current class's column. In any
    # other column, only the cell in its current class's row changes.
    is_current = current[:, None] == np.arange(len(pairs))
    intra_class = outgoing[is_current][:, None]
    remaining = (
        pairs.T[current] - incoming - is_current * (intra_class + loops[:, None])
    )
    gains = _x_log_x(remaining + intra_class) - _x_log_x(remaining)

    units, neighbour_classes = np.nonzero(outgoing * ~is_current)
    counts = outgoing[units, neighbour_classes]
    totals = pairs[current[units], neighbour_classes]
    _, unique_indices, inverse = np.unique(
        counts * len(pairs) + neighbour_classes, True, True
    )
    columns = pairs.T[neighbour_classes[unique_indices]] + counts[unique_indices, None]
    deltas = (_x_log_x(columns) - _x_log_x(pairs.T)[neighbour_classes[unique_indices]])[
        inverse
    ]
    deltas[np.arange(len(units)), current[units]] = _x_log_x(totals) - _x_log_x(
        totals - counts
    )
    starts = run_offsets(units)[:-1]
    gains[units[starts]] += np.add.reduceat(deltas, starts)
    return gains


def _likelihood_gains(
    pairs: np.ndarray,
    current: np.ndarray,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    loops: np.ndarray,
) -> np.ndarray:
    """Return the log likelihood gain from adding each unit to each class.

    Gains are computed with the unit removed from its ``current`` class.
    """
    gains = _side_gains(pairs, current, outgoing, incoming, loops)
    gains += _side_gains(pairs.T, current, incoming, outgoing, loops)
    is_current = current[:, None] == np.arange(len(pairs))
    loops = loops[:, None]
    occurrences = outgoing.sum(axis=1, keepdims=True) + loops
    class_counts = pairs.sum(axis=1) - is_current * occurrences
    diagonal = np.diag(pairs) - is_current * (outgoing + incoming + loops)
    return (
        gains
        + (_x_log_x(diagonal + outgoing + incoming + loops) + _x_log_x(diagonal))
        - (_x_log_x(diagonal + outgoing) + _x_log_x(diagonal + incoming))
        - 2 * (_x_log_x(class_counts + occurrences) - _x_log_x(class_counts))
    )


def _sweep(
    pairs: np.ndarray, classes: np.ndarray, team: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Move each unit in partition ``team`` to its best class.

    Return the units whose class changed, and their new classes.
    """
    units, neighbours, follows, counts = _NEIGHBOURS.unpack(team)
    updated, pairs, n_classes = classes.copy(), pairs.copy(), len(pairs)
    offsets = run_offsets(units)[int(units[0] == 0) :]
    shares = (np.cumsum(counts) - counts)[offsets[:-1]] / (2 * pairs.sum())
    block_offsets = run_offsets(
        shares // _BLOCK_SHARE, np.arange(len(shares)) // _BLOCK_UNITS
    )
    for start, end in pairwise(block_offsets):
        block = units[offsets[start:end]]
        span = slice(offsets[start], offsets[end])
        rows = np.repeat(np.arange(len(block)), np.diff(offsets[start : end + 1]))
        weights = counts[span]
        is_self_loop = units[span] == neighbours[span]
        cells = (follows[span] * len(block) + rows) * n_classes + updated[
            neighbours[span]
        ]
        neighbour_counts = np.bincount(
            cells, weights * ~is_self_loop, 2 * len(block) * n_classes
        )
        incoming, outgoing = neighbour_counts.reshape(2, -1, n_classes)
        current = updated[block]
        loops = np.bincount(rows, weights * is_self_loop) / 2
        updated[block] = 1 + np.argmax(
            _likelihood_gains(pairs, current, outgoing, incoming, loops)[:, 1:], axis=1
        )
        _update_bigram_counts(pairs, current, -outgoing, -incoming, -loops)
        _update_bigram_counts(pairs, updated[block], outgoing, incoming, loops)
    changed = np.flatnonzero(updated != classes)
    return changed, updated[changed]


def _update_bigram_counts(
    pairs: np.ndarray,
    classes: np.ndarray,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    loops: np.ndarray,
) -> None:
    np.add.at(pairs, classes, outgoing)
    np.add.at(pairs.T, classes, incoming)
    np.add.at(pairs, (classes, classes), loops)


def _map_partitions(
    partitions: DataFrame, func: Callable, classes: np.ndarray
) -> DataFrame:
    """Apply ``func`` to ``classes`` and each partition, returning (``place``, ``value``) rows."""
    classes_bc = partitions.sparkSession.sparkContext.broadcast(classes)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            indices, values = func(classes_bc.value, partition)
            columns = [indices.astype(np.int32), values.astype(np.int64)]
            yield pa.record_batch(columns, ["place", "value"])

    return partitions.mapInArrow(process_batches, "place int, value long")


def _apply_updates(values: np.ndarray, updates: DataFrame) -> np.ndarray:
    indices, new_values = (column.to_numpy() for column in updates.toArrow().columns)
    values = values.copy()
    values[indices] = new_values
    return values


def cluster_units(
    bigrams: DataFrame,
    n_units: int,
    n_classes: int,
    max_sweeps: int,
    n_partitions: int = MIN_PARTITIONS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit's class and the matrix of class bigram counts.

    ``bigrams`` has a ``count`` per ``key``, which packs two units of ``UNIT_BITS`` bits. Unit 0 is
    the text boundary and the only member of class 0. Simultaneous moves can lower the likelihood,
    so the most likely assignment seen in up to ``max_sweeps`` sweeps is returned.
    """
    if n_classes < 2 or n_units > 1 << UNIT_BITS:
        raise ValueError(
            f"clustering takes two classes or more, and up to 2^{UNIT_BITS} units"
        )
    partitions = _partition_bigrams(bigrams, n_partitions)

    def with_bigram_counts(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        partial_counts = _map_partitions(
            partitions, partial(_count_class_bigrams, n_classes), classes
        )
        counts = _apply_updates(
            np.zeros(n_classes**2), partial_counts.groupBy("place").agg(F.sum("value"))
        )
        return classes, counts.reshape(n_classes, n_classes)

    initial_classes = np.append(0, 1 + np.arange(n_units - 1) % (n_classes - 1))
    history = [
        with_bigram_counts(initial_classes.astype(np.min_scalar_type(n_classes)))
    ]
    for _ in range(max_sweeps):
        classes, pairs = history[-1]
        updated = _apply_updates(
            classes, _map_partitions(partitions, partial(_sweep, pairs), classes)
        )
        if np.array_equal(updated, classes):
            break
        history.append(with_bigram_counts(updated))
    return max(history, key=lambda state: log_likelihood(state[1]))
