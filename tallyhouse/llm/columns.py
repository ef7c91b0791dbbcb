"""Building blocks for column expressions over arrays of any length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK_SIZE = 256


def let(body: Callable[..., Column], *values: Column) -> Column:
    """Return ``body(*values)``, evaluating each value only once.

    Inside a lambda, Spark would otherwise re-evaluate an outer expression for every element.
    """
    bindings = F.struct(*(value.alias(f"v{i}") for i, value in enumerate(values)))
    return F.transform(
        F.array(bindings),
        lambda bound: body(*(bound[f"v{i}"] for i in range(len(values)))),
    )[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running result of ``combine`` over an array of integers, starting from 0.

    Appending copies the whole array, so results are accumulated in blocks.
    """

    def append_result(acc: Column, value: Column) -> Column:
        return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

    def scan(values: Column) -> Column:
        def append_block(blocks: Column, start: Column) -> Column:
            carry = F.slice(F.element_at(blocks, -1), -1, 1)
            block = F.aggregate(
                F.slice(values, start, _SCAN_BLOCK_SIZE), carry, append_result
            )
            return F.concat(blocks, F.array(F.slice(block, 2, _SCAN_BLOCK_SIZE)))

        starts = F.sequence(
            F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_SCAN_BLOCK_SIZE)
        )
        blocks = F.aggregate(starts, F.array(F.array(F.lit(0))), append_block)
        return F.slice(F.flatten(blocks), 2, F.size(values))

    return let(scan, values)
