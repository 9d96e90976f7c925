"""Array expressions whose cost scales linearly with array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SCAN_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Scan an integer array, starting from 0; element ``i`` is the fold of the first ``i`` values.

    Appending to an array copies it, so the scan runs in small blocks to limit copying.
    """

    def scan_block(scanned_blocks: Column, block: Column) -> Column:
        block_scan = F.aggregate(
            block,
            F.slice(F.element_at(scanned_blocks, -1), -1, 1),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )
        return F.array_append(scanned_blocks, F.slice(block_scan, 2, SCAN_BLOCK_SIZE))

    def split_into_blocks(array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(array) + 1, F.lit(SCAN_BLOCK_SIZE))
        return F.transform(starts, lambda start: F.slice(array, start, SCAN_BLOCK_SIZE))

    initial_value = F.array(F.array(F.lit(0))).cast("array<array<int>>")
    return F.flatten(
        F.aggregate(let(values, split_into_blocks), initial_value, scan_block)
    )
