"""Array column helpers designed to avoid quadratic per-row cost."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark would otherwise re-evaluate it for every element in each array function that uses it.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return the indices 0 to `count` - 1, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def array_sum(values: Column) -> Column:
    """Return the sum of an integer array."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an integer array using `combine`, starting from 0.

    Appending to an array copies it, so the scan runs in blocks of about sqrt(length) elements.
    """
    initial = F.array(F.lit(0))

    def scan_step(acc: Column, x: Column) -> Column:
        return F.concat(acc, F.array(combine(F.element_at(acc, -1), x)))

    def scan_in_blocks(items: Column) -> Column:
        length = F.size(items)
        block_size = F.sqrt(length).cast("int") + 1

        def append_block(acc: Column, block_index: Column) -> Column:
            offset = block_index * block_size
            block = F.transform(
                index_range(F.least(block_size, length - offset)),
                lambda i: items[offset + i],
            )
            carry = F.array(F.element_at(F.element_at(acc, -1), -1))
            return F.concat(
                acc,
                F.array(F.slice(F.aggregate(block, carry, scan_step), 2, block_size)),
            )

        block_indices = index_range(F.ceil(length / block_size).cast("int"))
        return F.slice(
            F.flatten(F.aggregate(block_indices, F.array(initial), append_block)),
            1,
            length,
        )

    return let(values, scan_in_blocks)
