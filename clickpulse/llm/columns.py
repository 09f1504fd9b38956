"""Column expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 64


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and use it in another expression."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running_sums(lengths: Column) -> Column:
    """The sum of each element of an array of longs and all before it. Whole
    blocks are summed first, so that no array is copied for every element."""
    total = lambda values: F.aggregate(values, F.lit(0).cast("bigint"), lambda done, x: done + x)
    block = lambda i: F.floor(i / BLOCK).cast("int")

    def within(steps: Column) -> Column:
        before = F.aggregate(
            F.sequence(F.lit(0), block(F.size(steps) - 1)), F.array(F.lit(0).cast("bigint")),
            lambda done, i: F.array_append(done, F.element_at(done, -1) + total(F.slice(steps, i * BLOCK + 1, BLOCK))))
        return let(before, lambda sums: F.transform(steps, lambda _, i: sums[block(i)] + total(
            F.slice(steps, block(i) * BLOCK + 1, i % BLOCK + 1))))

    return let(lengths, within)
