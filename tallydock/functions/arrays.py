"""Binary search over sorted arrays of range boundaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, lit, when


def count_at_most(sorted_array: Column, value: Column, max_size: int) -> Column:
    """Count the elements of a sorted array that are at most ``value``, using binary search."""
    steps = lit([1 << bit for bit in reversed(range(max_size.bit_length()))])

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return aggregate(steps, lit(0), advance)
