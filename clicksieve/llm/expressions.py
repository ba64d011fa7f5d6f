"""Column expression helpers that run entirely in the JVM and scale to long arrays."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` references it, including from inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def long_array(values: Sequence[int]) -> Column:
    """Build an ``array<bigint>`` literal with a single Spark call instead of one per element."""
    return F.expr(
        f"cast(array({', '.join(f'{int(value)}L' for value in values)}) as array<bigint>)"
    )


def search_sorted(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the elements of ascending ``sorted_values`` that are at most ``value``, using binary search."""
    sorted_array = long_array(sorted_values)
    steps = F.lit([1 << bit for bit in range(len(sorted_values).bit_length(), -1, -1)])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda count, step: F.when(
            F.get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count),
    )


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Fold n integers with ``combine``, starting from 0, and return all n + 1 accumulator values.

    Appending copies the array, so a single fold would be O(n^2). This scans chunks of sqrt(n) and concatenates them.
    """

    def scan(values: Column) -> Column:
        size = F.size(values)
        chunk_size = F.sqrt(size).cast("int") + 1

        def scan_element(acc: Column, index: Column) -> Column:
            return F.array_append(
                acc, combine(F.element_at(acc, -1), F.get(values, index))
            )

        def scan_chunk(acc: Column, start: Column) -> Column:
            indices = F.sequence(start, F.least(start + chunk_size, size) - 1)
            return F.concat(
                acc,
                F.slice(
                    F.aggregate(indices, F.slice(acc, -1, 1), scan_element),
                    2,
                    chunk_size,
                ),
            )

        initial = F.array(F.lit(0)).cast("array<int>")
        return F.when(
            size > 0,
            F.aggregate(
                F.sequence(F.lit(0), size - 1, chunk_size), initial, scan_chunk
            ),
        ).otherwise(initial)

    return let(numbers, scan)
