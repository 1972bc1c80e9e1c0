"""Building blocks for algorithms written as SQL array expressions."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    element_at,
    flatten,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

# Appending to an array copies it, so long arrays are scanned in chunks of this size.
_CHUNK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. A plain column would be re-evaluated at every reference."""
    return transform(array(value), lambda bound: body(bound))[0]


def build_struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])


def array_indices(values: Column) -> Column:
    """Return the zero-based indices of an array."""
    return transform(values, lambda _, index: index)


def group_sorted_runs(values: Column, key: Callable[[Column], Column]) -> Column:
    """Sort an array and split it into runs of equal ``key``, which must be a prefix of the sort order."""

    def split_runs(ordered: Column) -> Column:
        def slice_runs(starts: Column) -> Column:
            return transform(
                starts,
                lambda pos, i: F.slice(
                    ordered, pos + 1, coalesce(get(starts, i + 1), size(ordered)) - pos
                ),
            )

        return let(
            F.filter(
                array_indices(ordered),
                lambda i: (i == 0) | (key(ordered[i]) != key(ordered[i - 1])),
            ),
            slice_runs,
        )

    return let(sort_array(values), split_runs)


def cumulative_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the inclusive prefix sums of an integer array, or its scan under another associative operator."""
    zero = lit(0).cast("long")

    def scan_from(start: Column, elements: Column) -> Column:
        def append_next(acc: Column, x: Column) -> Column:
            return array_append(acc, combine(element_at(acc, -1), x))

        return aggregate(elements, array(start), append_next)

    def split_chunks(elements: Column) -> Column:
        offsets = sequence(lit(0), size(elements), lit(_CHUNK_SIZE))
        return transform(
            offsets, lambda offset: F.slice(elements, offset + 1, _CHUNK_SIZE)
        )

    def scan_chunks(chunks: Column) -> Column:
        totals = transform(
            chunks, lambda chunk: aggregate(chunk, zero, lambda acc, x: combine(acc, x))
        )
        starts = F.slice(scan_from(zero, totals), 1, size(chunks))
        return flatten(
            zip_with(
                starts,
                chunks,
                lambda start, chunk: F.slice(scan_from(start, chunk), 2, _CHUNK_SIZE),
            )
        )

    return let(let(values, split_chunks), scan_chunks)
