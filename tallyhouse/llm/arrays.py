"""Array column expressions whose per-row cost scales linearly with text length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    ceil,
    coalesce,
    element_at,
    flatten,
    get,
    greatest,
    inline,
    lit,
    sequence,
    size,
    transform,
    when,
    zip_with,
)

SCAN_BLOCK_SIZE = 256

Combine = Callable[[Column, Column], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    A named column does not guarantee this: the optimizer may inline its expression into a lambda,
    where it is re-evaluated for every element.
    """
    return transform(array(value), lambda x: body(x))[0]


def expand_struct(struct: Column) -> Column:
    """Expand a struct into separate columns, evaluating it once regardless of downstream use."""
    return inline(array(struct))


def index_range(count: Column) -> Column:
    """Return the array ``0 .. count - 1``, or an empty array if ``count`` is not positive."""
    empty_array = array().cast("array<int>")
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(empty_array)


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def exclusive_scan(numbers: Column, combine: Combine) -> Column:
    """Compute the exclusive prefix scan of non-negative integers, starting from 0.

    Appending to an array copies it, so the scan runs block by block.
    """

    def scan(values: Column, initial: Column) -> Column:
        prefixes = aggregate(
            values,
            array(initial),
            lambda acc, x: array_append(acc, combine(element_at(acc, -1), x)),
        )
        return F.slice(prefixes, 1, size(values))

    def split_into_blocks(values: Column) -> Column:
        indices = index_range(ceil(size(values) / SCAN_BLOCK_SIZE).cast("int"))
        return transform(
            indices, lambda i: F.slice(values, i * SCAN_BLOCK_SIZE + 1, SCAN_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        block_totals = transform(
            blocks,
            lambda block: aggregate(block, lit(0), lambda acc, x: combine(acc, x)),
        )
        block_prefixes = let(block_totals, lambda totals: scan(totals, lit(0)))
        return flatten(zip_with(blocks, block_prefixes, scan))

    return let(let(numbers, split_into_blocks), scan_blocks)


def group_overlapping_spans(spans: Column) -> Column:
    """Group ``start, end`` structs, sorted by start, into runs of transitively overlapping spans."""

    def group_spans(spans: Column) -> Column:
        def find_group_starts(max_ends: Column) -> Column:
            return F.filter(
                index_range(size(spans)), lambda i: spans[i]["start"] >= max_ends[i]
            )

        def split_into_groups(group_starts: Column) -> Column:
            def slice_group(start: Column, index: Column) -> Column:
                next_start = coalesce(get(group_starts, index + 1), size(spans))
                return F.slice(spans, start + 1, next_start - start)

            return transform(group_starts, slice_group)

        ends = transform(spans, lambda span: span["end"])
        return let(
            let(exclusive_scan(ends, greatest), find_group_starts), split_into_groups
        )

    return let(spans, group_spans)


def extent(group: Column) -> Column:
    """Return the overall ``start`` and ``end`` of a group from ``group_overlapping_spans``."""
    end = array_max(transform(group, lambda span: span["end"]))
    return F.struct(group[0]["start"].alias("start"), end.alias("end"))


def slices_between_spans(values: Column, spans: Column) -> Column:
    """Return the array slices before, between and after sorted, non-overlapping spans."""

    def slice_gap(index: Column) -> Column:
        start = coalesce(get(spans, index - 1)["end"], lit(0))
        end = coalesce(get(spans, index)["start"], size(values))
        return F.slice(values, start + 1, end - start)

    return transform(index_range(size(spans) + 1), slice_gap)
