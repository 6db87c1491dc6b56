"""Column expressions over arrays of spans: structs with a zero-based ``start`` and an exclusive ``end``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if a lambda references it for every element."""
    return F.transform(F.array(value), body)[0]


def span(start: Column, end: Column) -> Column:
    """Build a span struct."""
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into disjoint spans in ascending order.

    Starts and ends are sorted independently; there is a gap wherever a start exceeds the previous end.
    """

    def merge_sorted(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    sorted_bounds = F.struct(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["end"]).alias("ends"),
    )
    return let(
        sorted_bounds, lambda bounds: merge_sorted(bounds["starts"], bounds["ends"])
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, x: acc + x["end"] - x["start"]
    )


def split_around_spans(elements: Column, spans: Column) -> Column:
    """Return the elements outside all spans, as one array before each span and one after the last.

    Spans must be ordered by start and may overlap.
    """

    def slice_gaps(array: Column) -> Column:
        starts = F.array_prepend(F.sort_array(spans["end"]), 0)
        ends = F.array_append(spans["start"], F.size(array))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.slice(
                array, start + 1, F.greatest(end - start, F.lit(0))
            ),
        )

    return let(elements, slice_gaps)


def replace_spans(
    text: Column,
    spans: Column,
    replacement_fn: Callable[[Column], Column] = lambda _: F.lit(""),
) -> Column:
    """Replace each span of code points in ``text`` with ``replacement_fn(span)``. Null text stays null."""
    segments = split_around_spans(F.split(text, ""), spans)
    replacements = F.transform(spans, replacement_fn)
    parts = F.zip_with(
        segments,
        replacements,
        lambda characters, replacement: F.concat_ws("", characters, replacement),
    )
    return F.when(F.size(spans) > 0, F.array_join(parts, "")).otherwise(text)
