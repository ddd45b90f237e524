"""Column expressions for finding and replacing text spans. Offsets are in code points."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass the result to `body`.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, doubling the stride to stay efficient on long arrays."""

    def scan(items: Column) -> Column:
        steps = F.sequence(
            F.lit(0), F.floor(F.log2(F.greatest(F.size(items), F.lit(1))))
        )
        strides = F.transform(steps, lambda step: F.pow(2, step).cast("int"))
        return F.aggregate(strides, items, apply_stride)

    def apply_stride(items: Column, stride: Column) -> Column:
        return F.transform(
            items,
            lambda x, i: F.when(i < stride, x).otherwise(combine(items[i - stride], x)),
        )

    return let(values, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as (`start`, `end`, `text`) structs.

    `end` is exclusive. The pattern must not match an empty string.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(matches, prefix_scan(lengths, operator.add), build_span)
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    def build_span(match: Column, end: Column) -> Column:
        start = end - F.length(match)
        return F.struct(start.alias("start"), end.alias("end"), match.alias("text"))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each group of overlapping spans with a single `replacement`.

    The spans must be sorted by `start`.
    """

    def rebuild_text(spans: Column, chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(
                F.transform(F.sequence(start, end), make_char_getter(start)), ""
            )

        def make_char_getter(start: Column) -> Callable[[Column], Column]:
            return lambda position: F.when(position > start, chars[position - 1])

        def build_segment(span: Column, i: Column) -> Column:
            segment = F.concat(slice_text(max_ends[i], span.start), F.lit(replacement))
            return F.when(span.start >= max_ends[i], segment)

        tail = slice_text(F.element_at(max_ends, -1), F.size(chars))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)

    def replace(spans: Column) -> Column:
        max_ends = prefix_scan(F.array_prepend(spans.end, 0), F.greatest)
        bindings = F.struct(
            F.split(text, "").alias("letters"), max_ends.alias("reached")
        )
        rebuilt = let(
            bindings, lambda bound: rebuild_text(spans, bound.letters, bound.reached)
        )
        return F.when(F.size(spans) > 0, rebuilt).otherwise(text)

    return let(spans, replace)
