"""Column expressions for regex match spans. Offsets are 0-based code point positions, end exclusive."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchmill.functions.columns import eval_once

# Appending copies the array, so long arrays are scanned in blocks of this size.
_SCAN_BLOCK_SIZE = 256

CombineFn = Callable[[Column, Column], Column]


def find_all(text: Column, pattern: str, context_chars: int = 0) -> Column:
    """Return the leftmost non-overlapping matches, each with its ``start``, ``end`` and ``value``.

    ``before`` and ``after`` hold up to ``context_chars`` characters on either side, stopping at the adjacent
    match. Spark does not report match offsets, so they are computed as a prefix sum of the match and gap
    lengths. A text with no matches is scanned only once. The pattern must not match the empty string.
    """

    def build_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        return F.transform(
            matches,
            lambda value, index: F.struct(
                (ends[index] - F.length(value)).alias("start"),
                ends[index].alias("end"),
                value.alias("value"),
                F.right(gaps[index], F.lit(context_chars)).alias("before"),
                F.left(gaps[index + 1], F.lit(context_chars)).alias("after"),
            ),
        )

    def locate_matches(matches: Column, gaps: Column) -> Column:
        strides = F.transform(
            matches, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return eval_once(
            prefix_scan(strides, operator.add),
            lambda ends: build_spans(matches, gaps, ends),
        )

    return eval_once(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: eval_once(
            F.when(F.size(matches) > 0, F.split(text, pattern)),
            lambda gaps: locate_matches(matches, gaps),
        ),
    )


def prefix_scan(values: Column, combine: CombineFn) -> Column:
    """Return the inclusive prefix scan of an integer array. 0 must be the identity element of ``combine``."""

    def scan(block: Column, initial: Column) -> Column:
        return F.aggregate(
            block,
            F.array(initial),
            lambda acc, value: F.array_append(
                acc, combine(F.element_at(acc, -1), value)
            ),
        )

    def split_into_blocks(array: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(array), F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(array, start + 1, _SCAN_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda a, b: combine(a, b)),
        )
        return eval_once(
            scan(totals, F.lit(0)),
            lambda prefixes: F.transform(
                blocks,
                lambda block, index: F.slice(
                    scan(block, prefixes[index]), 2, _SCAN_BLOCK_SIZE
                ),
            ),
        )

    return F.flatten(eval_once(eval_once(values, split_into_blocks), scan_blocks))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, e.g. ``<email>``. Spans may overlap. Null text stays null."""

    def build_redacted_text(
        chars: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def gap_text(span_count: Column, end: Column) -> Column:
            """Return the text between the first ``span_count`` spans and ``end``."""
            start = F.zeroifnull(F.get(max_ends, span_count - 1))
            return F.array_join(
                F.slice(chars, start + 1, F.greatest(end - start, F.lit(0))), ""
            )

        def replace_span(span: Column, index: Column) -> Column:
            is_disjoint = span.start >= F.zeroifnull(F.get(max_ends, index - 1))
            return F.when(
                is_disjoint,
                F.concat(
                    gap_text(index, span.start), F.lit("<"), span.kind, F.lit(">")
                ),
            )

        return F.concat(
            F.array_join(F.transform(sorted_spans, replace_span), ""),
            gap_text(F.size(sorted_spans), F.size(chars)),
        )

    def redact_sorted_spans(sorted_spans: Column) -> Column:
        redacted = eval_once(
            F.split(text, ""),
            lambda chars: eval_once(
                prefix_scan(sorted_spans.end, F.greatest),
                lambda max_ends: build_redacted_text(chars, sorted_spans, max_ends),
            ),
        )
        return F.when(F.size(sorted_spans) > 0, redacted).otherwise(text)

    def to_sort_key(span: Column) -> Column:
        return F.struct(
            span.start.alias("start"), span.end.alias("end"), span.kind.alias("kind")
        )

    return eval_once(F.sort_array(F.transform(spans, to_sort_key)), redact_sorted_spans)
