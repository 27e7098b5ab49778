"""Spark SQL expressions for text spans. Offsets are zero-based and measured in code points."""

from __future__ import annotations

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

_MATCHES_TYPE = "array<struct<start: int, end: int, found: string>>"
_SUM_BLOCK_SIZE = 128


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a loop."""
    return transform(array(value), lambda bound_value: func(bound_value))[0]


def find_regex_matches(text: Column, regex: str) -> Column:
    """Return each match's ``start``, ``end`` and ``found`` text. Matches must never be empty."""

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, regex), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(
            bind_once(strides, _cumulative_sums),
            matches,
            lambda end, match: struct(end - length(match), end, match),
        )
        empty_array = array().cast(_MATCHES_TYPE)
        return when(size(matches) > 0, spans.cast(_MATCHES_TYPE)).otherwise(empty_array)

    return bind_once(regexp_extract_all(text, lit(regex), 0), add_offsets)


def complement_spans(starts: Column, ends: Column) -> Column:
    """Return the gaps before, between and after the given spans, which may overlap or be unsorted.

    With starts and ends sorted independently, a gap occurs exactly where an end precedes the next
    start. The last gap has a null ``end``.
    """
    gaps = zip_with(
        array_prepend(sort_array(ends), 0),
        sort_array(starts),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return F.filter(
        gaps, lambda gap: gap["end"].isNull() | (gap["start"] <= gap["end"])
    )


def extract_spans(text: Column, spans: Column) -> Column:
    """Return each span's substring from ``start`` to ``end``. A null ``end`` means end of text."""

    def extract_all(utf32_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            start = 4 * span["start"]
            end = coalesce(4 * span["end"], length(utf32_bytes))
            # The decoder strips a leading byte-order mark, so prepend one to preserve the text's.
            with_bom = concat(
                lit(codecs.BOM_UTF32_BE), utf32_bytes.substr(start + 1, end - start)
            )
            return decode(with_bom, "UTF-32")

        return transform(spans, extract_span)

    # UTF-32 uses four bytes per code point, allowing random access without scanning the text.
    return bind_once(encode(text, "UTF-32"), extract_all)


def concat_spans(text: Column, spans: Column, separator: str) -> Column:
    """Join the substrings selected by :func:`complement_spans`. Null spans leave text unchanged."""
    joined = array_join(extract_spans(text, spans), separator)
    return when(size(spans) > 1, joined).otherwise(text)


def _cumulative_sums(values: Column) -> Column:
    """Compute prefix sums in blocks to avoid copying one growing array on every append."""

    def scan(block: Column, initial: Column) -> Column:
        return aggregate(
            block,
            array(initial).cast("array<int>"),
            lambda acc, value: array_append(acc, element_at(acc, -1) + value),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(scan(totals, lit(0)), 1, size(blocks))
        return zip_with(
            blocks,
            offsets,
            lambda block, offset: F.slice(scan(block, offset), 2, _SUM_BLOCK_SIZE),
        )

    starts = sequence(lit(1), size(values), lit(_SUM_BLOCK_SIZE))
    return flatten(
        bind_once(
            transform(starts, lambda start: F.slice(values, start, _SUM_BLOCK_SIZE)),
            scan_blocks,
        )
    )
