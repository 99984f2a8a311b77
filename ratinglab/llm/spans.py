"""Find and replace text spans using built-in column functions.

Positions are zero-based code point offsets, and a span's end is exclusive. Running time is nearly
linear in the text length, regardless of the number of spans.
"""

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratinglab.llm.expressions import let, prefix_scan

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as ``value``, ``start`` and ``end``.

    The pattern must not match the empty string.
    """

    def add_offsets(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(lengths, operator.add),
            lambda end, i: F.struct(
                values[i].alias("value"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
            ),
        )

    values = F.regexp_extract_all(text, F.lit(pattern), 0).alias("values")
    return let(F.struct(values, F.split(text, pattern).alias("gaps")), add_offsets)


def span(kind: Column, match: Column) -> Column:
    """Build a span of the given kind from a match's offsets."""
    return F.struct(
        kind.alias("kind"), match["start"].alias("start"), match["end"].alias("end")
    )


def sort_spans(spans: Column) -> Column:
    """Sort spans by start offset, preserving the order of ties."""
    keyed = F.transform(spans, lambda s, i: F.struct(s["start"], i, s.alias("span")))
    return F.sort_array(keyed)["span"]


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end``."""
    parts = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(parts, ",")


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``[KIND]``. ``spans`` must be a column sorted by start.

    Overlapping spans are merged and take the first span's kind. The text is sliced as UTF-32, whose
    fixed width allows direct indexing instead of scanning from the start for each slice.
    """

    def build_masked_text(parts: Column) -> Column:
        utf32_bytes = parts["wide"]
        max_ends = parts["covered"]

        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), slice_bytes), "UTF-32")

        def build_segment(s: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            mask = F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
            return F.when(
                s["start"] >= prev_end, F.concat(slice_text(prev_end, s["start"]), mask)
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    max_ends = prefix_scan(spans["end"], F.greatest).alias("covered")
    parts = F.struct(F.encode(text, "UTF-32").alias("wide"), max_ends)
    return F.when(F.size(spans) > 0, let(parts, build_masked_text)).otherwise(text)
