"""Column expressions for arrays of spans. A span is a struct of `start` (inclusive) and `end` (exclusive)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    get,
    length,
    lit,
    named_struct,
    sort_array,
    substring,
    zip_with,
)

from rankcast.llm.corpus import let


def span(start: Column | str, end: Column | str) -> Column:
    return named_struct(lit("start"), start, lit("end"), end)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, sorted by start. A merged span ends where no input span is still open."""

    def merge_sorted(bounds: Column) -> Column:
        starts, ends = bounds["start"], bounds["end"]
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(get(ends, i - 1) < start, lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(merged_starts, merged_ends, span)

    return let(span(sort_array(spans["start"]), sort_array(spans["end"])), merge_sorted)


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of the spans, which must already be merged."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def remove_spans(content: Column, spans: Column) -> Column:
    """Remove spans from a binary value. The spans must already be merged."""
    gaps = array_prepend(spans["end"], 0), array_append(spans["start"], length(content))

    def concat_gaps(data: Column) -> Column:
        parts = zip_with(
            *gaps,
            lambda start, end: substring(data, start + 1, end - start).cast("string")
        )
        return array_join(parts, "").cast("binary")

    return let(content, concat_gaps)
