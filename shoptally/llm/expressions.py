"""Text and array column expressions that avoid Python UDFs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark re-evaluates expressions in a lambda for every element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def cumulative_sums(numbers: Column) -> Column:
    """Compute the prefix sums of a non-empty array by stride doubling; appending one at a time would be quadratic."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def compute_prefix_sums(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values)).cast("int")),
            values,
            add_shifted,
        )

    return let(numbers, compute_prefix_sums)


def regex_match_spans(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as structs of ``match``, ``start`` and exclusive ``end`` in code points."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = F.when(F.size(matches) > 0, cumulative_sums(segment_lengths)).otherwise(
            F.array()
        )
        return F.zip_with(
            matches,
            ends,
            lambda match, end: F.struct(
                match.alias("match"),
                (end - F.length(match)).alias("start"),
                end.alias("end"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of span structs, each with a ``start`` and an exclusive ``end``."""
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
