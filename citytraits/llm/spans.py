"""Column expressions for removing spans from a string or an array.

Spans are given as two ascending arrays of zero-based offsets: starts and exclusive ends. Adjacent spans may overlap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drop_nested(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Drop rows whose span is contained in another span with the same key."""
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(start_col, F.desc(end_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_max_end = F.coalesce(F.max(end_col).over(preceding), F.lit(0))
    return (
        df.withColumn("reached", prev_max_end)
        .filter(F.col(end_col) > F.col("reached"))
        .drop("reached")
    )


def between(
    starts: Column,
    ends: Column,
    length: Column,
    gap_fn: Callable[[Column, Column], Column],
) -> Column:
    """Map ``gap_fn(position, size)`` over the gaps before, between and after the spans. Positions are one-based."""
    return F.zip_with(
        F.array_prepend(ends, 0),
        F.array_append(starts, length),
        lambda start, end: gap_fn(start + 1, F.greatest(end - start, F.lit(0))),
    )


def covered_length(starts: Column, ends: Column) -> Column:
    """Count the positions covered by at least one span. Returns 0 for null input."""
    last_end = F.try_element_at(ends, F.lit(-1))
    gaps = between(starts, ends, last_end, lambda _, size: size)
    return F.coalesce(
        last_end - F.aggregate(gaps, F.lit(0), lambda total, size: total + size),
        F.lit(0),
    ).cast("bigint")
