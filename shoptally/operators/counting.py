"""Event counts. Every count uses map-side partial aggregation, so a hot key shuffles little data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptally.functions.areas import clean_area
from shoptally.functions.funnel import STAGES, VIEW, is_event_type, stage_counts


def filter_by_event_type(events: DataFrame, *event_types: str) -> DataFrame:
    """Return the events that have one of the given types."""
    return events.filter(is_event_type(*event_types))


def count_views(events: DataFrame, *keys: Column | str) -> DataFrame:
    """Return ``view_count`` per group. Null keys are grouped like any other value."""
    return (
        filter_by_event_type(events, VIEW)
        .groupBy(*keys)
        .agg(F.count("*").alias("view_count"))
    )


def count_funnel(events: DataFrame, *keys: Column | str) -> DataFrame:
    """Count views, carts and purchases for every group that has any, in a single shuffle."""
    return filter_by_event_type(events, *STAGES).groupBy(*keys).agg(*stage_counts())


def filter_viewed(counts: DataFrame) -> DataFrame:
    """Return the groups with at least one view. Only these are eligible for rankings."""
    return counts.filter(F.col("view_count") > 0)


def count_area_views(events: DataFrame) -> DataFrame:
    """Return ``view_count`` per cleaned ``area`` and ``product_id``."""
    return count_views(events, clean_area().alias("area"), "product_id")


def sum_trailing_views(
    counts: DataFrame, keys: Sequence[str], period_col: str, window_size: int
) -> DataFrame:
    """Return the rolling sum of ``view_count`` over the last ``window_size`` periods, numbered by ``period_col``.

    Only periods whose window contains a view get a row. Counts are shuffled once, before being exploded. Each row
    then emits the windows that end before its key's next row, so no further aggregation is needed.
    """
    window = Window.partitionBy(*keys).orderBy(period_col)
    period = F.col(period_col)
    window_end = F.col("_end")
    lag_columns = {}
    for offset in range(window_size):
        lag_columns[f"_period_{offset}"] = F.lag(period, offset).over(window)
        lag_columns[f"_views_{offset}"] = F.lag("view_count", offset).over(window)
    trailing_views = sum(
        F.when(
            F.col(f"_period_{offset}") > window_end - window_size,
            F.col(f"_views_{offset}"),
        ).otherwise(0)
        for offset in range(window_size)
    )
    return (
        counts.withColumns(
            {
                **lag_columns,
                "_last_end": F.least(period + window_size, F.lead(period).over(window))
                - 1,
            }
        )
        .withColumn("_end", F.explode(F.sequence(period, "_last_end")))
        .select(*keys, window_end.alias(period_col), trailing_views.alias("view_count"))
    )
