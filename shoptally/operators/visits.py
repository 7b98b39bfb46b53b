"""Gap-based sessionization of device activity into visits."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptally.functions.utc import add_duration, time_bucket_index

VISIT_GAP = timedelta(minutes=30)


def merge_spans(
    spans: DataFrame, key: str, gap: timedelta, **aggregations: Callable[[str], Column]
) -> DataFrame:
    """Merge each key's spans into visits, starting a new visit after more than ``gap`` of inactivity.

    A span has ``started_at`` and ``ended_at``; it may be a single event or an earlier visit.
    ``aggregations`` maps column names to aggregate functions, such as ``F.sum`` or ``F.min``. The
    result has one row per visit, with ``visit_number`` starting at 1 for each key.

    Spans that start in the same time bucket of length ``gap`` always belong to the same visit, so they
    are pre-aggregated. The window then processes one row per bucket, even for hot keys.
    """
    aggregations = {"started_at": F.min, "ended_at": F.max, **aggregations}
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in aggregations.items()]
    window = Window.partitionBy(key).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(key, time_bucket_index("started_at", gap).alias("_slot"))
        .agg(*agg_exprs)
        .withColumn(
            "_after_pause", F.col("started_at") > add_duration(max_previous_end, gap)
        )
        .withColumn("visit_number", F.count_if("_after_pause").over(window) + 1)
        .groupBy(key, "visit_number")
        .agg(*agg_exprs)
    )
