"""Event deduplication for at-least-once delivery."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_events(
    events: DataFrame, columns: Sequence[str], condition: Column | None = None
) -> DataFrame:
    """Return ``event_id`` and ``columns`` from each event's earliest delivery, if it satisfies ``condition``.

    A redelivery may differ from the first delivery, so the filter cannot be applied before
    deduplication. For rows that fail it, only the id and timestamp are shuffled.
    """
    payload = (
        F.struct(*columns)
        if condition is None
        else F.when(condition, F.struct(*columns))
    )
    return (
        events.select("event_id", "received_at", payload.alias("content"))
        .groupBy("event_id")
        .agg(F.min_by("content", "received_at").alias("content"))
        .filter(F.col("content").isNotNull())
        .select("event_id", "content.*")
    )
