"""Device visits and view transitions within sessions. Events are deduplicated first."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.areas import clean_area
from shoptally.functions.funnel import (
    COUNT_COLUMNS,
    STAGES,
    VIEW,
    all_not_null,
    is_event_type,
    indicator,
)
from shoptally.operators.deliveries import deduplicate_events
from shoptally.operators.joins import with_group_totals
from shoptally.operators.ordered import OrderedGroups, next_value
from shoptally.operators.visits import VISIT_GAP, merge_spans
from shoptally.sources.tables import read_events


def device_visits(
    spark: SparkSession, data_dir: str, gap: timedelta = VISIT_GAP
) -> DataFrame:
    """Return each device's visits with their funnel counts and the area of their first event.

    More than ``gap`` of inactivity starts a new visit. Client-assigned sessions are ignored because
    they can last for days.
    """
    events = deduplicate_events(
        read_events(spark, data_dir),
        ["device_id", "event_time", "event_type", "address_name"],
        all_not_null("device_id", "event_time"),
    )
    counts = {"event_count": F.lit(1)} | {
        name: indicator(is_event_type(stage))
        for name, stage in zip(COUNT_COLUMNS, STAGES)
    }
    spans = events.withColumns(
        {
            "started_at": F.col("event_time"),
            "ended_at": F.col("event_time"),
            "entry": F.struct("event_time", "event_id", "address_name"),
            **counts,
        }
    )
    visits = merge_spans(
        spans, "device_id", gap, **dict.fromkeys(counts, F.sum), entry=F.min
    )
    return visits.withColumn("entry_area", clean_area("entry.address_name")).drop(
        "entry"
    )


def order_session_events(
    events: DataFrame, columns: Sequence[str], condition: Column
) -> OrderedGroups:
    """Group the deduplicated events matching ``condition`` by session, ordered by event time and then event id."""
    is_eligible = condition & all_not_null("session_id", "event_time")
    deduplicated = deduplicate_events(
        events, ["session_id", "event_time", *columns], is_eligible
    )
    return OrderedGroups(
        deduplicated,
        ["session_id"],
        ["event_time", "event_id"],
        sized_by=events.filter(is_eligible),
    )


def count_view_transitions(events: DataFrame, column: str) -> DataFrame:
    """Count ``source`` to ``target`` transitions between consecutive views in a session, as ``weight``.

    Source and target are values of ``column``; views in which it is null are skipped.
    """
    return (
        order_session_events(
            events, [column], is_event_type(VIEW) & all_not_null(column)
        )
        .with_columns(target=next_value(F.col(column)))
        .filter(all_not_null("target"))
        .groupBy(F.col(column).alias("source"), "target")
        .agg(F.count("*").alias("weight"))
    )


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and shares of each category's outgoing view transitions, including self-transitions."""
    transitions = count_view_transitions(read_events(spark, data_dir), "category_id")
    return with_group_totals(
        transitions, ["source"], F.sum("weight").alias("departures")
    ).select(
        F.col("source").alias("from_category"),
        F.col("target").alias("to_category"),
        F.col("weight").alias("move_count"),
        (F.col("weight") / F.col("departures")).alias("move_share"),
    )
