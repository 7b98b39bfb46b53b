"""Dimension lookups against the product catalog and the area directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.operators.joins import join_lookup
from shoptally.operators.ordered import OrderedGroups, next_value, running_sum
from shoptally.operators.ranking import first_per_group
from shoptally.scratch import stage

CHANGES_PER_ROW = 32


def with_territory(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Add the sales territory of each row's ``area``; null for an area that isn't listed."""
    return join_lookup(df, directory.select("area", "territory"), ["area"])


def get_current_catalog(versions: DataFrame) -> DataFrame:
    """Return each product's latest version by ``valid_from``, breaking ties by the highest ``version_id``."""
    return first_per_group(
        versions, ["product_id"], [F.desc("valid_from"), F.desc("version_id")]
    )


def build_validity_periods(versions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build SCD Type 2 validity periods by merging each product's consecutive versions with equal ``columns``.

    ``period`` numbers them from 1. ``valid_from`` and ``version_id`` come from the period's first version.
    ``valid_to`` is exclusive, and null for the last period. Versions with the same ``valid_from`` are
    deduplicated to the highest ``version_id``.
    """
    attributes = F.struct(*columns)
    history = versions.select("product_id", "valid_from", "version_id", *columns)
    history = first_per_group(
        history, ["product_id", "valid_from"], [F.desc("version_id")]
    )
    latest_first = OrderedGroups(
        history, ["product_id"], [-F.unix_micros("valid_from")], sized_by=versions
    )
    period_starts = latest_first.with_columns(before=next_value(attributes)).filter(
        ~attributes.eqNullSafe(F.col("before"))
    )
    return (
        OrderedGroups(
            period_starts.drop("before"),
            ["product_id"],
            ["valid_from"],
            sized_by=versions,
        )
        .with_columns(
            valid_to=next_value(F.col("valid_from")), period=running_sum(F.lit(1))
        )
        .select(
            "product_id", "valid_from", "valid_to", "version_id", *columns, "period"
        )
    )


def with_catalog_value_asof(
    events: DataFrame, versions: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Add the catalog's ``value_col`` for each event's product as of its ``event_time`` (a point-in-time join).

    Versions are reduced to the changes in that column, and nearly every product's changes fit in one row, so the events
    need a single lookup and no sort. A product with very many changes has its history split into buckets of about
    sqrt(number of changes) entries, and its events first look up which bucket they fall in.
    """
    bucket_id = F.ceil(
        F.sqrt(F.greatest(F.col("period") - CHANGES_PER_ROW, F.lit(0)))
    ).alias("_stretch")
    changes = F.collect_list(
        F.struct("valid_from", F.col(value_col).alias("value"))
    ).alias("_changes")
    buckets = build_validity_periods(versions, [value_col]).groupBy(
        "product_id", bucket_id
    )
    buckets = stage(
        buckets.agg(F.min("valid_from").alias("_start"), changes), "catalog-changes"
    )

    event_time = F.col("event_time")
    overflow_buckets = buckets.filter("_stretch > 0")
    bucketed_events = events.withColumn("_stretch", F.lit(0))
    if not overflow_buckets.isEmpty():
        bucket_starts = stage(
            overflow_buckets.groupBy("product_id").agg(
                F.collect_list("_start").alias("_starts")
            ),
            "stretches",
        )
        event_bucket = F.array_size(
            F.filter("_starts", lambda start: start <= event_time)
        )
        bucketed_events = join_lookup(events, bucket_starts, ["product_id"]).withColumn(
            "_stretch", F.coalesce(event_bucket, F.lit(0))
        )
    effective_change = F.array_max(
        F.filter("_changes", lambda change: change.valid_from <= event_time)
    )
    return join_lookup(bucketed_events, buckets, ["product_id", "_stretch"]).select(
        *events.columns, effective_change.value.alias(output_col)
    )
