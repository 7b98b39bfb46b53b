"""Session estimates: time-to-purchase percentiles and session sampling for exploratory analysis."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.funnel import PURCHASE, VIEW, all_not_null
from shoptally.operators.counting import count_views, filter_by_event_type
from shoptally.operators.joins import join_lookup
from shoptally.scratch import create_scratch_folder
from shoptally.sinks.table import Table
from shoptally.sources.tables import read_events

PERCENTILES = (50, 90, 99)


def approx_time_to_purchase(
    spark: SparkSession, data_dir: str, accuracy: int = 2000
) -> DataFrame:
    """Estimate percentiles of the seconds from a session's first view to its next purchase, within each category.

    The relative rank error of each percentile is at most ``1 / accuracy``.
    """
    keys = ["session_id", "category_id"]
    events = read_events(spark, data_dir).filter(
        all_not_null("session_id", "event_time")
    )
    first_views = (
        filter_by_event_type(events, VIEW)
        .groupBy(*keys)
        .agg(F.min("event_time").alias("first_view"))
    )
    elapsed_seconds = (F.unix_micros("event_time") - F.unix_micros("first_view")) / 1e6
    quantiles = F.percentile_approx(
        "wait", [percent / 100 for percent in PERCENTILES], accuracy
    )
    return (
        join_lookup(filter_by_event_type(events, PURCHASE), first_views, keys, "inner")
        .filter(elapsed_seconds >= 0)
        .groupBy(*keys)
        .agg(F.min(elapsed_seconds).alias("wait"))
        .groupBy("category_id")
        .agg(
            F.count("*").alias("wait_count"),
            *(
                quantiles[index].alias(f"p{percent}_seconds")
                for index, percent in enumerate(PERCENTILES)
            ),
        )
    )


def in_session_sample(num_buckets: int, seed: int = 0) -> Column:
    """Return a predicate sampling one in ``num_buckets`` sessions. Hashing the session id keeps sessions complete."""
    return all_not_null("session_id") & (
        F.pmod(F.xxhash64(F.lit(seed), "session_id"), num_buckets) == 0
    )


def session_sample_counts(
    spark: SparkSession, data_dir: str, output: str | None = None, num_buckets: int = 10
) -> DataFrame:
    """Write a deterministic sample of complete sessions, and return estimated and actual views per category."""
    events = read_events(spark, data_dir).filter(all_not_null("session_id"))
    sample_table = Table(
        spark, output or create_scratch_folder(spark, "session-sample")
    )
    sample_table.replace(events.filter(in_session_sample(num_buckets)))
    estimates = count_views(sample_table.read(), "category_id").select(
        "category_id", (F.col("view_count") * num_buckets).alias("estimated_views")
    )
    return join_lookup(
        count_views(events, "category_id"), estimates, ["category_id"]
    ).fillna({"estimated_views": 0})
