"""The counts underlying the rankings, with no top-N limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.funnel import COUNT_COLUMNS, funnel_order
from shoptally.operators.counting import count_area_views, count_funnel, filter_viewed
from shoptally.operators.ordered import OrderedGroups, running_sum
from shoptally.scratch import checkpoint
from shoptally.sources.tables import read_events


def category_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by category and type, including the null, misspelled and other types that rankings ignore."""
    events = read_events(spark, data_dir)
    return events.groupBy("category_id", "event_type").agg(
        F.count("*").alias("event_count")
    )


def area_product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views by area and product."""
    return count_area_views(read_events(spark, data_dir))


def category_funnel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view, cart and purchase counts and their conversion rates for each viewed category."""
    return filter_viewed(
        count_funnel(read_events(spark, data_dir), "category_id")
    ).withColumns(
        {
            "cart_rate": F.try_divide("cart_count", "view_count"),
            "purchase_rate": F.try_divide("purchase_count", "view_count"),
            "checkout_rate": F.try_divide("purchase_count", "cart_count"),
        }
    )


def product_funnel_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all viewed products globally and add the cumulative share of total views."""
    counts = checkpoint(
        filter_viewed(count_funnel(read_events(spark, data_dir), "product_id"))
    )
    total_views = counts.agg(F.sum("view_count")).first()[0]
    ranked = OrderedGroups(counts, [], funnel_order("product_id")).with_columns(
        rank=running_sum(F.lit(1)), views_so_far=running_sum(F.col("view_count"))
    )
    share = F.col("views_so_far") / F.lit(total_views)
    return ranked.select(
        "product_id", "rank", *COUNT_COLUMNS, share.alias("cumulative_view_share")
    )
