"""Distinct viewing devices per product or category, and the overlap between audiences."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptally.functions.funnel import VIEW, all_not_null, ranking_order
from shoptally.functions.utc import utc_date
from shoptally.operators.counting import count_views, filter_by_event_type
from shoptally.operators.ranking import top_n
from shoptally.operators.similarity import find_similar_sets
from shoptally.operators.sketches import aggregate_sketches
from shoptally.scratch import create_scratch_folder
from shoptally.sinks.table import Table
from shoptally.sources.tables import read_events

# A sketch holds at most 2**14 entries, for a standard error of about 0.8%.
SKETCH_BITS = 14
MIN_SIMILARITY = Fraction(2, 5)


def approx_product_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact view count and approximate distinct device count for each viewed product."""
    viewers = F.hll_sketch_estimate(F.hll_sketch_agg("device_id", SKETCH_BITS))
    views = filter_by_event_type(read_events(spark, data_dir), VIEW)
    return views.groupBy("product_id").agg(
        F.count("*").alias("view_count"), viewers.alias("viewers")
    )


def build_daily_audience_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` (at most 16 kB) of the viewing devices per category and UTC date."""
    return (
        filter_by_event_type(events, VIEW)
        .filter(all_not_null("device_id", "event_time"))
        .groupBy("category_id", utc_date("event_time").alias("event_date"))
        .agg(F.hll_sketch_agg("device_id", SKETCH_BITS).alias("sketch"))
    )


def estimate_weekly_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct viewers from the output of ``build_daily_audience_sketches``."""
    week_window = (
        Window.partitionBy("category_id")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-6, 0)
    )
    return daily_sketches.select(
        "category_id",
        "event_date",
        F.hll_sketch_estimate("sketch").alias("day_viewers"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(week_window)).alias(
            "week_viewers"
        ),
    )


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each category's daily audience sketches to a table, and estimate rolling reach from that table."""
    table = Table(spark, output or create_scratch_folder(spark, "audiences"))
    table.replace(build_daily_audience_sketches(read_events(spark, data_dir)))
    return estimate_weekly_reach(table.read())


def approx_top_category_overlap(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Estimate the audience intersection and union sizes for each pair of the ``n`` most viewed categories.

    Theta sketches can be intersected directly, which is far more accurate than inclusion-exclusion. They
    are large, so the top categories are selected first and sketches are built only for those.
    """
    views = filter_by_event_type(read_events(spark, data_dir), VIEW).filter(
        all_not_null("category_id", "device_id")
    )
    top_categories = top_n(
        count_views(views, "category_id"),
        ranking_order("view_count", then="category_id"),
        n,
    )
    sketches = aggregate_sketches(
        views.select("category_id", "device_id").join(
            F.broadcast(top_categories), "category_id", "left_semi"
        ),
        ["category_id"],
        sketch=F.theta_sketch_agg("device_id", SKETCH_BITS),
        merge=lambda sketch: F.theta_union_agg(sketch, SKETCH_BITS),
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("a.sketch", "b.sketch", SKETCH_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a.sketch", "b.sketch")
    )
    return (
        sketches.agg(F.collect_list(F.struct("category_id", "sketch")).alias("leaders"))
        .select(F.explode("leaders").alias("a"), F.explode("leaders").alias("b"))
        .filter(F.col("a.category_id") < F.col("b.category_id"))
        .select(
            F.col("a.category_id").alias("category_a"),
            F.col("b.category_id").alias("category_b"),
            F.least(intersection_size, union_size).alias("both_viewers"),
            union_size.alias("either_viewers"),
        )
    )


def approx_similar_products(
    spark: SparkSession,
    data_dir: str,
    threshold: Fraction = MIN_SIMILARITY,
    min_viewers: int = 5,
) -> DataFrame:
    """Find pairs of products viewed by largely the same devices, without comparing all pairs.

    ``similarity`` is the Jaccard similarity of their audiences. An estimate would be sufficient,
    but with crawlers in most audiences the exact search is also cheaper.
    """
    views = filter_by_event_type(read_events(spark, data_dir), VIEW).filter(
        all_not_null("product_id", "device_id")
    )
    memberships = views.select(
        F.col("product_id").alias("set_id"), F.col("device_id").alias("member")
    )
    return find_similar_sets(memberships, threshold, min_viewers).toDF(
        "product_a", "product_b", "similarity"
    )
