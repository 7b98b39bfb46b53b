"""Approximate top-k products by views, with memory use independent of catalog size.

Spark's frequent-items sketch tracks a fixed number of products. With m tracked, a count is overestimated
by at most 2.7 / m of all views, and every product with more than twice that share is reported.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.areas import clean_area
from shoptally.functions.funnel import VIEW, all_not_null, ranking_order
from shoptally.operators.counting import filter_by_event_type
from shoptally.operators.joins import join_lookup
from shoptally.operators.ranking import top_n_per_group
from shoptally.operators.sketches import aggregate_sketches
from shoptally.scratch import stage
from shoptally.sources.tables import read_events

TRACKED_PRODUCTS = 6144
SAMPLES_PER_AREA = 20_000
CANDIDATES_PER_RANK = 10


def _estimate_top_products(
    views: DataFrame, key: str, n: int, max_tracked: int
) -> DataFrame:
    """Return each group's exact ``views`` count and a ``leaders`` array of up to ``n`` estimated top products."""
    sketches = aggregate_sketches(
        views,
        [key],
        sketch=F.call_function(
            "approx_top_k_accumulate", F.col("product_id"), F.lit(max_tracked)
        ),
        merge=lambda sketch: F.call_function(
            "approx_top_k_combine", sketch, F.lit(max_tracked)
        ),
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(n))
    top_products = top_items.cast(
        "array<struct<product_id: string, estimated_views: bigint>>"
    )
    return sketches.select(
        key, F.col("row_count").alias("views"), top_products.alias("leaders")
    )


def approx_heavy_products(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.005,
    max_tracked: int = TRACKED_PRODUCTS,
) -> DataFrame:
    """Return the heavy hitters: products with at least ``min_share`` of all views, and possibly some just below."""
    views = filter_by_event_type(read_events(spark, data_dir), VIEW).filter(
        all_not_null("product_id")
    )
    n = math.ceil(2 / min_share)
    return (
        _estimate_top_products(
            views.select(F.lit("shop").alias("scope"), "product_id"),
            "scope",
            n,
            max_tracked,
        )
        .select(F.inline("leaders"), F.col("views").alias("total_views"))
        .filter(F.col("estimated_views") / F.col("total_views") >= min_share)
    )


def approx_area_top3(
    spark: SparkSession,
    data_dir: str,
    n: int = 3,
    max_tracked: int = TRACKED_PRODUCTS // 4,
    sample_size: int = SAMPLES_PER_AREA,
    seed: int = 0,
) -> DataFrame:
    """Estimate each area's most viewed products by computing exact counts for a bounded set of candidates.

    The area's sketch supplies the heavy hitters. To cover products below its resolution, about ``sample_size`` of
    the area's views are sampled at random, so other products become candidates in proportion to their views.
    """
    keys = ["area", "product_id"]
    views = filter_by_event_type(read_events(spark, data_dir), VIEW).select(
        clean_area().alias("area"), "product_id"
    )
    estimates = stage(
        _estimate_top_products(views, "area", n, max_tracked).withColumnRenamed(
            "views", "area_views"
        ),
        "area-sketches",
    )
    totals = estimates.select("area", "area_views")

    sample_counts = (
        join_lookup(views, totals, ["area"])
        .filter(F.rand(seed) * F.col("area_views") < sample_size)
        .groupBy(*keys)
        .count()
    )
    sample_candidates = top_n_per_group(
        sample_counts,
        ["area"],
        ranking_order("count", then="product_id"),
        CANDIDATES_PER_RANK * n,
    )
    sketch_candidates = estimates.select(
        "area", F.explode("leaders.product_id").alias("product_id")
    )
    candidates = stage(
        sketch_candidates.union(sample_candidates.select(*keys)).distinct(),
        "candidates",
    )

    counts = (
        join_lookup(views, candidates, keys, "left_semi")
        .groupBy(*keys)
        .agg(F.count("*").alias("estimated_views"))
    )
    ranked = top_n_per_group(
        counts, ["area"], ranking_order("estimated_views", then="product_id"), n
    )
    return join_lookup(ranked, totals, ["area"]).select(
        "area", "rank", "product_id", "estimated_views", "area_views"
    )
