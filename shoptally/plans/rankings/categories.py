"""Category rankings, ordered by views, then carts, then purchases.

Unless a report states otherwise, a null ``category_id`` is treated as its own category,
categories with no views are excluded, and events are not deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.funnel import (
    COUNT_COLUMNS,
    STAGES,
    VIEW,
    all_not_null,
    ranking_order,
    funnel_order,
    is_event_type,
    stage_counts,
    stage_sums,
)
from shoptally.functions.utc import MINUTE, time_bucket_index
from shoptally.operators.counting import (
    count_funnel,
    count_views,
    filter_by_event_type,
    filter_viewed,
)
from shoptally.operators.dimensions import with_catalog_value_asof
from shoptally.operators.joins import join_lookup
from shoptally.operators.ranking import top_n, top_n_per_group
from shoptally.scratch import checkpoint, stage
from shoptally.sources.tables import read_events, read_table

CRAWLER_VIEWS_PER_MINUTE = 20


def leading_categories(counts: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` categories from per-category funnel counts, with a ``rank`` column."""
    return top_n(filter_viewed(counts), funnel_order("category_id"), n)


def top_categories(events: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most active categories from any DataFrame with ``category_id`` and ``event_type``."""
    return leading_categories(count_funnel(events, "category_id"), n)


def category_top10(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` categories by views, then carts, then purchases."""
    return top_categories(read_events(spark, data_dir), n)


def top_categories_by_visitors(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the top categories by distinct devices, so that a highly active device counts only once."""
    reach_columns = ("viewers", "carters", "buyers")
    events = read_events(spark, data_dir).filter(all_not_null("device_id"))
    reach = (
        count_funnel(events, "category_id", "device_id")
        .groupBy("category_id")
        .agg(
            *(
                F.count_if(F.col(count_column) > 0).alias(name)
                for count_column, name in zip(COUNT_COLUMNS, reach_columns)
            )
        )
    )
    return top_n(
        reach.filter(F.col("viewers") > 0),
        ranking_order(*reach_columns, then="category_id"),
        n,
    )


def find_crawler_devices(
    events: DataFrame, views_per_minute: int = CRAWLER_VIEWS_PER_MINUTE
) -> DataFrame:
    """Return devices with at least ``views_per_minute`` distinct views in any one-minute tumbling window."""
    return (
        filter_by_event_type(events, VIEW)
        .filter(all_not_null("device_id", "event_time"))
        .groupBy("device_id", time_bucket_index("event_time", MINUTE))
        .agg(F.count_distinct("event_id").alias("views"))
        .filter(F.col("views") >= views_per_minute)
        .select("device_id")
        .distinct()
    )


def top_categories_without_crawlers(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the most active categories excluding all crawler events, with the number of views removed."""
    events = read_events(spark, data_dir)
    # Staging gives Spark the list's actual size, so it can broadcast a small list and avoid reshuffling the events.
    crawlers = stage(find_crawler_devices(events), "crawlers").withColumn(
        "crawler", F.lit(True)
    )
    counts = count_funnel(
        join_lookup(events, crawlers, ["device_id"]), "category_id", "crawler"
    )
    is_human = F.col("crawler").isNull()
    totals = counts.groupBy("category_id").agg(
        *(
            F.sum(F.when(is_human, F.col(name)).otherwise(0)).alias(name)
            for name in COUNT_COLUMNS
        ),
        F.sum(F.when(is_human, 0).otherwise(F.col("view_count"))).alias(
            "removed_views"
        ),
    )
    return leading_categories(totals, n)


def top_categories_catalog_asof(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the most active categories, using each product's catalog category as of the event time.

    Falls back to the client-reported category if the catalog had none at that time.
    ``refiled_views`` counts the views reassigned from another category.
    """
    events = filter_by_event_type(read_events(spark, data_dir), *STAGES).select(
        "product_id", "event_time", "event_type", F.col("category_id").alias("sent")
    )
    versions = read_table(spark, data_dir, "product_versions")
    is_recategorized_view = is_event_type(VIEW) & ~F.col("category_id").eqNullSafe(
        F.col("sent")
    )
    counts = (
        with_catalog_value_asof(events, versions, "category_id", "listed")
        .withColumn("category_id", F.coalesce("listed", "sent"))
        .groupBy("category_id")
        .agg(*stage_counts(), F.count_if(is_recategorized_view).alias("refiled_views"))
    )
    return leading_categories(counts, n)


def top_categories_top_products(
    spark: SparkSession, data_dir: str, num_categories: int = 10, num_products: int = 3
) -> DataFrame:
    """Return the most viewed products in each of the most active categories."""
    counts = checkpoint(
        count_funnel(read_events(spark, data_dir), "category_id", "product_id")
    )
    category_ranking = leading_categories(
        counts.groupBy("category_id").agg(*stage_sums()), num_categories
    ).select(
        "category_id",
        F.col("rank").alias("category_rank"),
        F.col("view_count").alias("category_views"),
    )
    top_category_counts = join_lookup(
        filter_viewed(counts), F.broadcast(category_ranking), ["category_id"], "inner"
    )
    order = ranking_order("view_count", then="product_id")
    return top_n_per_group(
        top_category_counts, ["category_rank"], order, num_products, "product_rank"
    ).select(
        "category_rank",
        "category_id",
        "product_rank",
        "product_id",
        "view_count",
        (F.col("view_count") / F.col("category_views")).alias("view_share"),
    )


def top_categories_top_sessions(
    spark: SparkSession, data_dir: str, num_categories: int = 10, num_sessions: int = 10
) -> DataFrame:
    """Return the top sessions by views in each of the most active categories, with their total event counts.

    Three column-pruned scans, each filtered by the previous scan's small top-N result, are cheaper
    than shuffling every session of every category.
    """
    events = read_events(spark, data_dir)
    category_ranking = top_categories(events, num_categories).select(
        F.col("rank").alias("category_rank"), "category_id"
    )
    top_category_events = join_lookup(
        events.filter(all_not_null("session_id")),
        F.broadcast(category_ranking),
        ["category_id"],
        "inner",
    )
    counts = count_views(
        top_category_events, "category_rank", "category_id", "session_id"
    )
    order = ranking_order("view_count", then="session_id")
    top_sessions = top_n_per_group(
        counts, ["category_rank"], order, num_sessions, "session_rank"
    )
    return (
        events.select("session_id")
        .join(F.broadcast(top_sessions), "session_id")
        .groupBy(
            "category_rank", "category_id", "session_rank", "session_id", "view_count"
        )
        .agg(F.count("*").alias("session_events"))
    )
