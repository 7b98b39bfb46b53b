"""Daily and weekly rankings. Events with a null ``event_time`` are excluded.

Window functions run on aggregates with one row per item and period, so the number of periods bounds partition size.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptally.functions.areas import clean_area
from shoptally.functions.funnel import (
    COUNT_COLUMNS,
    all_not_null,
    ranking_order,
    funnel_order,
)
from shoptally.functions.utc import utc_date, utc_week
from shoptally.operators.counting import (
    count_funnel,
    count_views,
    sum_trailing_views,
    filter_viewed,
)
from shoptally.operators.ranking import rank_all, top_n_per_group
from shoptally.plans.rankings.areas import rank_top_products
from shoptally.scratch import checkpoint
from shoptally.sources.tables import read_events


def _read_dated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_events(spark, data_dir).filter(all_not_null("event_time"))
    return events.withColumn("event_date", utc_date("event_time"))


def daily_category_top10(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return each day's top ``n`` categories with their previous-day rank, even if it was outside the top ``n``."""
    counts = filter_viewed(
        count_funnel(_read_dated_events(spark, data_dir), "event_date", "category_id")
    )
    previous_day_window = (
        Window.partitionBy("category_id")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-1, -1)
    )
    return (
        rank_all(counts, ["event_date"], funnel_order("category_id"))
        .withColumn("previous_rank", F.max("rank").over(previous_day_window))
        .filter(F.col("rank") <= n)
        .select("event_date", "rank", "category_id", *COUNT_COLUMNS, "previous_rank")
    )


def rolling_week_area_top3(
    spark: SparkSession, data_dir: str, n: int = 3, days: int = 7
) -> DataFrame:
    """Return each area's most viewed products over a rolling window of ``days`` days ending on each date."""
    day = F.unix_date("event_date").alias("day")
    daily_views = count_views(
        _read_dated_events(spark, data_dir),
        day,
        clean_area().alias("area"),
        "product_id",
    )
    top_products = rank_top_products(
        sum_trailing_views(daily_views, ["product_id", "area"], "day", days),
        "area",
        "day",
        n=n,
    )
    return top_products.select(
        F.date_from_unix_date("day").alias("window_end"),
        "area",
        "rank",
        "product_id",
        "view_count",
    )


def weekly_product_climbers(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return each week's top products by week-over-week increase in views."""
    events = read_events(spark, data_dir).filter(
        all_not_null("event_time", "product_id")
    )
    previous_week_window = (
        Window.partitionBy("product_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    weekly_gains = (
        count_views(events, utc_week("event_time").alias("week_start"), "product_id")
        .withColumn(
            "previous_views",
            F.coalesce(F.sum("view_count").over(previous_week_window), F.lit(0)),
        )
        .withColumn("gain", F.col("view_count") - F.col("previous_views"))
        .filter(F.col("gain") > 0)
    )
    top_products = top_n_per_group(
        weekly_gains, ["week_start"], ranking_order("gain", then="product_id"), n
    )
    return top_products.select(
        "week_start", "rank", "product_id", "view_count", "previous_views", "gain"
    )


def category_view_spikes(
    spark: SparkSession,
    data_dir: str,
    factor: int = 3,
    min_views: int = 20,
    days: int = 7,
) -> DataFrame:
    """Find the dates on which a category's views reach at least ``factor`` times its trailing daily average.

    A date is evaluated only if the shop had views on each of the preceding ``days`` days, which avoids
    false positives at the start of the data and after outages.
    """
    counts = checkpoint(
        count_views(_read_dated_events(spark, data_dir), "event_date", "category_id")
    )
    eligible_dates = (
        counts.select("event_date")
        .distinct()
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(days))))
        .groupBy(F.date_add("event_date", "ahead").alias("event_date"))
        .count()
        .filter(F.col("count") == days)
    )
    baseline_window = (
        Window.partitionBy("category_id")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-days, -1)
    )
    views = F.col("view_count")
    past_views = F.col("past_views")
    return (
        counts.withColumn(
            "past_views", F.coalesce(F.sum(views).over(baseline_window), F.lit(0))
        )
        .filter((views >= min_views) & (views * days >= past_views * factor))
        .join(eligible_dates, "event_date", "left_semi")
        .select(
            "event_date", "category_id", views, (past_views / days).alias("baseline")
        )
    )
