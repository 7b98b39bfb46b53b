"""Forecasting each category's daily views.

Most categories have too few views to estimate their own weekly seasonality, so the forecast is top-down:
the expected shop-wide views for that weekday, times the category's share of all views. Both are
exponentially weighted averages that favour recent days.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.funnel import all_not_null
from shoptally.functions.utc import utc_date
from shoptally.models import DEFAULT_CUTOFF
from shoptally.operators.counting import count_views
from shoptally.scratch import checkpoint
from shoptally.sources.tables import read_events

HALF_LIFE_DAYS = 21


def forecast_views(
    daily_views: DataFrame,
    first_day: date,
    days: int,
    half_life: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Compute ``predicted_views`` per category and ``day`` from the daily ``view_count`` before ``first_day``.

    A day with no views in any category is treated as missing data rather than as zero traffic.
    """
    weight = F.pow(0.5, F.datediff(F.lit(first_day), "day") / half_life)
    weighted_views = F.sum(weight * F.col("view_count"))
    history = daily_views.filter(F.col("day") < first_day)
    weekday_averages = (
        history.groupBy("day")
        .agg(F.sum("view_count").alias("view_count"))
        .groupBy(F.weekday("day").alias("weekday"))
        .agg(F.try_divide(weighted_views, F.sum(weight)).alias("shop_views"))
    )
    share = F.try_divide(weighted_views, F.lit(history.agg(weighted_views).first()[0]))
    predicted = F.coalesce(F.col("share") * F.col("shop_views"), F.lit(0.0))
    return (
        history.groupBy("category_id")
        .agg(share.alias("share"))
        .withColumn(
            "day",
            F.explode(
                F.sequence(F.lit(first_day), F.date_add(F.lit(first_day), days - 1))
            ),
        )
        .join(
            F.broadcast(weekday_averages), F.weekday("day") == F.col("weekday"), "left"
        )
        .select("category_id", "day", predicted.alias("predicted_views"))
    )


def category_views_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = DEFAULT_CUTOFF.date(),
    days: int = 7,
) -> DataFrame:
    """Return predicted and actual views per category for ``days`` UTC dates starting at ``first_day``."""
    events = read_events(spark, data_dir).filter(
        all_not_null("category_id", "event_time")
    )
    daily_views = checkpoint(
        count_views(events, "category_id", utc_date("event_time").alias("day"))
    )
    return (
        forecast_views(daily_views, first_day, days)
        .join(daily_views, ["category_id", "day"], "left")
        .fillna({"view_count": 0})
        .withColumnsRenamed({"day": "forecast_date", "view_count": "actual_views"})
    )
