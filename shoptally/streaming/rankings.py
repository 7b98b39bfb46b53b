"""Streaming rankings.

For the all-time rankings, Spark keeps the running counts in state and emits only the updated ones in each
batch. Counts never decrease, so the new top N is always a subset of the previous top N and the updated rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.areas import clean_area
from shoptally.functions.arrival import is_on_time
from shoptally.functions.funnel import COUNT_COLUMNS, VIEW, all_not_null
from shoptally.functions.utc import HOUR, MINUTE, time_bucket_index, time_bucket_start
from shoptally.operators.counting import (
    count_area_views,
    count_funnel,
    filter_by_event_type,
    sum_trailing_views,
)
from shoptally.operators.dimensions import with_territory
from shoptally.plans.rankings.areas import rank_top_products
from shoptally.plans.rankings.categories import leading_categories
from shoptally.sinks.incremental import TimePartitionedTable, get_hour_range
from shoptally.sinks.table import LoadId, Table
from shoptally.sources.json_lines import parse_events
from shoptally.sources.tables import read_table
from shoptally.streaming.base import StreamQuerySpec, LineStream, Stream

TREND_WINDOW = HOUR
TREND_STEP = 15 * MINUTE


class CategoryTopStream(LineStream):
    """Updates the ``top10`` table as JSON Lines files land. Lines that are not valid events are skipped."""

    def __init__(self, spark: SparkSession, output: str | None = None):
        super().__init__(spark, output)
        self.leaders = Table(spark, f"{self.output}/top10")

    def flows(self, source: DataFrame) -> list[StreamQuerySpec]:
        counts = count_funnel(
            parse_events(source, ["event_type", "category_id"]), "category_id"
        )
        return [StreamQuerySpec("counts", counts, self._publish, stateful=True)]

    def result(self) -> DataFrame:
        return self.leaders.read()

    def _publish(self, updates: DataFrame, load_id: LoadId) -> None:
        def rerank(counts: DataFrame) -> DataFrame:
            latest_counts = counts.groupBy("category_id").agg(
                *(F.max(name).alias(name) for name in COUNT_COLUMNS)
            )
            return leading_categories(latest_counts)

        self.leaders.merge(updates, rerank, load_id)


def _rerank_products(counts: DataFrame, *keys: str) -> DataFrame:
    latest_counts = counts.groupBy(*keys, "product_id").agg(
        F.max("view_count").alias("view_count")
    )
    return rank_top_products(latest_counts, *keys)


class AreaTopStream(Stream):
    """Maintains each area's three most viewed products in the ``top3`` table, removing those that drop out."""

    source_columns = ("event_type", "address_name", "product_id")

    def __init__(self, spark: SparkSession, output: str | None = None):
        super().__init__(spark, output)
        self.leaders = Table(spark, f"{self.output}/top3")

    def flows(self, source: DataFrame) -> list[StreamQuerySpec]:
        return [
            StreamQuerySpec(
                "counts", count_area_views(source), self._publish, stateful=True
            )
        ]

    def result(self) -> DataFrame:
        return self.leaders.read()

    def _publish(self, updates: DataFrame, load_id: LoadId) -> None:
        self.leaders.merge(
            rank_top_products(updates, "area"),
            lambda counts: _rerank_products(counts, "area"),
            load_id,
        )


class TrendingStream(Stream):
    """Ranks each territory's top three products by on-time views over a one-hour window sliding every 15 minutes.

    Counts per 15-minute bucket are stored in a table instead of Spark state, where a sliding window would
    hold every count four times. Each batch adds its counts and reranks the affected windows.
    """

    source_columns = (
        "event_time",
        "received_at",
        "event_type",
        "address_name",
        "product_id",
    )

    def __init__(
        self, spark: SparkSession, area_directory: DataFrame, output: str | None = None
    ):
        super().__init__(spark, output)
        self.directory = area_directory
        self.quarters = TimePartitionedTable(
            spark,
            f"{self.output}/quarter_counts",
            time_bucket_start(F.col("quarter"), TREND_STEP),
        )
        self.leaders = TimePartitionedTable(
            spark, f"{self.output}/trending", F.col("window_start")
        )

    def flows(self, source: DataFrame) -> list[StreamQuerySpec]:
        views = filter_by_event_type(source, VIEW).filter(
            is_on_time() & all_not_null("product_id")
        )
        area_views = views.select(
            "event_time", clean_area().alias("area"), "product_id"
        )
        return [StreamQuerySpec("views", area_views, self._publish)]

    def result(self) -> DataFrame:
        return self.leaders.read().select(
            "window_start", "territory", "rank", "product_id", "view_count"
        )

    def _publish(self, views: DataFrame, load_id: LoadId) -> None:
        def sum_view_counts(counts: DataFrame) -> DataFrame:
            return counts.groupBy("quarter", "territory", "product_id").agg(
                F.sum("view_count").alias("view_count")
            )

        hours = get_hour_range(views, "event_time", before=TREND_WINDOW - TREND_STEP)
        time_bucket = time_bucket_index("event_time", TREND_STEP).alias("quarter")
        new_counts = with_territory(views, self.directory).select(
            time_bucket, "territory", "product_id"
        )
        self.quarters.merge(
            hours,
            new_counts.withColumn("view_count", F.lit(1)),
            sum_view_counts,
            load_id,
        )
        self.leaders.replace_from(
            hours, _rank_window_products(self.quarters.read_from(hours)), load_id
        )


def _rank_window_products(bucket_counts: DataFrame) -> DataFrame:
    buckets_per_window = TREND_WINDOW // TREND_STEP
    window_counts = sum_trailing_views(
        bucket_counts, ["product_id", "territory"], "quarter", buckets_per_window
    )
    window_start = time_bucket_start(
        F.col("quarter") - (buckets_per_window - 1), TREND_STEP
    )
    return (
        rank_top_products(window_counts, "quarter", "territory")
        .withColumn("window_start", window_start)
        .drop("quarter")
    )


def stream_category_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived files one batch at a time and return the ten most active categories."""
    return CategoryTopStream(spark).replay(data_dir)


def stream_area_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all events and return each area's three most viewed products."""
    return AreaTopStream(spark).replay(data_dir)


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all events and return the trending products for each window and territory."""
    return TrendingStream(spark, read_table(spark, data_dir, "area_directory")).replay(
        data_dir
    )
