"""Streaming blocklist that excludes devices with bot-like view rates from the live rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.funnel import VIEW, all_not_null
from shoptally.functions.utc import MINUTE, time_bucket_index
from shoptally.operators.counting import filter_by_event_type
from shoptally.operators.joins import full_outer_join
from shoptally.operators.ranking import top_n_per_group
from shoptally.plans.rankings.categories import CRAWLER_VIEWS_PER_MINUTE
from shoptally.scratch import checkpoint
from shoptally.sinks.incremental import AppendOnlyTable
from shoptally.sinks.table import LoadId, Table
from shoptally.streaming.base import StreamQuerySpec, Stream

_DEVICE_HASHES = 2**24


class BlocklistStream(Stream):
    """Permanently blocks a device once ``views_per_minute`` distinct views have arrived for one clock minute.

    Rows received after that go to ``held_events``; all others go to ``passed_events``, which the rankings read.
    The earliest arrivals per device and minute are persisted in a table, so arbitrarily late views still count.
    Passed rows are never retracted, so files should land in ``received_at`` order.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        views_per_minute: int = CRAWLER_VIEWS_PER_MINUTE,
    ):
        super().__init__(spark, output)
        self.views_per_minute = views_per_minute
        self.blocklist = Table(spark, f"{self.output}/blocklist")
        self.evidence = AppendOnlyTable(spark, f"{self.output}/evidence", key="burst")
        self.passed = AppendOnlyTable(spark, f"{self.output}/passed_events")
        self.held = AppendOnlyTable(spark, f"{self.output}/held_events")

    def flows(self, source: DataFrame) -> list[StreamQuerySpec]:
        return [StreamQuerySpec("events", source, self._guard)]

    def result(self) -> DataFrame:
        passed_counts, held_counts = (
            table.read().groupBy("device_id").agg(F.count("*").alias(name))
            for table, name in ((self.passed, "passed_rows"), (self.held, "held_rows"))
        )
        blocked = self.blocklist.read().join(held_counts, "device_id", "left")
        devices = full_outer_join(blocked, passed_counts, ["device_id"]).fillna(
            {"passed_rows": 0, "held_rows": 0}
        )
        return devices.select("device_id", "blocked_at", "passed_rows", "held_rows")

    def _guard(self, batch: DataFrame, load_id: LoadId) -> None:
        self._update_blocklist(batch, load_id)
        joined = batch.join(self.blocklist.read(), "device_id", "left")
        is_held = F.coalesce(F.col("received_at") > F.col("blocked_at"), F.lit(False))
        self.passed.append(joined.filter(~is_held).select(*batch.columns), load_id)
        self.held.append(joined.filter(is_held).select(*batch.columns), load_id)

    def _update_blocklist(self, batch: DataFrame, load_id: LoadId) -> None:
        # Pack minute and device hash into one key. It sorts by time, so reads skip old evidence; collisions are rare.
        burst_key = time_bucket_index("event_time", MINUTE) * _DEVICE_HASHES + F.pmod(
            F.xxhash64("device_id"), _DEVICE_HASHES
        )
        views = (
            filter_by_event_type(batch, VIEW)
            .filter(all_not_null("device_id", "event_time"))
            .withColumn("burst", burst_key)
        )
        arrivals = batch_arrivals = checkpoint(self._first_arrivals(views))
        if self.evidence.table.exists():
            arrivals = self._first_arrivals(
                batch_arrivals.drop("rank").unionByName(
                    self.evidence.read_near(batch_arrivals)
                )
            )

        def get_earliest_blocks(blocks: DataFrame) -> DataFrame:
            return blocks.groupBy("device_id").agg(
                F.min("blocked_at").alias("blocked_at")
            )

        threshold_views = arrivals.filter(F.col("rank") == self.views_per_minute)
        self.blocklist.merge(
            threshold_views.withColumnRenamed("received_at", "blocked_at"),
            get_earliest_blocks,
            load_id,
        )
        self.evidence.append(batch_arrivals.drop("rank"), load_id)

    def _first_arrivals(self, views: DataFrame) -> DataFrame:
        distinct_views = views.groupBy("burst", "device_id", "event_id").agg(
            F.min("received_at").alias("received_at")
        )
        return top_n_per_group(
            distinct_views,
            ["burst", "device_id"],
            ["received_at", "event_id"],
            self.views_per_minute,
        )


def stream_device_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all events and return each device's block time, if any, and its passed and held row counts."""
    return BlocklistStream(spark).replay(data_dir)
