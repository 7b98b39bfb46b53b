"""Streaming hourly counts and visits. Both use only on-time events and do not deduplicate redeliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.arrival import is_on_time
from shoptally.functions.funnel import (
    PURCHASE,
    all_not_null,
    is_event_type,
    indicator,
    stage_sums,
)
from shoptally.functions.utc import HOUR, time_bucket_index, time_bucket_start
from shoptally.operators.counting import count_funnel
from shoptally.operators.visits import VISIT_GAP, merge_spans
from shoptally.sinks.incremental import (
    AppendOnlyTable,
    TimePartitionedTable,
    get_hour_range,
)
from shoptally.sinks.table import LoadId
from shoptally.streaming.base import StreamQuerySpec, Stream


class HourlyFunnelStream(Stream):
    """Maintains funnel counts per UTC hour and category. Late and misdated events go to a side table.

    Each micro-batch adds its counts to the table, which is the only state. There is no watermark, so an
    on-time event is counted no matter how late its file arrives.
    """

    def __init__(self, spark: SparkSession, output: str | None = None):
        super().__init__(spark, output)
        self.counts = TimePartitionedTable(
            spark, f"{self.output}/hourly_funnel", F.col("hour_start")
        )
        self.untimely = AppendOnlyTable(spark, f"{self.output}/untimely_events")

    def flows(self, source: DataFrame) -> list[StreamQuerySpec]:
        hour_start = time_bucket_start(
            time_bucket_index("event_time", HOUR), HOUR
        ).alias("hour_start")
        return [
            StreamQuerySpec(
                "timely",
                source.filter(is_on_time()).select(
                    hour_start, "category_id", "event_type"
                ),
                self._count,
            ),
            StreamQuerySpec(
                "untimely", source.filter(~is_on_time()), self.untimely.append
            ),
        ]

    def result(self) -> DataFrame:
        return self.counts.read()

    def _count(self, events: DataFrame, load_id: LoadId) -> None:
        def sum_counts(counts: DataFrame) -> DataFrame:
            return counts.groupBy("hour_start", "category_id").agg(*stage_sums())

        counts = count_funnel(events, "hour_start", "category_id")
        self.counts.merge(
            get_hour_range(events, "hour_start"), counts, sum_counts, load_id
        )


class VisitStream(Stream):
    """Sessionizes events into visits per device, merging two visits when an out-of-order event bridges their gap.

    State is stored in the output table. Spark's session windows would not emit a visit until the watermark
    passes it, and would cause skew by sending all events of a high-volume device to one task.
    """

    source_columns = ("event_time", "received_at", "event_type", "device_id")

    def __init__(self, spark: SparkSession, output: str | None = None):
        super().__init__(spark, output)
        self.visits = TimePartitionedTable(
            spark, f"{self.output}/visits", F.col("ended_at")
        )

    def flows(self, source: DataFrame) -> list[StreamQuerySpec]:
        spans = source.filter(is_on_time() & all_not_null("device_id")).select(
            "device_id",
            F.col("event_time").alias("started_at"),
            F.col("event_time").alias("ended_at"),
            F.lit(1).alias("event_count"),
            indicator(is_event_type(PURCHASE)).alias("purchase_count"),
        )
        return [StreamQuerySpec("spans", spans, self._extend_visits)]

    def result(self) -> DataFrame:
        return self.visits.read()

    def _extend_visits(self, spans: DataFrame, load_id: LoadId) -> None:
        def merge_visits(partial_visits: DataFrame) -> DataFrame:
            visits = merge_spans(
                partial_visits,
                "device_id",
                VISIT_GAP,
                event_count=F.sum,
                purchase_count=F.sum,
            )
            return visits.drop("visit_number")

        # Visits that ended more than VISIT_GAP before the batch's first event cannot change.
        self.visits.merge(
            get_hour_range(spans, "started_at", before=VISIT_GAP),
            spans,
            merge_visits,
            load_id,
        )


def stream_hourly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all events through the stream and return the hourly funnel counts per category."""
    return HourlyFunnelStream(spark).replay(data_dir)


def stream_device_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all events through the stream and return each device's visits."""
    return VisitStream(spark).replay(data_dir)
