"""Streams that deduplicate redelivered events and retried writes to the keyed store."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.areas import clean_area
from shoptally.operators.deliveries import deduplicate_events
from shoptally.sinks.incremental import AppendOnlyTable
from shoptally.sinks.store import CELL_KEY_COLUMNS, CellStore
from shoptally.sinks.table import LoadId
from shoptally.sources.json_lines import RANKING_FIELDS
from shoptally.sources.replay import land_in_batches
from shoptally.sources.tables import read_table, repartition_small_scan
from shoptally.streaming.base import StreamQuerySpec, Stream


def deduplicate_new_events(batch: DataFrame, seen_events: AppendOnlyTable) -> DataFrame:
    """Return the earliest delivery of each event in ``batch`` that is not already in ``seen_events``.

    The table serves as deduplication state, so duplicates are detected however late they arrive, whereas
    watermarked state would expire. It is pruned to roughly the batch's IDs before any shuffle.
    """
    events = deduplicate_events(
        batch, [name for name in batch.columns if name != "event_id"]
    )
    if not seen_events.table.exists():
        return events
    return events.join(
        seen_events.read_near(batch).select("event_id"), "event_id", "left_anti"
    )


class EventDedupStream(Stream):
    """Appends each event's first delivery to the ``events`` table exactly once, with its cleaned area."""

    source_columns = ("event_id", "event_time", "received_at", *RANKING_FIELDS)

    def __init__(self, spark: SparkSession, output: str | None = None):
        super().__init__(spark, output)
        self.events = AppendOnlyTable(spark, f"{self.output}/events", key="event_id")

    def flows(self, source: DataFrame) -> list[StreamQuerySpec]:
        deliveries = source.withColumn("area", clean_area()).drop("address_name")
        return [StreamQuerySpec("deliveries", deliveries, self._append_new)]

    def result(self) -> DataFrame:
        return self.events.read()

    def _append_new(self, batch: DataFrame, load_id: LoadId) -> None:
        self.events.append(deduplicate_new_events(batch, self.events), load_id)


class PutStream(Stream):
    """Upserts retried and out-of-order puts into the store at ``output``. Older writes never overwrite newer ones."""

    source_table = "cell_puts"

    def __init__(self, spark: SparkSession, output: str | None = None):
        super().__init__(spark, output)
        self.store = CellStore(spark, self.output)

    def flows(self, source: DataFrame) -> list[StreamQuerySpec]:
        return [StreamQuerySpec("puts", source, self.store.put)]

    def result(self) -> DataFrame:
        return self.store.read().select(*CELL_KEY_COLUMNS, "cell_value", "issued_at")

    def _land(self, archive: DataFrame, num_batches: int) -> Iterator[str]:
        return land_in_batches(
            archive, F.col("put_id"), archive.columns, "parquet", num_batches
        )


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all deliveries and return one row per event."""
    return EventDedupStream(spark).replay(data_dir)


def stream_put_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the store from ``stored_cells``, replay all pending puts and return its contents."""
    stream = PutStream(spark)
    stream.store.initialize(
        repartition_small_scan(read_table(spark, data_dir, "stored_cells"))
    )
    return stream.replay(data_dir)
