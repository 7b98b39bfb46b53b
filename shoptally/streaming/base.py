"""Base classes for starting, resuming and replaying streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from shoptally.scratch import checkpoint, create_scratch_folder
from shoptally.session import session_defaults
from shoptally.sinks.table import LoadId
from shoptally.sources.json_lines import stream_lines
from shoptally.sources.replay import land_in_batches, normalize_line_breaks
from shoptally.sources.tables import SCHEMAS, read_table

REPLAY_DELIVERIES = 3

_SECONDS_BETWEEN_CHECKS = 30
# Defaults applied during query startup, unless already set on the session.
_STREAM_SETTINGS = {
    # State grows with the number of products and devices, so store it on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking state row counts for progress metrics would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamQuerySpec(NamedTuple):
    """Defines a streaming query by its DataFrame and micro-batch writer.

    A ``stateful`` query aggregates in Spark's state store, and each batch contains only the updated groups.
    """

    name: str
    rows: DataFrame
    write_batch: Callable[[DataFrame, LoadId], None]
    stateful: bool = False


class Stream(ABC):
    """A streaming job that stores its tables and checkpoints under ``output``.

    Spark may rerun the last micro-batch after a restart. Every table commits the batch id atomically
    with its rows and skips batches that are already committed, giving exactly-once results.
    """

    source_table = "shop_events"
    source_columns: tuple[str, ...] = ("*",)

    def __init__(self, spark: SparkSession, output: str | None = None):
        self.spark = spark
        self.output = output or create_scratch_folder(spark, "stream")

    @abstractmethod
    def flows(self, source: DataFrame) -> list[StreamQuerySpec]:
        """Return the queries to run on the streaming ``source``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last micro-batch."""

    def read_landing(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        """Stream the Parquet files arriving in ``landing_dir``."""
        return (
            reader.schema(SCHEMAS[self.source_table])
            .parquet(landing_dir)
            .select(*self.source_columns)
        )

    def start(self, source: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        """Start or resume the queries on a streaming ``source``, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        with session_defaults(self.spark, _STREAM_SETTINGS):
            return [self._start_flow(spec, trigger) for spec in self.flows(source)]

    def run(
        self,
        landing_dir: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> None:
        """Recursively process new files in ``landing_dir`` and stop, or keep polling if ``interval`` is given.

        ``files_per_batch`` splits a backlog into batches, oldest files first, so a restart reruns at most one batch.
        """
        reader = self.spark.readStream.option("recursiveFileLookup", True)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        queries = self.start(self.read_landing(reader, landing_dir), **trigger)
        try:
            running = queries
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_SECONDS_BETWEEN_CHECKS)
                ]
        finally:
            for query in queries:
                query.stop()

    def replay(self, data_dir: str, deliveries: int = REPLAY_DELIVERIES) -> DataFrame:
        """Replay the archived source table in arrival order, resuming the stream after each batch of files."""
        for landing_dir in self._land(
            read_table(self.spark, data_dir, self.source_table), deliveries
        ):
            self.run(landing_dir)
        return self.result()

    def _land(self, archive_df: DataFrame, deliveries: int) -> Iterator[str]:
        return land_in_batches(
            archive_df,
            F.unix_micros("received_at"),
            [*self.source_columns],
            "parquet",
            deliveries,
        )

    def _start_flow(
        self, spec: StreamQuerySpec, trigger: Mapping[str, str | bool]
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Spark commits query state while computing the batch, so a stateful batch must be materialized
            # exactly once, even if it is a retry that the table will skip.
            spec.write_batch(
                checkpoint(batch_df) if spec.stateful else batch_df,
                LoadId(spec.name, batch_id),
            )

        return (
            spec.rows.writeStream.outputMode("update" if spec.stateful else "append")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.output}/_progress/{spec.name}")
            .trigger(**trigger)
            .start()
        )


class LineStream(Stream):
    """A stream that reads JSON-lines files as rows of ``file_name`` and ``line_text``."""

    source_table = "event_lines"

    def read_landing(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        return stream_lines(reader, landing_dir)

    def _land(self, archive_df: DataFrame, deliveries: int) -> Iterator[str]:
        return land_in_batches(
            archive_df,
            F.unix_micros("landed_at"),
            [normalize_line_breaks()],
            "text",
            deliveries,
        )
