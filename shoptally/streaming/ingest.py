"""Streaming ingestion of JSON Lines files into the typed event table."""

from pyspark.sql import DataFrame, SparkSession

from shoptally.jobs.ingest import event_table, ingest_batch
from shoptally.sinks.table import LoadId
from shoptally.streaming.base import StreamQuerySpec, LineStream


class IngestStream(LineStream):
    """Keeps the ``jobs.ingest`` tables up to date.

    The stream and the batch job share a ledger of loaded files, so they can alternate and retries are idempotent.
    """

    def flows(self, source: DataFrame) -> list[StreamQuerySpec]:
        return [StreamQuerySpec("lines", source, self._load)]

    def result(self) -> DataFrame:
        return event_table(self.spark, self.output).read().drop("file_name")

    def _load(self, lines: DataFrame, load_id: LoadId) -> None:
        ingest_batch(lines, self.output)


def stream_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived files one batch at a time and return the typed events."""
    return IngestStream(spark).replay(data_dir)
