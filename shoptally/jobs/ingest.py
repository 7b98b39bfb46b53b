"""Ingest raw JSON lines into a typed event table partitioned by date."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.areas import clean_area
from shoptally.functions.utc import DAY, parse_utc_time, utc_date
from shoptally.scratch import checkpoint, create_scratch_folder, stage
from shoptally.sinks.incremental import AppendOnlyTable
from shoptally.sinks.table import LoadId, Table
from shoptally.sources.json_lines import (
    BLANK,
    RANKING_FIELDS,
    list_files,
    parse_lines,
    read_lines,
)
from shoptally.sources.tables import read_archived_lines

EVENT_FIELDS = (*RANKING_FIELDS, "user_id", "session_id", "event_time")

_INGEST_JOURNAL = "ingest"


def ingest_lines(
    lines: DataFrame,
    output: str,
    identity: str = "line_id",
    keep: Callable[[DataFrame], DataFrame] = partial(stage, label="ingest"),
) -> Table:
    """Append the events parsed from ``lines`` to the ``events`` table under ``output`` and return the table.

    Events without a parseable timestamp go to the null date partition. Non-blank malformed lines are quarantined in
    ``unreadable_lines``. A journal records the ``identity`` key of every ingested line, and known keys are filtered
    out before parsing, so reruns and retries are idempotent. For lines read directly from files, which are immutable
    once landed, the key is ``file_name``. ``keep`` materializes intermediate results.
    """
    spark = lines.sparkSession
    events = event_table(spark, output)
    journal = _sync_ingest_journal(spark, output, identity)
    if journal.table.exists():
        new_keys = keep(journal.unknown(keep(lines.select(identity).distinct())))
        if new_keys.isEmpty():
            return events
        lines = lines.join(new_keys, identity, "left_semi").select(*lines.columns)

    parsed = keep(_parse_raw_lines(lines))
    quarantine = AppendOnlyTable(spark, f"{output}/unreadable_lines", key=identity)
    quarantine.append(
        quarantine.unknown(
            parsed.filter(F.isnotnull("line_text")).drop(*EVENT_FIELDS)
        ).hint("rebalance")
    )
    load_id = LoadId(_INGEST_JOURNAL, events.loads().get(_INGEST_JOURNAL, 0) + 1)
    events.add_layer(_to_typed_events(parsed, identity), load_id)
    journal.append(parsed.select(identity).distinct(), load_id)
    return events


def ingest_files(spark: SparkSession, path: str | list[str], output: str) -> Table:
    """Run ``ingest_lines`` on JSON-lines files, skipping already ingested files without opening them."""
    lines = read_lines(spark, path)
    journal = _sync_ingest_journal(spark, output, "file_name")
    if journal.table.exists():
        new_files = journal.unknown(list_files(spark, path)).collect()
        lines = lines.filter(
            F.col("file_name").isin([row.file_name for row in new_files])
        )
    return ingest_lines(lines, output, "file_name")


def ingest_batch(lines: DataFrame, output: str) -> Table:
    """Run ``ingest_lines`` on a streaming micro-batch, checkpointing intermediate results so Spark can free them."""
    return ingest_lines(lines, output, "file_name", checkpoint)


def _sync_ingest_journal(
    spark: SparkSession, output: str, identity: str
) -> AppendOnlyTable:
    """Return the journal of ingested keys, backfilling it from the event table if needed.

    The journal is written last, so it can lag behind the events after an interrupted run.
    """
    events = event_table(spark, output)
    journal = AppendOnlyTable(spark, f"{output}/loaded", key=identity)
    last_load_id = LoadId(_INGEST_JOURNAL, events.loads().get(_INGEST_JOURNAL, 0))
    if events.exists() and not journal.table.holds(last_load_id):
        journal.append(
            journal.unknown(events.read().select(identity).distinct()), last_load_id
        )
    return journal


def event_table(spark: SparkSession, ingested: str) -> Table:
    """Return the event table in the ingestion output directory."""
    return Table(spark, f"{ingested}/events", partition_by="event_date")


def _parse_raw_lines(lines: DataFrame) -> DataFrame:
    """Parse lines in one pass for the event and quarantine tables, retaining raw text only for malformed lines."""
    parsed = parse_lines(lines, EVENT_FIELDS)
    return parsed.withColumn(
        "line_text", F.when(F.col("fault") != BLANK, F.col("line_text"))
    )


def _to_typed_events(parsed: DataFrame, identity: str) -> DataFrame:
    event_time = parse_utc_time(F.col("event_time")).alias("event_time")
    return (
        parsed.filter(F.col("fault").isNull())
        .select(
            identity,
            *RANKING_FIELDS,
            clean_area().alias("area"),
            "user_id",
            "session_id",
            event_time,
        )
        .withColumn("event_date", utc_date("event_time"))
    )


def read_days(spark: SparkSession, ingested: str, first: date, last: date) -> DataFrame:
    """Read events in an inclusive UTC date range. Other partitions are pruned without listing their files."""
    dates = [first + DAY * offset for offset in range((last - first).days + 1)]
    return event_table(spark, ingested).read(dates)


def event_lines_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest archived JSON lines into a typed, date-partitioned event table and return its contents."""
    lines = read_archived_lines(spark, data_dir).drop("landed_at")
    return ingest_lines(lines, output or create_scratch_folder(spark, "ingest")).read()
