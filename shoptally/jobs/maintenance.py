"""Compaction and incremental updates for derived event tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.funnel import STAGES, stage_counts, stage_sums
from shoptally.functions.utc import utc_date, utc_week
from shoptally.operators.counting import filter_by_event_type
from shoptally.scratch import checkpoint, create_scratch_folder
from shoptally.sinks.table import LoadId, Table
from shoptally.sources.tables import read_events


def compact_deliveries(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the earliest delivery and adding a ``deliveries`` count and ``last_received_at``."""
    payload = F.struct(*(name for name in events.columns if name != "event_id"))
    return (
        events.groupBy("event_id")
        .agg(
            F.min_by(payload, "received_at").alias("first"),
            F.count("*").alias("deliveries"),
            F.max("received_at").alias("last_received_at"),
        )
        .select("event_id", "first.*", "deliveries", "last_received_at")
    )


def event_dedup_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write deduplicated events, partitioned by arrival date, so redeliveries do not inflate counts."""
    table = Table(
        spark,
        output or create_scratch_folder(spark, "compacted"),
        partition_by="received_date",
    )
    events = compact_deliveries(read_events(spark, data_dir))
    table.replace(events.withColumn("received_date", utc_date("received_at")))
    return table.read().drop("received_date")


def merge_weekly_loads(events: DataFrame, output: str) -> Table:
    """Merge ``events`` into the daily category counts at ``output``, one load at a time, oldest first.

    A load contains all events received in one UTC week. Each load's contribution is stored separately, so resubmitting
    a load is a no-op if its counts are unchanged and otherwise replaces its previous revision. The active revision is
    committed atomically with the counts, so an interrupted run resumes from the first uncommitted load. Only the
    month partitions that a load changes are rewritten.
    """
    table = Table(events.sparkSession, output, partition_by="month", regroup=False)
    contributions = Table(
        events.sparkSession, f"{output}/_contributions", partition_by="revision"
    )
    incoming = checkpoint(
        filter_by_event_type(events, *STAGES)
        .groupBy(
            utc_date("event_time").alias("event_date"),
            "category_id",
            utc_week("received_at").alias("last_load"),
        )
        .agg(*stage_counts())
        .withColumn("month", F.trunc("event_date", "month"))
    )
    applied = (
        contributions.read(_get_revision_ids(table.loads())).drop("revision")
        if table.loads()
        else incoming.limit(0)
    )
    changed_months = _find_changed_months(incoming, applied)
    if changed_months:
        revision_number = max(table.loads().values(), default=0) + 1
        revised_counts = incoming.filter(
            F.col("last_load").cast("string").isin(list(changed_months))
        )
        stale_revisions = set(contributions.partitions()) - _get_revision_ids(
            table.loads()
        )
        revision_id = F.concat_ws("_", "last_load", F.lit(revision_number))
        contributions.replace_partitions(
            stale_revisions, revised_counts.withColumn("revision", revision_id)
        )
        for week, months in changed_months.items():
            active_counts = contributions.read(
                _get_revision_ids(table.loads() | {week: revision_number})
            )
            month_filter = F.col("month").isin(months) | (
                F.isnull("month") & (None in months)
            )
            table.replace_partitions(
                months,
                _aggregate_daily_counts(active_counts.filter(month_filter)),
                LoadId(week, revision_number),
            )
    if not table.exists():
        table.replace(_aggregate_daily_counts(incoming))
    return table


def _get_revision_ids(loads: dict[str, int]) -> set[str]:
    return {f"{week}_{revision_number}" for week, revision_number in loads.items()}


def _find_changed_months(
    incoming: DataFrame, applied: DataFrame
) -> dict[str, list[date | None]]:
    """Map each changed incoming week, oldest first, to the months where its counts differ from the applied counts."""
    combined = incoming.unionByName(
        applied.join(incoming.select("last_load").distinct(), "last_load")
    )
    differences = combined.groupBy(*incoming.columns).count().filter("count = 1")
    months_by_week = differences.groupBy("last_load").agg(
        F.collect_set(F.struct("month"))
    )
    return {
        week.isoformat(): [row.month for row in months]
        for week, months in sorted(months_by_week.collect())
    }


def _aggregate_daily_counts(counts: DataFrame) -> DataFrame:
    grouped = counts.groupBy("month", "event_date", "category_id")
    return grouped.agg(*stage_sums(), F.max("last_load").alias("last_load"))


def daily_counts_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all weekly loads into the daily category counts and return the result."""
    table = merge_weekly_loads(
        read_events(spark, data_dir),
        output or create_scratch_folder(spark, "daily-counts"),
    )
    return table.read().drop("month")
