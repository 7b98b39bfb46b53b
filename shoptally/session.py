"""SparkSession setup for the CLI, and temporary per-step settings for any session."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Split skewed join partitions even if this introduces an extra shuffle downstream.
SKEW_JOIN_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

ROWS_PER_TASK_SETTING = "spark.shoptally.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_MIN_COALESCED_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.minPartitionNum"
)

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    **SKEW_JOIN_SETTINGS,
    # By default, sketch aggregates fall back from hash-based to sort-based aggregation after 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Unlike the default encoding, this one has statistics that let time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Iterations and batches repeat the same stages, so compile the generated code once and cache it.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression dominates plan-building time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "shoptally", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and shuffle partitions are left to ``spark-submit``.

    The settings affect performance only: every query returns the same result on an externally created session.
    """
    return (
        SparkSession.builder.appName(name)
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


@contextmanager
def shuffles_sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily increase shuffle parallelism as needed for the row count given by ``rows``.

    Spark sizes tasks by compressed input bytes and caps the task count at the session's shuffle partitions.
    Without this adjustment, per-task memory use would keep growing in steps that multiply their rows.
    """
    num_tasks = math.ceil(
        rows / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))
    )
    default_parallelism = str(spark.sparkContext.defaultParallelism)
    partition_counts = {
        _SHUFFLE_PARTITIONS_SETTING: spark.conf.get(_SHUFFLE_PARTITIONS_SETTING),
        _MIN_COALESCED_PARTITIONS_SETTING: spark.conf.get(
            _MIN_COALESCED_PARTITIONS_SETTING, default_parallelism
        ),
    }
    original_settings = {
        name: spark.conf.get(name, None)
        for name, count in partition_counts.items()
        if num_tasks > int(count)
    }
    for name in original_settings:
        spark.conf.set(name, str(num_tasks))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
