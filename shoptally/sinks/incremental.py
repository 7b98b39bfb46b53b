"""Tables for frequent, small incremental loads, with a per-batch cost that does not grow with table history."""

from collections.abc import Callable
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shoptally.functions.utc import (
    HOUR,
    WEEK,
    add_duration,
    time_bucket_index,
    time_bucket_start,
)
from shoptally.operators.joins import apply_bloom_filter
from shoptally.sinks.table import LoadId, Table

BATCHES_PER_COMPACTION = 256
OPEN_HOURS = 5
KEY_BUCKETS_SETTING = "spark.shoptally.keyBuckets"

_KEY_RANGES = 32


class AppendOnlyTable:
    """An append-only table that compacts recent batches into large files once enough have accumulated.

    If ``key`` is given, it must name a column with no nulls. Files are then sorted by it and support key lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        batches_per_compaction: int = BATCHES_PER_COMPACTION,
        key: str | None = None,
    ):
        self.table = Table(spark, path, partition_by="part", regroup=False)
        self._batches_per_fold = batches_per_compaction
        self._key = key

    def read(self) -> DataFrame:
        return self.table.read().drop("part")

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the rows whose key appears in ``df`` without shuffling them. May include Bloom filter false positives."""
        existing_df = self.read()
        if isinstance(df.schema[self._key].dataType, IntegralType):
            existing_df = existing_df.filter(
                _build_key_range_filter(df, F.col(self._key))
            )
        return apply_bloom_filter(existing_df, df, self._key)

    def unknown(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not already in the table."""
        if not self.table.exists():
            return df
        return df.join(
            self.read_near(df).select(self._key), self._key, "left_anti"
        ).select(*df.columns)

    def append(self, df: DataFrame, load_id: LoadId | None = None) -> None:
        """Append ``df``. Each row is rewritten at most once, when its batch is compacted."""
        if self.table.layers(["recent"]) + 1 < self._batches_per_fold:
            self.table.append(self._as_part(df, "recent"), load_id)
        else:
            self.table.merge(df, self._fold, load_id, ["recent"])

    def _fold(self, df: DataFrame) -> DataFrame:
        return self._as_part(
            df.repartitionByRange(self._key) if self._key else df.hint("rebalance"),
            "folded",
        )

    def _as_part(self, df: DataFrame, partition: str) -> DataFrame:
        df = df.withColumn("part", F.lit(partition))
        return df.sortWithinPartitions("part", self._key) if self._key else df


def _build_key_range_filter(df: DataFrame, key: Column) -> Column:
    """Build a filter of a few ranges covering the keys in ``df``, so Parquet statistics can skip files in the gaps."""
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return F.lit(False)
    range_id = F.shiftright(key, ((max_key - min_key) // _KEY_RANGES).bit_length())
    ranges = df.groupBy(range_id).agg(F.min(key), F.max(key)).collect()
    return reduce(or_, (key.between(low, high) for _, low, high in ranges))


class BucketedTable:
    """A table hash-partitioned by key, so that an update rewrites only the affected buckets.

    The bucket count is read from ``spark.shoptally.keyBuckets`` at table creation and defaults to a quarter of the
    default parallelism, with a minimum of four. It is stored in the name of the partition column.
    """

    _PREFIX = "bucket_of_"

    def __init__(self, spark: SparkSession, path: str):
        configured_buckets = spark.conf.get(KEY_BUCKETS_SETTING, None) or max(
            spark.sparkContext.defaultParallelism // 4, 4
        )
        existing_bucket_columns = (
            name
            for name in Table(spark, path).columns()
            if name.startswith(self._PREFIX)
        )
        self.column = next(
            existing_bucket_columns, f"{self._PREFIX}{configured_buckets}"
        )
        self.count = int(self.column.removeprefix(self._PREFIX))
        self.table = Table(spark, path, partition_by=self.column)

    def number(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), self.count)

    def read(self) -> DataFrame:
        return self.table.read().drop(self.column)

    def replace_keys(
        self, keys_df: DataFrame, df: DataFrame, load_id: LoadId | None = None
    ) -> None:
        """Delete the rows matching ``keys_df`` and insert ``df``. The first key column determines the bucket."""
        bucket = self.number(keys_df.columns[0])
        affected_partitions = self.table.partitions_of(
            keys_df.withColumn(self.column, bucket)
        )
        df = df.withColumn(self.column, bucket)
        if self.table.exists():
            df = df.unionByName(
                self.table.read(affected_partitions).join(
                    keys_df, keys_df.columns, "left_anti"
                )
            )
        self.table.replace_partitions(affected_partitions, df, load_id)


def get_hour_range(df: DataFrame, time: str, before: timedelta = timedelta()) -> range:
    """Return the hour indexes from ``min(time) - before`` through ``max(time)``, inclusive."""
    bounds = add_duration(F.min(time), -before), F.max(time)
    first_hour, last_hour = df.agg(
        *(time_bucket_index(bound, HOUR) for bound in bounds)
    ).first()
    return range(0) if first_hour is None else range(first_hour, last_hour + 1)


class TimePartitionedTable:
    """A table partitioned by ``time``, in which each batch replaces the rows from a given hour onward.

    Each partition is named after the last hour it can contain. The latest ``OPEN_HOURS`` hours share one
    partition, the only one an on-time batch rewrites. Older rows roll over into hourly partitions, or
    weekly ones during a backfill. An out-of-order batch simply rewrites more partitions.

    Methods take the batch's ``hours`` from ``get_hour_range``. An empty range selects and changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, time: Column):
        self.table = Table(spark, path, partition_by="last_hour", regroup=False)
        self._time = time

    def read(self) -> DataFrame:
        return self.table.read().drop("last_hour")

    def read_from(self, hours: range) -> DataFrame:
        """Read the rows from ``hours.start`` onward."""
        return (
            self.table.read(self._reopened(hours))
            .drop("last_hour")
            .filter(self._is_from(hours))
        )

    def replace_from(self, hours: range, df: DataFrame, load_id: LoadId) -> None:
        """Overwrite all rows from ``hours.start`` onward with the rows of ``df`` in that period."""
        affected_partitions = self._reopened(hours)
        df = df.filter(self._is_from(hours))
        if affected_partitions:
            df = df.unionByName(
                self.table.read(affected_partitions)
                .drop("last_hour")
                .filter(~self._is_from(hours))
            )
        latest_hour = max([hours.stop - 1, *affected_partitions])
        self.table.replace_partitions(
            affected_partitions,
            df.withColumn("last_hour", self._partition(latest_hour)),
            load_id,
        )

    def merge(
        self,
        hours: range,
        changes: DataFrame,
        resolve: Callable[[DataFrame], DataFrame],
        load_id: LoadId,
    ) -> None:
        """Replace the rows from ``hours.start`` onward with ``resolve`` applied to their union with ``changes``."""
        if self._reopened(hours):
            changes = self.read_from(hours).unionByName(changes)
        self.replace_from(hours, resolve(changes), load_id)

    def _is_from(self, hours: range) -> Column:
        return (
            self._time >= time_bucket_start(F.lit(hours.start), HOUR)
            if hours
            else F.lit(False)
        )

    def _reopened(self, hours: range) -> list[int]:
        return [
            last_hour
            for last_hour in map(int, self.table.partitions())
            if hours and last_hour >= hours.start
        ]

    def _partition(self, latest_hour: int) -> Column:
        last_closed_hour = F.lit(latest_hour - OPEN_HOURS)
        end_of_week = (time_bucket_index(self._time, WEEK) + 1) * (WEEK // HOUR) - 1
        return F.when(
            time_bucket_index(self._time, HOUR) > last_closed_hour, latest_hour
        ).otherwise(F.least(end_of_week, last_closed_hour))
