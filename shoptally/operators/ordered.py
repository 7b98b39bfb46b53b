"""Skew-tolerant running aggregates and ``lead`` over groups of any size.

A plain window sends a whole group to one task. Here the rows are split into slices of about equal size
by range-partitioning on the group and sort keys together, so a large group spans many slices. Windows run
within each slice, and values are carried across slice boundaries by a table with one row per boundary.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoptally.operators.joins import join_lookup
from shoptally.scratch import checkpoint

HOT_GROUP_ROWS_SETTING = "spark.shoptally.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 20_000

_SAMPLES_PER_HOT_GROUP = 200
_MIN_PARTITIONS = 8
_SLICE = "_slice"
_CARRIED = "_carried"

Order = Sequence[Column | str]


class SlicedWindowFunction(NamedTuple):
    """A window function decomposed into four steps so it can be evaluated per slice."""

    within_slice: Callable[[WindowSpec], Column]
    summarize_slice: Callable[[Order], Column]
    carry_over: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _build_running_aggregate(
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        within_slice=lambda window: aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summarize_slice=lambda order: aggregate(value),
        carry_over=lambda summary, window: aggregate(summary).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=combine,
    )


def running_sum(value: Column) -> SlicedWindowFunction:
    """Return the cumulative sum within the group, up to and including the current row."""
    return _build_running_aggregate(
        value, F.sum, lambda local, carried: F.coalesce(local + carried, local, carried)
    )


def running_max(value: Column) -> SlicedWindowFunction:
    """Return the cumulative maximum within the group, up to and including the current row."""
    return _build_running_aggregate(value, F.max, F.greatest)


def running_min(value: Column) -> SlicedWindowFunction:
    """Return the cumulative minimum within the group, up to and including the current row."""
    return _build_running_aggregate(value, F.min, F.least)


def next_value(value: Column) -> SlicedWindowFunction:
    """Return the value from the group's next row, or null for its last row. The sort order must be ascending."""
    # Wrap the value in a struct to distinguish a null in the next row from a missing next row.
    wrapped = F.struct(value.alias("value"))
    return SlicedWindowFunction(
        within_slice=lambda window: F.lead(wrapped).over(window),
        summarize_slice=lambda order: F.min_by(wrapped, F.struct(*order)),
        carry_over=lambda summary, window: F.lead(summary).over(window),
        combine=lambda local, carried: F.coalesce(local, carried)["value"],
    )


def has_hot_group(df: DataFrame, keys: Sequence[str]) -> bool:
    """Estimate from a sample of the keys whether any group is larger than an average shuffle partition.

    The estimate only chooses between two plans that give the same result. Groups below
    ``spark.shoptally.hotGroupRows`` rows are never worth splitting.
    """
    conf = df.sparkSession.conf
    hot_threshold = int(conf.get(HOT_GROUP_ROWS_SETTING, str(DEFAULT_HOT_GROUP_ROWS)))
    num_partitions = max(int(conf.get("spark.sql.shuffle.partitions")), _MIN_PARTITIONS)
    fraction = min(1.0, _SAMPLES_PER_HOT_GROUP / hot_threshold)
    group_sizes = (
        df.select(*keys).sample(fraction, seed=0).groupBy(F.xxhash64(*keys)).count()
    )
    max_group_size, sample_size = group_sizes.agg(
        F.max("count"), F.sum("count")
    ).first()
    return sample_size is not None and max_group_size >= max(
        hot_threshold * fraction, sample_size / num_partitions
    )


class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``; a single group if there are no keys.

    Slicing costs a checkpoint and a second shuffle. To skip it when it isn't needed, pass ``sized_by``,
    a DataFrame that is cheap to scan and has about the same key distribution as ``df``. The rows are
    then sliced only if it contains a hot group.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Order,
        sized_by: DataFrame | None = None,
    ):
        self._keys, self._order = list(keys), list(order)
        self._sliced = sized_by is None or has_hot_group(sized_by, keys)
        self._rows = self._cut(df) if self._sliced else df

    def with_columns(self, **window_funcs: SlicedWindowFunction) -> DataFrame:
        """Return the rows with a column added for each window function."""
        if not self._sliced:
            group_window = Window.partitionBy(*self._keys).orderBy(*self._order)
            return self._rows.withColumns(
                {
                    name: func.combine(func.within_slice(group_window), F.lit(None))
                    for name, func in window_funcs.items()
                }
            )

        keys = [*self._keys, _SLICE]
        slice_window = Window.partitionBy(*keys).orderBy(*self._order)
        partitioned = self._rows.repartitionById(
            max(self._rows.rdd.getNumPartitions(), 1), _SLICE
        )
        local_results = partitioned.withColumns(
            {
                name: func.within_slice(slice_window)
                for name, func in window_funcs.items()
            }
        )
        return (
            join_lookup(local_results, F.broadcast(self._carries(window_funcs)), keys)
            .withColumns(
                {
                    name: func.combine(F.col(name), F.col(_CARRIED)[name])
                    for name, func in window_funcs.items()
                }
            )
            .drop(_SLICE, _CARRIED)
        )

    def _cut(self, df: DataFrame) -> DataFrame:
        # Break ties by source partition id, so even identical rows can be split across slices.
        range_partitioned = df.withColumn(
            _SLICE, F.spark_partition_id()
        ).repartitionByRange(*self._keys, *self._order, _SLICE)
        # Every job resamples the range bounds, so checkpoint to give all readers the same ones.
        return checkpoint(range_partitioned.withColumn(_SLICE, F.spark_partition_id()))

    def _carries(self, window_funcs: dict[str, SlicedWindowFunction]) -> DataFrame:
        """Return the values carried across slice boundaries. At most one group crosses each, bounding the row count."""
        summaries = self._rows.groupBy(*self._keys, _SLICE).agg(
            *(
                func.summarize_slice(self._order).alias(name)
                for name, func in window_funcs.items()
            )
        )
        window = Window.partitionBy(*self._keys).orderBy(_SLICE)
        return (
            summaries.withColumns(
                {
                    name: func.carry_over(F.col(name), window)
                    for name, func in window_funcs.items()
                }
            )
            .dropna(how="all", subset=list(window_funcs))
            .select(*self._keys, _SLICE, F.struct(*window_funcs).alias(_CARRIED))
        )
