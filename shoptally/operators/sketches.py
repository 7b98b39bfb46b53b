"""Two-stage aggregation of large sketches.

Every scan task builds one sketch per group. With few groups and a million tasks, a single-stage
aggregation would send a million sketches to the same reducer.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TASKS_PER_MERGE = 1000


def aggregate_sketches(
    df: DataFrame,
    keys: Sequence[str],
    sketch: Column,
    merge: Callable[[Column], Column],
    tasks_per_merge: int = TASKS_PER_MERGE,
) -> DataFrame:
    """Return each group's exact ``row_count`` and ``sketch``. ``merge`` is the aggregate that combines sketches."""
    return (
        df.withColumn("_tasks", F.floor(F.spark_partition_id() / tasks_per_merge))
        .groupBy(*keys, "_tasks")
        .agg(F.count("*").alias("row_count"), sketch.alias("sketch"))
        .groupBy(*keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            merge(F.col("sketch")).alias("sketch"),
        )
    )
