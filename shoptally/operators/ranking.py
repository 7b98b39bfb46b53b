"""Top-n and full rankings. Ranks start at 1, and tied rows get distinct ranks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptally.operators.ordered import Order, OrderedGroups, running_sum


def top_n(df: DataFrame, order_by: Order, n: int, rank_col: str = "rank") -> DataFrame:
    """Return the top ``n`` rows with their rank. Each task keeps its local top ``n``, avoiding a full sort."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(n).select(row_number.alias(rank_col), "*")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``n`` rows of each group with their rank.

    Spark limits each group to ``n`` rows per task before the shuffle, so large groups don't cause skew.
    That optimization applies only up to ``windowGroupLimitThreshold``; above it, groups are ranked in slices.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return rank_all(df, keys, order_by, rank_col).filter(F.col(rank_col) <= n)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn(rank_col, row_number)
        .filter(F.col(rank_col) <= n)
        .withColumn(rank_col, F.col(rank_col).cast("bigint"))
    )


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def rank_all(
    df: DataFrame, keys: Sequence[str], order_by: Order, rank_col: str = "rank"
) -> DataFrame:
    """Rank every row within its group, or globally if ``keys`` is empty."""
    return OrderedGroups(df, keys, order_by).with_columns(
        **{rank_col: running_sum(F.lit(1))}
    )
