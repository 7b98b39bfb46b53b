"""Helpers for materializing intermediate tables and joining on skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.scratch import stage
from shoptally.session import session_defaults

HOT_KEYS = 8192
ROWS_PER_SALT = 128


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch directory and clean up the shuffle files used to compute it."""
    with session_defaults(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return stage(df, label)


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    join_key: str,
    count_col: str,
    salt_by: Column,
    how: str,
) -> DataFrame:
    """Join ``df`` to ``groups``, which has one row per ``join_key`` with that key's row count in ``count_col``.

    Rows with a hot key are salted by ``salt_by`` and their source partition id, so even identical rows can be spread
    across tasks. Rows with a null key never match and are distributed across all tasks. Only hashes of the ``HOT_KEYS``
    most frequent keys are broadcast; any other key accounts for at most ``1 / HOT_KEYS`` of the rows.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large_groups = groups.filter(F.col(count_col) > ROWS_PER_SALT).select(
        F.xxhash64(join_key).alias("_hot"), count_col
    )
    hot_keys = (
        large_groups.orderBy(F.desc(count_col), "_hot")
        .limit(HOT_KEYS)
        .groupBy("_hot")
        .agg(
            F.least(
                F.ceil(F.max(count_col) / ROWS_PER_SALT), F.lit(n_partitions)
            ).alias("_salts")
        )
    )
    n_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.join(
            F.broadcast(hot_keys), F.xxhash64(join_key) == F.col("_hot"), "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_hot", "_salts")

    row_hash = F.xxhash64(salt_by, F.spark_partition_id())
    salted_rows = add_salt(
        df,
        F.pmod(row_hash, F.when(F.isnull(join_key), n_partitions).otherwise(n_salts)),
    )
    replicated_groups = add_salt(groups, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_rows.join(replicated_groups, [join_key, "_salt"], how).drop("_salt")
