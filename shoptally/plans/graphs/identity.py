"""Identity resolution across shoppers' devices and accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.funnel import all_not_null
from shoptally.operators.components import connected_components
from shoptally.operators.joins import join_lookup, with_group_totals
from shoptally.scratch import checkpoint
from shoptally.sources.tables import read_events


def shopper_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices that are connected, directly or transitively, by shared accounts.

    Returns one row per device, so reach can be counted by household rather than by browser.
    ``group_id`` is the smallest device id in the group.
    """
    events = read_events(spark, data_dir).filter(all_not_null("device_id"))
    device_users = checkpoint(events.select("device_id", "user_id").distinct())
    # Represent each account by its smallest device id, so the graph contains only devices and needs no
    # edges for the many single-device accounts.
    signed_in = with_group_totals(
        device_users.filter(all_not_null("user_id")),
        ["user_id"],
        F.min("device_id").alias("home"),
    )
    links = checkpoint(signed_in.select("device_id", "home"))
    components = connected_components(links.toDF("a", "b"))

    device_users = links.unionByName(
        device_users.filter(F.isnull("user_id")), allowMissingColumns=True
    )
    devices = device_users.groupBy("device_id").agg(
        F.count_if(F.col("home") == F.col("device_id")).alias("accounts")
    )
    with_component = join_lookup(
        devices, components.withColumnRenamed("node", "device_id"), ["device_id"]
    ).withColumn("component", F.coalesce("component", "device_id"))
    return with_group_totals(
        checkpoint(with_component),
        ["component"],
        F.min("device_id").alias("group_id"),
        F.count("*").alias("device_count"),
        F.sum("accounts").alias("user_count"),
    ).select("device_id", "group_id", "device_count", "user_count")
