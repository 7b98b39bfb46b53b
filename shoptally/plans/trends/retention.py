"""User retention by cohort."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptally.functions.areas import clean_area
from shoptally.functions.funnel import all_not_null
from shoptally.functions.utc import utc_week
from shoptally.operators.deliveries import deduplicate_events
from shoptally.operators.dimensions import with_territory
from shoptally.sources.tables import read_events, read_table


def territory_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week and territory of each user's first event.

    Both windows hold one row per week, so highly active users and large cohorts do not create large partitions.
    """
    events = deduplicate_events(
        read_events(spark, data_dir),
        ["user_id", "event_time", "address_name"],
        all_not_null("user_id", "event_time"),
    )
    active_weeks = (
        events.groupBy("user_id", utc_week("event_time").alias("week"))
        .agg(F.min(F.struct("event_time", "event_id", "address_name")).alias("first"))
        .withColumn("first", F.min("first").over(Window.partitionBy("user_id")))
        .select(
            "week",
            utc_week("first.event_time").alias("cohort_week"),
            clean_area("first.address_name").alias("area"),
        )
    )
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("bigint")
    cohort_size = F.max("active_users").over(
        Window.partitionBy("territory", "cohort_week")
    )
    return (
        with_territory(active_weeks, read_table(spark, data_dir, "area_directory"))
        .groupBy("territory", "cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("active_users"))
        .withColumn("retention", F.col("active_users") / cohort_size)
    )
