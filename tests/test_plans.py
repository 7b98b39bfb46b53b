"""Test the physical plan properties that the queries need in order to scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.operators.deliveries import deduplicate_events
from shoptally.operators.joins import join_lookup
from shoptally.plans.audits.legacy import area_top_products_as_written
from shoptally.plans.rankings.areas import area_top3
from shoptally.plans.rankings.categories import category_top10
from shoptally.sources.tables import read_events


@pytest.fixture
def plan(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_category_ranking_uses_one_pruned_scan_and_one_shuffle(
    spark, small_sample, plan
):
    plan_text = plan(category_top10(spark, small_sample))
    assert plan_text.count("FileScan") == 1 and plan_text.count("Exchange") == 1
    assert "TakeOrderedAndProject" in plan_text and "partial_count" in plan_text
    assert "PushedFilters: [In(event_type, [cart,purchase,view])]" in plan_text
    assert "ReadSchema: struct<event_type:string,category_id:string>" in plan_text


def test_area_ranking_applies_group_limit_before_shuffle(spark, small_sample, plan):
    plan_text = plan(area_top3(spark, small_sample))
    assert re.search(
        r"Exchange hashpartitioning\(area#\d+, \d+\).*\n.*WindowGroupLimit .*, 3, Partial",
        plan_text,
    )
    assert "EqualTo(event_type,view)" in plan_text
    assert (
        "ReadSchema: struct<event_type:string,product_id:string,address_name:string>"
        in plan_text
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(
    spark, small_sample, plan
):
    plan_text = plan(deduplicate_events(read_events(spark, small_sample), ["price"]))
    assert re.search(r"Exchange .*\n.*partial_min_by", plan_text)


def test_json_is_parsed_once_without_python_udfs(spark, small_sample, plan):
    plan_text = plan(area_top_products_as_written(spark, small_sample))
    assert (
        len(re.findall(r"from_json\(StructField\(\w+,ArrayType\(StructType", plan_text))
        == 1
    )
    assert "Python" not in plan_text


def test_lookup_uses_skew_join_when_table_is_too_large_to_broadcast(
    spark, settings, plan
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    df = spark.range(0, 90_000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id"))
    )
    joined = join_lookup(df, df.groupBy("key").count(), ["key"])
    assert len(joined.collect()) == 90_000
    assert "skew=true" in plan(joined)
