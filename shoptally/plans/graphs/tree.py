"""Rollups over the category hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.funnel import stage_sums
from shoptally.operators.counting import count_funnel
from shoptally.operators.hierarchy import find_ancestors
from shoptally.sources.tables import read_events, read_table


def category_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and funnel counts of the subtree rooted at each category in the tree.

    A category is counted once per subtree, even if parent links form a cycle. Events for categories
    missing from the tree are excluded.
    """
    tree = read_table(spark, data_dir, "category_tree")
    counts = count_funnel(
        read_events(spark, data_dir), F.col("category_id").alias("node")
    )
    subtrees = (
        find_ancestors(
            tree.select(
                F.col("category_id").alias("node"), F.col("parent_id").alias("parent")
            )
        )
        .join(counts, "node", "left")
        .groupBy(F.col("ancestor").alias("category_id"))
        .agg(F.count("*").alias("subtree_size"), *stage_sums())
    )
    return tree.select("category_id", "category_name").join(subtrees, "category_id")
