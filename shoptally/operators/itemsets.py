"""Level-wise frequent itemset mining (Agrawal and Srikant's AprioriTid, 1994).

All state is held in rows that Spark can shuffle and spill. An FP-tree would have to fit in one task's memory
and is as deep as the largest basket.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.operators.joins import join_lookup
from shoptally.scratch import checkpoint


def find_frequent_itemsets(
    basket_items: DataFrame, min_support: Fraction, min_baskets: int = 2
) -> DataFrame:
    """Find the itemsets that meet ``min_support`` and ``min_baskets``, given rows of ``basket`` and ``item``.

    Returns the sorted ``items``, their ``basket_count`` and their ``support`` as a fraction of all baskets.
    """
    basket_items = checkpoint(basket_items.select("basket", "item").distinct())
    total_baskets = basket_items.select("basket").distinct().count()
    min_count = max(min_baskets, math.ceil(min_support * total_baskets))

    # Each row is one occurrence of an itemset in a basket, stored as a sorted prefix plus one larger item.
    candidates = basket_items.withColumn("prefix", F.array_repeat("item", 0))
    levels = []
    while True:
        counts = candidates.groupBy("prefix", "item").agg(
            F.count("*").alias("basket_count")
        )
        frequent = counts.filter(F.col("basket_count") >= min_count)
        levels.append(
            checkpoint(join_lookup(candidates, frequent, ["prefix", "item"], "inner"))
        )
        if levels[-1].isEmpty():
            break
        candidates = _extend_itemsets(levels[-1])

    items = F.array_append("prefix", F.col("item")).alias("items")
    itemsets = reduce(DataFrame.unionByName, levels).select(items, "basket_count")
    return itemsets.distinct().withColumn(
        "support", F.col("basket_count") / total_baskets
    )


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Generate candidates by merging a basket's frequent itemsets that differ only in their last item.

    The collected lists contain only frequent items, so their length is bounded by
    (mean basket size / minimum support), however large a single basket is.
    """
    return (
        occurrences.groupBy("basket", "prefix")
        .agg(F.sort_array(F.collect_list("item")).alias("endings"))
        .select("*", F.posexplode("endings").alias("position", "ending"))
        .select(
            "basket",
            F.array_append("prefix", F.col("ending")).alias("prefix"),
            F.explode(
                F.slice("endings", F.col("position") + 2, F.size("endings"))
            ).alias("item"),
        )
    )
