"""Transitive closure of parent-child hierarchies of any depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.scratch import checkpoint


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Return every ``node`` and ``ancestor`` pair, self-pairs included, given one row per ``node`` with its ``parent``.

    A null or unknown parent ends a path, and a cycle lists each of its nodes once. Every iteration doubles
    the depth covered, by extending each path with the path of its farthest known ancestor.
    """
    self_pairs = edges.select(
        "node", F.col("node").alias("ancestor"), F.lit(0).alias("steps")
    )
    parents = edges.select(
        "node", F.col("parent").alias("ancestor"), F.lit(1).alias("steps")
    )
    known_parents = parents.join(self_pairs.select("ancestor"), "ancestor", "left_semi")
    paths = self_pairs.unionByName(known_parents)
    depth = 1
    while True:
        frontier = paths.filter(F.col("steps") == depth).select(
            "node", F.col("ancestor").alias("via")
        )
        extensions = paths.select(
            F.col("node").alias("via"),
            "ancestor",
            (F.col("steps") + depth).alias("steps"),
        )
        extended_paths = paths.unionByName(frontier.join(extensions, "via").drop("via"))
        paths = checkpoint(
            extended_paths.groupBy("node", "ancestor").agg(
                F.min("steps").alias("steps")
            )
        )
        depth *= 2
        if paths.filter(F.col("steps") == depth).isEmpty():
            return paths.select("node", "ancestor")
