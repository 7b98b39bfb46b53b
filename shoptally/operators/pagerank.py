"""Weighted PageRank (Page, Brin, Motwani and Winograd, 1999).

Teleportation and dangling nodes distribute score uniformly over all nodes. That part is tracked as the score of
one virtual node, the pool, which represents the amount added to every node. An iteration is then a single join
and sum, and several can run in one query without collecting a total to the driver in between.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shoptally.operators.joins import join_lookup
from shoptally.operators.propagation import LINKS_PER_CHUNK, propagate
from shoptally.scratch import checkpoint, stage

_POOL_NODE_ID = -1


def page_rank(
    links: DataFrame,
    iterations: int,
    damping: float,
    links_per_piece: int = LINKS_PER_CHUNK,
) -> DataFrame:
    """Return each ``node`` and its PageRank ``score``, given one row per ``source`` and ``target`` with its ``weight``.

    Scores are initialized uniformly and sum to 1. A dangling node distributes its score evenly over all nodes.
    """
    links = checkpoint(links)
    nodes = stage(_index_nodes(links), "nodes")
    node_count = nodes.count()
    if node_count == 0:
        return nodes.select(F.col("name").alias("node"), F.lit(0.0).alias("score"))

    initial_scores = links.sparkSession.range(
        _POOL_NODE_ID, _POOL_NODE_ID + 1, numPartitions=1
    ).select("id", F.lit(1 / node_count))
    transitions = _build_transitions(links, nodes, damping, node_count)
    scores = propagate(
        initial_scores.toDF("node", "score"),
        transitions,
        iterations,
        _sum_contributions,
        links_per_piece,
    )

    pool_score = scores.filter(F.col("node") == _POOL_NODE_ID).select("score").scalar()
    score = F.coalesce("score", F.lit(0.0)) + pool_score
    return nodes.join(scores, "node", "left").select(
        F.col("name").alias("node"), score.alias("score")
    )


def _index_nodes(links: DataFrame) -> DataFrame:
    """Return each node's ``name``, numeric id (``node``) and total outgoing weight (``outflow``)."""
    endpoints = links.select(F.col("source").alias("name"), "weight").unionByName(
        links.select(F.col("target").alias("name")), allowMissingColumns=True
    )
    nodes = endpoints.groupBy("name").agg(F.sum("weight").alias("outflow"))
    return nodes.withColumn("node", F.monotonically_increasing_id())


def _build_transitions(
    links: DataFrame, nodes: DataFrame, damping: float, node_count: int
) -> DataFrame:
    """Return the ``share`` of its score that each ``node`` contributes to each ``target``, including the pool."""
    sources = nodes.withColumnRenamed("name", "source")
    targets = nodes.select(
        F.col("name").alias("target"), F.col("node").alias("target_node")
    )
    link_transitions = join_lookup(
        join_lookup(links, sources, ["source"]), targets, ["target"]
    ).select(
        "node",
        F.col("target_node").alias("target"),
        (damping * F.col("weight") / F.col("outflow")).alias("share"),
    )
    teleport_prob = F.when(F.col("outflow").isNull(), 1.0).otherwise(1 - damping)
    pool_transitions = nodes.select(
        "node",
        F.lit(_POOL_NODE_ID).alias("target"),
        (teleport_prob / node_count).alias("share"),
    )
    # A node's full score includes the pool score, so each of its transitions also applies to the pool.
    return (
        link_transitions.unionByName(pool_transitions)
        .withColumn("node", F.explode(F.array("node", F.lit(_POOL_NODE_ID))))
        .groupBy("node", "target")
        .agg(F.sum("share").alias("share"))
    )


def _sum_contributions(incoming: GroupedData) -> DataFrame:
    return incoming.agg(F.sum(F.col("share") * F.col("score")).alias("score"))
