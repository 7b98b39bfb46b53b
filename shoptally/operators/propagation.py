"""Iterative message passing over the links of a graph.

Links are partitioned into blocks once and never reshuffled (hybrid-cut; Chen et al., 2015). They are normally
partitioned by target: each block receives one copy of a source value, however many links use it, and computes
the target's full sum. Links into a hub (a high in-degree target) are partitioned by source node instead, and
each block computes a partial sum. This keeps shuffles small and prevents hubs from skewing a single block.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shoptally.scratch import checkpoint, stage
from shoptally.session import session_defaults

LINKS_PER_BLOCK = 2_000_000
LINKS_PER_CHUNK = 250_000

# Above this many incoming links per block, shuffling partial sums is cheaper than shuffling the source values.
_HUB_LINKS_PER_BLOCK = 4
_STEPS_PER_CHECKPOINT = 5
_STEP_SETTINGS = {
    # Reuse the same generated class in every step, so it is compiled only once.
    "spark.sql.codegen.useIdInClassName": "false",
    # Allow rows partitioned by block to be joined on block and node without another shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def propagate(
    values: DataFrame | Column,
    links: DataFrame,
    num_steps: int,
    aggregate: Callable[[GroupedData], DataFrame],
    links_per_piece: int = LINKS_PER_CHUNK,
) -> DataFrame:
    """Propagate ``values`` along ``links`` from ``node`` to ``target`` for ``num_steps`` steps.

    Each step joins every link to its source node's value. ``aggregate`` receives those rows grouped by
    target and returns the next values, one row per ``node``. Nodes must not be null.

    Initial values that depend only on ``node`` can be passed as an aliased column, which is evaluated within each
    block. A target with more than ``links_per_piece`` incoming links is always treated as a hub.
    """
    links = checkpoint(links)
    num_blocks = max(
        links.sparkSession.sparkContext.defaultParallelism,
        math.ceil(links.count() / LINKS_PER_BLOCK),
    )
    partitioned = _partition_links(
        links, num_blocks, min(links_per_piece, _HUB_LINKS_PER_BLOCK * num_blocks)
    ).persist()
    try:
        block_nodes = partitioned.select("_block", "node").distinct()
        routing_table = stage(
            block_nodes.groupBy("node").agg(F.collect_list("_block").alias("_block")),
            "routes",
        )

        def run_step(values: DataFrame | Column) -> DataFrame:
            is_expression = isinstance(values, Column)
            routed = (
                routing_table
                if is_expression
                else values.join(routing_table.hint("shuffle_hash"), "node")
            )
            replicas = routed.withColumn("_block", F.explode("_block")).repartitionById(
                num_blocks, "_block"
            )
            if is_expression:
                replicas = replicas.select("*", values)
            # Use a shuffle hash join to avoid sorting the links in every step.
            messages = partitioned.join(
                replicas.hint("shuffle_hash"), ["_block", "node"]
            )
            return aggregate(messages.groupBy(F.col("target").alias("node")))

        with session_defaults(links.sparkSession, _STEP_SETTINGS):
            for step in range(1, num_steps + 1):
                values = run_step(values)
                if step % _STEPS_PER_CHECKPOINT == 0 or step == num_steps:
                    values = checkpoint(values)
    finally:
        partitioned.unpersist()
    return (
        routing_table.select("node", values) if isinstance(values, Column) else values
    )


def _partition_links(
    links: DataFrame, num_blocks: int, hub_threshold: int
) -> DataFrame:
    """Assign each link a ``_block`` and repartition into one partition per block."""
    # The threshold grows with the number of blocks, which keeps the hub table small enough to broadcast.
    hubs = (
        links.groupBy("target")
        .agg((F.count("*") > hub_threshold).alias("_hub"))
        .filter("_hub")
    )
    partition_key = F.when(F.col("_hub"), F.col("node")).otherwise(F.col("target"))
    block_id = F.pmod(F.xxhash64(partition_key), num_blocks).cast("int").alias("_block")
    flagged_links = links.join(F.broadcast(hubs), "target", "left")
    return flagged_links.select(*links.columns, block_id).repartitionById(
        num_blocks, "_block"
    )
