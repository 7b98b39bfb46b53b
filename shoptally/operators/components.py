"""Connected components by randomized contraction.

In each iteration, every task finds the components of its own partition of the edges, every node is mapped
to the best representative that any task found for it, and the edges are relabeled with the representatives.
Representatives are chosen by a newly seeded hash, so an iteration removes at least a quarter of the nodes on
average for any graph topology (Bögeholz, Brand and Todor, 2020). Long paths therefore take a logarithmic
number of iterations, and the edges of a high-degree node never have to be shuffled to a single task.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.operators.joins import join_lookup
from shoptally.scratch import stage

EDGES_IN_MEMORY = 1_000_000

Batches = Iterator[pa.RecordBatch]


def connected_components(
    edges: DataFrame, edges_in_memory: int = EDGES_IN_MEMORY
) -> DataFrame:
    """Return each ``node`` with its ``component``, given edges between the bigint nodes ``a`` and ``b``.

    A component is identified by an arbitrary one of its nodes. Isolated nodes are omitted.
    """
    edges = stage(_normalize_edges(edges), "edges")
    mappings = []
    while True:
        mappings.append(
            stage(
                _find_representatives(edges, len(mappings), edges_in_memory),
                "representatives",
            )
        )
        edges = stage(
            _normalize_edges(
                _relabel(_relabel(edges, "a", mappings[-1]), "b", mappings[-1])
            ),
            "edges",
        )
        if edges.isEmpty():
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = stage(_relabel(mapping, "component", components), "components")
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    targets = mapping.select(
        F.col("node").alias(column), F.col("component").alias("_target")
    )
    return (
        join_lookup(df, targets, [column])
        .withColumn(column, F.coalesce("_target", column))
        .drop("_target")
    )


def _find_representatives(
    edges: DataFrame, seed: int, edges_in_memory: int
) -> DataFrame:
    prioritized = edges.select(
        "a",
        "b",
        *(
            F.xxhash64(F.lit(seed), endpoint).alias(f"{endpoint}_priority")
            for endpoint in "ab"
        ),
    )
    local_roots = prioritized.mapInArrow(
        _make_local_component_finder(edges_in_memory),
        "node bigint, root bigint, priority bigint",
    )
    return local_roots.groupBy("node").agg(
        F.min_by("root", "priority").alias("component")
    )


def _make_local_component_finder(edges_in_memory: int) -> Callable[[Batches], Batches]:
    """Return the per-partition union-find function. It is a closure so executors don't need this package installed."""

    def find_roots(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, a_priority, b_priority = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        nodes, first_seen, endpoints = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        priority = np.concatenate([a_priority, b_priority])[first_seen]
        order = np.argsort(priority)
        nodes = nodes[order]
        priority = priority[order]
        endpoints = np.argsort(order)[endpoints].reshape(2, -1)

        root = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root != root[root]).any():
                root = root[root]
            endpoints = root[endpoints]
        return pa.record_batch(
            {"node": nodes, "root": nodes[root], "priority": priority[root]}
        )

    def find_roots_in_chunks(batches: Batches) -> Batches:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_in_memory:
                yield find_roots(chunk)
                chunk = []
        if chunk:
            yield find_roots(chunk)

    return find_roots_in_chunks
