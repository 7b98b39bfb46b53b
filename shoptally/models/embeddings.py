"""Product embeddings from view sequences, using random projection (FastRP; Chen et al., 2019).

Each product starts with a random vector, which is iteratively updated with the weighted mean of the
products viewed just before or after it. Products on the same browsing paths get similar embeddings,
much as with skip-gram training. Unlike Spark's Word2Vec, this never holds the catalog's vectors on one
machine: each step is a join and a sum.
"""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.funnel import VIEW, all_not_null
from shoptally.operators.counting import filter_by_event_type
from shoptally.operators.joins import join_lookup
from shoptally.operators.propagation import propagate
from shoptally.plans.journeys.browsing import count_view_transitions
from shoptally.scratch import checkpoint, stage
from shoptally.sources.tables import read_events

# A neighbour's weight is divided by its transition count raised to this power. Best sellers are adjacent
# to nearly every product and would otherwise collapse all embeddings to one point.
POPULARITY_DAMPING = 0.75
# Self-loop weight: the fraction of its own vector that a product retains in each step.
INERTIA = 0.3


def embed_products(
    events: DataFrame, dimensions: int = 32, steps: int = 4, seed: int = 0
) -> DataFrame:
    """Compute an L2-normalized ``embedding`` for every viewed product, so dot product equals cosine similarity.

    ``move_count`` is the embedding's support: the number of view transitions to or from other products.
    When it is 0, the embedding is still its random initial vector.
    """
    transitions = count_view_transitions(events, "product_id").filter(
        F.col("source") != F.col("target")
    )
    both_directions = F.stack(F.lit(2), "source", "target", "target", "source").alias(
        "node", "target"
    )
    edges = (
        transitions.select(both_directions, "weight")
        .groupBy("node", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    edges = checkpoint(edges)
    viewed = (
        filter_by_event_type(events, VIEW)
        .filter(all_not_null("product_id"))
        .select("product_id", F.lit(0))
    )
    weights = edges.select("node", "weight").union(viewed)
    products = stage(
        weights.groupBy("node").agg(F.sum("weight").alias("move_count")), "products"
    )

    def aggregate_neighbours(neighbours: GroupedData) -> DataFrame:
        sums = ", ".join(
            f"sum(influence * get(embedding, {index}))" for index in range(dimensions)
        )
        return neighbours.agg(F.expr(f"array({sums}) AS vector")).select(
            "node", _l2_normalize(F.col("vector"))
        )

    random_exprs = ", ".join(
        f"double(xxhash64({seed}, {index}, node))" for index in range(dimensions)
    )
    initial_embedding = _l2_normalize(F.expr(f"array({random_exprs})"))
    vectors = propagate(
        initial_embedding,
        _compute_propagation_weights(edges, products),
        steps,
        aggregate_neighbours,
    )
    return products.join(vectors, "node").withColumnRenamed("node", "product_id")


def _compute_propagation_weights(edges: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each neighbour's weight in a target's next vector, including a self-loop.

    Only the relative weights within a target matter, since its vector is L2-normalized.
    """
    neighbour_weights = join_lookup(edges, products, ["node"]).select(
        "node",
        "target",
        (F.col("weight") / F.pow("move_count", POPULARITY_DAMPING)).alias("influence"),
    )
    totals = neighbour_weights.groupBy("target").agg(F.sum("influence").alias("total"))
    self_loops = totals.select(
        "target", "target", F.col("total") * INERTIA / (1 - INERTIA)
    )
    isolated_self_loops = products.filter(F.col("move_count") == 0).select(
        "node", "node", F.lit(INERTIA)
    )
    return neighbour_weights.union(self_loops).union(isolated_self_loops)


def _l2_normalize(vector: Column) -> Column:
    """Scale ``vector`` to unit length."""

    def normalize(entries: Column) -> Column:
        def divide_by_norm(squared_norm: Column) -> Column:
            return F.transform(
                entries, lambda x: (x / F.sqrt(squared_norm)).cast("float")
            )

        return F.aggregate(
            entries, F.lit(0.0), lambda acc, x: acc + x * x, finish=divide_by_norm
        )

    # Bind the vector to a lambda argument so that it is evaluated once despite being used twice.
    return F.transform(F.array(vector), normalize)[0].alias("embedding")


def product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an embedding for every viewed product, for similarity search and as input to other models."""
    return embed_products(read_events(spark, data_dir))
