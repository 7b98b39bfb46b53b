"""Product recommendations based on each user's category affinity.

The model assumes a user's next product is sampled in two stages: a category, from the user's category
distribution smoothed towards the global one, and then a product, by its popularity within that category.

Users are not scored against the full catalog. Products are ranked by popularity in candidate lists (the
``shelf`` column): one per category and one global. If a user interacted with k products in a list, their top n
unseen products from it are among the first k + n. The global list covers categories with no interactions.
These candidates contain the model's exact top n.

Every user reads the first page of the global list, and most interact with the best sellers. These hot keys are
salted to avoid skew: their lookup rows are replicated, and each replica serves a subset of the users.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.funnel import STAGES, all_not_null, ranking_order
from shoptally.models import DEFAULT_CUTOFF
from shoptally.operators.counting import filter_by_event_type
from shoptally.operators.joins import join_lookup, with_group_totals
from shoptally.operators.ranking import first_per_group, rank_all, top_n_per_group
from shoptally.scratch import checkpoint, create_scratch_folder, stage
from shoptally.session import shuffles_sized_for
from shoptally.sinks.table import Table
from shoptally.sources.tables import read_events

# Pseudo-count for the global category distribution: it weighs as much as this many products in a user's history.
GLOBAL_PRIOR_WEIGHT = 15.0

_PAGE_SIZE = 16
_LOOKUPS_PER_SALT = 1024


def recommend(
    interactions: DataFrame, n: int = 10, prior_weight: float = GLOBAL_PRIOR_WEIGHT
) -> DataFrame:
    """Return each user's top ``n`` unseen products, given rows of ``user_id``, ``product_id`` and ``category_id``.

    For a given user, ``score`` is proportional to the product's modelled probability.
    """
    spark = interactions.sparkSession
    with shuffles_sized_for(spark, interactions.count()):
        seen_pairs = checkpoint(interactions.select("user_id", "product_id").distinct())
        products = stage(_compute_product_stats(interactions, seen_pairs), "products")
    # Each seen pair yields up to n + 3 rows: itself, one extra candidate in each of two lists, and n for a new list.
    with shuffles_sized_for(spark, seen_pairs.count() * (n + 3)):
        return stage(
            _rank_unseen_products(seen_pairs, products, n, prior_weight),
            "best-products",
        )


def _rank_unseen_products(
    seen_pairs: DataFrame, products: DataFrame, n: int, prior_weight: float
) -> DataFrame:
    seen_counts = (
        _salted_lookup(seen_pairs, products.drop("users"), ["product_id"], "left")
        .select("user_id", _explode_candidate_lists())
        .groupBy("user_id", "shelf")
        .agg(F.count("*").alias("own"))
    )
    max_rank = F.col("own") + n
    category_weight = F.when(F.col("shelf.whole_shop"), 0.0).otherwise(
        F.col("own") / F.col("shelf_users")
    )
    score = F.col("users") * (
        category_weight + prior_weight / max(seen_pairs.count(), 1)
    )
    page_requests = seen_counts.withColumn(
        "page", F.explode(F.sequence(F.lit(0), _page_index(max_rank)))
    )
    candidates = (
        _salted_lookup(
            checkpoint(page_requests),
            _paginate_candidate_lists(products),
            ["shelf", "page"],
            "inner",
        )
        .select("*", F.inline("entries"))
        .filter(F.col("place") <= max_rank)
        .select("user_id", "product_id", score.alias("score"))
    )
    # Union in seen products with a null score, so one shuffle both deduplicates candidates and excludes seen ones.
    unseen_products = (
        candidates.unionByName(seen_pairs, allowMissingColumns=True)
        .groupBy("user_id", "product_id")
        .agg(
            F.max("score").alias("score"),
            F.every(F.col("score").isNotNull()).alias("new"),
        )
        .filter("new")
    )
    top_products = top_n_per_group(
        unseen_products, ["user_id"], ranking_order("score", then="product_id"), n
    )
    return top_products.select("user_id", "rank", "product_id", "score")


def _compute_product_stats(interactions: DataFrame, seen_pairs: DataFrame) -> DataFrame:
    """Return each product's number of distinct ``users`` and its most frequent client-reported category."""
    category_counts = interactions.groupBy("product_id", "category_id").count()
    top_categories = first_per_group(
        category_counts, ["product_id"], ranking_order("count", then="category_id")
    ).drop("count")
    return (
        seen_pairs.groupBy("product_id")
        .agg(F.count("*").alias("users"))
        .join(top_categories, "product_id")
    )


def _explode_candidate_lists() -> Column:
    """Explode each product into two rows: one for its category's candidate list and one for the global list."""
    category_key = F.struct(F.lit(False).alias("whole_shop"), "category_id")
    global_key = F.struct(
        F.lit(True).alias("whole_shop"), F.lit(None).alias("category_id")
    )
    return F.explode(F.array(category_key, global_key)).alias("shelf")


def _page_index(rank: Column) -> Column:
    return F.floor((rank - 1) / _PAGE_SIZE)


def _paginate_candidate_lists(products: DataFrame) -> DataFrame:
    """Rank each candidate list by popularity and split it into small pages that can be looked up by key."""
    order = ranking_order("users", then="product_id")
    pages = (
        rank_all(
            products.select("product_id", "users", _explode_candidate_lists()),
            ["shelf"],
            order,
            "place",
        )
        .groupBy("shelf", _page_index(F.col("place")).alias("page"))
        .agg(
            F.collect_list(F.struct("place", "product_id", "users")).alias("entries"),
            F.sum("users").alias("page_users"),
        )
    )
    return with_group_totals(
        stage(pages, "shelves"), ["shelf"], F.sum("page_users").alias("shelf_users")
    )


def _salted_lookup(
    requests: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join ``requests`` to ``lookup``, salting hot keys by ``user_id`` and replicating their lookup rows."""
    salt_counts = requests.groupBy(*keys).agg(
        F.ceil(F.count("*") / _LOOKUPS_PER_SALT).alias("copies")
    )
    hot_keys = stage(salt_counts.filter(F.col("copies") > 1), "busy-keys")
    num_salts = F.coalesce("copies", F.lit(1))
    salted = join_lookup(requests, hot_keys, keys).withColumn(
        "copy", F.pmod(F.xxhash64("user_id"), num_salts)
    )
    replicated = join_lookup(lookup, hot_keys, keys).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # Use a sort-merge join: a broadcast join would limit parallelism to the other side's few partitions.
    return join_lookup(
        salted.drop("copies"),
        replicated.drop("copies").hint("merge"),
        [*keys, "copy"],
        how,
    ).drop("copy")


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Write the top ten unseen products for every user with a view, cart or purchase event before ``cutoff``."""
    interactions = filter_by_event_type(read_events(spark, data_dir), *STAGES).filter(
        all_not_null("user_id", "product_id") & (F.col("event_time") < cutoff)
    )
    table = Table(spark, output or create_scratch_folder(spark, "recommendations"))
    table.replace(recommend(interactions))
    return table.read()
