"""Product category classification from title, brand and price.

Each word votes for categories in proportion to its frequency in their training products, so
category-specific words dominate and common words have little effect. Each category's score is then discounted
by how far the price deviates from that category's mean. The model is two tables and has no size limit.

Small votes are not pruned. Products are scored in batches: each batch fetches the counts for its words once
and aggregates them within its task, so product-category pairs are never shuffled.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptally.functions.funnel import ranking_order
from shoptally.operators.dimensions import get_current_catalog
from shoptally.operators.joins import join_lookup
from shoptally.operators.ranking import first_per_group
from shoptally.scratch import checkpoint, stage
from shoptally.sources.tables import read_table

# Added to each word's product count to down-weight rare words.
WORD_SMOOTHING = 2
# The distance from a category's mean log price at which its score is halved.
PRICE_TOLERANCE = 0.7
# One in this many categorized products is held out of training for evaluation.
HOLDOUT_MODULUS = 5

PRODUCTS_PER_BATCH = 16_384


def predict_categories(training: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to ``products``, defaulting to the largest category if all words are unseen."""
    log_price = F.log("list_price")
    categories = training.groupBy("category_id").agg(
        F.count("*").alias("size"), F.avg(log_price).alias("usual_price")
    )
    largest_category = categories.orderBy(
        *ranking_order("size", then="category_id")
    ).first()

    word_counts = (
        training.select("category_id", F.explode(_words()).alias("word"))
        .groupBy("word", "category_id")
        .count()
    )
    entries = F.collect_list(F.struct("category_id", "usual_price", "count")).alias(
        "entries"
    )
    word_stats = (
        join_lookup(word_counts, categories, ["category_id"])
        .groupBy("word")
        .agg(entries)
    )
    features = products.select(
        "product_id", log_price.alias("log_price"), _words().alias("words")
    )
    scores = _predict_by_word_votes(checkpoint(features), stage(word_stats, "ballots"))
    predictions = first_per_group(
        scores, ["product_id"], ranking_order("score", then="category_id")
    )
    fallback = F.lit(largest_category.category_id if largest_category else None)
    return products.join(
        predictions.select(
            "product_id", F.col("category_id").alias("predicted_category")
        ),
        "product_id",
        "left",
    ).withColumn("predicted_category", F.coalesce("predicted_category", fallback))


def _predict_by_word_votes(features: DataFrame, word_stats: DataFrame) -> DataFrame:
    """Return the top ``category_id`` and its ``score`` for each product with at least one word in ``word_stats``."""

    # Nested so that it is pickled by value and runs on executors that don't have the library installed.
    def score_batch(products: pa.Table, word_stats: pa.Table) -> pa.Table:
        category_ids, prices, counts = pc.list_flatten(word_stats["entries"]).flatten()
        categories = pc.unique(category_ids).sort()
        category_indices, counts = (
            pc.index_in(category_ids, categories).to_numpy().astype(np.intp),
            counts.to_numpy(),
        )
        mean_log_prices, votes = np.zeros((2, len(categories)))
        mean_log_prices[category_indices] = prices.to_numpy()
        ends = np.cumsum(pc.list_value_length(word_stats["entries"]).to_numpy())
        votes_by_word = {
            word: (indices, count / (count.sum() + WORD_SMOOTHING))
            for word, indices, count in zip(
                word_stats["word"].to_pylist(),
                np.split(category_indices, ends),
                np.split(counts, ends),
            )
        }

        best_indices = np.full(len(products), -1)
        best_scores = np.zeros(len(products), np.float32)
        for row, (words, log_price) in enumerate(
            zip(products["words"].to_pylist(), products["log_price"].to_numpy())
        ):
            if word_votes := [
                votes_by_word[word] for word in words if word in votes_by_word
            ]:
                candidates = np.concatenate([indices for indices, _ in word_votes])
                votes[candidates] = 0
                for indices, weights in word_votes:
                    votes[indices] += weights
                price_deviation = (
                    log_price - mean_log_prices[candidates]
                ) / PRICE_TOLERANCE
                price_deviation[np.isnan(price_deviation)] = 0
                # Round to float32 so that floating-point summation order doesn't decide ties.
                scores = (
                    votes[candidates] / (1 + price_deviation * price_deviation)
                ).astype(np.float32)
                best_scores[row] = scores.max()
                best_indices[row] = candidates[scores == best_scores[row]].min()
        matched = np.flatnonzero(best_indices >= 0)
        columns = [
            products["product_id"].take(matched),
            categories.take(best_indices[matched]),
            best_scores[matched],
        ]
        return pa.table(columns, ["product_id", "category_id", "score"])

    parallelism = features.sparkSession.sparkContext.defaultParallelism
    num_batches = max(parallelism, features.count() // PRODUCTS_PER_BATCH + 1)
    batch_id = F.pmod(F.xxhash64(*features.columns), num_batches).cast("int")
    batch_words = features.select(
        batch_id.alias("batch"), F.explode("words").alias("word")
    ).distinct()
    grouped_products, grouped_word_stats = (
        df.repartitionById(num_batches, "batch").groupBy("batch")
        for df in (
            features.withColumn("batch", batch_id),
            batch_words.join(word_stats, "word"),
        )
    )
    category_type = (
        word_stats.select(F.inline("entries")).schema["category_id"].dataType
    )
    schema = (
        StructType([features.schema["product_id"]])
        .add("category_id", category_type)
        .add("score", "float")
    )
    return grouped_products.cogroup(grouped_word_stats).applyInArrow(
        score_batch, schema
    )


def _words() -> Column:
    text = F.lower(F.concat_ws(" ", "title", "brand"))
    return F.sort_array(
        F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0))
    )


def product_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for uncategorized products and for a holdout set with known categories."""
    catalog = checkpoint(
        get_current_catalog(read_table(spark, data_dir, "product_versions"))
    )
    is_training = F.col("category_id").isNotNull() & (
        F.col("version_id") % HOLDOUT_MODULUS != 0
    )
    predictions = predict_categories(
        catalog.filter(is_training), catalog.filter(~is_training)
    )
    return predictions.select(
        "product_id", F.col("category_id").alias("known_category"), "predicted_category"
    )
