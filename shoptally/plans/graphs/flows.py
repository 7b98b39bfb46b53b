"""Random walk models of browsing, built from observed session transitions. Events are deduplicated first."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.funnel import PURCHASE, VIEW, all_not_null, is_event_type
from shoptally.operators.absorption import compute_absorption_probabilities
from shoptally.operators.ordered import next_value, running_max
from shoptally.operators.pagerank import page_rank
from shoptally.plans.journeys.browsing import (
    order_session_events,
    count_view_transitions,
)
from shoptally.sources.tables import read_events


def product_browse_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score products with PageRank over view transitions, as an alternative to view counts.

    Each link is weighted by the number of transitions from one product to another. Self-loops are excluded.
    """
    transitions = count_view_transitions(read_events(spark, data_dir), "product_id")
    links = transitions.filter(F.col("source") != F.col("target"))
    return page_rank(links, iterations, damping).withColumnRenamed("node", "product_id")


def category_purchase_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that browsing from each category ends in a purchase rather than an exit.

    Browsing is modelled as an absorbing Markov chain, so paths can have any length. Until a session's first
    purchase, each view transitions to the next view's category, to that purchase, or to an exit.
    """
    is_eligible = is_event_type(PURCHASE) | (
        is_event_type(VIEW) & all_not_null("category_id")
    )
    sessions = order_session_events(
        read_events(spark, data_dir), ["event_type", "category_id"], is_eligible
    )
    transitions = (
        sessions.with_columns(
            has_bought=running_max(is_event_type(PURCHASE)),
            next_state=next_value(F.when(is_event_type(VIEW), F.col("category_id"))),
            wins=next_value(is_event_type(PURCHASE)),
        )
        .filter(~F.col("has_bought"))
        .fillna({"wins": False})
        .groupBy(F.col("category_id").alias("state"), "next_state", "wins")
        .agg(F.count("*").alias("weight"))
    )
    return compute_absorption_probabilities(transitions).toDF(
        "category_id", "move_count", "purchase_chance"
    )
