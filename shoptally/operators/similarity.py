"""All-pairs Jaccard similarity join using prefix filtering.

Each set's members are sorted by ascending frequency. If two sets must share at least m members, then their
first w shared members lie outside the last m - w members of either set (Xiao et al., 2008; Wang, Li and
Feng, 2012). Only sets with overlapping prefixes are compared, so a very frequent member, such as a
crawler, generates no candidate pairs. Unlike MinHash banding, this has no false negatives.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.operators.joins import join_lookup, tiled_pairs, with_group_totals
from shoptally.operators.ordered import OrderedGroups, running_sum
from shoptally.scratch import checkpoint

# Larger sets need more prefix matches to become candidates: one extra match per this many members.
# This keeps the cost of verifying a pair within a constant factor of the cost of generating it.
_MEMBERS_PER_REQUIRED_MATCH = 8


def find_similar_sets(
    memberships: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return the pairs ``set_a < set_b`` whose Jaccard similarity is at least ``threshold``.

    ``memberships`` has the columns ``set_id`` and ``member``. Sets smaller than ``min_size`` are ignored.
    """
    members = checkpoint(memberships.select("set_id", "member").distinct())
    set_sizes = (
        members.groupBy("set_id")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_size)
    )
    frequencies = members.groupBy("member").agg(F.count("*").alias("frequency"))
    enriched = join_lookup(
        join_lookup(members, set_sizes, ["set_id"], "inner"), frequencies, ["member"]
    )
    ranked = OrderedGroups(
        enriched, ["set_id"], ["frequency", "member"], sized_by=members
    ).with_columns(position=running_sum(F.lit(1)))
    return checkpoint(
        _compute_similarities(
            _find_candidate_pairs(ranked, threshold, min_size), members, threshold
        )
    )


def _required_prefix_matches(size: Column) -> Column:
    return F.floor(size / _MEMBERS_PER_REQUIRED_MATCH) + 1


def _meets_threshold(overlap: Column, size_sum: Column, threshold: Fraction) -> Column:
    """Check whether two sets with the given overlap and sum of sizes meet the Jaccard ``threshold``."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _find_candidate_pairs(
    ranked_members: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return the (``smaller``, ``larger``) set pairs with enough prefix matches to be candidates.

    A member is in the prefix only if enough members follow it. How many depends on the size of the other
    set: at least ``min_size`` for the larger set of a pair, and at least its own size for the smaller.
    """
    size = F.col("size")
    max_overlap = F.col("later") + _required_prefix_matches(size)
    prefix_members = checkpoint(
        ranked_members.filter(F.col("frequency") > 1)
        .select("member", "size", "set_id", (size - F.col("position")).alias("later"))
        .filter(
            _meets_threshold(
                max_overlap, size + F.greatest(max_overlap, F.lit(min_size)), threshold
            )
        )
    )
    with_set_counts = with_group_totals(
        prefix_members, ["member"], F.count("*").alias("sets")
    )

    size_a, size_b = F.col("a.size"), F.col("b.size")
    min_matches = F.least(
        _required_prefix_matches(size_a),
        F.ceil(size_b * threshold.numerator / threshold.denominator),
    )
    max_pair_overlap = F.least(min_matches + F.least("a.later", "b.later"), size_a)
    return (
        tiled_pairs(
            with_set_counts,
            ["member"],
            "sets",
            leading=_meets_threshold(max_overlap, 2 * size, threshold),
        )
        .filter(
            (F.col("a") < F.col("b"))
            & _meets_threshold(max_pair_overlap, size_a + size_b, threshold)
        )
        .groupBy(F.col("a.set_id").alias("smaller"), F.col("b.set_id").alias("larger"))
        .agg(
            F.max(size_a + size_b).alias("sizes"),
            (F.count("*") >= F.max(min_matches)).alias("witnessed"),
        )
        .filter("witnessed")
    )


def _compute_similarities(
    candidates: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute exact similarities by looking up each member of the smaller set in the larger one."""
    overlap = F.col("shared")
    size_sum = F.col("sizes")
    return (
        candidates.join(
            members.select(F.col("set_id").alias("smaller"), "member"), "smaller"
        )
        .join(
            members.select(F.col("set_id").alias("larger"), "member"),
            ["larger", "member"],
        )
        .groupBy("smaller", "larger", "sizes")
        .agg(F.count("*").alias("shared"))
        .filter(_meets_threshold(overlap, size_sum, threshold))
        .select(
            F.least("smaller", "larger").alias("set_a"),
            F.greatest("smaller", "larger").alias("set_b"),
            (overlap / (size_sum - overlap)).alias("similarity"),
        )
    )
