"""Exact top-N co-occurring items, even when some groups contain most of the items.

Small groups are self-joined to generate all pairs. A large group generates only a few candidates per
member, and adds to the counts of pairs generated by either method:

- The very largest groups ("giant" groups) are encoded in a membership bitmask per item, so a bitwise
  AND gives the giant groups that a pair shares.
- In the remaining large groups, items with identical large-group memberships form an equivalence class
  (a "family"). Many copies of a long crawl therefore cost as little as a single item would. Families are
  compared pairwise, so many randomly overlapping large groups still cost quadratic work, distributed by
  a tiled join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.functions.funnel import ranking_order
from shoptally.operators.joins import join_lookup, tiled_pairs, with_group_totals
from shoptally.operators.ranking import top_n, top_n_per_group
from shoptally.scratch import checkpoint, stage
from shoptally.session import shuffles_sized_for

LARGE_GROUP_THRESHOLD = 128
_MASK_BITS = 63


def find_top_cooccurring_items(
    memberships: DataFrame, n: int, giant_size: int = LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Find each item's top ``n`` partners by number of shared groups, given rows of ``group`` and ``item``.

    Returns ``item``, ``partner``, ``shared`` and ``rank``; ties go to the lower partner id. A group is
    small if it has at most ``giant_size`` items. Neither input column may be null.
    """
    spark = memberships.sparkSession
    size = F.col("size")
    with shuffles_sized_for(spark, memberships.count()):
        members = checkpoint(memberships.select("group", "item").distinct())
        group_sizes = checkpoint(
            members.groupBy("group").agg(F.count("*").alias("size"))
        )
    large_groups = stage(group_sizes.filter(size > giant_size), "large-groups")

    rows_per_member = F.when(size > giant_size, n + 1).otherwise((size + 1) / 2)
    with shuffles_sized_for(spark, _collect_sum(group_sizes, size * rows_per_member)):
        if large_groups.isEmpty():
            pairs = _count_pair_cooccurrences(
                _find_small_group_pairs(members.withColumn("mask", F.lit(0)))
            )
        else:
            pairs = _find_candidate_pairs(members, large_groups, n)

        both_directions = F.stack(F.lit(2), "low", "high", "high", "low").alias(
            "item", "partner"
        )
        top_partners = top_n_per_group(
            pairs.select(both_directions, "shared"),
            ["item"],
            ranking_order("shared", then="partner"),
            n,
        )
        return stage(top_partners, "partners")


def _collect_sum(df: DataFrame, value: Column) -> int:
    return int(df.agg(F.sum(value)).first()[0] or 0)


def _find_candidate_pairs(
    members: DataFrame, large_groups: DataFrame, n: int
) -> DataFrame:
    """Return ``low``/``high`` pairs with their total ``shared`` count, covering every item's top ``n`` partners."""
    largest_groups = top_n(
        large_groups, ranking_order("size", then="group"), _MASK_BITS
    )
    giant_groups = F.broadcast(
        checkpoint(
            largest_groups.select(
                "group", F.expr("shiftleft(1L, int(rank) - 1)").alias("bit")
            )
        )
    )
    giant_members = members.join(giant_groups, "group")
    masks = stage(
        giant_members.groupBy("item").agg(F.bit_or("bit").alias("mask")), "masks"
    )

    def with_mask(df: DataFrame) -> DataFrame:
        return join_lookup(df, masks, ["item"]).fillna({"mask": 0})

    pairs = _find_small_group_pairs(
        with_mask(join_lookup(members, large_groups, ["group"], "left_anti"))
    )
    pairs = pairs.unionByName(_get_giant_group_candidates(with_mask(giant_members), n))
    if large_groups.count() <= _MASK_BITS:
        return _count_pair_cooccurrences(pairs)

    remaining_members = join_lookup(members, large_groups, ["group"], "left_semi").join(
        giant_groups, "group", "left_anti"
    )
    return _count_pairs_with_large_groups(
        pairs, checkpoint(with_mask(remaining_members)), n
    )


def _pair_columns(groups: int) -> list[Column]:
    """Return columns for the unordered pair of ``a`` and ``b`` and its counts of shared small and giant groups."""
    return [
        F.least("a.item", "b.item").alias("low"),
        F.greatest("a.item", "b.item").alias("high"),
        F.lit(groups).alias("groups"),
        _count_common_bits("a.mask", "b.mask").alias("giants"),
    ]


def _count_common_bits(left: str, right: str) -> Column:
    return F.bit_count(F.col(left).bitwiseAND(F.col(right)))


def _symmetrize_pairs(pairs: DataFrame, *columns: Column | str) -> DataFrame:
    return pairs.select(F.stack(F.lit(2), "a", "b", "b", "a").alias("a", "b"), *columns)


def _find_small_group_pairs(members: DataFrame) -> DataFrame:
    a, b = (
        members.select("group", F.struct("item", "mask").alias(side)) for side in "ab"
    )
    # Use a sort-merge join: a broadcast join would generate the pairs in partitions sized for the input rows.
    return (
        a.join(b.hint("merge"), "group")
        .filter(F.col("a.item") < F.col("b.item"))
        .select(*_pair_columns(groups=1))
    )


def _count_pair_cooccurrences(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("low", "high").agg(
        (F.sum("groups") + F.max("giants")).alias("shared")
    )


def _get_giant_group_candidates(members: DataFrame, n: int) -> DataFrame:
    """Pair each member of a giant group with the partners that could reach its top ``n`` on giant groups alone.

    Consider such a pair in the smallest giant group it shares. Its score is one plus the number of larger
    giant groups it shares, so members of the same larger groups form an equivalence class (``kind``) and
    differ only by id. It is enough to compare classes and keep ``n + 1`` partners for each, as one may be
    the item itself. The largest group has a single class, the next at most two, and so on.
    """
    member = F.struct("item", "mask")
    classified = members.withColumn("kind", F.col("mask").bitwiseAND(F.col("bit") - 1))
    classes = (
        top_n_per_group(classified, ["bit", "kind"], ["item"], n + 1)
        .groupBy("bit", "kind")
        .agg(F.sort_array(F.collect_list(member)).alias("smallest"))
    )
    classes = checkpoint(classes)
    with_sizes = with_group_totals(classes, ["bit"], F.count("*").alias("size"))
    class_struct = F.struct("kind", "smallest")
    class_pairs = _symmetrize_pairs(
        tiled_pairs(with_sizes, ["bit"], "size", unordered=True), "bit"
    )
    candidates = class_pairs.unionByName(
        classes.select("bit", class_struct.alias("a"), class_struct.alias("b"))
    ).select(
        "bit",
        "a.kind",
        _count_common_bits("a.kind", "b.kind").alias("score"),
        F.explode("b.smallest").alias("b"),
    )
    top_partners = (
        top_n_per_group(
            candidates, ["bit", "kind"], ranking_order("score", then="b.item"), n + 1
        )
        .groupBy("bit", "kind")
        .agg(F.collect_list("b").alias("partners"))
    )
    return (
        join_lookup(classified, top_partners, ["bit", "kind"])
        .select(member.alias("a"), F.explode("partners").alias("b"))
        .filter(F.col("a.item") != F.col("b.item"))
        .select(*_pair_columns(groups=0))
    )


def _count_pairs_with_large_groups(
    pairs: DataFrame, members: DataFrame, n: int
) -> DataFrame:
    """Count ``pairs``, adding the counts and candidates from the ``members`` of the non-giant large groups.

    A family's items share a mask and a 128-bit digest of those groups, and the lowest item id is its representative.
    They differ only by id, so only the ``n + 1`` lowest can rank as partners without sharing a small group.
    """
    digest = [
        F.bit_xor(F.xxhash64(F.lit(half), "group")).alias(half)
        for half in ("upper", "lower")
    ]
    items = checkpoint(
        members.groupBy("item", "mask").agg(*digest, F.count("*").alias("large_groups"))
    )
    families = with_group_totals(
        items, ["mask", "upper", "lower"], F.min("item").alias("family")
    )
    families = stage(families.drop("upper", "lower"), "families")

    def with_families(df: DataFrame) -> DataFrame:
        for item_col, family_col in (("low", "family"), ("high", "other")):
            df = join_lookup(
                df,
                families.select("item", "family").toDF(item_col, family_col),
                [item_col],
            )
        return df

    pairs = stage(with_families(_count_pair_cooccurrences(pairs)), "meetings")
    family_counts = _count_family_cooccurrences(
        members, families.filter("item = family"), pairs, n
    )

    lowest_items = (
        top_n_per_group(families, ["family"], ["item"], n + 1)
        .select("family", "item")
        .toDF("other", "partner")
    )
    top_partners = top_n_per_group(
        family_counts.join(lowest_items, "other"),
        ["family"],
        ranking_order("score", then="partner"),
        n + 1,
    )
    candidates = (
        families.select("family", "item")
        .join(top_partners, "family")
        .filter("item != partner")
        .select(F.least("item", "partner"), F.greatest("item", "partner"), "score")
    )
    total_shared = F.col("shared") + F.coalesce("large_groups", F.lit(0))
    pair_totals = join_lookup(pairs, family_counts, ["family", "other"]).select(
        "low", "high", total_shared.alias("shared")
    )
    return (
        pair_totals.union(candidates)
        .groupBy("low", "high")
        .agg(F.max("shared").alias("shared"))
    )


def _count_family_cooccurrences(
    members: DataFrame, representatives: DataFrame, item_pairs: DataFrame, n: int
) -> DataFrame:
    """Count the ``large_groups`` shared by each ``family`` and ``other``; ``score`` adds their shared giant groups.

    Each unordered pair is generated once. Its count is kept if it ranks among a family's top scores or is
    needed by ``item_pairs``.
    """
    memberships = members.join(representatives.select("item"), "item").select(
        "group", "item", "mask"
    )
    with_sizes = checkpoint(
        with_group_totals(memberships, ["group"], F.count("*").alias("size"))
    )
    family_pairs = tiled_pairs(with_sizes, ["group"], "size", unordered=True).select(
        *_pair_columns(groups=1)
    )
    required_pairs = item_pairs.filter("family != other").select(
        F.least("family", "other").alias("low"),
        F.greatest("family", "other").alias("high"),
        F.lit(True).alias("met"),
    )
    large_groups = F.col("large_groups")
    pair_counts = (
        family_pairs.unionByName(required_pairs, allowMissingColumns=True)
        .groupBy(F.col("low").alias("a"), F.col("high").alias("b"))
        .agg(
            F.sum("groups").alias("large_groups"),
            F.max("giants").alias("giants"),
            F.max("met").alias("met"),
        )
        .filter(large_groups > 0)
    )
    scored = _symmetrize_pairs(
        pair_counts,
        large_groups,
        (large_groups + F.col("giants")).alias("score"),
        "met",
    )
    # Rank each required pair in its own group, so the top-N filter never drops it.
    with_rank_key = scored.withColumn("apart", F.when(F.col("met"), F.col("b")))
    top_pairs = top_n_per_group(
        with_rank_key, ["a", "apart"], ranking_order("score", then="b"), n + 1
    )
    self_pairs = representatives.select(
        "family", "family", large_groups, large_groups + F.bit_count("mask")
    )
    counts = (
        top_pairs.select("a", "b", large_groups, "score")
        .union(self_pairs)
        .toDF("family", "other", "large_groups", "score")
    )
    with shuffles_sized_for(
        members.sparkSession, _collect_sum(with_sizes, F.col("size") / 2)
    ):
        return stage(counts, "family-counts")
