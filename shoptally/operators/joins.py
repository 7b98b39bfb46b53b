"""Null-safe joins that handle skew by spreading a hot key over many tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_SIDE = 1024
BLOOM_FILTER_WORDS = 2**21


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table that has at most one row per key. Null keys match each other.

    Spark broadcasts the table if it is below the session's broadcast threshold. Otherwise the null-safe
    condition gives each side its own shuffle, which is the plan shape that adaptive query
    execution needs in order to split a skewed partition of ``df``.
    """
    aliases = {key: f"_matched_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def apply_bloom_filter(df: DataFrame, filter_keys: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` is in ``filter_keys``, plus some false positives, without shuffling ``df``.

    The keys are broadcast as a Bloom filter of at most ``BLOOM_FILTER_WORDS`` words; each sets two bits in one word.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 12), BLOOM_FILTER_WORDS)
    first_bit, second_bit = (
        F.pmod(F.shiftright(key_hash, shift), 64).cast("int") for shift in (0, 6)
    )
    one = F.lit(1).cast("bigint")
    mask = F.call_function("shiftleft", one, first_bit).bitwiseOR(
        F.call_function("shiftleft", one, second_bit)
    )
    bloom = filter_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return df.join(
        F.broadcast(bloom),
        [word_index == F.col("_word"), F.col("_bits").bitwiseAND(mask) == mask],
        "left_semi",
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this doesn't shuffle a whole group to one task."""
    return join_lookup(df, df.groupBy(*keys).agg(*aggregates), keys)


def full_outer_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the full outer join of two DataFrames with at most one row per key. Null keys match each other."""
    combined = left.unionByName(right, allowMissingColumns=True)
    return combined.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in combined.columns if name not in keys)
    )


def tiled_pairs(
    members: DataFrame,
    keys: Sequence[str],
    size: str,
    side: int = TILE_SIDE,
    leading: Column | None = None,
    unordered: bool = False,
) -> DataFrame:
    """Self-join the members of each group, returning pairs as structs ``a`` and ``b``.

    ``leading`` is an optional filter on ``a``. If ``unordered``, each pair appears in one order only and self-pairs
    are excluded. ``size`` names the column holding the size of the row's group. A group larger than ``side`` is joined
    as a grid of tiles that go to different tasks. The output is still quadratic in the group's size, so
    callers should first reduce their groups to the members that have to be compared.
    """
    member = F.struct(*(name for name in members.columns if name not in (*keys, size)))
    first_index = F.lit(0)
    last_index = F.ceil(F.col(size) / side) - 1
    tile_index = F.pmod(F.xxhash64(member), last_index + 1)
    y_indices = F.explode(
        F.sequence(tile_index if unordered else first_index, last_index)
    )
    x_indices = F.explode(
        F.sequence(first_index, tile_index if unordered else last_index)
    )
    left_members = members if leading is None else members.filter(leading)
    left = left_members.select(
        *keys, member.alias("a"), tile_index.alias("_x"), y_indices.alias("_y")
    )
    right = members.select(
        *keys, member.alias("b"), x_indices.alias("_x"), tile_index.alias("_y")
    )
    # Size estimates ignore the rows added by explode, so force a sort-merge join to prevent a broadcast.
    pairs = left.join(right.hint("merge"), [*keys, "_x", "_y"])
    return (pairs.filter("_x < _y OR a < b") if unordered else pairs).select(
        *keys, "a", "b"
    )
