"""Mix sources to target weights using Sainte-Laguë apportionment.

The mix consists of fixed-size word blocks distributed across shards. Each block is allocated to the source with the
highest quotient target / (2k + 1), where k is the number of blocks it already has. This gives each source an integer
quota per shard and keeps every prefix of the shards proportional. Each source's documents form a circular sequence
(ring) in seeded order, and its quotas are filled with consecutive blocks from a seeded offset. As a result, no word is
repeated until the source is exhausted, and few documents are split.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptally.llm.corpus import distinct_documents, document_key, text_or_empty
from shoptally.llm.expressions import total_span_length
from shoptally.llm.shuffles import salted_join, materialize
from shoptally.operators.joins import with_group_totals
from shoptally.operators.ordered import OrderedGroups, has_hot_group, running_sum

_WORD = r"[^\x20\x09-\x0D]+"
_WORD_AND_SPACE = _WORD + r"[\x20\x09-\x0D]*"


class MixConfig(NamedTuple):
    """Configuration for corpus mixing.

    ``weights`` is either a mapping from source to weight, where missing sources get zero, or a sequence assigned
    cyclically to the sources in code point order, nulls last. The mix contains ``volume`` times the input word count.
    Each source is capped at ``max_repeats`` times its size, and the excess is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_repeats: int = 3
    block_words: int = 32
    shards: int = 8
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute which slices of each row of ``docs`` to include in the mix. Text is read once and never shuffled.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``, the number of words
    ``taken``, ``document_key`` and the selected ``pieces``, each with a ``shard`` and ``start`` and exclusive ``end``
    word offsets. Other input columns are ignored.

    Null is treated as a separate source, null texts have zero words, and IDs may be null. Long texts span multiple
    blocks and may be partially selected. Tied quotients go to the source that sorts first. Duplicate rows count as
    separate documents. The result is independent of input order and partitioning; empty input yields an empty result.
    """
    size = F.regexp_count(text_or_empty(), F.lit(_WORD)).cast("bigint")
    sizes = materialize(
        docs.select("doc_id", "source", document_key(), size.alias("size")), "sizes"
    )
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    targets = _with_targets(
        materialize(_with_weights(totals, config.weights), "sources"), config
    )

    limit = F.col("source_size") * config.max_repeats
    start = F.col("earlier_blocks")
    end = F.col("earlier_blocks") + F.col("blocks")
    shard_range = F.struct(
        "shard",
        (start * config.block_words).alias("start"),
        F.least(end * config.block_words, limit).alias("end"),
    )
    sources = (
        compute_shard_quotas(targets, config.block_words, config.shards)
        .groupBy(
            F.struct("source").alias("source_key"), "source_size", "target", "documents"
        )
        .agg(F.sort_array(F.collect_list(shard_range)).alias("stretches"))
    )

    hashed = sizes.withColumn("draw", F.xxhash64(F.lit(config.seed), "document_key"))
    ring = OrderedGroups(hashed, ["source"], ["draw", "document_key"]).with_columns(
        ring_end=running_sum(F.col("size"))
    )
    keyed = ring.withColumn("source_key", F.struct("source"))
    quotas = materialize(sources, "quotas")
    joined = salted_join(
        keyed, quotas, "source_key", "documents", F.struct("draw", "ring_end"), "inner"
    )
    selected_words = total_span_length(F.col("pieces")).alias("taken")
    return joined.withColumn("pieces", _document_slices(config)).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        selected_words,
        "document_key",
        "pieces",
    )


def build_mixed_corpus(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per ``plan_mix`` slice, with the document columns, ``shard`` and the number of words ``taken``.

    A document appears once for each time it is selected. For partial documents, ``text`` and ``n_chars`` describe
    only the slice.
    """
    slices = plan_mix(docs, config).select(
        "document_key", "source", "size", F.inline("pieces")
    )
    joined = _join_texts(
        materialize(slices, "pieces"), distinct_documents(docs).drop("source")
    )
    slice_size = F.col("end") - F.col("start")
    words = F.regexp_extract_all("text", F.lit(_WORD_AND_SPACE), 0)
    slice_text = F.concat_ws(
        "", F.slice(words, (F.col("start") + 1).cast("int"), slice_size.cast("int"))
    )
    sliced = joined.withColumn(
        "text", F.when(slice_size == F.col("size"), F.col("text")).otherwise(slice_text)
    )
    n_chars = (
        F.when(slice_size == F.col("size"), F.col("n_chars"))
        .otherwise(F.length("text"))
        .alias("n_chars")
    )
    return sliced.select(
        "doc_id", "text", "lang", "source", n_chars, "shard", slice_size.alias("taken")
    )


def compute_shard_quotas(
    targets: DataFrame, block_words: int, shards: int
) -> DataFrame:
    """Compute ``blocks`` and ``earlier_blocks`` per ``source`` and ``shard`` from each source's ``target`` word count.

    Blocks are not allocated one at a time. With h blocks and s sources, a source's allocation is its rounded share of
    some total between h - s/2 and h + s/2, so only the few quotients in that range are ranked, however large h is.
    """
    n_sources, total_words = targets.agg(
        F.count("*"), F.coalesce(F.sum("target"), F.lit(0.0))
    ).first()
    total_blocks = round(total_words / block_words)
    shard_ends = F.lit(
        [total_blocks * (shard + 1) // shards for shard in range(shards)]
    ).cast("array<bigint>")
    share = F.col("target") / (total_words or 1)
    shard_end = F.col("house")
    bounds = targets.select(
        "*", F.posexplode(shard_ends).alias("shard", "house")
    ).withColumns(
        {
            "sure": F.greatest(
                F.floor(share * (shard_end - n_sources / 2) - 0.5), F.lit(0)
            ),
            "most": F.floor(share * (shard_end + n_sources / 2) + 1.5),
        }
    )
    candidates = (
        with_group_totals(bounds, ["shard"], F.sum("sure").alias("all_sure"))
        .withColumn("block", F.explode(F.sequence(F.col("sure") + 1, "most")))
        .withColumn("quotient", F.col("target") / (2 * F.col("block") - 1))
    )
    order = [F.desc("quotient"), F.asc_nulls_last("source"), "block"]
    ranked = OrderedGroups(candidates, ["shard"], order).with_columns(
        rank=running_sum(F.lit(1))
    )
    extra_blocks = F.count_if(F.col("all_sure") + F.col("rank") <= shard_end)
    allocations = ranked.groupBy(*targets.columns, "shard").agg(
        (F.max("sure") + extra_blocks).alias("held")
    )
    prior_blocks = F.lag("held", 1, 0).over(
        Window.partitionBy("source").orderBy("shard")
    )
    return allocations.select(
        *targets.columns,
        "shard",
        (F.col("held") - prior_blocks).alias("blocks"),
        prior_blocks.alias("earlier_blocks")
    )


def _join_texts(slices: DataFrame, texts: DataFrame) -> DataFrame:
    """Join slices to their texts, salting the join key only if it is skewed.

    Salting shuffles the texts a second time, which is only worthwhile when an input row is heavily duplicated.
    """
    if not has_hot_group(slices, ["document_key"]):
        return texts.join(slices, "document_key")
    texts_with_counts = materialize(
        texts.join(slices.groupBy("document_key").count(), "document_key"), "texts"
    )
    return salted_join(
        slices, texts_with_counts, "document_key", "count", F.col("shard"), "inner"
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("a mix needs weights, and none may be negative")
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(source), weight)
            for source, weight in zip(weights, values)
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    ranked = OrderedGroups(sources, [], [F.asc_nulls_last("source")]).with_columns(
        rank=running_sum(F.lit(1))
    )
    weight_idx = ((F.col("rank") - 1) % len(values)).cast("int")
    return ranked.withColumn("weight", F.get(F.lit(values), weight_idx)).drop("rank")


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` word count using water-filling.

    The number of words per unit of weight increases until the sources below their cap absorb the remaining volume.
    """
    limit = F.col("source_size") * config.max_repeats
    weight = F.col("weight")
    scale, prev_n_capped = 0.0, None
    while True:
        at_cap = limit <= weight * scale
        n_capped, total_words, capped_words, free_weight = sources.agg(
            F.count_if(at_cap),
            F.sum("source_size"),
            F.sum(F.when(at_cap, limit)),
            F.sum(F.when(~at_cap, weight)),
        ).first()
        if n_capped == prev_n_capped or not free_weight:
            return sources.withColumn(
                "target", F.least(limit.cast("double"), weight * scale)
            ).drop("weight")
        scale = max(
            scale, (total_words * config.volume - (capped_words or 0)) / free_weight
        )
        prev_n_capped = n_capped


def _document_slices(config: MixConfig) -> Column:
    """Intersect the document's word range with each shard's range, for every epoch (pass over the source's ring)."""
    ring_size = F.col("source_size")
    size = F.col("size")
    ring_blocks = F.greatest(F.ceil(ring_size / config.block_words), F.lit(1))
    origin = (
        F.pmod(F.xxhash64(F.lit(config.seed), "source"), ring_blocks)
        * config.block_words
    )
    epoch_offsets = F.array(
        *(
            F.col("ring_end") - size - origin + i * ring_size
            for i in range(config.max_repeats + 1)
        )
    )

    def get_epoch_slices(offset: Column) -> Column:
        def intersect(shard_range: Column) -> Column:
            start = F.greatest(shard_range["start"] - offset, F.lit(0))
            end = F.least(shard_range["end"] - offset, size)
            return F.struct(
                shard_range.shard.alias("shard"), start.alias("start"), end.alias("end")
            )

        return F.filter(
            F.transform("stretches", intersect),
            lambda span: span["start"] < span["end"],
        )

    return F.flatten(F.transform(epoch_offsets, get_epoch_slices))
