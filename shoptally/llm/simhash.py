"""Near-duplicate detection by SimHash (Charikar, 2002) with a byte-position index and count filtering.

Fingerprints within Hamming distance d match in at least 8 - d of their eight byte positions. An inverted index maps
each (position, byte) to a posting list of fingerprints. Shared posting lists are counted for each pair, and only
pairs that reach 8 - d matches have their exact Hamming distance verified.

A global index would put 1/256 of all fingerprints in each posting list, so it is partitioned into cells keyed by
7 - d routing bytes, which count as matches. Each route is one choice of routing positions, and the routes are chosen
so that every near-duplicate pair shares a cell. Spark shuffles by cell, and tasks index the remaining positions.
Fingerprints are deduplicated first, so cell size is bounded by the number of possible values at those positions.
Hot cells are searched by probing for neighbours instead of enumerating pairs.
"""

from collections.abc import Callable
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.llm.corpus import document_key, filter_documents_by_key, text_or_empty
from shoptally.llm.shuffles import salted_join, materialize
from shoptally.llm.tasks import (
    Batches,
    expand_ranges,
    apply_text_udf,
    run_starts,
    rebatch_by_key,
)
from shoptally.operators.components import connected_components

HASH_SEED = 42
HOT_CELL_THRESHOLD = 64

_POSITIONS = range(8)
_SHINGLE_BATCH_SIZE = 32_768
_POSTING_BATCH_SIZE = 8192

Pairs = tuple[np.ndarray, np.ndarray]


def find_near_copies(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group ``docs`` into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint`` as a signed bigint, ``component_id``, ``kept`` and
    ``document_key``. Other input columns are ignored. ``component_id`` is the component's smallest ``doc_id``, and is
    null only if all its ids are null. That document is kept; the text hash breaks ties between equal ids, and
    duplicate rows get the same result. Texts are never truncated. Null texts and texts without words have fingerprint
    zero and are linked like any other. An empty input produces an empty result.
    """
    fingerprint = apply_text_udf(
        lambda text: simhash(text, shingle_words), text_or_empty(), "bigint"
    )
    hashed_docs = materialize(
        docs.select("doc_id", document_key(), fingerprint.alias("fingerprint")),
        "fingerprints",
    )
    first_doc = F.min(F.struct(F.isnull("doc_id").alias("last"), "document_key")).alias(
        "first"
    )
    groups = materialize(
        hashed_docs.groupBy("fingerprint").agg(first_doc, F.count("*").alias("copies")),
        "classes",
    )

    components = connected_components(
        find_near_duplicate_pairs(groups.select("fingerprint"), max_distance)
    )
    with_components = groups.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = materialize(
        with_components.filter("copies > 1 OR component IS NOT NULL").withColumn(
            "component", F.coalesce("component", "fingerprint")
        ),
        "members",
    )
    canonical_docs = members.groupBy("component").agg(
        F.min("first").document_key.alias("leader"), F.count("*").alias("size")
    )
    canonical_lookup = materialize(
        salted_join(
            members, canonical_docs, "component", "size", F.col("fingerprint"), "inner"
        ),
        "leaders",
    )

    canonical_key = F.coalesce("leader", "document_key")
    return salted_join(
        hashed_docs,
        canonical_lookup,
        "fingerprint",
        "copies",
        F.col("document_key"),
        "left",
    ).select(
        "doc_id",
        "fingerprint",
        canonical_key.doc_id.alias("component_id"),
        (canonical_key == F.col("document_key")).alias("kept"),
        "document_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate ``docs``, keeping one document per component found by ``find_near_copies``."""
    return filter_documents_by_key(
        docs, find_near_copies(docs, shingle_words, max_distance).filter("kept")
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a 64-bit SimHash, setting each bit that is set in more than half of the shingle hashes.

    A text with fewer than ``shingle_words`` words is hashed as one shorter shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_votes = np.zeros(64, dtype=np.int64)
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, dtype=np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    hot_cell_threshold: int = HOT_CELL_THRESHOLD,
) -> DataFrame:
    """Given distinct ``fingerprint`` values, return each pair ``a``, ``b`` within ``max_distance`` bits once."""
    if not 0 <= max_distance <= 3:
        raise ValueError("the index supports distances of 0 to 3 bits")
    routes = _indexed_positions(max_distance)
    cells = (
        F.col("fingerprint").bitwiseAND(F.lit(int(~_byte_mask(indexed).view(np.int64))))
        for indexed in routes
    )
    postings = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*cells)).alias("route", "cell")
    )
    search = _make_cell_searcher(routes, max_distance, hot_cell_threshold)
    return (
        postings.repartition("route", "cell")
        .sortWithinPartitions("cell")
        .mapInArrow(search, "a bigint, b bigint")
    )


def _indexed_positions(max_distance: int) -> list[tuple[int, ...]]:
    """Choose each route's indexed byte positions by greedy set cover.

    Every combination of ``max_distance`` positions is contained in the indexed positions of at least one route.
    """
    covers = {
        indexed: set(combinations(indexed, max_distance))
        for indexed in combinations(_POSITIONS, max_distance + 1)
    }
    uncovered, routes = set(combinations(_POSITIONS, max_distance)), []
    while uncovered:
        routes.append(max(covers, key=lambda indexed: len(covers[indexed] & uncovered)))
        uncovered -= covers[routes[-1]]
    return routes


def _byte_mask(positions: tuple[int, ...]) -> np.uint64:
    return np.uint64(sum(0xFF << 8 * position for position in positions))


def _make_cell_searcher(
    routes: list[tuple[int, ...]], max_distance: int, hot_cell_threshold: int
) -> Callable[[Batches], Batches]:
    def find_route_pairs(fingerprints: np.ndarray, route: int) -> pa.RecordBatch:
        indexed = routes[route]
        _, cell_ids, counts = np.unique(
            fingerprints & ~_byte_mask(indexed), return_inverse=True, return_counts=True
        )
        cell_sizes = counts[cell_ids]
        small_cell_pairs = _count_filter(
            fingerprints[(cell_sizes > 1) & (cell_sizes <= hot_cell_threshold)],
            indexed,
            max_distance,
        )
        hot_cell_pairs = _probe_hot_cells(
            fingerprints[cell_sizes > hot_cell_threshold], indexed, max_distance
        )
        a, b = map(np.concatenate, zip(small_cell_pairs, hot_cell_pairs))
        verified = np.bitwise_count(a ^ b) <= max_distance
        for earlier_route in routes[:route]:
            verified &= ((a ^ b) & ~_byte_mask(earlier_route)) != 0
        return pa.record_batch(
            {"a": a[verified].view(np.int64), "b": b[verified].view(np.int64)}
        )

    def search(batches: Batches) -> Batches:
        for cells in rebatch_by_key(batches, "cell", _POSTING_BATCH_SIZE):
            fingerprints, route_ids = (
                cells["fingerprint"].to_numpy().view(np.uint64),
                cells["route"].to_numpy(),
            )
            yield pa.concat_batches(
                [
                    find_route_pairs(fingerprints[route_ids == i], i)
                    for i in range(len(routes))
                ]
            )

    return search


def _count_filter(
    fingerprints: np.ndarray, indexed: tuple[int, ...], max_distance: int
) -> Pairs:
    """Return candidate pairs within each cell that match in at least ``8 - max_distance`` bytes.

    The match count is the number of routing bytes plus the number of shared posting lists.
    """
    encoded_pairs = []
    for position in indexed:
        posting_keys = fingerprints & (~_byte_mask(indexed) | _byte_mask((position,)))
        order = np.argsort(posting_keys, kind="stable")
        bounds = np.append(run_starts(posting_keys[order]), len(fingerprints))
        next_indices = np.arange(1, len(fingerprints) + 1)
        left, right = expand_ranges(
            next_indices, np.repeat(bounds[1:], np.diff(bounds)) - next_indices
        )
        encoded_pairs.append(order[left] * len(fingerprints) + order[right])
    pairs, shared_list_counts = np.unique(
        np.concatenate(encoded_pairs), return_counts=True
    )
    match_counts = len(_POSITIONS) - len(indexed) + shared_list_counts
    a, b = np.divmod(
        pairs[match_counts >= len(_POSITIONS) - max_distance], len(fingerprints)
    )
    return fingerprints[a], fingerprints[b]


def _probe_hot_cells(
    fingerprints: np.ndarray, indexed: tuple[int, ...], max_distance: int
) -> Pairs:
    """Find near-duplicate pairs in hot cells by probing bit flips, with a fixed number of lookups per fingerprint."""
    if not len(fingerprints):
        return fingerprints, fingerprints
    fingerprints = np.sort(fingerprints)
    bits = [1 << 8 * position + bit for position in indexed for bit in range(8)]
    pairs = []
    for distance in range(1, max_distance + 1):
        for flips in combinations(bits, distance):
            neighbours = fingerprints ^ np.uint64(sum(flips))
            is_match = (
                fingerprints.take(
                    np.searchsorted(fingerprints, neighbours), mode="clip"
                )
                == neighbours
            ) & (fingerprints < neighbours)
            pairs.append((fingerprints[is_match], neighbours[is_match]))
    return tuple(map(np.concatenate, zip((fingerprints[:0], fingerprints[:0]), *pairs)))
