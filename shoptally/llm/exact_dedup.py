"""Exact deduplication with content-defined chunking, using only built-in DataFrame functions.

Chunk boundaries depend only on local content, so a passage yields the same chunks regardless of its position.
Each distinct chunk is identified by a hash, and a text's recipe is the ordered list of its chunk hashes.
Chunks are shuffled once to check byte for byte that there are no hash collisions. After that, equal recipes
imply equal texts, so only recipes are shuffled and compared.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.llm.corpus import document_key, filter_documents_by_key, text_or_empty
from shoptally.llm.expressions import let
from shoptally.llm.shuffles import salted_join, materialize

# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"
# Matches from one sentence terminator up to the next. Text without terminators is split every 256 characters.
_SENTENCE = r"(?s).[^.!?。]{0,255}"
_SHA256_BYTES = 32


def find_exact_copies(
    docs: DataFrame, sentences_per_chunk: int = 16, identifier_bytes: int = 12
) -> DataFrame:
    """Group the rows of ``docs`` whose ``text`` is identical after collapsing whitespace runs to a single space.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` of the
    normalized text, its ``recipe`` and the ``document_key``. Other input columns are ignored.

    Null text is treated as empty, and long texts are not truncated. Exactly one row per group is kept, even with
    ties: the one with the smallest ID, nulls last. Empty input gives an empty result.
    The chunk hash width starts at ``identifier_bytes`` and doubles until there are no collisions.
    """
    normalized = docs.select(
        "doc_id",
        document_key(),
        F.regexp_replace(text_or_empty(), _IRREGULAR_SPACE, " ").alias("text"),
    )
    chunks = content_defined_chunks(F.col("text"), sentences_per_chunk)
    hash_bytes = _find_collision_free_width(
        normalized.select(F.explode(chunks).alias("chunk")), identifier_bytes
    )
    recipes = materialize(
        normalized.select(
            "doc_id",
            "document_key",
            F.sha2("text", 256).alias("text_sha256"),
            F.transform(chunks, lambda chunk: _chunk_hash(chunk, hash_bytes)).alias(
                "recipe"
            ),
            F.monotonically_increasing_id().alias("row"),
        ),
        "recipes",
    )
    canonical_row = F.min(
        F.struct(F.isnull("doc_id").alias("last"), "document_key", "row")
    )
    groups = recipes.groupBy("recipe").agg(
        canonical_row.alias("first"), F.count("*").alias("copies")
    )
    duplicate_groups = materialize(groups.filter("copies > 1"), "copies")
    return salted_join(
        recipes, duplicate_groups, "recipe", "copies", F.col("row"), "left"
    ).select(
        "doc_id",
        F.coalesce("first.document_key.doc_id", "doc_id").alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        (F.coalesce("first.row", "row") == F.col("row")).alias("kept"),
        "text_sha256",
        "recipe",
        "document_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents, keeping the row that ``find_exact_copies`` selects from each group."""
    return filter_documents_by_key(docs, find_exact_copies(docs).filter("kept"))


def content_defined_chunks(text: Column, sentences_per_chunk: int) -> Column:
    """Split ``text`` losslessly after each sentence whose hash is divisible by ``sentences_per_chunk``."""

    def group_sentences(sentences: Column) -> Column:
        def get_chunk_end(sentence: Column, i: Column) -> Column:
            return F.when(
                (F.xxhash64(sentence) % sentences_per_chunk == 0)
                | (i + 1 == F.size(sentences)),
                i + 1,
            )

        def concat_sentences(start: Column, end: Column) -> Column:
            return F.concat_ws("", F.slice(sentences, start + 1, end - start))

        return let(
            F.array_compact(F.transform(sentences, get_chunk_end)),
            lambda ends: F.transform(
                ends,
                lambda end, i: concat_sentences(
                    F.coalesce(F.get(ends, i - 1), F.lit(0)), end
                ),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(_SENTENCE), 0), group_sentences)


def _chunk_hash(chunk: Column, hash_bytes: int) -> Column:
    return F.unhex(F.substring(F.sha2(chunk, 256), 1, 2 * hash_bytes))


def _find_collision_free_width(chunks: DataFrame, hash_bytes: int) -> int:
    """Double ``hash_bytes`` until no distinct chunks collide, and return that width."""
    collisions = (
        chunks.distinct()
        .groupBy(_chunk_hash(F.col("chunk"), hash_bytes).alias("id"))
        .count()
        .filter("count > 1")
    )
    if materialize(collisions, "clashes").isEmpty():
        return hash_bytes
    if hash_bytes >= _SHA256_BYTES:
        raise RuntimeError("two different chunks have the same SHA-256 digest")
    return _find_collision_free_width(chunks, 2 * hash_bytes)
