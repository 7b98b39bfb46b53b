"""Helpers for reading corpus tables and for deduplicating and filtering documents by key."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptally.files import HadoopFileSystem

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_SMALL_FILE_BYTES = 8 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table from ``data_dir``.

    Processing text costs far more than shuffling it, so inputs of a few small files are repartitioned across all cores.
    """
    path = f"{data_dir}/{name}.parquet"
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    is_small = (
        HadoopFileSystem(spark, path).size(path) < parallelism * _SMALL_FILE_BYTES
        and len(df.inputFiles()) < parallelism
    )
    return df.repartition(parallelism) if is_small else df


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def document_key() -> Column:
    """Build the document join key. It includes a text hash because IDs may be null or duplicated."""
    key = F.struct("doc_id", F.xxhash64(text_or_empty()))
    # Match the type produced by a Parquet round trip, so joins on the key avoid a cast and an extra shuffle.
    return key.cast("struct<doc_id: bigint, text_hash: bigint>").alias("document_key")


def distinct_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate ``DOCUMENT_COLUMNS`` by ``document_key``, keeping the first row ordered by the other columns."""
    window = Window.partitionBy("document_key").orderBy(
        *map(F.asc_nulls_last, ("lang", "source", "n_chars", "text"))
    )
    ranked = docs.select(*DOCUMENT_COLUMNS, document_key()).withColumn(
        "repeat", F.row_number().over(window)
    )
    return ranked.filter("repeat = 1").drop("repeat")


def filter_documents_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return ``DOCUMENT_COLUMNS`` of distinct documents whose key is in ``keys_df``, shuffling the text only once."""
    matched = distinct_documents(docs).join(
        keys_df.select("document_key"), "document_key", "left_semi"
    )
    return matched.select(*DOCUMENT_COLUMNS)
