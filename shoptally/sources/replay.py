"""Replay an archived table as landing files, to rerun or backfill file-based jobs."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.files import HadoopFileSystem
from shoptally.functions.funnel import indicator
from shoptally.scratch import create_scratch_folder, stage
from shoptally.sources.tables import CATALOG_PREFIX, read_table


def normalize_line_breaks() -> Column:
    """Replace LF with CR so ``line_text`` stays on one line. JSON treats both alike, but only LF ends a line."""
    return F.replace("line_text", F.lit("\n"), F.lit("\r")).alias("line_text")


class LandedArchive(NamedTuple):
    """An exported archive: ``paths`` cover every line exactly once, and ``names`` holds the original file names."""

    paths: list[str]
    names: DataFrame

    def with_archived_names(self, df: DataFrame) -> DataFrame:
        """Replace the landing path in ``file_name`` with the original file name from the archive."""
        keyed_df = df.withColumn(
            "file", F.regexp_extract("file_name", "/file=([^/]*)/[^/]*$", 1)
        ).drop("file_name")
        return keyed_df.join(self.names, "file").select(*df.columns)


_landed_archive_cache: dict[tuple, LandedArchive] = {}


def land_archive(spark: SparkSession, data_dir: str) -> LandedArchive:
    """Export ``event_lines`` to shared scratch space as compressed JSON lines, one directory per archived file.

    The export is cached per application and rewritten only if the table's files change. Catalog tables
    and tables without input files are not cached.
    """
    lines = read_table(spark, data_dir, "event_lines")
    input_files = lines.inputFiles()
    if str(data_dir).startswith(CATALOG_PREFIX) or not input_files:
        return _land(lines)
    fs = HadoopFileSystem(spark, input_files[0])
    cache_key = (
        spark.sparkContext.applicationId,
        *sorted((path, *fs.stamp(path)) for path in input_files),
    )
    if cache_key not in _landed_archive_cache:
        _landed_archive_cache[cache_key] = _land(lines)
    return _landed_archive_cache[cache_key]


def _land(lines: DataFrame) -> LandedArchive:
    spark = lines.sparkSession
    landing_dir = f"{create_scratch_folder(spark, 'landing')}/lines"
    # Archived file names can contain any character, so use their hashes as directory names.
    name_hash = F.md5("file_name").alias("file")
    sharded_df = lines.select(
        F.substring(name_hash, 1, 1).alias("shelf"), name_hash, normalize_line_breaks()
    )
    sharded_df.hint("rebalance", F.col("file")).write.partitionBy("shelf", "file").text(
        landing_dir, compression="gzip"
    )
    paths = [
        f"{landing_dir}/{shard}"
        for shard in HadoopFileSystem(spark, landing_dir).names_in(landing_dir)
    ]
    if not paths:
        HadoopFileSystem(spark, landing_dir).publish_text(
            landing_dir, "empty.jsonl", ""
        )
    return LandedArchive(
        paths or [landing_dir],
        stage(
            lines.select("file_name").distinct().select("*", name_hash), "file-names"
        ),
    )


def land_in_batches(
    df: DataFrame,
    arrival_order: Column,
    columns: list[Column | str],
    file_format: str,
    deliveries: int,
) -> Iterator[str]:
    """Write ``columns`` of ``df`` to a new scratch directory in batches, yielding the directory after each one.

    Batches are roughly equal in size and follow ``arrival_order``, a non-null numeric column. All are
    staged in one pass, then each is moved into place as a unit to simulate a log collector.
    """
    root = create_scratch_folder(df.sparkSession, "replay")
    fs = HadoopFileSystem(df.sparkSession, root)
    landing_dir = fs.make_temporary_folder(root, "landed")

    percentiles = [i / deliveries for i in range(1, deliveries + 1)]
    upper_bounds = (
        df.agg(F.percentile_approx(arrival_order, percentiles, 100)).first()[0] or []
    )
    batch_index = sum(
        (indicator(arrival_order > bound) for bound in upper_bounds[:-1]), F.lit(0)
    ).alias("delivery")
    df.select(*columns, batch_index).write.partitionBy("delivery").save(
        f"{root}/pending", file_format
    )

    for i in range(deliveries):
        staging_dir = f"{root}/pending/delivery={i}"
        if not fs.exists(staging_dir):
            df.select(*columns).filter(F.lit(False)).write.save(
                staging_dir, file_format
            )
        fs.move(staging_dir, f"{landing_dir}/{i}")
        yield landing_dir
