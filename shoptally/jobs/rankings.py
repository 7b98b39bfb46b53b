"""Ranking jobs that read JSON Lines click events and overwrite the ``top10`` and ``top3`` tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.areas import clean_area
from shoptally.functions.funnel import (
    COUNT_COLUMNS,
    STAGES,
    VIEW,
    is_event_type,
    stage_counts,
    stage_sums,
)
from shoptally.operators.counting import filter_by_event_type
from shoptally.operators.joins import join_lookup
from shoptally.plans.rankings.areas import rank_top_products
from shoptally.plans.rankings.categories import leading_categories
from shoptally.scratch import create_scratch_folder, stage
from shoptally.sinks.cells import (
    AREA_FAMILY,
    AREA_TABLE,
    CATEGORY_FAMILY,
    CATEGORY_TABLE,
    area_cells,
    category_cells,
)
from shoptally.sinks.table import LoadId, Table
from shoptally.sinks.wide_column import (
    StoreClient,
    create_store_client,
    delivery_status,
    has_row_key,
    publish_cells,
)
from shoptally.sources.json_lines import BLANK, parse_lines, read_lines
from shoptally.sources.replay import land_archive

QUARANTINE_TABLE = "set_aside_lines"
MANIFEST_TABLE = "manifest"


class BadLineError(ValueError):
    """Raised in strict mode when a non-blank line is not a valid event."""


@dataclass(frozen=True)
class Ranking:
    """Definition of a ranking: its target table, input events and ranking logic.

    Events matching ``event_types`` are counted by the grouping columns that ``keys`` derives from the JSON
    ``fields``. ``rank`` selects the top rows from those counts, and ``to_cells`` converts them to cells.
    """

    table: str
    family: str
    event_types: tuple[str, ...]
    fields: tuple[str, ...]
    keys: Callable[[], dict[str, Column]]
    rank: Callable[[DataFrame], DataFrame]
    to_cells: Callable[[DataFrame], DataFrame]

    def rows(self, counts: DataFrame, typed: bool) -> DataFrame:
        """Return the ranking as keyed text cells, or as one row per ranked item if ``typed``."""
        ranked = self.rank(
            counts.select(
                *self.keys(),
                *(f"{event_type}_count" for event_type in self.event_types),
            )
        )
        return ranked if typed else self.to_cells(ranked)


CATEGORY_RANKING = Ranking(
    table=CATEGORY_TABLE,
    family=CATEGORY_FAMILY,
    event_types=STAGES,
    fields=("category_id",),
    keys=lambda: {"category_id": F.col("category_id")},
    rank=leading_categories,
    to_cells=category_cells,
)
AREA_RANKING = Ranking(
    table=AREA_TABLE,
    family=AREA_FAMILY,
    event_types=(VIEW,),
    fields=("address_name", "product_id"),
    keys=lambda: {"area": clean_area(), "product_id": F.col("product_id")},
    rank=lambda counts: rank_top_products(counts, "area"),
    to_cells=area_cells,
)
ALL_RANKINGS = (CATEGORY_RANKING, AREA_RANKING)


class RankingAggregates(NamedTuple):
    """Per-ranking ``counts``, the ``bad_lines`` to quarantine, and an optional per-file ``manifest``."""

    counts: dict[Ranking, DataFrame]
    bad_lines: DataFrame
    manifest: DataFrame | None


def aggregate_lines(
    lines: DataFrame, rankings: Sequence[Ranking], manifest: bool = False
) -> RankingAggregates:
    """Count events for each ranking and identify non-blank lines that are not valid events.

    Parsing dominates the cost, so all aggregates share one pass and one shuffle. Each line is counted once
    per table it contributes to, grouped by that table's keys. Identical bad lines within a file therefore
    collapse to one row with a ``copies`` count. With ``manifest``, all counts are also grouped by file.
    """
    filters = {
        ranking.table: is_event_type(*ranking.event_types) for ranking in rankings
    }
    keys = {ranking.table: ranking.keys() for ranking in rankings}
    filters[QUARANTINE_TABLE] = F.col("fault") != BLANK
    keys[QUARANTINE_TABLE] = {name: F.col(name) for name in ("line_text", "fault")}
    if manifest:
        filters[MANIFEST_TABLE], keys[MANIFEST_TABLE] = F.lit(True), {
            "is_event": F.isnull("fault")
        }

    table = F.col("table")
    group_keys = (
        F.when(table == target, key).alias(name)
        for target in keys
        for name, key in keys[target].items()
    )
    aggregated = stage(
        parse_lines(
            lines,
            [
                "event_type",
                *(field for ranking in rankings for field in ranking.fields),
            ],
        )
        .withColumn(
            "table",
            F.explode(
                F.array(
                    *(F.when(condition, name) for name, condition in filters.items())
                )
            ),
        )
        .filter(table.isNotNull())
        .groupBy(
            table,
            F.when((table == QUARANTINE_TABLE) | manifest, F.col("file_name")).alias(
                "file_name"
            ),
            *group_keys,
        )
        .agg(*stage_counts(), F.count("*").alias("copies")),
        "tally",
    )
    counts = {
        ranking: aggregated.filter(table == ranking.table) for ranking in rankings
    }
    bad_lines = aggregated.filter(table == QUARANTINE_TABLE).select(
        "file_name", *keys[QUARANTINE_TABLE], "copies"
    )
    if not manifest:
        return RankingAggregates(counts, bad_lines, None)
    totals = {
        ranking: stage(
            file_counts.groupBy(*ranking.keys()).agg(*stage_sums()), "counts"
        )
        for ranking, file_counts in counts.items()
    }
    return RankingAggregates(
        totals,
        bad_lines,
        _compute_file_contributions(
            aggregated.filter(table == MANIFEST_TABLE), counts, totals
        ),
    )


def _compute_file_contributions(
    line_counts: DataFrame,
    file_counts: dict[Ranking, DataFrame],
    totals: dict[Ranking, DataFrame],
) -> DataFrame:
    """Return each file's ``event_count`` and the views it contributed to each ranking's top items."""
    metrics = line_counts.select(
        "file_name", F.when(F.col("is_event"), F.col("copies")).alias("event_count")
    )
    for ranking, counts in file_counts.items():
        join_keys = list(ranking.keys())
        top_counts = join_lookup(
            counts,
            ranking.rows(totals[ranking], typed=True).select(*join_keys),
            join_keys,
            "left_semi",
        )
        views = top_counts.select(
            "file_name", F.col("view_count").alias(f"{ranking.table}_views")
        )
        metrics = metrics.unionByName(views, allowMissingColumns=True)
    return (
        metrics.groupBy("file_name")
        .agg(*(F.sum(name).alias(name) for name in metrics.columns[1:]))
        .fillna(0)
    )


def run_rankings(
    spark: SparkSession,
    input_path: str | list[str],
    output: str,
    rankings: Sequence[Ranking] = (CATEGORY_RANKING,),
    *,
    typed: bool = False,
    strict: bool = False,
    manifest: bool = False,
    run_id: str | None = None,
    name_files: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> dict[Ranking, Table]:
    """Rank the events at ``input_path`` and overwrite each ranking's table under ``output``.

    The input is a list or comma-separated string of files, directories or globs, and is parsed once for all rankings.
    A path that matches no files fails the run before any write. Blank lines are skipped. Other invalid lines are
    quarantined in ``set_aside_lines`` or, if ``strict``, also fail the run before any write. Tables contain keyed text
    cells, or one typed row per ranked item if ``typed``. With ``manifest``, a table of that name records each non-empty
    file's contribution. ``name_files`` can rewrite ``file_name`` in the quarantine and manifest tables.

    Each table is replaced atomically, so an interrupted run is safe to retry. A retry with the same
    ``run_id`` skips tables that are already committed.
    """
    lines = read_lines(spark, input_path)
    load_id = LoadId(f"run {run_id}") if run_id else None
    tables = {
        ranking: Table(spark, f"{output}/{ranking.table}") for ranking in rankings
    }
    pending = [ranking for ranking in rankings if not tables[ranking].holds(load_id)]
    if not pending and not manifest:
        return tables

    aggregates = aggregate_lines(lines, rankings if manifest else pending, manifest)
    bad_lines = name_files(aggregates.bad_lines)
    if strict and (bad_line := bad_lines.first()):
        raise BadLineError(
            f"{bad_line.file_name} has a line that is no event ({bad_line.fault}): {bad_line.line_text!r:.200}"
        )
    Table(spark, f"{output}/{QUARANTINE_TABLE}").replace(bad_lines, load_id)
    for ranking in pending:
        tables[ranking].replace(
            ranking.rows(aggregates.counts[ranking], typed), load_id
        )
    if manifest:
        Table(spark, f"{output}/{MANIFEST_TABLE}").replace(
            name_files(aggregates.manifest), load_id
        )
    return tables


def rank_events(
    events: DataFrame,
    output: str,
    rankings: Sequence[Ranking] = (CATEGORY_RANKING,),
    *,
    typed: bool = False,
) -> dict[Ranking, Table]:
    """Like ``run_rankings``, but for already parsed events, such as a date range of the ingested table."""
    tables = {
        ranking: Table(events.sparkSession, f"{output}/{ranking.table}")
        for ranking in rankings
    }
    for ranking, table in tables.items():
        group_keys = (key.alias(name) for name, key in ranking.keys().items())
        counts = (
            filter_by_event_type(events, *ranking.event_types)
            .groupBy(*group_keys)
            .agg(*stage_counts())
        )
        table.replace(ranking.rows(counts, typed))
    return tables


def publish_rankings(tables: dict[Ranking, Table], client: StoreClient) -> DataFrame:
    """Publish the cell tables to an external store and return their cells with a delivery ``status``.

    Wide-column stores do not allow empty row keys. Such rows (both area and product are empty)
    are skipped and reported as ``refused``.
    """
    results = []
    for ranking, table in tables.items():
        cells = table.read()
        publish_cells(
            cells.filter(has_row_key()), client, ranking.table, [ranking.family]
        )
        results.append(
            cells.select(
                F.lit(ranking.table).alias("store_table"), "*", delivery_status(client)
            )
        )
    return reduce(DataFrame.unionByName, results)


def _rank_archive(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    rankings: Sequence[Ranking],
    **options: bool,
) -> dict[Ranking, Table]:
    landing = land_archive(spark, data_dir)
    output = output or create_scratch_folder(spark, "rankings")
    return run_rankings(
        spark,
        landing.paths,
        output,
        rankings,
        name_files=landing.with_archived_names,
        **options,
    )


def top_categories_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite ``top10`` with the ten most active categories in the JSON Lines archive and return its cells."""
    return _rank_archive(spark, data_dir, output, [CATEGORY_RANKING])[
        CATEGORY_RANKING
    ].read()


def area_top_products_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite ``top3`` with the three most viewed products per area in the archive and return its cells."""
    return _rank_archive(spark, data_dir, output, [AREA_RANKING])[AREA_RANKING].read()


def both_rankings_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute both rankings in one pass over the archive and return the union of their typed tables."""
    tables = _rank_archive(spark, data_dir, output, ALL_RANKINGS, typed=True)
    categories, areas = (
        tables[ranking]
        .read()
        .withColumn("report", F.lit(ranking.table))
        .withColumnRenamed(id_column, "item_id")
        for ranking, id_column in (
            (CATEGORY_RANKING, "category_id"),
            (AREA_RANKING, "product_id"),
        )
    )
    combined = categories.unionByName(areas, allowMissingColumns=True)
    return combined.select("report", "area", "rank", "item_id", *COUNT_COLUMNS)


def multi_input_run_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute both rankings from multiple archive input paths and return the per-file manifest."""
    output = output or create_scratch_folder(spark, "rankings")
    _rank_archive(spark, data_dir, output, ALL_RANKINGS, manifest=True)
    return Table(spark, f"{output}/{MANIFEST_TABLE}").read()


def external_store_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute both rankings from the archive and publish them to the store at ``spark.shoptally.storeUrl``.

    If the URL is not set, this is a dry run, as reported in the status of the returned cells.
    """
    return publish_rankings(
        _rank_archive(spark, data_dir, output, ALL_RANKINGS), create_store_client(spark)
    )
