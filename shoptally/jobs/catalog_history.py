"""Incrementally maintain product validity periods (SCD Type 2) from catalog edits, including backdated ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.operators.dimensions import build_validity_periods
from shoptally.operators.joins import apply_bloom_filter
from shoptally.scratch import create_scratch_folder, stage
from shoptally.sinks.incremental import BucketedTable, AppendOnlyTable
from shoptally.sources.tables import read_table

ENTRY_COLUMNS = ("category_id", "brand", "title", "list_price")


class CatalogHistory:
    """Manages the ``periods`` table and the log of merged ``edits`` under ``output``.

    The edit log is required because a no-op edit can start a new period once a backdated edit precedes it.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.periods = BucketedTable(spark, f"{output}/periods")
        self.edits = AppendOnlyTable(spark, f"{output}/edits", key="version_id")

    def merge(self, batch: DataFrame) -> None:
        """Recompute validity periods for products with new edits in ``batch``.

        Edits are logged after the periods are written, so an interrupted merge reruns when its batch is resubmitted.
        """
        edits = new_edits = stage(self.edits.unknown(batch), "new-edits")
        product_ids = new_edits.select("product_id").distinct()
        if self.edits.table.exists():
            if new_edits.isEmpty():
                return
            existing_edits = apply_bloom_filter(
                self.edits.read(), new_edits, "product_id"
            ).join(product_ids, "product_id")
            edits = stage(new_edits.unionByName(existing_edits), "edits")
        self.periods.replace_keys(
            product_ids, build_validity_periods(edits, ENTRY_COLUMNS).drop("period")
        )
        self.edits.append(new_edits)


def catalog_history_merge(
    spark: SparkSession, data_dir: str, output: str | None = None, loads: int = 3
) -> DataFrame:
    """Merge catalog edits in batches ordered by version and return the resulting validity periods."""
    history = CatalogHistory(
        spark, output or create_scratch_folder(spark, "catalog-history")
    )
    pending_edits = read_table(spark, data_dir, "product_versions")
    percentiles = [load_number / loads for load_number in range(1, loads + 1)]
    for max_version in (
        pending_edits.agg(F.percentile_approx("version_id", percentiles)).first()[0]
        or []
    )[:-1]:
        history.merge(pending_edits.filter(F.col("version_id") <= max_version))
        pending_edits = pending_edits.filter(F.col("version_id") > max_version)
    history.merge(pending_edits)
    return history.periods.read()
