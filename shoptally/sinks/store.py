"""Key-value cell store: named tables of string cells, updated through puts.

A put atomically sets multiple cells of one row. Conflicts are resolved per cell by latest issue time, then
highest put id, then last position within the put. Each cell records the put that wrote it, so puts are
idempotent and can arrive out of order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.operators.ranking import first_per_group
from shoptally.sinks.incremental import BucketedTable, AppendOnlyTable
from shoptally.sinks.table import MAX_LAYERS, LoadId

CELL_KEY_COLUMNS = ("store_table", "row_key", "column_family", "qualifier")

_VERSION_COLUMNS = ("issued_at", "put_id", "position")


def put_rejection_reason() -> Column:
    """Return the first validation failure for a put, or null if it is valid. Extra values are allowed."""
    qualifiers = F.col("qualifiers")
    values = F.col("cell_values")
    return (
        F.when(F.coalesce("row_key", F.lit("")) == "", "no_row_key")
        .when(F.coalesce("column_family", F.lit("")) == "", "no_family")
        .when(qualifiers.isNull() | (F.size(qualifiers) == 0), "no_qualifiers")
        .when(F.exists(qualifiers, F.isnull), "null_qualifier")
        .when(values.isNull() | (F.size(values) < F.size(qualifiers)), "too_few_values")
        .when(F.exists(F.slice(values, 1, F.size(qualifiers)), F.isnull), "null_value")
    )


def refused_puts(puts: DataFrame) -> DataFrame:
    """Return the puts that fail validation, with a ``reason`` column."""
    return puts.withColumn("reason", put_rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def explode_puts(puts: DataFrame) -> DataFrame:
    """Explode valid puts into one row per cell, with the put's timestamp and id and the cell's position."""
    return (
        puts.filter(put_rejection_reason().isNull())
        .select("*", F.posexplode("qualifiers").alias("position", "qualifier"))
        .select(
            *CELL_KEY_COLUMNS,
            *_VERSION_COLUMNS,
            F.get("cell_values", "position").alias("cell_value"),
        )
    )


def latest_cells(cells: DataFrame) -> DataFrame:
    """Return the latest version of each cell. Cells not written by a put have a null version and rank last."""
    # Sort by row key first: it has the highest cardinality, so comparisons short-circuit early.
    key_columns = ["row_key", "qualifier", "column_family", "store_table"]
    return first_per_group(
        cells, key_columns, [F.desc_nulls_last(name) for name in _VERSION_COLUMNS]
    )


class CellStore:
    """Cell store at ``path``. Tables are bucketed by row key, so each put affects a single bucket."""

    def __init__(self, spark: SparkSession, path: str):
        self._buckets = BucketedTable(spark, f"{path}/cells")
        self.cells = self._buckets.table
        self.refused = AppendOnlyTable(spark, f"{path}/refused_puts", key="put_id")

    def read(self) -> DataFrame:
        """Read all current cells with their ``issued_at`` and ``put_id``. Only multi-layer buckets are shuffled."""
        uncompacted_buckets = self.cells.partitions(min_layers=2)
        cells = self.cells.read(
            set(self.cells.partitions()).difference(uncompacted_buckets)
        )
        if uncompacted_buckets:
            cells = cells.unionByName(
                latest_cells(self.cells.read(uncompacted_buckets))
            )
        return cells.drop(self._buckets.column)

    def initialize(self, cells: DataFrame) -> None:
        """Create the store from existing cells, unless it already exists."""
        if not self.cells.exists():
            null_version_columns = (
                F.lit(None).cast(dtype).alias(name)
                for name, dtype in zip(_VERSION_COLUMNS, ("timestamp", "bigint", "int"))
            )
            self.cells.replace(
                self._placed(
                    cells.select(*CELL_KEY_COLUMNS, *null_version_columns, "cell_value")
                )
            )

    def replace_tables(self, puts: DataFrame) -> None:
        """Truncate every table referenced by a put, valid or not, and reload it from the valid puts."""
        self._set_aside(puts)
        table_folders = (
            puts.select("store_table").distinct().select(_folder_name()).collect()
        )
        partitions = [
            f"{bucket}-{name}"
            for (name,) in table_folders
            for bucket in range(self._buckets.count)
        ]
        self.cells.replace_partitions(
            partitions, self._placed(latest_cells(explode_puts(puts)))
        )

    def put(
        self,
        puts: DataFrame,
        load_id: LoadId | None = None,
        max_layers: int = MAX_LAYERS,
    ) -> None:
        """Upsert valid puts and quarantine invalid ones. Both steps are idempotent.

        Puts are appended as a new layer and merged with older cells on read, so small batches stay
        cheap regardless of store size. A bucket is compacted when it would exceed ``max_layers``.
        """
        self._set_aside(puts, load_id)
        self.cells.add_layer(
            self._placed(explode_puts(puts)), load_id, latest_cells, max_layers
        )

    def _set_aside(self, puts: DataFrame, load_id: LoadId | None = None) -> None:
        self.refused.append(
            self.refused.unknown(refused_puts(puts)).distinct(), load_id
        )

    def _placed(self, cells: DataFrame) -> DataFrame:
        return cells.withColumn(
            self._buckets.column,
            F.concat_ws("-", self._buckets.number("row_key"), _folder_name()),
        )


def _folder_name() -> Column:
    """Return the table name, or its hash if the name isn't safe on every file system."""
    name = F.col("store_table")
    return F.when(name.rlike(r"\A[a-z][a-z0-9_]{0,63}\z"), name).otherwise(
        F.concat(F.lit("x-"), F.sha2(name, 256))
    )
