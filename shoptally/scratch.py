"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shoptally.files import HadoopFileSystem
from shoptally.session import SKEW_JOIN_SETTINGS, session_defaults

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        local_temp_uri = Path(tempfile.gettempdir()).as_uri()
        folder = HadoopFileSystem(spark, local_temp_uri).make_temporary_folder(
            local_temp_uri, "shoptally"
        )
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under the shared folder for the lifetime of the application."""
    parent = get_shared_folder(spark)
    return HadoopFileSystem(spark, parent).make_temporary_folder(
        parent, f"shoptally-{label}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage. Forces skew join optimization unless the session disables it."""
    get_shared_folder(rows.sparkSession)
    with session_defaults(rows.sparkSession, SKEW_JOIN_SETTINGS):
        return rows.checkpoint()


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as Parquet files and read them back.

    This costs slightly more than ``checkpoint``, but enables column pruning downstream and lets
    Spark use the result's actual size to decide whether to broadcast it.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
