"""Data quality checks on raw JSON lines before ranking.

The rankings skip malformed lines and treat missing fields as null. These checks report where
that happens, for input that is expected to be fully valid.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.scratch import create_scratch_folder
from shoptally.sinks.table import Table
from shoptally.sources.json_lines import parse_lines
from shoptally.sources.tables import read_archived_lines

REQUIRED_FIELDS = ("event_type", "address_name")


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return lines that are malformed or missing a required field, with the first ``reason`` that applies."""
    reason = F.coalesce(
        "fault",
        F.when(F.col("event_type").isNull(), "no_event_type").when(
            F.col("address_name").isNull(), "no_address"
        ),
    )
    validated = parse_lines(lines, REQUIRED_FIELDS).select(
        *lines.columns, reason.alias("reason")
    )
    return validated.filter(F.col("reason").isNotNull())


def event_lines_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each invalid line, unmodified and with its failure reason, to a quarantine table and return the table."""
    invalid_lines = find_invalid_lines(read_archived_lines(spark, data_dir))
    table = Table(spark, output or create_scratch_folder(spark, "quarantine"))
    table.replace(
        invalid_lines.select("line_id", "file_name", "reason", "line_text").hint(
            "rebalance"
        )
    )
    return table.read()


def validate_files(lines: DataFrame) -> DataFrame:
    """Count validation errors per ``file_name`` and flag whether all its lines are valid for each ranking job."""
    error_checks = {
        "non_object_lines": F.col("fault").isNotNull(),
        "no_event_type": F.col("fault").isNull() & F.col("event_type").isNull(),
        "no_address": F.col("fault").isNull() & F.col("address_name").isNull(),
    }
    count_cols = ("line_count", *error_checks)
    category_job_ok = (F.col("non_object_lines") == 0) & (F.col("no_event_type") == 0)
    # Detect duplicates by the SHA-256 digest of the whole line to avoid shuffling the text itself.
    return (
        parse_lines(lines, REQUIRED_FIELDS)
        .groupBy("file_name", F.unhex(F.sha2("line_text", 256)))
        .agg(
            F.count("*").alias("line_count"),
            *(F.count_if(cond).alias(name) for name, cond in error_checks.items())
        )
        .groupBy("file_name")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.sum(F.col("line_count") - 1).alias("repeated_lines")
        )
        .withColumns(
            {
                "category_job_ok": category_job_ok,
                "area_job_ok": category_job_ok & (F.col("no_address") == 0),
            }
        )
    )


def input_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archived file's error counts and the ranking jobs for which all its lines are valid."""
    return validate_files(read_archived_lines(spark, data_dir))
