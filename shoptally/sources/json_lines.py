"""Read and parse raw click events from text files with one JSON object per line."""

import re
import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shoptally.files import HadoopFileSystem

RANKING_FIELDS = ("event_type", "category_id", "product_id", "address_name")

# Rejection reasons for lines that are not valid events.
BLANK = "blank"
MALFORMED = "malformed"
NOT_OBJECT = "not_object"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
# Sentinel JSON key, randomized to avoid collisions with the input.
_SENTINEL = f"seal_{secrets.token_hex(8)}"
# Matches commas outside glob braces.
_SEPARATOR = re.compile(r",(?![^{]*})")
_STRING_OR_FRACTION = r'("(?:[^"\\]++|\\.)*+")|(-?[0-9]++[.eE][-+.eE0-9]++)'


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the files resolved by ``input_paths`` as one row of ``file_name`` and ``line_text`` per line."""
    return _select_line_columns(
        spark.read.text(
            input_paths(spark, path), lineSep="\n", recursiveFileLookup=True
        )
    )


def list_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """List the ``file_name`` of every file that ``read_lines`` returns lines from, without reading its contents."""
    files_df = spark.read.load(
        input_paths(spark, path), "binaryFile", recursiveFileLookup=True
    )
    return files_df.select(F.col("_metadata.file_path").alias("file_name"))


def input_paths(spark: SparkSession, path: str | list[str]) -> list[str]:
    """Parse and validate input paths from a list or a comma-separated string.

    Each path can be a file, a directory (searched recursively) or a glob, and must match at least one file.
    """
    paths = _SEPARATOR.split(path) if isinstance(path, str) else list(path)
    for input_path in paths or [""]:
        if not input_path or not HadoopFileSystem(spark, input_path).has_files(
            input_path
        ):
            raise FileNotFoundError(f"no input at {input_path or 'an empty path'}")
    return paths


def stream_lines(reader: DataStreamReader, landing_dir: str) -> DataFrame:
    """Stream the files arriving in ``landing_dir``, with the same schema as ``read_lines``."""
    return _select_line_columns(reader.text(landing_dir, lineSep="\n"))


def _select_line_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line_text"),
    )


def parse_lines(lines: DataFrame, fields: Sequence[str] = RANKING_FIELDS) -> DataFrame:
    """Extract the given top-level JSON fields from ``line_text`` as strings and add a ``fault`` column.

    A line is a valid event (null ``fault``) if it contains exactly one JSON object. Field names must match
    exactly, and duplicate keys use the last value. Missing fields and JSON nulls become null; other
    non-string values become compact JSON, with numeric literals preserved as written.
    """
    text = F.col("line_text")
    parsed = F.col("_parsed")
    fields_ddl = ", ".join(f"{field}: string" for field in (*fields, _SENTINEL))
    # Exploding a one-element array stops the optimizer from inlining the parse at every reference.
    parsed_df = lines.withColumn(
        "_parsed",
        F.explode(F.array(_parse_with_sentinel(text, f"struct<{fields_ddl}>"))),
    )

    payload = F.get(parsed[_SENTINEL], 0)
    sentinel = F.get(parsed[_SENTINEL], 1)
    is_event = (
        parsed["damage"].isNull()
        & payload.isNotNull()
        & sentinel[_SENTINEL].isNotNull()
    )
    as_strings = _parse_with_sentinel(text, "string")
    rejection_reason = (
        F.when(is_event, F.lit(None))
        .when(text.rlike(r"\A[ \t\r\n]*\z"), BLANK)
        .when(
            as_strings["damage"].isNull()
            & F.get(as_strings[_SENTINEL], 1).startswith(f'{{"{_SENTINEL}"'),
            NOT_OBJECT,
        )
        .otherwise(MALFORMED)
    )
    # Spark parses numbers with a fraction or exponent as doubles, which is always detectable in the output.
    values = F.concat_ws(" ", *(payload[field] for field in fields))
    maybe_rounded = (
        values.contains(".") & values.rlike(r"[0-9]\.[0-9]")
    ) | values.contains("Infinity")
    event = F.when(maybe_rounded, _parse_exactly(text, fields)).otherwise(
        payload.dropFields(_SENTINEL)
    )
    validated_df = parsed_df.withColumn(
        "_event", F.explode(F.array(F.when(is_event, event)))
    )
    return validated_df.select(
        *lines.columns, "_event.*", rejection_reason.alias("fault")
    )


def _parse_exactly(event_json: Column, fields: Sequence[str]) -> Column:
    """Extract fields from a valid JSON object, preserving float literals by parsing them as sentinel-tagged strings."""
    tagged_json = F.regexp_replace(
        event_json, _STRING_OR_FRACTION, f'$1"{_SENTINEL}$2{_SENTINEL}"'
    )
    quoted_json = F.replace(tagged_json, F.lit(f'"{_SENTINEL}{_SENTINEL}"'))
    parsed = F.from_json(quoted_json, ", ".join(f"{field} string" for field in fields))
    tagged_number_pattern = f'"?{_SENTINEL}(.*?){_SENTINEL}"?'
    return F.struct(
        *(
            F.regexp_replace(parsed[field], tagged_number_pattern, "$1").alias(field)
            for field in fields
        )
    )


def _parse_with_sentinel(text: Column, element_type: str) -> Column:
    """Parse ``text`` wrapped as ``{sentinel: [text, {sentinel: "1"}]}`` to detect trailing content.

    The text is exactly one JSON value if the sentinel is parsed intact as the second element. Without
    the wrapper, Spark's JSON functions would stop after the first value and ignore the rest.
    """
    wrapped_json = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":"1"}}]}}')
    )
    return F.from_json(
        wrapped_json, f"{_SENTINEL} array<{element_type}>, damage string", _STRICT_JSON
    )


def parse_events(lines: DataFrame, fields: Sequence[str] = RANKING_FIELDS) -> DataFrame:
    """Return only valid events, replacing ``line_text`` with the parsed fields."""
    return (
        parse_lines(lines, fields)
        .filter(F.col("fault").isNull())
        .drop("line_text", "fault")
    )
