"""Row key and cell value expressions for the wide-column store, which holds all values as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Downstream consumers of the store depend on these exact strings.
RANK_KEY_PREFIX = "row_key_top"
NULL_IN_KEY = "null"


def rank_key(rank_column: str = "rank") -> Column:
    """Build the row key for a rank. Ranks are not zero-padded, so rank 10 sorts before rank 2."""
    return F.concat(F.lit(RANK_KEY_PREFIX), F.col(rank_column).cast("string"))


def concat_key(*columns: str) -> Column:
    """Concatenate columns into a composite key. There is no separator, so different inputs can collide."""
    return F.concat(*(F.coalesce(column, F.lit(NULL_IN_KEY)) for column in columns))


def parse_count(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a bigint. Return null for any other input."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))
